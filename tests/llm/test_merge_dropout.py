"""Test BPE merge dropout against SentencePiece and a reference implementation, and check lossless round trips."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from retailspark.llm import queries
from retailspark.llm.merge_dropout import PieceCodec, merge_dropout_mask
from retailspark.llm.vocabularies import (
    SENTENCEPIECE_MODEL_FILE,
    read_sentencepiece_vocabulary,
    resolve_tokenizer_path,
)
from retailspark.operators.frames import create_metadata_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_tables,
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )


def encode(codec, texts, dropout, key=7):
    return codec.encode_batch(
        dropout, pa.array(texts, pa.string()), pa.array([key] * len(texts))
    ).to_pylist()


def reference_merge_with_dropout(vocabulary, text, dropout, key=7):
    """Repeatedly apply the highest-scoring merge not dropped by the keyed hash, then return the token ids."""
    symbols = list(enumerate(f" {text}"))
    while True:
        candidates = [
            (-vocabulary.scores[piece_id], index)
            for index, ((position, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := vocabulary.text_ids.get(left + right))
            and not merge_dropout_mask(
                np.array([key + position]), np.array([piece_id]), dropout
            )
        ]
        if not candidates:
            return [vocabulary.text_ids[symbol] for _, symbol in symbols]
        _, index = min(candidates)
        symbols[index : index + 2] = [
            (symbols[index][0], symbols[index][1] + symbols[index + 1][1])
        ]


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text("ab \né🍮\U00020000") | st.text().filter(lambda text: "▁" not in text),
        min_size=1,
    )
)
def test_ids_match_sentencepiece_without_dropout(codec, library, texts):
    assert encode(codec, texts, 0.0) == library.encode(texts, num_threads=1)


def test_long_words_and_prose_match_sentencepiece(codec, library):
    texts = [text for text in EDGE_CASE_TEXTS[1:] if "▁" not in text] + [
        generate_text(500, lang="de"),
        generate_text(300).replace(" ", ""),
    ]
    assert encode(codec, texts, 0.0) == library.encode(texts)
    assert library.decode(encode(codec, texts, 0.3)) == texts


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_reference_implementation(codec, dropout):
    vocabulary = read_sentencepiece_vocabulary(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    texts = [
        generate_text(15),
        generate_text(15, 1).replace(" ", ""),
        "aaaaaaa      b" * 3,
    ]
    assert encode(codec, texts, dropout) == [
        reference_merge_with_dropout(vocabulary, text, dropout) for text in texts
    ]


def test_dropout_mask_matches_requested_rate():
    mask = merge_dropout_mask(np.arange(100_000), np.arange(100_000) % 50, 0.1)
    assert mask.mean() == pytest.approx(0.1, abs=0.005)


def test_query_decodes_every_text_losslessly(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(80_000)]
    data_dir = write_tables(tmp_path, documents=make_documents_df(spark, texts))
    rows = sorted(queries.dropout_encodings(spark, data_dir).collect())
    assert [row.lossless for row in rows] == [True] * len(texts)
    assert [(row.ids, row.n_pieces) for row in rows[:2]] == [(None, None), ([], 0)]


def test_segmentations_vary_with_key_and_seed_only(spark, codec):
    documents_df = make_documents_df(
        spark, [generate_text(100)] * 4, ids=[1, 1, 2, None]
    )
    rows = documents_df.select(
        *[codec.encode("text", "doc_id", seed=seed) for seed in (0, 1)]
    ).collect()
    assert rows[0] == rows[1] and len({tuple(ids) for row in rows for ids in row}) == 6


def test_decode_handles_special_ids_invalid_ids_and_empty_input(spark, codec, library):
    id_rows = [
        ([1, *library.encode("a b"), None, -5, 10**6, 2],),
        ([library.piece_to_id("<0xC3>")],),
    ]
    decoded_df = create_metadata_table(spark, id_rows, "ids array<int>").select(
        codec.decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == ["a b", "�"]
    assert (
        make_documents_df(spark, [])
        .select(codec.decode(codec.encode("text", "doc_id")))
        .collect()
        == []
    )
