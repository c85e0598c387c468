"""Language identification tests: the forward algorithm against brute-force segmentation, and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from retailspark.llm import queries
from retailspark.llm.arrays import encode_utf8
from retailspark.llm.language import fit_language_identifier
from retailspark.llm.lattice import Lattice, PieceTrie
from retailspark.llm.vocabularies import (
    SENTENCEPIECE_MODEL_FILE,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    write_tables,
)
from tests.support import spark_to_pandas


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie(
        piece.encode() for piece in [" a", "ab", "ba", "aba", " abab", "é", "aa", "b a"]
    )
    words = ["ababa", "b", "aéaaaa", "xyz"]
    frequencies = np.array([3, 1, 2, 5])
    piece_probs = np.random.default_rng(0).random((len(trie.pieces), 2))
    lattice = Lattice(trie, encode_utf8(pa.array(words), prefix=b" "))
    likelihoods = []
    counts = np.zeros(len(trie.pieces))
    for word, frequency in zip(words, frequencies):
        segmentations = list(enumerate_segmentations(f" {word}".encode(), trie.pieces))
        segmentation_probs = np.array(
            [piece_probs[piece_ids].prod(axis=0) for piece_ids in segmentations]
        )
        likelihoods.append(segmentation_probs.sum(axis=0))
        for piece_ids, posterior in zip(
            segmentations, segmentation_probs[:, 0] / likelihoods[-1][0]
        ):
            np.add.at(counts, piece_ids, frequency * posterior)
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(piece_probs)), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(piece_probs[:, 0]), frequencies), counts
    )


def test_held_out_languages_are_predicted_from_text_only(spark, tmp_path):
    true_langs = list(SYLLABLES) * 30
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(len(true_langs))
    ]
    mostly_french = (
        generate_text(2_000) + " " + generate_text(100_000, lang="fr").upper()
    )
    texts = [generate_text(25, seed, lang) for seed, lang in enumerate(true_langs)] + [
        mostly_french,
        *EDGE_CASE_TEXTS,
    ]
    langs = [
        "never seen" if is_held_out else lang
        for lang, is_held_out in zip(true_langs, held_out)
    ] + [None] * (1 + len(EDGE_CASE_TEXTS))
    data_dir = write_tables(tmp_path, documents=make_documents_df(spark, texts, langs))
    actual = spark_to_pandas(queries.document_languages(spark, data_dir), "doc_id")
    assert list(actual.held_out[:90]) == held_out and list(actual.lang_pred[:91]) == [
        *true_langs,
        "fr",
    ]
    has_letter = np.array([any(map(str.isalpha, text or "")) for text in texts])
    assert (
        actual.lang_pred[has_letter].isin(list(SYLLABLES)).all()
        and actual.score[has_letter].between(1 / 3, 1).all()
    )
    assert set(actual.lang_pred[~has_letter]) == {"und"} and set(
        actual.score[~has_letter]
    ) == {0}


def test_accuracy_on_sample_corpus(spark, small):
    predictions = queries.document_languages(spark, small).join(
        queries.read_table(spark, small, "documents"), "doc_id"
    )
    held_out = spark_to_pandas(predictions.where("held_out"))
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_ties_break_alphabetically_and_duplicate_rows_get_same_prediction(spark):
    df = make_documents_df(
        spark, ["same words"] * 5, ["b", "a", "b", "a", "c"], ids=[1, 2, 1, 2, None]
    )
    model = fit_language_identifier(
        df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), n_iterations=1
    )
    assert [tuple(row[0]) for row in df.select(model.predict("text")).collect()] == [
        ("a", pytest.approx(0.5))
    ] * 5


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_language_identifier(
        empty_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    assert empty_df.select(model.predict("text")).collect() == []
    assert tuple(
        make_documents_df(spark, ["words"]).select(model.predict("text")).first()[0]
    ) == ("und", 0)
