"""Test the context-mixing model's probability distribution and compare unigram scores with reference counts."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from retailspark.llm import queries
from retailspark.llm.arrays import RaggedArray
from retailspark.llm.context_counts import (
    GRAM_BITS,
    lookup_bit_counts,
    context_keys,
    get_count_tables,
)
from retailspark.llm.context_mixing import (
    BLOCK_BYTES,
    MAX_ORDER,
    DEFAULT_MIXER_PARAMS,
    byte_ngrams,
    code_lengths,
    fit_context_mixing,
)
from retailspark.llm.unigrams import unigram_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_tables,
)
from tests.support import spark_to_pandas

TRAINING_TEXTS = [generate_text(200, seed) for seed in range(40)] + EDGE_CASE_TEXTS


def reference_scores(texts, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    n_tokens = counts.total()
    scores = []
    for text in texts:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((count + 1) / (n_tokens + len(counts) + 1))
            for count in token_counts
        )
        scores.append(
            (len(token_counts), np.count_nonzero(token_counts), n_tokens, score)
        )
    return scores


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_mixing(make_documents_df(spark, TRAINING_TEXTS))


@pytest.fixture(scope="module")
def tables(model):
    return get_count_tables(model.counts.common)


def bits_per_byte(model, *texts):
    ngrams = byte_ngrams(pa.array(texts, pa.string()))
    return (
        code_lengths(get_count_tables(model.counts.common), ngrams, model.start)
        / math.log(2)
        / ngrams.lengths
    )


def test_every_bit_is_counted_once_per_context(tables):
    data = b"".join(ascii_lower(text).encode() + b"\xff" for text in TRAINING_TEXTS)
    ((keys, _),) = tables
    bit_counts, _ = lookup_bit_counts(tables, keys)
    _, unique_indices = np.unique(
        (keys[:, None] >> np.arange(7, -1, -1)) * 8 + np.arange(8), return_index=True
    )
    assert list(
        np.bincount(
            keys[unique_indices // 8] >> GRAM_BITS, bit_counts.ravel()[unique_indices]
        )
    ) == [8 * len(data)] * (MAX_ORDER + 1)
    assert list(lookup_bit_counts(tables, np.arange(256))[0][:, -1]) == list(
        np.bincount(list(data), minlength=256)
    )


def iter_bit_contexts(text):
    data = b"\xff" * MAX_ORDER + ascii_lower(text).encode() + b"\xff"
    for position in range(MAX_ORDER, len(data)):
        bits = f"{data[position]:08b}"
        for order in range(MAX_ORDER + 1):
            yield from (
                (data[position - order : position], bits[:bit], bits[bit] == "1")
                for bit in range(8)
            )


def test_context_keys_do_not_collide(tables):
    counts = Counter(
        bit_context
        for text in TRAINING_TEXTS
        for bit_context in iter_bit_contexts(text)
    )
    text = f"{generate_text(30, 99)} {generate_text(30, lang='de')}"
    ngrams = byte_ngrams(pa.array([text])).values
    actual = np.array(
        [
            lookup_bit_counts(tables, context_keys(ngrams, order))
            for order in range(MAX_ORDER + 1)
        ]
    )
    expected = [
        [counts[*context, bit], counts[*context, not bit]]
        for *context, bit in iter_bit_contexts(text)
    ]
    assert actual.transpose(2, 0, 3, 1).reshape(-1, 2).tolist() == expected


def test_unseen_contexts_back_off_with_large_count_table(spark):
    # The synthetic training text has only random letters, so digits can only be distinguished by their bits.
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=200_000))
    model = fit_context_mixing(make_documents_df(spark, [noise]))
    rows = (
        make_documents_df(spark, ["0123456789", "0987654321", "0246813579"])
        .select(model.score("text"))
        .collect()
    )
    assert [row[0].bits_per_byte for row in rows] == pytest.approx(
        [rows[0][0].bits_per_byte] * 3
    )


@pytest.mark.parametrize("bound", [0, 2000])
def test_joining_counts_over_broadcast_limit_preserves_scores(
    spark, model, tables, bound
):
    bounded_model = fit_context_mixing(
        make_documents_df(spark, TRAINING_TEXTS), max_broadcast_counts=bound
    )
    assert (
        bound / 2
        <= len(bounded_model.counts.common.value[0])
        <= bound
        < len(tables[0][0])
    )
    texts = [
        generate_text(300, 77),
        generate_text(300, 77),
        generate_text(100, lang="de"),
        *EDGE_CASE_TEXTS,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[None] * len(texts))
    )
    rows = (
        bounded_model.with_rare_counts(documents_df)
        .select("text", bounded_model.score("text")["bits_per_byte"])
        .collect()
    )
    scored_texts, scores = zip(*rows)
    assert Counter(scored_texts) == Counter(texts)
    np.testing.assert_allclose(scores, bits_per_byte(model, *scored_texts), rtol=1e-6)


@pytest.mark.parametrize("n_bytes", [1, 30, BLOCK_BYTES, 3 * BLOCK_BYTES + 17])
def test_next_byte_probabilities_sum_to_one(model, tables, n_bytes):
    prefix = (generate_text(20, 99) * 20).encode()[:n_bytes]
    terminated_ngrams = byte_ngrams(
        pa.array([prefix + bytes([byte]) for byte in range(256)])
    ).values.reshape(256, -1)
    ngrams = terminated_ngrams[:, :-1].copy()
    ngrams[:, -1] = ngrams[0, -1] | np.arange(256, dtype=np.uint64) << 8 * MAX_ORDER
    extended_nll = code_lengths(
        tables, RaggedArray(ngrams.ravel(), np.arange(257) * (n_bytes + 1)), model.start
    )
    prefix_nll = code_lengths(
        tables, RaggedArray(ngrams[0, :-1], np.array([0, n_bytes])), model.start
    )
    assert np.exp(prefix_nll - extended_nll).sum() == pytest.approx(1, abs=1e-3)


def test_model_learns_from_corpus_and_adapts_to_scored_text(model):
    noise = random.Random(0).randbytes(3000).hex()
    in_domain_bpb, foreign_bpb, noise_bpb, repeated_bpb = bits_per_byte(
        model,
        generate_text(800, 77),
        generate_text(800, lang="de"),
        noise,
        noise[:100] * 60,
    )
    assert (
        in_domain_bpb < 2.2 < foreign_bpb
        and repeated_bpb < noise_bpb / 2
        and noise_bpb > 4
    )


def test_trained_mixer_and_corrections_improve_scores_within_first_block(model):
    texts = [generate_text(25, seed)[: BLOCK_BYTES - 1] for seed in range(100, 400)]
    initial_params = [
        model.start,
        replace(model.start, corrections=DEFAULT_MIXER_PARAMS.corrections),
        DEFAULT_MIXER_PARAMS,
    ]
    trained_bpb, mixer_only_bpb, untrained_bpb = (
        bits_per_byte(replace(model, start=params), *texts).mean()
        for params in initial_params
    )
    assert trained_bpb < mixer_only_bpb < untrained_bpb


def test_trained_mixer_is_independent_of_partitioning(spark, model):
    params = fit_context_mixing(
        make_documents_df(spark, TRAINING_TEXTS[::-1]).repartition(5)
    ).start
    np.testing.assert_allclose(params.weights, model.start.weights, atol=1e-6)
    np.testing.assert_allclose(params.corrections, model.start.corrections, atol=1e-6)


def test_scores_are_independent_of_batching(model):
    texts = [generate_text(7 * seed, seed) for seed in range(50)] + EDGE_CASE_TEXTS
    unbatched_scores = [bits_per_byte(model, text)[0] for text in texts]
    np.testing.assert_allclose(
        bits_per_byte(model, *texts), unbatched_scores, rtol=1e-6
    )


def test_query_fits_on_training_rows_only(spark, tmp_path):
    texts = [*TRAINING_TEXTS, *EDGE_CASE_TEXTS, generate_text(80_000, 5)]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    texts[held_out.index(True)] = generate_text(200, lang="de")
    data_dir = write_tables(tmp_path, documents=make_documents_df(spark, texts))
    actual = spark_to_pandas(queries.language_model_scores(spark, data_dir), "doc_id")
    expected = reference_scores(
        texts, [text for text, is_held_out in zip(texts, held_out) if not is_held_out]
    )
    np.testing.assert_allclose(
        actual[["n_tokens", "n_known", "train_tokens", "base_score"]],
        expected,
        rtol=1e-10,
    )
    n_bytes = np.array([len((text or "").encode()) + 1 for text in texts])
    np.testing.assert_allclose(
        actual.score, -actual.bits_per_byte * n_bytes * math.log10(2)
    )
    assert list(actual.held_out) == held_out and (actual.score < 0).all()
    assert actual.bits_per_byte[held_out.index(True)] > 4


def test_unigram_scores_join_rare_words_and_count_duplicate_rows(spark):
    texts = [*TRAINING_TEXTS[:5], TRAINING_TEXTS[0], "never seen before"]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[0, 1, 2, 3, 4, 0, None])
    )
    rows = unigram_scores(
        documents_df, documents_df.where("doc_id IS NOT NULL"), max_broadcast_words=20
    ).collect()
    np.testing.assert_allclose(
        sorted(row[1:] for row in rows), sorted(reference_scores(texts, texts[:-1]))
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    empty_df = make_documents_df(spark, [])
    single_row_df = make_documents_df(spark, ["abc"])
    model = fit_context_mixing(empty_df)
    assert single_row_df.select(model.score("text")).first()[
        0
    ].bits_per_byte == pytest.approx(8)
    assert (
        empty_df.select(model.score("text")).collect()
        == unigram_scores(empty_df, single_row_df).collect()
        == []
    )
    assert unigram_scores(single_row_df, empty_df).first()[1:] == (2, 0, 0, 0)
