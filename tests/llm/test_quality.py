"""Test the conditional random field against enumerated label sequences, and check its held-out accuracy."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from retailspark.llm import queries
from retailspark.llm.chain_crf import ChainBatch
from retailspark.llm.line_features import (
    FEATURES,
    extract_line_features,
    with_neighbours,
)
from retailspark.llm.quality import fit_quality_model
from retailspark.operators.frames import create_metadata_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_tables,
)
from tests.support import spark_to_pandas

LABEL_SCHEMA = "doc_id bigint, quality int"

# Synthetic corruptions used to generate low-quality lines.
CORRUPTIONS = [
    lambda line: line.replace(" ", " | "),
    lambda line: line.upper().replace(" ", "!! "),
    lambda line: " ".join(line.split()[:1] * 40),
]


def make_page_text(seed, is_good):
    rng = random.Random(seed)
    lines = [
        generate_text(rng.randint(15, 60), rng.random())
        for _ in range(rng.randint(1, 6))
    ]
    return "\n".join(
        lines
        if is_good
        else [generate_text(6, seed), *map(CORRUPTIONS[seed % 3], lines)]
    )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 6, 9])
    log_odds = 2 * rng.normal(size=9)
    transitions = rng.normal(size=(2, 2))
    log_partition = 0
    marginals = []
    transition_counts = np.zeros((2, 2))
    for start, stop in pairwise(np.unique(offsets)):
        states = np.array(list(product([0, 1], repeat=stop - start)))
        weights = np.exp(
            states @ log_odds[start:stop]
            + transitions[states[:, :-1], states[:, 1:]].sum(axis=1)
        )
        log_partition += np.log(weights.sum())
        marginals += list(weights @ states / weights.sum())
        np.add.at(
            transition_counts,
            (states[:, :-1], states[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    for actual, expected in zip(
        ChainBatch(offsets).posterior(log_odds, transitions),
        (log_partition, marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_line_features_match_hand_computed_values():
    lines = extract_line_features(pa.array(["Go go 12 ##\n \nend.", None, "end."]))
    assert list(lines.features.lengths) == [2, 0, 1]
    assert (list(lines.numbers), list(lines.lengths)) == ([0, 2, 0], [11, 4, 4])
    first_line, _, single_line = (
        dict(zip(FEATURES, values)) for values in lines.features.values
    )
    assert (first_line["upper_case"], first_line["digits"], first_line["symbols"]) == (
        1 / 8,
        2 / 8,
        2 / 8,
    )
    assert (
        first_line["words_like_the_last"],
        first_line["distinct_words"],
        first_line["words_of_symbols"],
    ) == (1 / 4, 3 / 4, 1 / 4)
    assert (
        not single_line["like_the_last_line"]
        and not with_neighbours(lines.features)[2, 1 + len(FEATURES) :].any()
    )


def test_predicts_held_out_quality_without_label_leakage(spark, tmp_path):
    true_labels = [doc_id % 4 > 0 for doc_id in range(240)]
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(240)]
    mostly_corrupted_text = (
        generate_text(500)
        + "\n"
        + "\n".join(CORRUPTIONS[0](generate_text(20, seed)) for seed in range(5_000))
    )
    texts = [
        make_page_text(seed, is_good) for seed, is_good in enumerate(true_labels)
    ] + [mostly_corrupted_text, *EDGE_CASE_TEXTS]
    # Invert the held-out labels to expose any leakage into training.
    labels = [
        (doc_id, int(is_good != is_held_out))
        for doc_id, (is_good, is_held_out) in enumerate(zip(true_labels, held_out))
    ]
    labels = create_metadata_table(
        spark,
        [*labels, labels[0], (None, 1), (241, 1), (242, None), (999, 0)],
        LABEL_SCHEMA,
    )
    data_dir = write_tables(
        tmp_path, documents=make_documents_df(spark, texts), labels=labels
    )
    actual = spark_to_pandas(queries.document_quality(spark, data_dir), "doc_id")
    assert list(actual.held_out[:240]) == held_out and list(actual.predicted[:241]) == [
        *true_labels,
        0,
    ]
    assert actual.score.between(0, 1).all() and list(actual.score[241:245]) == [0] * 4
    assert actual.n_lines[240] == 5_001 and list(actual.predicted) == list(
        actual.score >= 0.5
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark):
    pages_df = make_documents_df(
        spark, [make_page_text(seed, seed % 2) for seed in range(200)]
    )
    model = fit_quality_model(
        pages_df,
        create_metadata_table(
            spark, [(seed, seed % 2) for seed in range(200)], LABEL_SCHEMA
        ),
    )
    lines = [
        generate_text(30),
        generate_text(40, 1),
        CORRUPTIONS[1](generate_text(30, 2)),
        CORRUPTIONS[1](generate_text(30, 3)),
        generate_text(90, 4),
    ]
    first_row, duplicate_row = (
        make_documents_df(spark, ["\n".join(lines)] * 2, ids=[None, None])
        .select(model.predict("text"))
        .collect()
    )
    line_probabilities = [line.good for line in first_row[0].lines]
    assert [probability > 0.5 for probability in line_probabilities] == [
        True,
        True,
        False,
        False,
        True,
    ] and first_row == duplicate_row
    assert first_row[0].score == pytest.approx(
        np.average(line_probabilities, weights=list(map(len, lines)))
    )


def test_accuracy_on_sample_corpus(spark, small):
    predictions_df = queries.document_quality(spark, small).join(
        queries.read_table(spark, small, "labels"), "doc_id"
    )
    held_out = spark_to_pandas(predictions_df.where("held_out"))
    assert (held_out.predicted == held_out.quality).mean() > 0.97


def test_score_is_one_half_without_training_labels(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_quality_model(empty_df, create_metadata_table(spark, [], LABEL_SCHEMA))
    assert empty_df.select(model.predict("text")).collect() == []
    assert (
        make_documents_df(spark, ["two\nlines"])
        .select(model.predict("text"))
        .first()[0]
        .score
        == 0.5
    )
