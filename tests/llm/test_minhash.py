"""Test MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from retailspark.llm import queries
from retailspark.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
    split_words,
    write_tables,
)


def shingles(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_deduplicate(texts):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 100 * len(left & right) >= 75 * len(left | right) > 0
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(shingle_sets, edges).items()
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_brute_force_on_edge_cases_ties_and_chains(spark, tmp_path):
    long_text = generate_text(60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "Three short WORDS",
            "three\tshort\nwords",
            "three short words more",
            "Éa b",
            "éa b",
        ],
        *[long_text, long_text + " and an ending", long_text[: len(long_text) // 2]],
        *[
            make_numbered_words(0, 79),
            make_numbered_words(0, 104),
            make_numbered_words(200, 278),
            make_numbered_words(200, 304),
        ],
        *[make_numbered_words(start, start + 104) for start in range(1100, 1000, -10)],
    ]
    data_dir = write_tables(tmp_path, documents=make_documents_df(spark, texts))
    actual = sorted(
        map(tuple, queries.near_duplicate_documents(spark, data_dir).collect())
    )
    assert actual == brute_force_deduplicate(texts)
    assert [is_kept for *_, is_kept in actual[-14:]] == [
        True,
        False,
        True,
        True,
        True,
    ] + [False] * 9


def test_bucket_spanning_multiple_blocks_preserves_all_edges(spark):
    rng = random.Random(0)
    original = generate_text(150)
    texts = [
        apply_random_edits(original, rng.randint(1, 7), rng) for _ in range(90)
    ] + ["one text many times over"] * 50
    rng.shuffle(texts)
    expected = brute_force_deduplicate(texts)
    actual = find_near_duplicate_texts(
        make_documents_df(spark, texts), MinHashConfig(block_documents=8)
    ).collect()
    assert (
        sorted(map(tuple, actual)) == expected
        and 10 < sum(is_kept for *_, is_kept in expected) < 80
    )


def test_signatures_estimate_jaccard_similarity():
    config = MinHashConfig(n_bands=400)
    left, right = config.signatures(
        config.shingle_sets(
            pa.array([make_numbered_words(0, 604), make_numbered_words(200, 804)])
        )
    )
    assert (left == right).mean() == pytest.approx(0.5, abs=0.04)


def test_deduplication_preserves_schema_and_keeps_one_row_per_id(spark):
    texts = [
        generate_text(30),
        generate_text(30),
        generate_text(30),
        None,
        generate_text(30, 1),
        generate_text(30, 2),
        generate_text(30, 3),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 1, 2, 3, None, 4, 4])
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_texts(make_documents_df(spark, [])).collect() == []
