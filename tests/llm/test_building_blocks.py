"""Tests for word hashing, stratified sampling, connected components and pair tiling."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailspark.llm import sampling
from retailspark.llm.arrays import word_hashes
from retailspark.llm.blocks import assign_pair_tiles
from retailspark.llm.components import connected_components
from retailspark.operators.frames import create_metadata_table
from tests.llm.support import reference_connected_components, split_words
from tests.support import spark_to_pandas


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb\x00é \n ", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_words(text)]
    assert list(hashes.lengths) == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, spoke) for spoke in range(400, 600)),
        (900, 900),
        (701, 700),
        (700, 701),
    ]
    actual = connected_components(
        create_metadata_table(spark, [*edges, (None, 5)], "one bigint, other bigint")
    ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_tiles_are_bounded_and_cover_each_non_core_pair_once(spark):
    members = [(int(i >= 100), i, 0.1, i % 3 == 0) for i in range(105)]
    tiles = spark_to_pandas(
        assign_pair_tiles(
            create_metadata_table(
                spark, members, "group int, id bigint, weight double, core boolean"
            )
        )
    )
    pair_counts = Counter(
        (left.id, right.id)
        for _, tile in tiles.sort_values("id").groupby("tile")
        for left, right in combinations(tile.itertuples(), 2)
        if left.side == -right.side
    )
    expected_pairs = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and not (a[3] and b[3])
    ]
    assert (
        pair_counts == Counter(expected_pairs)
        and tiles.groupby("tile").size().max() <= 35
    )


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark, monkeypatch):
    labeled = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'rare' WHEN id > 20 THEN 'common' END AS label"
    )
    first, second = (
        sorted(sampling.sample_per_class(df, 50).collect())
        for df in (labeled, labeled.repartition(3))
    )
    assert first == second and Counter(row.label for row in first) == {
        "rare": 7,
        "common": 50,
    }
    monkeypatch.setattr(sampling, "MAX_CLASSES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        sampling.sample_per_class(labeled, 50)
