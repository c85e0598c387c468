"""Pairwise comparison within groups of any size, using bounded tiles instead of materializing the pairs.

A *member* row has ``group``, ``id`` and ``weight``, the fraction of a block that it occupies. A *tile* is
the one or two blocks that a task holds at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from retailspark.llm.batches import map_tiles
from retailspark.llm.components import connected_components, with_component
from retailspark.operators.frames import aggregate_for_skew_join
from retailspark.session import materialize

# Takes a row index and an array of candidate row indices, and returns a mask of the candidates that match.
MatchFunction = Callable[[int, np.ndarray], np.ndarray]


def find_matching_components(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Callable[[pa.Array], MatchFunction],
) -> DataFrame:
    """Return the connected components of all pairs that share a group and whose payloads match.

    ``payloads`` has ``id`` and ``payload``; ``matcher`` builds the match function for one tile's payloads.
    A group that fits in one block is resolved there. A larger one is hash-partitioned into blocks twice, with
    different salts, which connects a dense group at linear cost. Members still outside the group's largest
    component are then compared with all other members, so the result equals an all-pairs comparison.
    """

    def find_edges(tiled: DataFrame) -> DataFrame:
        with_payloads = (
            tiled.select("tile", "id", "component").join(payloads, "id").drop("id")
        )
        return map_tiles(
            with_payloads,
            partial(_find_spanning_edges, matcher),
            "id long, component long",
        )

    candidates = materialize(members.join(_distinct_candidate_groups(members), "group"))
    salted = candidates.withColumn(
        "deal", explode(sequence(lit(1), least("n_blocks", lit(2))))
    )
    block = pmod(xxhash64("id", "group", "deal"), "n_blocks")
    initial_tiles = salted.withColumns(
        {"tile": xxhash64("group", "deal", block), "component": col("id")}
    )
    components = connected_components(find_edges(initial_tiles))

    large_groups = candidates.filter("n_blocks > 1").select("group", "id", "weight")
    if not large_groups.count():
        return components
    unresolved = materialize(
        assign_pair_tiles(
            _mark_largest_as_core(with_component(large_groups, components))
        )
    )
    if not unresolved.count():
        return components
    return connected_components(components.unionByName(find_edges(unresolved)))


def assign_pair_tiles(members: DataFrame) -> DataFrame:
    """Replicate members into tiles that cover every pair in a group, except pairs where both are ``core``.

    Adds ``tile`` and ``side``. Each pair is covered exactly once: either on sides -1 and 1 of a two-block
    tile, or in a single-block tile, whose side is 0.
    """
    block_counts = aggregate_for_skew_join(
        members,
        ["group"],
        _n_blocks(when(~col("core"), col("weight"))).alias("n_outer"),
        _n_blocks(when(col("core"), col("weight"))).alias("n_core"),
    )
    id_hash = xxhash64("id")
    n_outer = col("n_outer")
    block = when(col("core"), n_outer + pmod(id_hash, "n_core")).otherwise(
        pmod(id_hash, n_outer)
    )
    n_partners = when(col("core"), n_outer).otherwise(n_outer + col("n_core"))
    return (
        members.join(block_counts.filter(n_outer > 0), "group")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            *members.columns,
            xxhash64(
                "group", least("block", "partner"), greatest("block", "partner")
            ).alias("tile"),
            signum(col("block") - col("partner")).cast("int").alias("side"),
        )
    )


def _n_blocks(weight: Column) -> Column:
    return least(ceil(F.sum(weight)), count(weight))


def _distinct_candidate_groups(members: DataFrame) -> DataFrame:
    """Return the groups with multiple members and their block counts, deduplicated by member set."""
    group_stats = members.groupBy("group").agg(
        count("weight").alias("size"),
        bit_xor(xxhash64("id")).alias("roster"),
        _n_blocks(col("weight")).alias("n_blocks"),
    )
    by_fingerprint = group_stats.filter("size > 1").groupBy("size", "roster")
    return by_fingerprint.agg(
        F.min("group").alias("group"), F.max("n_blocks").alias("n_blocks")
    ).select("group", "n_blocks")


def _mark_largest_as_core(members: DataFrame) -> DataFrame:
    members = materialize(members)
    sizes = members.groupBy("group", "component").count()
    largest = aggregate_for_skew_join(
        sizes,
        ["group"],
        F.max(struct("count", "component"))["component"].alias("largest"),
    )
    flagged = members.join(largest, "group").withColumn(
        "core", col("component") == col("largest")
    )
    return materialize(flagged.drop("largest"))


def _find_spanning_edges(
    matcher: Callable[[pa.Array], MatchFunction], tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Traverse a tile's match graph and return edges that merge its components, skipping visited candidates."""
    labels = tile["component"].to_numpy()
    match_fn = matcher(tile["payload"])
    new_labels = labels.copy()
    unvisited = np.argsort(labels)
    while len(unvisited) > 1:
        root = labels[unvisited[0]]
        in_root_component = labels[unvisited] == root
        frontier = unvisited[in_root_component].tolist()
        unvisited = unvisited[~in_root_component]
        while frontier and len(unvisited):
            is_match = match_fn(frontier.pop(), unvisited)
            if is_match.any():
                is_reached = np.isin(labels[unvisited], labels[unvisited[is_match]])
                new_labels[unvisited[is_reached]] = root
                frontier += unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]
    is_changed = new_labels != labels
    return pa.record_batch(
        {"id": labels[is_changed], "component": new_labels[is_changed]}
    )
