"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    min_by,
    posexplode,
    struct,
    xxhash64,
)

from retailspark.llm.arrays import lengths_to_offsets, struct_array
from retailspark.llm.batches import map_texts
from retailspark.llm.bin_plan import BinPlan, Placement
from retailspark.llm.tokens import WordCachingTokenizer
from retailspark.operators.ranking import with_row_number
from retailspark.session import materialize

_SLICE_BYTES = 1 << 21


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and optionally ``ids``.

    ``end_id`` is appended to every document, so a null or empty text yields just that token. A document
    longer than ``capacity`` is split into a first piece holding the remainder, followed by full pieces.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the text with the lowest
    hash. Empty input returns no rows.
    """
    tokenizer = WordCachingTokenizer(
        documents.sparkSession.sparkContext, tokenizer_path
    )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded = tokenizer.encode(texts)
        ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
        doc_offsets = lengths_to_offsets(encoded.lengths // capacity + 1)
        lengths = np.full(doc_offsets[-1], capacity)
        lengths[doc_offsets[:-1]] = encoded.lengths % capacity + 1
        piece_offsets = lengths_to_offsets(lengths)
        fields = {
            "start": piece_offsets[:-1]
            - np.repeat(piece_offsets[doc_offsets[:-1]], np.diff(doc_offsets)),
            "length": lengths,
            "ids_crc32": np.array(
                [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(piece_offsets.tolist())
                ]
            ),
        }
        if with_ids:
            fields["ids"] = pa.ListArray.from_arrays(
                piece_offsets, ids.astype(np.int32)
            )
        return pa.ListArray.from_arrays(doc_offsets, struct_array(**fields))

    schema = f"array<struct<start long, length long, ids_crc32 long{', ids array<int>' if with_ids else ''}>>"
    rows = documents.select(col(key).alias("doc_id"), col(text).alias("text")).dropna(
        subset="doc_id"
    )
    pieces = map_texts(tokenize_and_split, schema, "text", slice_bytes=_SLICE_BYTES)
    return (
        rows.select("doc_id", xxhash64("text").alias("version"), pieces.alias("pieces"))
        .groupBy("doc_id")
        .agg(min_by("pieces", "version").alias("pieces"))
        .select("doc_id", posexplode("pieces").alias("piece", "content"))
        .select("doc_id", "piece", "content.*")
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack the output of ``tokenize_into_pieces`` into sequences, adding ``sequence_id`` and ``offset``.

    The corpus is packed globally, aiming for the fewest sequences. Only the length histogram, at most
    ``capacity`` rows, is collected to the driver. The resulting plan assigns each piece by its rank among
    pieces of the same length, ordered by ``doc_id`` and ``piece``. Sequences are numbered from 0 and have no
    gaps. ``by_dominance`` flags the sequences that the dominance reduction proved to be part of an optimal
    packing. The ``ids`` column is dropped; ``assemble_sequences`` joins it back.
    """
    pieces = materialize(pieces.drop("ids"))
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not set(histogram) <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    plan = BinPlan(histogram, capacity)
    columns = np.array(plan.placements, np.int64).reshape(-1, len(Placement._fields)).T
    placements = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )

    relative_rank = col("rank") - 1 - col("first_rank")
    sequence_id = col("first_bin") + call_function("div", relative_rank, col("per_bin"))
    return (
        with_row_number(pieces, ["doc_id", "piece"], "rank", by=["length"])
        .join(broadcast(placements), "length")
        .filter((relative_rank >= 0) & (relative_rank < col("n_items")))
        .select(
            *pieces.columns,
            sequence_id.alias("sequence_id"),
            (
                col("first_offset") + relative_rank % col("per_bin") * col("length")
            ).alias("offset"),
            (sequence_id < plan.n_fixed_bins).alias("by_dominance"),
        )
    )


def assemble_sequences(packed: DataFrame, pieces_with_ids: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` for each ``sequence_id``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    packed_with_ids = packed.join(
        pieces_with_ids.select("doc_id", "piece", "ids"), ["doc_id", "piece"]
    )
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return packed_with_ids.groupBy("sequence_id").agg(
        flatten(pieces["ids"]).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
