"""Near-duplicate text detection using MinHash, LSH banding, signature verification and an exact Jaccard check."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    substring,
    xxhash64,
)

from retailspark.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    splitmix64_finalize,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    struct_array,
    word_hashes,
)
from retailspark.llm.batches import map_texts
from retailspark.llm.blocks import MatchFunction, find_matching_components
from retailspark.llm.components import with_component
from retailspark.operators.frames import aggregate_for_skew_join
from retailspark.session import materialize

_SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary"
# A slice's shingles are scanned once per hash function, so they should fit in the CPU cache.
_SKETCH_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** n_bands``. With
    the defaults that is 2 in a million at the threshold and 5 in a billion at 0.8. ``block_documents``
    and ``block_shingles`` limit per-task memory use and do not affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    n_bands: int = 48
    band_size: int = 5
    seed: int = 0
    block_documents: int = 2048
    block_shingles: int = 1 << 19

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_size

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = word_hashes(texts)
        # Zero-pad each text so that one with fewer than shingle_words words still yields a shingle.
        starts = words.offsets + self.shingle_words * np.arange(words.n_rows + 1)
        padded = np.zeros(starts[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(starts[:-1], words.lengths)] = words.values
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(self.shingle_words):
            rolling_hashes = (
                rolling_hashes * GOLDEN_GAMMA
                + padded[offset : offset + len(rolling_hashes)]
            )
        rolling_hashes = splitmix64_finalize(rolling_hashes)
        counts = np.maximum(words.lengths - self.shingle_words + 1, words.lengths > 0)
        sorted_hashes = (
            np.sort(rolling_hashes[start : start + count])
            for start, count in zip(starts.tolist(), counts.tolist())
        )
        sets = [shingles[run_offsets(shingles)[:-1]] for shingles in sorted_hashes]
        return RaggedArray(
            np.concatenate(sets),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute each set's MinHash signature: one byte of the minimum per multiply-add-shift universal hash."""
        multipliers, addends = np.random.default_rng(self.seed).integers(
            0, 1 << 64, (2, self.n_hashes), np.uint64
        )
        is_nonempty = sets.lengths > 0
        keys = sets.values >> 32
        starts = sets.offsets[:-1][is_nonempty]
        hashed = np.empty_like(keys)
        min_hashes = np.empty((self.n_hashes, len(starts)), np.uint64)
        for multiplier, addend, min_hash_row in zip(multipliers, addends, min_hashes):
            np.multiply(keys, multiplier, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, starts, out=min_hash_row)
        signatures = np.zeros((sets.n_rows, self.n_hashes), np.uint8)
        signatures[is_nonempty] = (min_hashes.T >> 32).astype(np.uint8)
        return signatures

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
        sets = self.shingle_sets(texts)
        return struct_array(
            n_shingles=sets.lengths,
            digest=pa.array(
                [
                    hashlib.blake2b(sets.row(row), digest_size=16).digest()
                    for row in range(sets.n_rows)
                ]
            ),
            signature=pa.array(
                [signature.tobytes() for signature in self.signatures(sets)]
            ),
        )

    def signature_matcher(self, signatures: pa.Array) -> MatchFunction:
        """Build a matcher that rejects pairs whose estimated similarity is over five standard errors below the threshold."""
        min_hashes = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
            -1, self.n_hashes
        )
        expected_matches = self.n_hashes * self.threshold
        min_matches = expected_matches - 5 * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda row, candidates: (min_hashes[candidates] == min_hashes[row]).sum(
                axis=1, dtype=np.uint16
            )
            >= min_matches
        )

    def exact_matcher(self, texts: pa.Array) -> MatchFunction:
        """Build a matcher that accepts pairs whose full shingle sets meet the Jaccard similarity threshold."""
        sets = self.shingle_sets(texts)
        sizes = sets.lengths
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        encoded = RaggedArray(
            pa.array(sets.values).dictionary_encode().indices.to_numpy(), sets.offsets
        )
        last_seen_row = np.full(encoded.values.max() + 1, -1, np.int32)

        def matches(row: int, candidates: np.ndarray) -> np.ndarray:
            last_seen_row[encoded.row(row)] = row
            is_shared = (
                last_seen_row[
                    encoded.values[
                        concat_ranges(encoded.offsets[candidates], sizes[candidates])
                    ]
                ]
                == row
            )
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return threshold.denominator * n_shared >= threshold.numerator * (
                sizes[row] + sizes[candidates] - n_shared
            )

        return matches


def find_near_duplicate_texts(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Texts are split on ASCII whitespace, with A to Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least the threshold. ``component_id`` is the smallest id in
    the connected component, and that document is the one kept.

    A text with fewer words than a shingle has one shingle. A null or blank text has none and matches
    nothing. Texts are never truncated. Rows with a null id are dropped, and duplicate ids are resolved
    by keeping the text with the lowest hash. Empty input returns no rows.
    """
    rows = documents.select(
        col(key).cast("long").alias("id"), col(text).alias("text")
    ).dropna(subset="id")
    rows = rows.withColumn("version", xxhash64("text"))
    sketch = map_texts(
        config.sketch, _SKETCH_SCHEMA, "text", slice_bytes=_SKETCH_SLICE_BYTES
    )
    sketches = materialize(
        rows.select("id", "version", sketch.alias("sketch"))
        .groupBy("id")
        .agg(
            F.min("version").alias("version"),
            min_by("sketch", "version").alias("sketch"),
        )
        .select("id", "version", "sketch.*")
    )

    # Deduplicate identical shingle sets before the search, using the smallest id as the canonical id.
    canonical_ids = aggregate_for_skew_join(
        sketches.filter("n_shingles > 0"), ["digest"], F.min("id").alias("original")
    )
    id_mapping = materialize(
        sketches.select("id", "digest", "n_shingles")
        .join(canonical_ids, "digest", "left")
        .drop("digest")
    )
    distinct_sketches = sketches.join(
        id_mapping.filter("id = original").select("id"), "id"
    )

    candidates = _find_candidate_clusters(distinct_sketches, config).join(
        sketches.select("id", "version", "n_shingles"), "id"
    )
    texts = materialize(
        candidates.join(rows, ["id", "version"]).dropDuplicates(["id", "version"])
    )
    weight = greatest(
        col("n_shingles") / config.block_shingles, lit(1 / config.block_documents)
    )
    components = find_matching_components(
        texts.select(col("component").alias("group"), "id", weight.alias("weight")),
        texts.select("id", col("text").alias("payload")),
        config.exact_matcher,
    )

    all_documents = id_mapping.select(
        col("id").alias("doc_id"), "n_shingles", coalesce("original", "id").alias("id")
    )
    return with_component(all_documents, components).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        (col("doc_id") == col("component")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row, with all input columns, for each document that ``find_near_duplicate_texts`` keeps."""
    duplicates = find_near_duplicate_texts(documents, config, key, text).filter(
        ~col("kept")
    )
    rows = documents.select(col(key).cast("long"), xxhash64(text), struct("*")).toDF(
        "doc_id", "version", "row"
    )
    # The window and the join share one shuffle, and each task drops its duplicate ids map-side before it.
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    deduplicated = (
        rows.dropna(subset="doc_id").withColumn("place", row_number).filter("place = 1")
    )
    return deduplicated.join(duplicates, "doc_id", "left_anti").select("row.*")


def _find_candidate_clusters(sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``id`` and ``component`` for documents that share an LSH band and have similar signatures."""
    bands = sketches.select(
        "id", "signature", explode(lit(list(range(config.n_bands)))).alias("band")
    )
    band_signature = substring(
        "signature", col("band") * config.band_size + 1, config.band_size
    )
    clusters = find_matching_components(
        bands.select(
            xxhash64("band", band_signature), "id", lit(1 / config.block_documents)
        ).toDF("group", "id", "weight"),
        sketches.select("id", col("signature").alias("payload")),
        config.signature_matcher,
    )
    return clusters.unionByName(
        clusters.select(col("component").alias("id"), "component").distinct()
    )
