"""Deterministic splits and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, create_map, lit, pmod, xxhash64

MAX_CLASSES = 500
_SAMPLE_HASH_RANGE = 1 << 52


def in_fold(key: str, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``n_folds``, equals ``fold``. False for a null key."""
    return (crc32(col(key).cast("string")) % n_folds).eqNullSafe(fold)


def sample_per_class(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct (``id``, ``label``) rows per label, selected by a hash of the id.

    Rows with a null id or label are dropped. The result has at most ``limit * MAX_CLASSES`` rows, so it is
    safe to broadcast. Raises ``ValueError`` if there are more than ``MAX_CLASSES`` classes.
    """
    rows = labelled.select("id", "label").dropna()
    class_counts = rows.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"The labels take more than {MAX_CLASSES} values.")
    if not class_counts:
        return rows
    # Downsample to about twice the limit first, so a large class does not skew the window partitions.
    sampling_rates = create_map(
        *[
            lit(value)
            for label, count in class_counts
            for value in (label, (2 * limit + 50) / count)
        ]
    )
    sample_key = pmod(xxhash64("id"), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    downsampled = rows.filter(sample_key < sampling_rates[col("label")]).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(sample_key, "id")
    )
    return (
        downsampled.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .drop("place")
    )
