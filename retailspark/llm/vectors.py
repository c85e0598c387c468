"""Shared helpers for embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, min_by, struct, when, xxhash64


def clean_vectors(
    embeddings: DataFrame, id_col: str, vector_col: str, **extra_cols: Column
) -> DataFrame:
    """Return one row per ``id``, with ``vector`` and any ``extra_cols``.

    Vectors that are empty, all zero, or contain a null or non-finite element are set to null. Rows with a
    null id are dropped, and duplicate ids are resolved by keeping the row with the lowest hash.
    """
    vector = col(vector_col)
    is_valid = forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )
    row_struct = struct(
        when(is_valid, vector).alias("vector"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )
    keyed_df = embeddings.select(
        col(id_col).cast("long").alias("id"), row_struct.alias("row")
    ).dropna(subset="id")
    return (
        keyed_df.groupBy("id")
        .agg(min_by("row", xxhash64("row")).alias("row"))
        .select("id", "row.*")
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow and underflow on extreme values."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
