"""Word unigram model with add-one smoothing, used as a baseline for learned language model scores."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from retailspark.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    struct_array,
    word_hashes,
)
from retailspark.llm.batches import count_keys, map_texts
from retailspark.session import materialize

_END_TOKEN = 0
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_common long, log_counts double, rare array<long>"
)


def unigram_scores(
    documents: DataFrame,
    train_documents: DataFrame,
    keep_cols: Sequence[Column | str] = ("doc_id",),
    text_col: str = "text",
    max_broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Score each row, returning ``keep_cols``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty text
    yields only the end token. The score is the sum of ``log10((c + 1) / (N + V + 1))`` over the tokens, where
    ``c`` is the token's training count, ``N`` the total number of training tokens and ``V`` the vocabulary
    size. Duplicate rows are all counted and scored. With no training rows all scores are 0; empty input
    returns no rows.

    The most frequent words, up to ``max_broadcast_words``, are broadcast. Only the remaining words are joined
    with the counts, which keeps the join small and free of hot keys. Words are identified by 64-bit hashes.
    """
    counts = materialize(
        count_keys(train_documents, text_col, lambda texts: _tokenize(texts).values)
    )
    frequency_buckets = counts.groupBy(floor(4 * log2("count"))).agg(
        F.min("count").alias("lowest"),
        count("*").alias("n_words"),
        F.sum("count").alias("n_tokens"),
    )
    n_words = n_tokens = 0
    is_common = lit(False)
    for bucket in sorted(frequency_buckets.collect(), reverse=True):
        n_words = n_words + bucket.n_words
        n_tokens = n_tokens + bucket.n_tokens
        if n_words <= max_broadcast_words:
            is_common = col("count") >= bucket.lowest
    common_counts = counts.where(is_common).toArrow()
    common_broadcast = documents.sparkSession.sparkContext.broadcast(
        (
            pd.Index(common_counts["key"].to_numpy()),
            np.log10(np.append(common_counts["count"].to_numpy(), 0) + 1.0),
        )
    )

    def score_common_words(texts: pa.Array) -> pa.Array:
        (vocabulary, log_counts), (tokens, offsets) = common_broadcast.value, _tokenize(
            texts
        )
        indices = vocabulary.get_indexer(tokens)
        rare_offsets = lengths_to_offsets(indices < 0)[offsets]
        return struct_array(
            n_tokens=np.diff(offsets),
            n_common=np.diff(offsets - rare_offsets),
            log_counts=RaggedArray(log_counts[indices], offsets).sums(),
            rare=pa.ListArray.from_arrays(rare_offsets, tokens[indices < 0]),
        )

    scored = documents.select(
        struct(*keep_cols),
        map_texts(score_common_words, _PARTIAL_SCORE_SCHEMA, text_col),
    ).toDF("row", "sums")
    # Materialize the generated row ids so they are stable before being used as a join key.
    partial_scores = materialize(
        scored.select(
            "row", "sums.*", monotonically_increasing_id().alias("row_number")
        )
    )
    rare_scores = (
        partial_scores.select("row_number", explode("rare").alias("key"))
        .join(counts, "key")
        .groupBy("row_number")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    return partial_scores.join(rare_scores, "row_number", "left").select(
        "row.*",
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log10(lit(n_tokens + n_words + 1))).alias(
            "base_score"
        ),
    )


def _tokenize(texts: pa.Array) -> RaggedArray:
    hashes, offsets = word_hashes(texts)
    return RaggedArray(
        np.insert(hashes.view(np.int64), offsets[1:], _END_TOKEN),
        offsets + np.arange(len(offsets)),
    )
