"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve the ``documents`` schema. Each stage's output is checkpointed as
Parquet in the shared directory, so downstream stages never recompute it, even after executor loss.

Run it with ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from retailspark.llm.credentials import find_secrets, redact_secrets
from retailspark.llm.language import LETTER_PATTERN, fit_language_identifier
from retailspark.llm.minhash import drop_near_duplicates
from retailspark.llm.packing import pack_pieces, tokenize_into_pieces
from retailspark.llm.quality import fit_quality_model
from retailspark.llm.queries import read_table
from retailspark.llm.vocabularies import (
    BPE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    resolve_tokenizer_path,
)
from retailspark.session import build_session, store

MIN_LANGUAGE_PROBABILITY = 0.5
MIN_QUALITY = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_PROBABILITY``.

    The language identifier is trained on the ``lang`` column. If no row has a label, only the letter check applies.
    """
    model = fit_language_identifier(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    return docs.filter(model.predict("text")["score"] >= MIN_LANGUAGE_PROBABILITY)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out texts that are null, blank or mostly low-quality lines, using a model trained on ``labels``.

    If no document is labeled, only null and blank texts are dropped.
    """
    labels = read_table(spark, sf_dir, "labels").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return docs.filter(
        fit_quality_model(docs, labels).predict("text")["score"] >= MIN_QUALITY
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID per near-duplicate group. Rows with a null ID are dropped."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except example values shared by many sources, and recompute ``n_chars``. No rows are dropped."""
    redacted = redact_secrets(
        docs, find_secrets(docs, repository="doc_id", owner="source")
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences of at most 2,048 tokens, returning one row per document piece."""
    return pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(BPE_TOKENIZER_FILE))
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces. Empty input yields an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.input).write.parquet(options.output)
