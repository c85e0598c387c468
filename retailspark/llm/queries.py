"""Queries that apply the corpus operators to full tables with production settings.

Every query takes a session and the folder that holds ``documents.parquet`` (``doc_id``, ``text``,
``lang``, ``source``), ``labels.parquet`` (``doc_id``, ``quality``), ``embeddings.parquet`` (``vec_id``,
``embedding``, ``label``) or ``files.parquet`` (``doc_id``, ``repository``, ``path``, ``text``). Queries that
train a model hold out one fold of the documents and flag it as ``held_out`` for evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, size

from retailspark.llm.context_mixing import fit_context_mixing
from retailspark.llm.language import fit_language_identifier
from retailspark.llm.licenses import scan_licenses
from retailspark.llm.merge_dropout import PieceCodec
from retailspark.llm.minhash import find_near_duplicate_texts
from retailspark.llm.neighbours import nearest_neighbours
from retailspark.llm.packing import pack_pieces, tokenize_into_pieces
from retailspark.llm.quality import fit_quality_model
from retailspark.llm.sampling import in_fold
from retailspark.llm.unigrams import unigram_scores
from retailspark.llm.vector_dedup import find_near_duplicate_vectors
from retailspark.llm.vocabularies import (
    BPE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    resolve_tokenizer_path,
)
from retailspark.session import apply_runtime_defaults


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder on any file system that Spark supports."""
    apply_runtime_defaults(spark)
    return spark.read.parquet(f"{os.fspath(folder).rstrip('/')}/{name}.parquet")


def document_languages(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Predict each document's language and its probability, training on three quarters of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = fit_language_identifier(
        documents.filter(~held_out),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizers),
    )
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", col("found.language").alias("lang_pred"), "found.score"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, Jaccard 0.75) and whether it is kept."""
    return find_near_duplicate_texts(read_table(spark, folder, "documents"))


def packed_documents(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's sequence id and offset."""
    documents = read_table(spark, folder, "documents")
    return pack_pieces(
        tokenize_into_pieces(
            documents, resolve_tokenizer_path(BPE_TOKENIZER_FILE, tokenizers)
        )
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score and 0/1 label, training on the labels of two thirds of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = fit_quality_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return documents.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("found")
    ).select(
        "doc_id",
        "held_out",
        "found.score",
        (col("found.score") >= 0.5).cast("int").alias("predicted"),
        size("found.lines").alias("n_lines"),
        size(F.filter("found.lines", lambda line: line["good"] < 0.5)).alias(
            "n_bad_lines"
        ),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability, bits per byte and unigram baseline, using a 6/7 training split."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 7, 2)
    training = documents.filter(~held_out)
    model = fit_context_mixing(training)
    # Score both models in one projection so they share a Python worker and one copy of each text.
    passthrough_cols = [
        "doc_id",
        held_out.alias("held_out"),
        model.score("text").alias("mixed"),
    ]
    return unigram_scores(
        model.with_rare_counts(documents.select("doc_id", "text")),
        training,
        passthrough_cols,
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        col("mixed.log10_probability").alias("score"),
        "mixed.bits_per_byte",
    )


def dropout_encodings(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% merge dropout, and flag whether the round trip is lossless."""
    codec = PieceCodec(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizers))
    documents = read_table(spark, folder, "documents")
    encoded = documents.select(
        "doc_id", "text", codec.encode("text", "doc_id").alias("ids")
    )
    is_lossless = codec.decode("ids").eqNullSafe(col("text"))
    return encoded.select(
        "doc_id",
        "ids",
        array_size("ids").alias("n_pieces"),
        is_lossless.alias("lossless"),
    )


def file_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each file's licence from its own notice, or from the nearest licence file up the directory tree."""
    return scan_licenses(read_table(spark, folder, "files"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(col("vec_id") % 100 == 0))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's link count (same label, cosine 0.98), near-duplicate cluster and whether it is kept."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), within="label"
    )
