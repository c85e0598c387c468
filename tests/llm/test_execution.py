"""Tests for the corpus operators' physical plans, recovery from executor loss and package isolation."""

from pathlib import Path

import numpy as np
import pytest

import retailspark
from retailspark.llm.licenses import scan_licenses
from retailspark.llm.line_features import FEATURES
from retailspark.llm.packing import pack_pieces, tokenize_into_pieces
from retailspark.llm.quality import QualityModel
from retailspark.llm.queries import read_table
from retailspark.llm.unigrams import unigram_scores
from retailspark.llm.vocabularies import BPE_TOKENIZER_FILE, resolve_tokenizer_path
from tests.support import NO_COALESCE_CONF, NO_BROADCAST_CONF, assert_same_rows

NUMBERING_OPERATORS = {
    "packing": lambda df: pack_pieces(
        tokenize_into_pieces(df, resolve_tokenizer_path(BPE_TOKENIZER_FILE))
    ),
    "unigrams": lambda df: unigram_scores(df, df, max_broadcast_words=100),
    "licenses": lambda df: scan_licenses(df, repository="source", path="lang"),
}


def test_filter_on_prediction_evaluates_udf_once_without_shuffle(spark, tiny, capsys):
    score = QualityModel(np.zeros(1 + 3 * len(FEATURES)), np.zeros((2, 2))).predict(
        "text"
    )["score"]
    read_table(spark, tiny, "documents").select("doc_id", score.alias("score")).filter(
        "score > 0.5"
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "struct<doc_id:bigint,text:string>" in plan
    )


@pytest.mark.parametrize(
    "operator", NUMBERING_OPERATORS.values(), ids=NUMBERING_OPERATORS
)
def test_row_numbering_is_deterministic_after_shuffle_loss_and_repartitioning(
    spark, tiny, settings, operator
):
    documents = read_table(spark, tiny, "documents")
    expected = operator(documents).toArrow()
    settings(NO_COALESCE_CONF | NO_BROADCAST_CONF)
    result = operator(documents.repartition(5))
    result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result.toArrow(), expected)


def test_other_modules_do_not_reference_llm_package():
    package_dir = Path(retailspark.__file__).parent
    other_modules = [
        path
        for path in package_dir.rglob("*.py")
        if not path.is_relative_to(package_dir / "llm")
    ]
    assert [
        path.name for path in other_modules if "retailspark.llm" in path.read_text()
    ] == []
