"""Test the near-duplicate queries against their DuckDB SQL equivalents."""

import duckdb
import pyarrow as pa
from pyspark.sql.functions import explode, lit

from retailspark.llm import queries, queries_sql
from tests.llm.support import write_tables
from tests.support import assert_same_rows


def run_sql(statement, table_name, parquet_glob):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{parquet_glob}')"
        )
        return pa.table(connection.sql(statement))


def test_near_duplicate_documents_match_sql_on_sample_corpus(spark, small):
    expected = run_sql(
        queries_sql.NEAR_DUPLICATE_DOCUMENTS_SQL,
        "documents",
        f"{small}/documents.parquet",
    )
    assert_same_rows(queries.near_duplicate_documents(spark, small).toArrow(), expected)
    assert False in expected["kept"].to_pylist()


def test_near_duplicate_embeddings_match_sql_on_shifted_copies(spark, small, tmp_path):
    exploded_df = queries.read_table(spark, small, "embeddings").withColumn(
        "step", explode(lit([0, 1, 3, 6]))
    )
    shift_expr = "transform(embedding, x -> float(x + step * 0.0084)) AS embedding"
    data_dir = write_tables(
        tmp_path,
        embeddings=exploded_df.selectExpr(
            "10 * vec_id + step AS vec_id", shift_expr, "label"
        ),
    )
    expected = run_sql(
        queries_sql.NEAR_DUPLICATE_EMBEDDINGS_SQL,
        "embeddings",
        f"{data_dir}/embeddings.parquet/*.parquet",
    )
    assert_same_rows(
        queries.near_duplicate_embeddings(spark, data_dir).toArrow(), expected
    )
    assert set(expected["n_links"].to_pylist()) == {0, 1, 2, 3}
