"""Write a job's output tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retailspark.session import map_concurrently, resolve_output_dir

logger = logging.getLogger(__name__)

# Use RFC 4180 quoting and preserve leading and trailing whitespace, embedded newlines and microseconds.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class ReportWriter:
    """Write each table to its own subdirectory of a job's output directory, overwriting existing data.

    Tables are written in parallel. For a sorted table, part file name order matches the sort order.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str):
        self.spark = spark
        self.folder = resolve_output_dir(spark, output_dir, job)

    def path(self, name: str) -> str:
        """Return the output path of the table ``name``."""
        return f"{self.folder}/{name}"

    def write_csv(self, tables: Mapping[str, DataFrame]) -> None:
        """Write each table as UTF-8 CSV with a header."""
        self._write(tables, "csv", CSV_OPTIONS)

    def write_parquet(self, tables: Mapping[str, DataFrame]) -> None:
        """Write each table as Parquet for downstream jobs."""
        self._write(tables, "parquet", {})

    def write_text(self, name: str, lines_df: DataFrame) -> None:
        """Write a single-column DataFrame as plain text."""
        self._write({name: lines_df}, "text", {})

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read back a table written by :meth:`write_csv`. Empty strings are read as null."""
        return (
            self.spark.read.schema(schema)
            .options(**CSV_OPTIONS, multiLine=True)
            .csv(self.path(name))
        )

    def read_parquet(self, name: str, schema: StructType | str) -> DataFrame:
        """Read back a table written by :meth:`write_parquet`."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back."""
        self.write_parquet({name: df})
        return self.read_parquet(name, df.schema)

    def _write(
        self, tables: Mapping[str, DataFrame], file_format: str, options: Mapping
    ) -> None:
        def write_table(name: str) -> None:
            tables[name].write.format(file_format).mode("overwrite").options(
                **options
            ).save(self.path(name))
            logger.info("Wrote %s", self.path(name))

        map_concurrently(self.spark, write_table, tables)
