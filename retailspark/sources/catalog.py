"""Locate input tables in a list of directories and read them with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name

from retailspark.session import (
    apply_runtime_defaults,
    map_concurrently,
    tune_shuffle_partitions,
)
from retailspark.sources import files
from retailspark.sources.schemas import SCHEMAS, require_columns

InputDirs = str | os.PathLike | Sequence[str | os.PathLike]

# Config key for the comma-separated list of CSV tables that may contain multiline records.
# Multiline files are not splittable, so each is read by a single task.
MULTI_LINE_SETTING = "spark.retailspark.csv.multiLineTables"
DEFAULT_MULTI_LINE_TABLES = "products"

_QUOTED = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'^(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}$'


class MissingTableError(FileNotFoundError):
    """Raised when a required table is not found in any input directory."""


class MultiLineRecordError(ValueError):
    """Raised when a CSV table contains a multiline record but multiline parsing is not enabled for it."""


class _Source(NamedTuple):
    path: str
    format: str
    options: dict[str, str | bool]
    raw: DataFrame
    n_bytes: int


class Catalog:
    """Catalog of the input tables for a job run.

    A table is stored as ``<name>.parquet``, ``<name>.csv`` (each a file or a directory of files) or a
    ``<name>`` directory in either format. Input directories are searched in order and the first match
    is used. Tables listed in ``required`` are opened eagerly so that a job fails fast. Shuffle partitions
    are tuned to the total size of the opened tables.
    """

    def __init__(
        self, spark: SparkSession, folders: InputDirs, required: Sequence[str] = ()
    ):
        apply_runtime_defaults(spark)
        input_dirs = [folders] if isinstance(folders, (str, os.PathLike)) else folders
        self.spark = spark
        self.folders = [os.fspath(input_dir).rstrip("/") for input_dir in input_dirs]
        self._sources: dict[str, _Source] = {}
        self._add(required)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table's declared columns, cast to their declared types. Values that fail to cast become null."""
        return self.with_extra_columns(name).select(*SCHEMAS[name])

    def with_extra_columns(self, name: str) -> DataFrame:
        """Return a table with its declared columns cast and any extra columns unchanged."""
        return _cast_to_schema(self._source(name).raw, name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with the same schema as the batch read."""
        source = self._source(name)
        reader = self.spark.readStream.format(source.format).schema(source.raw.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single-file path, but accepts a glob that matches it.
        parent_dir, _, file_name = source.path.rpartition("/")
        path = (
            source.path
            if files.is_directory(self.spark, source.path)
            else f"{parent_dir}/{{{file_name}}}"
        )
        return _cast_to_schema(
            reader.options(**source.options).load(path), name
        ).select(*SCHEMAS[name])

    def _source(self, name: str) -> _Source:
        if name not in self._sources:
            self._add([name])
        return self._sources[name]

    def _add(self, names: Sequence[str]) -> None:
        self._sources.update(
            zip(names, map_concurrently(self.spark, self._open, names))
        )
        tune_shuffle_partitions(
            self.spark, sum(source.n_bytes for source in list(self._sources.values()))
        )

    def _open(self, name: str) -> _Source:
        path, file_format = self._locate(name)
        options = self._csv_options(name, path) if file_format == "csv" else {}
        raw_df = self.spark.read.format(file_format).options(**options).load(path)
        require_columns(raw_df, SCHEMAS[name], name)
        return _Source(path, file_format, options, raw_df, files.size(self.spark, path))

    def _csv_options(self, name: str, path: str) -> dict[str, str | bool]:
        multi_line_tables = self.spark.conf.get(
            MULTI_LINE_SETTING, DEFAULT_MULTI_LINE_TABLES
        )
        is_multi_line = name in map(str.strip, multi_line_tables.split(","))
        if not is_multi_line:
            lines_df = self.spark.read.text(path).filter(col("value").contains('"'))
            if (
                bad_row := lines_df.filter(col("value").rlike(_ENDS_INSIDE_QUOTES))
                .select(input_file_name())
                .first()
            ):
                raise MultiLineRecordError(
                    f"A quoted field spans lines in {bad_row[0]}. To allow that, list '{name}' in {MULTI_LINE_SETTING}."
                )
        return {
            "header": True,
            "escape": '"',
            "enforceSchema": False,
            "multiLine": is_multi_line,
        }

    def _locate(self, name: str) -> tuple[str, str]:
        for input_dir in self.folders:
            path = f"{input_dir}/{name}"
            for file_format in ("parquet", "csv"):
                if files.exists(self.spark, f"{path}.{file_format}"):
                    return f"{path}.{file_format}", file_format
            if files.exists(self.spark, path):
                return path, (
                    "csv"
                    if files.glob_exists(self.spark, f"{path}/*.csv*")
                    else "parquet"
                )
        raise MissingTableError(
            f"Table '{name}' is in none of the folders: {', '.join(self.folders)}"
        )


def _cast_to_schema(raw_df: DataFrame, name: str) -> DataFrame:
    source_types = dict(raw_df.dtypes)
    casts = {
        column: _coerce(col(column), target_type)
        for column, target_type in SCHEMAS[name].items()
        if source_types[column] != target_type
    }
    return raw_df.withColumns(casts) if casts else raw_df


def _coerce(value: Column, target_type: str) -> Column:
    if target_type in ("int", "bigint"):
        # Spreadsheets export integers as "3.0", which a direct cast would reject.
        value = value.try_cast("decimal(38,10)")
    return value.try_cast(target_type)
