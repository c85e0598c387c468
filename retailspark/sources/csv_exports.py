"""Strict parsing of CSV exports ingested as rows of (file_name, line_no, line_text).

Column order varies between files, and malformed lines must be reported rather than parsed
permissively. Spark's CSV reader handles neither, so each line is joined to its file's header and
its fields are extracted by position.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
)

from retailspark.functions.rules import case_when
from retailspark.session import broadcast_if_small
from retailspark.sources.schemas import SCHEMAS, TIMESTAMP_TYPE


class ExportKind(NamedTuple):
    """Target table and parsing rules for the files in one export directory."""

    table: str
    id_column: str
    bad_numbers_are_zero: bool


EXPORT_KINDS = {
    "orders": ExportKind("shop_orders", "order_id", bad_numbers_are_zero=False),
    "order_items": ExportKind("order_items", "order_id", bad_numbers_are_zero=True),
    "products": ExportKind("products", "product_id", bad_numbers_are_zero=True),
}

# An RFC 4180 field. Possessive quantifiers keep matching time linear in the line length.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_WELL_QUOTED_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"

# Valid formats for IDs, numbers and timestamps.
_ID = r"\A[0-9]{1,18}\z"
_NUMBER = r"\A[+-]?[0-9]{1,9}(?:[.][0-9]+)?\z"
_TIMESTAMP = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's export kind, missing required columns, data line count and acceptance flag."""
    return _parse_headers(lines_df).select(
        "file_name", "kind", "missing_columns", "n_lines", "accepted"
    )


def get_rejected_files(lines_df: DataFrame, kind: str) -> DataFrame:
    """Return the files of the given kind that fail header validation, with the rejection reason."""
    reason = concat(lit("header does not name exactly once: "), "missing_columns")
    rejected_df = _parse_headers(_filter_by_kind(lines_df, kind)).filter(
        ~col("accepted")
    )
    return rejected_df.select("file_name", "n_lines", reason.alias("reason"))


def parse_lines(lines_df: DataFrame, kind: str) -> DataFrame:
    """Parse the data lines from accepted files of the given kind into typed columns.

    Rejected lines have a non-null ``reason`` and retain their original ``line_text``.
    """
    export = EXPORT_KINDS[kind]
    schema = SCHEMAS[export.table]
    lines_df = _filter_by_kind(lines_df, kind)
    layouts_df = (
        lines_df.filter(col("line_no") == 1)
        .select("file_name", _header_names(col("line_text")).alias("names"))
        .filter(_missing_columns(col("names"), kind) == "")
        .select(
            "file_name",
            size("names").alias("width"),
            array(
                *[array_position("names", name).cast("int") for name in schema]
            ).alias("positions"),
        )
    )
    split_df = lines_df.filter(col("line_no") > 1).join(
        broadcast_if_small(layouts_df), "file_name"
    )
    split_df = split_df.withColumn("fields", _split_fields(col("line_text")))
    extracted_df = split_df.withColumns(
        {
            name: try_element_at("fields", col("positions")[index])
            for index, name in enumerate(schema)
        }
    )
    typed_df = extracted_df.withColumns(
        {name: _unquote(col(name)) for name in schema}
    ).withColumns(
        {
            name: _parse_value(col(name), dtype, export.bad_numbers_are_zero)
            for name, dtype in schema.items()
        }
    )
    reason = case_when(
        (col("fields").isNull(), "broken quoting"),
        (size("fields") > col("width"), "more fields than the header"),
        (col(export.id_column).isNull(), f"no valid {export.id_column}"),
    )
    return typed_df.withColumn("reason", reason).select(
        "file_name",
        "line_no",
        *schema,
        "reason",
        when(col("reason").isNotNull(), col("line_text")).alias("line_text"),
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of :func:`parse_lines`."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "line_text")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`parse_lines`, with the rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def _filter_by_kind(lines_df: DataFrame, kind: str) -> DataFrame:
    return lines_df.filter(_is_kind(kind))


def _is_kind(kind: str) -> Column:
    return col("file_name").startswith(f"{kind}/")


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    line_counts_df = lines_df.groupBy("file_name").agg(
        count_if(col("line_no") > 1).alias("n_lines")
    )
    headers_df = lines_df.filter(col("line_no") == 1).select("file_name", "line_text")
    missing_column_cases = [
        (_is_kind(kind), _missing_columns(col("names"), kind)) for kind in EXPORT_KINDS
    ]
    return (
        line_counts_df.join(headers_df, "file_name", "left")
        .withColumn("names", _header_names(col("line_text")))
        .withColumn(
            "kind", case_when(*[(_is_kind(kind), kind) for kind in EXPORT_KINDS])
        )
        .withColumn("missing_columns", case_when(*missing_column_cases, otherwise=""))
        .withColumn(
            "accepted", col("kind").isNotNull() & (col("missing_columns") == "")
        )
    )


def _header_names(header: Column) -> Column:
    fields = _split_fields(regexp_replace(header, "\\A\ufeff", ""))
    return coalesce(transform(fields, _unquote), array())


def _missing_columns(names: Column, kind: str) -> Column:
    required = lit(sorted(SCHEMAS[EXPORT_KINDS[kind].table]))
    missing = F.filter(
        required, lambda name: size(names) - size(array_remove(names, name)) != 1
    )
    return array_join(missing, ",")


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return trim(when(field.startswith('"'), unquoted).otherwise(field))


def _parse_value(text: Column, target_type: str, bad_numbers_are_zero: bool) -> Column:
    if target_type == "string":
        return when(text != "", text)
    if target_type == "bigint":
        return when(text.rlike(_ID), text).cast(target_type)
    if target_type == TIMESTAMP_TYPE:
        return when(text.rlike(_TIMESTAMP), text).try_cast(target_type)
    number = when(text.rlike(_NUMBER), text).otherwise(
        "0" if bad_numbers_are_zero else None
    )
    return (substring_index(number, ".", 1) if target_type == "int" else number).cast(
        target_type
    )
