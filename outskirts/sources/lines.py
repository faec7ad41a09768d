"""Read and parse raw point and item lines, and handle malformed input."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from outskirts.arguments import validate_path
from outskirts.functions import parsing
from outskirts.sources.files import Folder
from outskirts.sources.tables import SCHEMAS

BAD_ITEM_LINE_SCHEMA = "seq bigint, line string, fault string"


class BadLineError(ValueError):
    """Raised when a malformed line is encountered in strict mode."""


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `line_id`, `file_name` and `line` from a `.parquet` table or from headerless text files.

    A text path can be a file, a glob or a directory, which is read recursively; file names are relative to it.
    Text line IDs are unique but depend on the file splits, so materialize the rows before using them as a join key.

    Line feed is the only line separator. Spark's text reader drops a byte order mark at the very start of a file,
    and skips files whose names begin with '_' or '.'.
    """
    validate_path("path", path)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["point_lines"]).parquet(path)
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        monotonically_increasing_id().alias("line_id"),
        _relative_name(col("_metadata.file_path"), Folder(spark, path)).alias(
            "file_name"
        ),
        col("value").alias("line"),
    )


def _relative_name(uri: Column, folder: Folder) -> Column:
    path = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(
        path, rf"^[^/]*(//[^/]*)?({re.escape(folder.absolute_path)}/)?", ""
    )


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` into `x` and `y`. Only malformed lines get an error reason in `fault` and keep their raw text."""
    line = col("line")
    # `inline` blocks predicate pushdown, so filters don't reparse the line for every comparison.
    parsed = lines.select("*", inline(array(parsing.parse_coordinates(line))))
    return _with_parse_error(parsed, parsing.point_error_reason(line))


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` into `item`. Only malformed lines get an error reason in `fault` and keep their raw text."""
    line = col("line")
    return _with_parse_error(
        lines.withColumn("item", parsing.parse_item(line)),
        parsing.item_error_reason(line, col("item")),
    )


def _with_parse_error(parsed: DataFrame, reason: Column) -> DataFrame:
    return parsed.withColumn("fault", reason).withColumn(
        "line", when(col("fault").isNotNull(), col("line"))
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, without the `line` and `fault` columns."""
    return parsed.filter(col("fault").isNull()).drop("line", "fault")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the rows that failed to parse, without the parsed value columns."""
    return parsed.filter(col("fault").isNotNull()).drop("x", "y", "item")


def raise_on_bad_lines(parsed: DataFrame) -> None:
    """Raise `BadLineError` if any line failed to parse."""
    bad_row = bad_lines(parsed).first()
    if bad_row is not None:
        raise BadLineError(f"bad line in strict mode: {bad_row.asDict()}")
