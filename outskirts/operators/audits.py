"""Data quality reports for raw input lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from outskirts.sources.lines import parse_item_lines, parse_point_lines


def audit_point_files(lines: DataFrame) -> DataFrame:
    """Count total lines, valid points and each type of parse error per `file_name`."""
    return (
        parse_point_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            _count_errors("blank"),
            _count_errors("short"),
            count_if(col("fault").isNull()).alias("n_points"),
            _count_errors("bad_number"),
        )
    )


def audit_item_lines(lines: DataFrame) -> DataFrame:
    """Count rows and replays per arrival `day`, plus valid items and each type of parse error after deduplication."""
    arrivals = (
        parse_item_lines(lines)
        .groupBy("seq", to_date("received_at").alias("day"), "fault")
        .count()
    )
    return arrivals.groupBy("day").agg(
        F.sum("count").alias("n_rows"),
        (F.sum("count") - count("*")).alias("n_replays"),
        count_if(col("fault").isNull()).alias("n_items"),
        _count_errors("overflow"),
        _count_errors("empty"),
        _count_errors("malformed"),
    )


def _count_errors(error_type: str) -> Column:
    return count_if(col("fault") == error_type).alias(f"n_{error_type}")
