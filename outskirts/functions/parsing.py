"""Column expressions that parse numbers from raw lines and classify parse errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, struct, when

from outskirts.functions.geometry import is_valid_point

# Possessive quantifiers prevent backtracking, so very long digit sequences are rejected in linear time.
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_POINT_LINE = rf"\A\s*+({_DECIMAL})\s*+,\s*+({_DECIMAL})\s*+(?:,|\z)"
_BLANK_LINE = r"\A\s*+\z"
_INTEGER_LINE = r"\A[+-]?+[0-9]++\z"


def parse_coordinates(line: Column) -> Column:
    """Parse the first two comma-separated fields into an `x`, `y` struct, with nulls unless both are decimals."""
    x, y = (
        nullif(regexp_extract(line, _POINT_LINE, group), lit("")) for group in (1, 2)
    )
    return struct(x.try_cast("double").alias("x"), y.try_cast("double").alias("y"))


def point_error_reason(line: Column) -> Column:
    """Return 'blank', 'short' or 'bad_number' if the parsed `x` and `y` are not a valid point, otherwise null."""
    return (
        when(is_valid_point(), None)
        .when(line.isNull() | line.rlike(_BLANK_LINE), "blank")
        .when(~line.contains(","), "short")
        .otherwise("bad_number")
    )


def parse_item(line: Column) -> Column:
    """Parse a line of only an optional sign and ASCII digits as a 64-bit integer, or return null if invalid."""
    return when(line.rlike(_INTEGER_LINE), line.try_cast("bigint"))


def item_error_reason(line: Column, item: Column) -> Column:
    """Return 'empty', 'overflow' or 'malformed' if the parsed `item` is null, otherwise null."""
    return (
        when(item.isNotNull(), None)
        .when(line.isNull() | (line == ""), "empty")
        .when(line.rlike(_INTEGER_LINE), "overflow")
        .otherwise("malformed")
    )
