"""Argument validation that runs before any data is read."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction
from numbers import Integral, Real

from pyspark.sql import Column

Share = float | str | Decimal | Fraction


class ArgumentError(ValueError):
    """Raised when an argument is missing or out of range."""


def validate_count(name: str, value: int | Column, minimum: int) -> None:
    """Require an integer of at least `minimum`. Column values must be validated by the caller."""
    if isinstance(value, Column):
        return
    if isinstance(value, bool) or not isinstance(value, Integral) or value < minimum:
        raise ArgumentError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )


def validate_distance(name: str, value: float | Column) -> None:
    """Require a finite positive number. Column values must be validated by the caller."""
    if isinstance(value, Column):
        return
    if (
        isinstance(value, bool)
        or not isinstance(value, Real)
        or not 0 < value < math.inf
    ):
        raise ArgumentError(f"{name} must be a finite number above 0, not {value!r}")


def validate_fraction(name: str, value: Share) -> Fraction:
    """Accept a number strictly between 0 and 1, and return it exactly as it is written in decimal.

    Thresholds are compared as fractions because `0.07 * 100` is more than 7 in floating point.
    """
    try:
        fraction = Fraction(str(value))
    except (ValueError, ZeroDivisionError):
        fraction = None
    if fraction is None or not 0 < fraction < 1:
        raise ArgumentError(
            f"{name} must be a number strictly between 0 and 1, not {value!r}"
        )
    return fraction


def validate_path(name: str, value: str) -> None:
    """Require a non-blank string."""
    if not isinstance(value, str) or not value.strip():
        raise ArgumentError(f"{name} must be a path, not {value!r}")
