"""Numeric expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, lit, when

# A spread or slope at or below this tolerance is rounding error and is treated as zero.
EPSILON = 1e-9


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither infinite nor NaN, which Spark sorts above infinity.

    Null input returns null.
    """
    return F.abs(number) < math.inf


def round_half_up(number: Column, places: int = 2) -> Column:
    """Round in double precision with ties towards positive infinity: -0.125 becomes -0.12."""
    scale = 10.0**places
    # Doubles of magnitude 2^52 or more are already integers, and `floor` would saturate at 64 bits.
    needs_rounding = F.abs(number) < 2.0**52
    return when(needs_rounding, floor(number * scale + 0.5) / scale).otherwise(number)


def is_identical(left: Column, right: Column) -> Column:
    """Compare doubles for equality, distinguishing 0.0 from -0.0."""
    return (left == right) & (
        (left != 0) | (left.cast("string") == right.cast("string"))
    )


def floor_div(number: Column, divisor: Column | int) -> Column:
    """Divide by a positive ``divisor`` using exact integer arithmetic, rounding down."""
    truncated = call_function("div", number, lit(divisor))
    return truncated - (number % divisor < 0).cast("long")


def ceil_div(number: Column, divisor: Column | int) -> Column:
    """Divide by a positive ``divisor`` using exact integer arithmetic, rounding up."""
    truncated = call_function("div", number, lit(divisor))
    return truncated + (number % divisor > 0).cast("long")
