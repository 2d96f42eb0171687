"""Numeric column expressions: units, rounding, parsing and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quadrillion Btu (quad) in TWh.
TWH_PER_QUAD = 293.07
# Tonnes per million tonnes.
TONNES_PER_MT = 1e6

# A plain decimal number written with a point: optional sign, digits, an
# optional fraction. No exponent, no spaces, no thousands separators.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def round_half_even(c: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves to even, on the binary double.

    ``rint(x * 10^n) / 10^n``: 0.0025 gives 0.002 and 0.5015 gives 0.501,
    unlike ``round`` (half up on the decimal form).
    """
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator; null when the denominator is 0 or null."""
    return F.try_divide(numerator, denominator)


def pct_change(new: Column, old: Column) -> Column:
    """100 * (new - old) / old; null when old is 0 or either side is null."""
    return F.lit(100.0) * ratio(new - old, old)


def parse_plain_decimal(c: Column) -> Column:
    """Text read as a decimal number with a point; anything else is null."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.cast("double"))


def repair_decimal(c: Column) -> Column:
    """Trim spaces and turn a single decimal comma into a point, then parse."""
    t = F.trim(c)
    fixed = F.when(t.rlike(r"^[+-]?[0-9]*,[0-9]+$|^[+-]?[0-9]+,$"), F.regexp_replace(t, ",", ".")).otherwise(t)
    return parse_plain_decimal(fixed)
