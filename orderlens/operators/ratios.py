"""Exact decimal ratios and rounding.

Averages and rates in the reports are rounded half away from zero.  Spark's
`avg` of an integer is a double and `avg` of a decimal keeps only four extra
digits, so both can round the wrong way at a .xx5 boundary.  These helpers
divide decimals with enough scale (15+ digits) that the final rounding is
exact for any realistic count, and return null for a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column, places: int, precision: int = 18) -> Column:
    """round(num / den, places) half away from zero, as decimal(precision, places).

    `num` is a money amount or a count; `den` a count.  Null when den is 0
    or null.
    """
    n = num.cast("decimal(20,2)")
    d = F.when(den != 0, den).cast("decimal(15,0)")
    return F.round(n / d, places).cast(f"decimal({precision},{places})")


def rate(num: Column, den: Column, places: int = 3) -> Column:
    """Share num/den of two counts, rounded half away from zero to `places`."""
    return ratio(num, den, places, precision=10)


def rounded(value: Column, places: int, precision: int = 18) -> Column:
    """Decimal rounded half away from zero."""
    return F.round(value.cast("decimal(38,10)"), places).cast(f"decimal({precision},{places})")


def round_half_even_double(value: Column, places: int) -> Column:
    """Round a double the way NumPy/pandas do: rint(x * 10^k) / 10^k."""
    scale = float(10 ** places)
    return F.rint(value * F.lit(scale)) / F.lit(scale)
