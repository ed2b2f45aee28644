"""Exact rounding helpers.

Ratios of counts are rounded half up on the exact quotient with integer
arithmetic, so a quotient such as 1/32 = 3.125 % never meets a binary
rounding error.  Amounts are rounded to cents through Spark's decimal cast,
which rounds the number's shortest decimal form half away from zero.
"""

from __future__ import annotations

from decimal import Context, Decimal, ROUND_HALF_UP

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _exact_div(numerator: Column, denominator: Column) -> Column:
    """Floor division of non-negative longs, exact at any magnitude."""
    multiple = (numerator - F.pmod(numerator, denominator)).cast("decimal(38,0)")
    return (multiple / denominator.cast("decimal(38,0)")).cast("decimal(38,0)")


def ratio_half_up(numerator: Column, denominator: Column | int, scale: int,
                  factor: int = 1, empty: float | None = 0.0) -> Column:
    """``round(numerator * factor / denominator, scale)`` half up, exactly.

    Both operands are non-negative integer counts; the result is a double
    and ``empty`` when the denominator is zero.
    """
    den = (denominator if isinstance(denominator, Column) else F.lit(denominator)).cast("long")
    num = numerator.cast("long") * F.lit(factor * 10 ** scale * 2)
    units = _exact_div(num + den, den * F.lit(2))
    value = (units / F.lit(10 ** scale)).cast("double")
    return F.when(den == 0, F.lit(empty).cast("double")).otherwise(value)


def to_cents(amount: Column) -> Column:
    """A double amount as ``decimal(15,2)``: half away from zero; null on overflow."""
    return amount.try_cast("decimal(15,2)")


def fixed_decimals(value: Column, digits: int) -> Column:
    """Text of a double with exactly ``digits`` decimals; null stays null.

    Rounds the double's exact binary value, ties away from zero, with no
    digit grouping (``-5.00``; 1.005 gives ``1.00``; NaN gives ``NaN``).
    Java's formatter rounds the shortest decimal form instead, so this runs
    as an Arrow-batched pandas UDF; it is meant for small, already-limited
    report rows.  The UDF body is self-contained so workers need nothing
    but the standard library and pandas.
    """
    quantum = Decimal(1).scaleb(-digits)
    wide = Context(prec=400)  # a double has at most 309 digits before the point

    def text(v: float) -> str:
        if v != v:
            return "NaN"
        if v in (float("inf"), float("-inf")):
            return "Infinity" if v > 0 else "-Infinity"
        return str(Decimal(v).quantize(quantum, rounding=ROUND_HALF_UP, context=wide))

    @F.pandas_udf("string")
    def _format(values: pd.Series) -> pd.Series:
        return values.map(text).astype(object)

    return F.when(value.isNotNull(), _format(value.cast("double")))
