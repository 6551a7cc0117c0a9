"""Money arithmetic kept exact so ratios round the same way everywhere.

A percentage of two decimal amounts is rounded half up on the exact quotient:
``round(n / d * 100, 2)`` equals ``sign * ((|n| * 20000 + |d|) div (2 |d|)) / 100``
with integer division, which avoids the intermediate rounding that decimal
division applies when precision runs out. A zero or null divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Below this magnitude, amounts with at most two decimals fit the 64-bit fast path.
_FAST_LIMIT = 10 ** 12


def percent(numerator: Column, denominator: Column, places: int = 2, cents: bool = False) -> Column:
    """``numerator / denominator * 100`` rounded half up to ``places``, as a double.

    With ``cents=True`` (both operands are amounts with at most two decimals)
    values below 10^12 take a 64-bit integer path, which gives the same result
    as the decimal path much faster; larger values fall back to decimals.
    """
    scale = 10 ** places
    sign = F.signum(numerator) * F.signum(denominator)

    def rounded(n: Column, d: Column) -> Column:
        steps = F.call_function("div", F.abs(n) * F.lit(200 * scale) + F.abs(d), F.abs(d) * F.lit(2))
        return (sign * steps.cast("double")) / F.lit(float(scale))

    value = rounded(numerator, denominator)
    if cents:
        small = (F.abs(numerator) < F.lit(_FAST_LIMIT)) & (F.abs(denominator) < F.lit(_FAST_LIMIT))
        fast = rounded((numerator * 100).cast("long"), (denominator * 100).cast("long"))
        value = F.when(small, fast).otherwise(value)
    return F.when(denominator == 0, F.lit(None).cast("double")).otherwise(value)


def margin_pct(profit: Column, sales: Column) -> Column:
    """Row margin: profit as a percentage of sales, two places; null when either is null or sales is 0."""
    return percent(profit, sales, cents=True)


def exact_mean(total: Column, count: Column) -> Column:
    """Mean as a double from an exact decimal sum and a count."""
    return F.try_divide(total, count.cast("decimal(20,0)")).cast("double")


def percent_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """The same rounding as ``percent`` written as portable SQL over decimal operands.

    The tests run SQL written with it on DuckDB and compare the results.
    """
    scale = 10 ** places
    n = f"CAST(({numerator}) * {scale * 100} AS HUGEINT)"
    d = f"CAST(({denominator}) * {scale * 100} AS HUGEINT)"
    return (f"(CASE WHEN ({denominator}) = 0 THEN NULL ELSE "
            f"sign({n}) * sign({d}) * ((abs({n}) * {200 * scale} + abs({d})) // (2 * abs({d}))) "
            f"/ CAST({scale} AS DOUBLE) END)")


def mean_rounded(total: Column, count: Column, places: int = 2) -> Column:
    """Exact mean ``total / count`` of decimal values rounded half up to ``places``, as a double.

    ``total`` must be a decimal with at most ``places`` decimals; null when ``count`` is 0.
    """
    scale = 10 ** places
    units = (total * F.lit(scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    steps = F.call_function("div", F.abs(units) * F.lit(2) + n, n * F.lit(2))
    value = (F.signum(units) * steps.cast("double")) / F.lit(float(scale))
    return F.when(count > 0, value)
