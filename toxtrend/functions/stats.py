"""Statistical column expressions: rounding, Wald intervals and the normal tail.

Spark has no ``erfc``; ``erfc_sql`` evaluates it with a power series for
small arguments and a continued fraction for large ones, both as higher-order
array expressions that run in the JVM.  Its relative error is below 1e-11 on
the range the trend tests produce.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of terms of the erf power series and of the erfc continued fraction.
_SERIES_TERMS = 60
_FRACTION_TERMS = 80
# Below this argument the power series is used, above it the continued fraction.
_SWITCH = 2.5


def round_half_even(c: str, digits: int) -> Column:
    """Round to ``digits`` places, exact ties to even (6.25 gives 6.2)."""
    return F.expr(f"bround(CAST({c} AS DOUBLE), {digits})")


def percent_sql(x: str, n: str, digits: int = 1) -> str:
    return f"bround(try_divide(100.0D * {x}, {n}), {digits})"


def percent(x: str, n: str, digits: int = 1) -> Column:
    """``100 * x / n`` rounded half to even; NULL when ``n`` is 0."""
    return F.expr(percent_sql(x, n, digits))


def erfc_sql(x: str) -> str:
    """SQL text of the complementary error function of a non-negative double ``x``.

    ``x`` should be a column name; it is referenced several times.
    """
    series = (
        f"aggregate(sequence(1, {_SERIES_TERMS}), named_struct('term', {x}, 'total', {x}), "
        f"(acc, k) -> named_struct('term', acc.term * (-{x} * {x}) / k, "
        f"'total', acc.total + acc.term * (-{x} * {x}) / k / (2 * k + 1)), "
        f"acc -> 1.0D - {2.0 / math.sqrt(math.pi)!r}D * acc.total)")
    fraction = (
        f"aggregate(sequence({_FRACTION_TERMS}, 1, -1), CAST({x} AS DOUBLE), "
        f"(acc, k) -> {x} + (k / 2.0D) / acc, "
        f"acc -> exp(-{x} * {x}) / {math.sqrt(math.pi)!r}D / acc)")
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} < {_SWITCH!r}D THEN {series} "
            f"ELSE {fraction} END")


def erfc_column(x: str) -> Column:
    """Complementary error function of a non-negative double column."""
    return F.expr(erfc_sql(x))


def two_sided_p_sql(z: str) -> str:
    """``erfc(|z| / sqrt 2)`` for a column name ``z``."""
    u = f"(abs({z}) / {math.sqrt(2.0)!r}D)"
    return erfc_sql(u)


def two_sided_p(z: str) -> Column:
    """Two-sided normal p-value ``erfc(|z| / sqrt 2)``."""
    return F.expr(two_sided_p_sql(z))


def shortest_decimal_sql(v: str) -> str:
    """Text of a number with at most one decimal and no trailing ``.0``; -0 is ``0``.

    The value is rounded half to even first, so the formatter only sees a
    one-decimal value; adding 0.0 turns -0.0 into 0.0.
    """
    text = f"regexp_replace(format_string('%.1f', bround(CAST({v} AS DOUBLE), 1) + 0.0D), '\\\\.0$', '')"
    return f"regexp_replace({text}, '^-0$', '0')"


def wald_interval_sql(x: str, n: str, z_crit: float = 1.96) -> str:
    p = f"try_divide(CAST({x} AS DOUBLE), CAST({n} AS DOUBLE))"
    centre = f"bround({p} * 100.0D, 1)"
    margin = f"(({z_crit!r}D * sqrt({p} * (1.0D - {p}) / {n})) * 100.0D)"
    lower = f"bround({centre} - {margin}, 1)"
    upper = f"bround({centre} + {margin}, 1)"
    text = (f"concat({shortest_decimal_sql(centre)}, '% (', {shortest_decimal_sql(lower)}, "
            f"'%, ', {shortest_decimal_sql(upper)}, '%)')")
    return f"CASE WHEN {n} > 0 THEN {text} END"


def wald_interval_text(x: str, n: str, z_crit: float = 1.96) -> Column:
    """``centre% (lower%, upper%)`` for a proportion ``x / n`` with a Wald interval.

    The centre is rounded to one place first and the bounds are built on that
    rounded centre, never clipped to 0-100.  NULL when ``n`` is 0.
    """
    return F.expr(wald_interval_sql(x, n, z_crit))
