"""Column expressions shared by the statistics: counts, ratios and their text form.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; no Python runs per row. Ratios are computed in exact integer
arithmetic on longs, never through floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statforge.catalog import RATIO_MAX_HUNDREDTHS


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def count_groups(*cols: str | Column) -> Column:
    """Number of distinct values of ``cols``, with NULL counted as one more value.

    ``count(DISTINCT x)`` skips NULL; wrapping the key in a struct makes the
    NULL key a group of its own, as ``COUNT(*)`` over ``GROUP BY x`` does.
    """
    return F.count_distinct(F.struct(*[_c(c) for c in cols]))


def null_default(col: str | Column, default) -> Column:
    """``col``, or ``default`` when it is NULL."""
    return F.coalesce(_c(col), F.lit(default))


def widen(col: str | Column) -> Column:
    """Cast to 64 bits before summing."""
    return _c(col).cast("long")


def int_mean(total: str, n: str) -> Column:
    """``total / n`` truncated toward zero; NULL when ``n`` is 0 or NULL."""
    return F.expr(f"CAST(`{total}` AS BIGINT) div NULLIF(`{n}`, 0)")


def ratio_hundredths(num: str, den: str) -> Column:
    """``num / den`` in hundredths, rounded half away from zero; NULL when ``den`` is 0.

    Both arguments are SQL expressions over long columns. The quotient is
    ``(200 |n| + |d|) div (2 |d|)``, which is the exact rounded value.
    """
    return F.expr(
        f"CASE WHEN ({den}) <> 0 THEN "
        f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END) * "
        f"((ABS(CAST({num} AS BIGINT)) * 200 + ABS(CAST({den} AS BIGINT))) "
        f"div (2 * ABS(CAST({den} AS BIGINT)))) END"
    )


def hundredths_text(h: Column) -> Column:
    """Text with exactly two decimals, dot and no grouping: ``312`` -> ``'3.12'``."""
    mag = F.abs(h)
    return F.concat(
        F.when(h < 0, F.lit("-")).otherwise(F.lit("")),
        ((mag - F.pmod(mag, F.lit(100))) / 100).cast("long").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(mag, F.lit(100)).cast("string"), 2, "0"),
    )


def ratio_text(num: str, den: str, guard: Column) -> Column:
    """The stored text of a ratio statistic.

    ``'0'`` when ``guard`` (a test of the numerator) is false or NULL;
    otherwise the ratio rounded to two decimals, or NULL when the
    denominator is 0 or the rounded ratio does not fit ``DECIMAL(7,2)``.
    """
    return text_of_hundredths(ratio_hundredths(num, den), guard)


def text_of_hundredths(h: Column, guard: Column) -> Column:
    """:func:`ratio_text` over a ratio already in hundredths.

    Computing the hundredths in an earlier projection keeps the text
    expression small: it refers to one column instead of repeating the
    division several times.
    """
    return F.when(guard, F.when(F.abs(h) <= RATIO_MAX_HUNDREDTHS, hundredths_text(h))).otherwise(F.lit("0"))


def ratio_overflows(num: str, den: str) -> Column:
    """True when the rounded ratio does not fit ``DECIMAL(7,2)``; NULL when ``den`` is 0."""
    return F.abs(ratio_hundredths(num, den)) > RATIO_MAX_HUNDREDTHS


def case_guard(cond: Column, then, otherwise) -> Column:
    """Two-way conditional in which a NULL condition takes the ELSE branch."""
    return F.when(cond, then).otherwise(otherwise)
