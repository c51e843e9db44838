"""Rates and rounding used by the KPIs and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round2(col: Column | str) -> Column:
    """Round half-up to 2 places."""
    return F.round(_c(col).cast("double"), 2)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` rounded half-up to 2 places; NULL for a zero denominator."""
    return round2(F.try_divide(_c(num).cast("double") * F.lit(100.0), _c(den).cast("double")))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
