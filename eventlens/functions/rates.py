"""Safe rates and small arithmetic helpers.

A rate is NULL when its denominator is zero or NULL, never 0 and never an error, which keeps
ANSI mode on and the expressions JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as DOUBLE, NULL on a zero or NULL denominator."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous``, NULL when previous is NULL or 0."""
    cur, prev = _c(current).cast("double"), _c(previous).cast("double")
    return F.try_divide(cur - prev, prev)


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as false)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def count_where(condition: Column) -> Column:
    """Rows where the condition holds; 0 on no rows."""
    return F.count_if(F.coalesce(condition, F.lit(False)))

