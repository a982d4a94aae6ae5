"""Order-dependent values within a key without gathering a key's rows in one task.

A window partitioned by a browser puts all of that browser's rows in one task; a crawler holding
a large share of the traffic would then be sorted and scanned by a single core. These helpers
partition by (key, time bucket) instead, so a busy key is spread over many tasks, and stitch the
buckets together with a small per-(key, bucket) table whose windows see one row per bucket.

The ``order`` columns must order a key's rows uniquely, or tie only between rows whose
``value`` is the same; the bucket column must be non-decreasing in that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def time_bucket(ts: Column, bucket_micros: int = HOUR_MICROS) -> Column:
    """The index of the fixed-width time bucket holding an instant."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_micros)).cast("bigint")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  bucket: Column, name: str) -> DataFrame:
    """Adds ``name``: ``value`` of the previous row within ``keys`` in ``order`` (NULL if first)."""
    keys, order = list(keys), list(order)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    df = df.withColumn("_bucket", bucket).withColumns({
        "_prev_in_bucket": F.lag(value).over(w),
        "_first_in_bucket": F.row_number().over(w) == 1,
    })
    last = df.groupBy(*keys, "_bucket").agg(
        F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    last = last.withColumn("_prev_bucket_last", F.lag("_last").over(wb)).drop("_last")
    out = df.join(last, [*keys, "_bucket"], "left")
    return out.withColumn(name, F.when(F.col("_first_in_bucket"), F.col("_prev_bucket_last"))
                          .otherwise(F.col("_prev_in_bucket"))) \
        .drop("_bucket", "_prev_in_bucket", "_first_in_bucket", "_prev_bucket_last")


def with_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                     bucket: Column, name: str, inclusive: bool = True) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the key's rows up to this one in ``order``."""
    keys, order = list(keys), list(order)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    df = df.withColumn("_bucket", bucket) \
        .withColumn("_run", F.coalesce(F.sum(value).over(w), F.lit(0)))
    totals = df.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"))
    wb = Window.partitionBy(*keys).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_total").over(wb), F.lit(0))) \
        .drop("_total")
    out = df.join(totals, [*keys, "_bucket"], "left")
    return out.withColumn(name, F.col("_before") + F.col("_run")) \
        .drop("_bucket", "_run", "_before")
