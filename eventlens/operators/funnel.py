"""Ordered same-session funnels.

Each step takes the earliest event of its name at or after the previous step's time, so equal
timestamps count and a missed step ends the path. The steps are computed with chained
whole-partition windows over one shuffle by session (no self-join); the final grouping reuses
that partitioning, so the plan has a single exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.rates import safe_rate

# The default funnel: (step order, event name, stage label).
DEFAULT_STEPS = (
    (1, "view_item", "Product View"),
    (2, "add_to_cart", "Add to Cart"),
    (3, "begin_checkout", "Begin Checkout"),
    (4, "purchase", "Purchase"),
)

# Output column of each default step's time.
STEP_COLUMNS = ("view_ts", "cart_ts", "checkout_ts", "purchase_ts")


def collect_steps(steps: DataFrame) -> list[tuple]:
    """The funnel step table as sorted (order, event name, stage) tuples."""
    rows = steps.select("step_order", "event_name", "stage").collect()
    return sorted(tuple(r) for r in rows)


def step_column_names(steps: Sequence[tuple]) -> list[str]:
    if len(steps) == len(STEP_COLUMNS):
        return list(STEP_COLUMNS)
    return [f"step_{i + 1}_ts" for i in range(len(steps))]


def funnel_session_paths(events: DataFrame, steps: Sequence[tuple] = DEFAULT_STEPS,
                         key: str = "session_key") -> DataFrame:
    """Per key with the first step, the earliest time of each step reached in order."""
    names = [s[1] for s in steps]
    cols = step_column_names(steps)
    ev = events.where(F.col(key).isNotNull() & F.col("event_name").isin(*names)) \
        .select(key, "event_name", "event_ts")
    w = Window.partitionBy(key)
    prev = None
    for name, col in zip(names, cols):
        hit = F.col("event_name") == name
        if prev is not None:
            hit = hit & (F.col("event_ts") >= F.col(prev))
        ev = ev.withColumn(col, F.min(F.when(hit, F.col("event_ts"))).over(w))
        prev = col
    return ev.where(F.col(cols[0]).isNotNull()).groupBy(key) \
        .agg(*[F.first(c).alias(c) for c in cols])


def funnel_stage_counts(paths: DataFrame, steps: Sequence[tuple] = DEFAULT_STEPS,
                        group_by: Sequence[str] = ()) -> DataFrame:
    """Paths reaching each stage, as one row per (group, stage)."""
    cols = step_column_names(steps)
    counts = paths.groupBy(*group_by).agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"{int(o)}L, '{str(s).replace(chr(39), chr(39) * 2)}', n{i}"
                      for i, (o, _, s) in enumerate(steps))
    return counts.select(*group_by, F.expr(
        f"stack({len(steps)}, {stack}) AS (stage_order, stage, sessions)"))


def ordered_funnel(paths: DataFrame, steps: Sequence[tuple] = DEFAULT_STEPS,
                   group_by: Sequence[str] = ()) -> DataFrame:
    """Sessions per stage with drop-off count, step conversion and drop-off rate.

    The comparison window runs over the handful of aggregated stage rows only.
    """
    stages = funnel_stage_counts(paths, steps, group_by)
    w = Window.partitionBy(*group_by).orderBy("stage_order") if group_by \
        else Window.orderBy("stage_order")
    prev = F.lag("sessions").over(w)
    out = stages.withColumn("previous", prev).withColumns({
        "step_dropoff_sessions": F.col("previous") - F.col("sessions"),
        "step_conversion_rate": safe_rate("sessions", "previous"),
    }).withColumn("step_dropoff_rate", safe_rate("step_dropoff_sessions", "previous"))
    return out.select(*group_by, F.col("stage_order").cast("bigint"), "stage",
                      F.col("sessions").cast("bigint"),
                      F.col("step_dropoff_sessions").cast("bigint"),
                      "step_conversion_rate", "step_dropoff_rate")
