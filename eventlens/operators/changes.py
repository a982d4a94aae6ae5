"""What changed between two versions of a table that is divided by date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns that ties may decide, so that they can differ between builds of the same events.
TIED = ("acquisition_", "device_category", "operating_system", "browser", "country", "region")
CHANGES = ("added", "removed", "changed")


def compared(df: DataFrame, skip: tuple[str, ...] = TIED) -> Column:
    """The columns that count as a row's content, with dollar amounts in whole cents."""
    def value(name: str) -> Column:
        return F.round(F.col(name) * 100).cast("long").alias(name) if name.endswith("_usd") else F.col(name)
    return F.struct(*[value(c) for c in df.columns if not c.startswith(skip)])


def date_digests(df: DataFrame, date: str) -> DataFrame:
    """``rows`` and a ``digest`` of each date's content, whatever the order of its rows."""
    row = F.to_json(compared(df), {"ignoreNullFields": "false"})
    return df.select(F.col(date).alias("partition_date"), F.xxhash64(row).alias("a"), F.xxhash64(F.lit("second"), row).alias("b")) \
        .groupBy("partition_date").agg(F.count(F.lit(1)).alias("rows"), F.struct(F.sum(F.col("a").cast("decimal(38,0)")), F.bit_xor("b")).alias("digest"))


def differing_dates(earlier: DataFrame, later: DataFrame, date: str) -> DataFrame:
    """Every date of either version with its rows in both, and whether its content ``differs``."""
    old, new = (date_digests(df, date).withColumnsRenamed({"rows": f"rows_{name}", "digest": name}) for df, name in ((earlier, "earlier"), (later, "later")))
    return old.join(new, "partition_date", "full").select(
        "partition_date", *[F.coalesce(f"rows_{name}", F.lit(0)).alias(f"rows_{name}") for name in ("earlier", "later")], (~F.col("earlier").eqNullSafe(F.col("later"))).alias("differs"))


def row_changes(earlier: DataFrame, later: DataFrame, dates: DataFrame, date: str, key: str) -> DataFrame:
    """Rows added, removed or changed on the given dates, with both versions as JSON.

    Rows of one date belong together when their ``key`` is the same.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        rows = df.join(F.broadcast(dates), df[date] == dates["partition_date"], "left_semi")  # one row a date
        return rows.select(F.col(date).alias("partition_date"), F.col(key).alias("key"), compared(df).alias(name), F.to_json(F.struct(*df.columns)).alias(f"{name}_row"))

    both = side(earlier, "old").join(side(later, "new"), ["partition_date", "key"], "full")
    change = F.when(F.col("old_row").isNull(), "added").when(F.col("new_row").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select("partition_date", "key", "change", "old_row", "new_row")


def change_counts(dates: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows of each date in both versions, and how many were added, removed and changed."""
    counts = changes.groupBy("partition_date").agg(*[F.count_if(F.col("change") == c).alias(f"rows_{c}") for c in CHANGES])
    return dates.join(counts, "partition_date", "left").select(
        "partition_date", "rows_earlier", "rows_later", *[F.coalesce(f"rows_{c}", F.lit(0)).alias(f"rows_{c}") for c in CHANGES])
