"""Reading the event export and its rule tables.

The export is a set of daily shards keyed by ``event_date`` (``yyyyMMdd``). It may be one Parquet
file, a folder of files, or a Hive-style ``event_date=...`` partitioned folder. In every layout
the window filter is a plain string range on ``event_date``: Parquet min/max statistics skip row
groups, and on a partitioned folder the same predicate prunes whole directories.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.schema import CHANNEL_RULES, COMPARISON_PAIRS, FUNNEL_STEPS, RAW_EVENT

# The reporting window that the published tables cover, inclusive.
DEFAULT_WINDOW = (dt.date(2023, 11, 1), dt.date(2024, 1, 31))


def shard_suffix(day: dt.date | str) -> str:
    """A date as the ``yyyyMMdd`` shard suffix."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return day.strftime("%Y%m%d")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an event export, read with the declared source schema."""
    return spark.read.schema(RAW_EVENT).parquet(path)


def in_window(raw: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows whose shard date lies in ``[start, end]``."""
    return raw.where(F.col("event_date").between(shard_suffix(start), shard_suffix(end)))


def scan_event_shards(spark: SparkSession, path: str, start: dt.date | str = DEFAULT_WINDOW[0],
                      end: dt.date | str = DEFAULT_WINDOW[1]) -> DataFrame:
    """The raw events of every shard whose date is in the inclusive window."""
    return in_window(read_events(spark, path), start, end)


def read_channel_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANNEL_RULES).parquet(path)


def read_funnel_steps(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FUNNEL_STEPS).parquet(path)


def read_comparison_pairs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMPARISON_PAIRS).parquet(path)


def no_events(spark: SparkSession) -> DataFrame:
    """An export without rows."""
    return spark.createDataFrame([], RAW_EVENT)
