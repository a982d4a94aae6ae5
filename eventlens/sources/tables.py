"""Where derived tables live, and how they are replaced.

Tables are Parquet folders under one namespace root. The root comes from the session setting
``spark.eventlens.warehouse`` when present, otherwise from ``spark.sql.warehouse.dir``, which on a
cluster names shared storage. Writing a table also cuts the lineage: later jobs read the written
files instead of recomputing their inputs, so a lost executor costs one stage, not the pipeline.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_SETTING = "spark.eventlens.warehouse"
DEFAULT_NAMESPACE = "analytics"


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str, namespace: str = DEFAULT_NAMESPACE,
               root: str | None = None) -> str:
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{namespace}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, else one under the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    return f"{warehouse_root(spark)}/_checkpoints"


def materialize_table(df: DataFrame, name: str, namespace: str = DEFAULT_NAMESPACE,
                      root: str | None = None, partition_by: list[str] | None = None,
                      counted: Observation | None = None) -> DataFrame:
    """Replace table ``name`` with ``df`` and return a DataFrame over the written files.

    The namespace folder is created when absent. ``mode("overwrite")`` replaces the table whole,
    so a rerun after a stop leaves the same table. A table divided by ``partition_by`` is first
    gathered by those columns, so that a date has few files however many tasks made its rows; Spark
    splits the dates that hold too many. ``counted`` learns how many ``rows`` are written.
    """
    spark = df.sparkSession
    path = table_path(spark, name, namespace, root)
    out = df.hint("rebalance", *partition_by) if partition_by else df
    if counted is not None:
        out = out.observe(counted, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").partitionBy(*partition_by or []).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (such as its staged tables), through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` or the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = checkpoint_root(spark)
    sc.setCheckpointDir(folder)
    return folder


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; other partitions are left untouched."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by).parquet(path)


def read_parquet_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it does not exist or holds no data files."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_by_key(rows: DataFrame, path: str, keys: str | list[str], partition: str) -> None:
    """Merge ``rows`` into the keyed table at ``path``, partitioned by a key-stable ``partition``.

    Every partition that receives a row is rewritten as its kept rows (those whose key is not in
    ``rows``; keys compare NULL-safely) plus the new rows; other partitions are not touched.
    Because a key's partition never changes, the new rows replace every old version of their
    keys. The rewritten partitions are checkpointed first, so the write does not read the files
    it replaces.
    """
    spark = rows.sparkSession
    keys = [keys] if isinstance(keys, str) else list(keys)
    existing = read_parquet_if_any(spark, path)
    if existing is None:
        overwrite_partitions(rows, path, [partition])
        return
    ensure_checkpoint_dir(spark)
    parts = rows.select(partition).distinct()
    new_keys = rows.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    cond = [existing[k].eqNullSafe(new_keys[f"_new_{k}"]) for k in keys]
    kept = existing.join(parts, partition, "left_semi").join(new_keys, cond, "left_anti")
    merged = kept.unionByName(rows.select(*existing.columns)).checkpoint(eager=True)
    overwrite_partitions(merged, path, [partition])


def partition_value(v) -> str:
    """A partition value as it appears in a Hive-style folder name."""
    return v.isoformat() if hasattr(v, "isoformat") else str(v)


def read_partitions(spark: SparkSession, path: str, column: str, values) -> DataFrame | None:
    """Only the partitions ``column=v`` of the table at ``path`` for the given values.

    Reading the partition folders directly (with ``basePath``) lists and scans just those
    folders, however many partitions the table has. None when none of them holds data.
    """
    base = path.rstrip("/")
    folders = [f"{base}/{column}={partition_value(v)}" for v in sorted(set(values))]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return None
    try:
        return spark.read.option("basePath", base).parquet(*folders)
    except AnalysisException:
        return None


def upsert_partitions(rows: DataFrame, path: str, keys: str | list[str], partition: str,
                      values, gone: DataFrame | None = None) -> None:
    """``upsert_by_key`` when the partitions receiving rows are known: ``values``.

    Only those partition folders are read and rewritten. Keys in ``gone`` that ``rows`` lacks are
    removed; a row without key stands in each partition, so that one left empty is replaced too.
    """
    spark = rows.sparkSession
    keys = [keys] if isinstance(keys, str) else list(keys)
    existing = read_partitions(spark, path, partition, values)
    if existing is None:
        overwrite_partitions(rows, path, [partition])
        return
    ensure_checkpoint_dir(spark)
    new_keys = rows.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    if gone is not None:
        new_keys = new_keys.union(gone.select(*keys))
        marks = spark.createDataFrame([(v,) for v in values], rows.select(partition).schema)
        rows = rows.unionByName(marks, allowMissingColumns=True)
        existing = existing.where(" and ".join(f"{k} is not null" for k in keys))
    cond = [existing[k].eqNullSafe(new_keys[f"_new_{k}"]) for k in keys]
    kept = existing.join(new_keys, cond, "left_anti")
    merged = kept.unionByName(rows.select(*existing.columns)).checkpoint(eager=True)
    overwrite_partitions(merged, path, [partition])
