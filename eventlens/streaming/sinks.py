"""A versioned table sink for ``foreachBatch``: exactly-once results for small report tables.

Micro-batch ``N`` writes version folder ``v=N`` from the newest complete earlier
version plus the batch's changes, in overwrite mode.  A batch replayed after a
failure rewrites the same folder from the same inputs, so nothing is applied
twice; readers take the newest folder that has Spark's ``_SUCCESS`` marker.
Report tables kept this way are small next to the events (one row per day,
type or cohort age), so writing a full version per micro-batch is cheap; the
write stays distributed because a table keyed by event type grows with the
variety of types clients send.  What exact distinct counts must remember is
kept as rows: version ``N`` holds only the rows that micro-batch ``N`` was the
first to bring, so what is written follows the new events.  Cohorts also need
each user's earlier days; they keep one row per user, a few bytes per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers whose folder holds a complete write."""
    fs, root = _fs_and_path(spark, path)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            versions.append(int(name[2:]))
    return sorted(versions)


def read_version(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest complete version (older than ``before`` if given), or an empty table."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={versions[-1]}")


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return [left[k].eqNullSafe(right[k]) for k in keys]


def replace_rows(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str]) -> None:
    """New version: earlier rows whose key is not in the batch, plus the batch's rows."""
    spark = batch.sparkSession
    base = read_version(spark, path, batch.schema, before=batch_id)
    updates = batch.select(*keys).distinct()
    kept = base.join(updates, _null_safe_keys(base, updates, keys), "left_anti")
    kept.unionByName(batch).write.mode("overwrite").parquet(f"{path}/v={batch_id}")


def add_distinct(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """New version: the batch's different rows that no earlier version holds; returns it.  Values may be null."""
    spark = batch.sparkSession
    fresh = batch.distinct()
    earlier = [f"{path}/v={v}" for v in committed_versions(spark, path) if v < batch_id]
    if earlier:
        known = spark.read.schema(batch.schema).parquet(*earlier)
        fresh = fresh.join(known, _null_safe_keys(fresh, known, batch.columns), "left_anti")
    fresh.write.mode("overwrite").parquet(f"{path}/v={batch_id}")
    return spark.read.schema(batch.schema).parquet(f"{path}/v={batch_id}")


def add_members(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], member: str) -> DataFrame:
    """New version: per key every member (a long) seen so far; returns it with those that are new.

    Columns: the keys, ``members`` and, of these, ``added`` by this batch.  Keys may be null.
    The table has one row per key and is joined and written by Spark like any other, so it
    takes no memory between batches.
    """
    spark = batch.sparkSession
    fresh = batch.groupBy(*keys).agg(F.collect_set(member).alias("_fresh"))
    longs = ArrayType(LongType())
    schema = StructType([*[batch.schema[k] for k in keys]]).add("members", longs).add("added", longs)
    base = read_version(spark, path, schema, before=batch_id).drop("added")
    none = F.array().cast(longs)
    known, added = F.coalesce("members", none), F.array_except(F.coalesce("_fresh", none), F.coalesce("members", none))
    found = base.join(fresh, _null_safe_keys(base, fresh, keys), "full")
    # A key stands on the side that has a row; both sides agree where both have one.
    merged = found.select(*[F.coalesce(base[k], fresh[k]).alias(k) for k in keys], F.concat(known, added).alias("members"), added.alias("added"))
    merged.write.mode("overwrite").parquet(f"{path}/v={batch_id}")
    return spark.read.schema(schema).parquet(f"{path}/v={batch_id}").where(F.size("added") > 0)


def add_counts(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], value: str, keep_zeros: bool = False) -> None:
    """New version: earlier counts plus the batch's signed changes; zero counts are dropped unless ``keep_zeros``."""
    spark = batch.sparkSession
    changes = batch.groupBy(*keys).agg(F.sum(value).alias(value))
    base = read_version(spark, path, changes.schema, before=batch_id)
    merged = (
        base.unionByName(changes)
        .groupBy(*keys)
        .agg(F.sum(value).cast("long").alias(value))
    )
    merged = merged if keep_zeros else merged.where(F.col(value) != 0)
    merged.write.mode("overwrite").parquet(f"{path}/v={batch_id}")
