"""A tick store that outlives the jobs that write to it.

The store is a folder of days. A merge writes a new version of each day whose ticks it
changes and leaves all other days as they are. When the versions are complete, a small
table names them, and from then on readers see them; a merge that fails half-way leaves
the store as it was, and is simply run again. Nothing written is ever deleted: old
versions show the store as it was, till their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators.ingest import WRITE_ORDER, merged_writes
from tickflow.operators.store import KEY
from tickflow.schemas import TICK_COLUMNS, TICK_FIELDS
from tickflow.session import materialized
from tickflow.streaming.ingest_job import new_run_id

ROW_SCHEMA = T.StructType(TICK_FIELDS + [
    T.StructField("arrival_time", T.TimestampType()), T.StructField("batch_id", T.LongType()),
    T.StructField("position", T.IntegerType()), T.StructField("shard_id", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("version", T.StringType())])
VERSION_SCHEMA = "day date, version string"


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _rows(spark: SparkSession, store: str, days: list | None = None) -> DataFrame:
    """The newest version of every day, or of some days, with each tick's place in the write order."""
    if not _exists(spark, f"{store}/versions"):
        return spark.createDataFrame([], ROW_SCHEMA).drop("version")
    versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{store}/versions")
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{store}/ticks")
    if days is not None:
        versions, rows = versions.where(F.col("day").isin(days)), rows.where(F.col("day").isin(days))
    newest = versions.groupBy("day").agg(F.max("version").alias("version"))
    return rows.join(newest, ["day", "version"], "left_semi").select(*ROW_SCHEMA.names[:-1])


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The ticks of the store, one per symbol and instant; none if nothing has been merged yet."""
    return _rows(spark, store).select(*TICK_COLUMNS)


def merge_ticks(writes: DataFrame, store: str) -> int:
    """Merge stored ticks with their place in the write order into ``store``; return the number of
    days that got a new version.

    The last write of a symbol and instant wins, whether it is new or in the store already, so
    late writes, and runs in any order, end in the same store, and merging the same writes again
    changes nothing. Writes without a place (nulls in ``WRITE_ORDER``) come before all others.
    """
    spark = writes.sparkSession
    new = materialized(merged_writes(writes).withColumn("day", F.to_date("timestamp")), "new-ticks")
    # One value per calendar day: names the folders to read and write.
    days = [r.day for r in new.select("day").distinct().collect()]
    old = _rows(spark, store, days)
    place = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in WRITE_ORDER])
    winning = (new.alias("new").join(old.select(*KEY, *WRITE_ORDER, F.lit(True).alias("held")).alias("old"), KEY, "left")
               .where(F.col("held").isNull() | (place("new") > place("old"))))
    changed = [r.day for r in winning.select("new.day").distinct().collect()]
    if changed:
        touched = new.unionByName(old).where(F.col("day").isin(changed))
        version = new_run_id()
        (merged_writes(touched.repartitionByRange("day", *KEY), "day").withColumn("version", F.lit(version))
         .sortWithinPartitions("day", *KEY)
         .write.mode("append").partitionBy("day", "version").parquet(f"{store}/ticks"))
        (spark.createDataFrame([(day, version) for day in changed], VERSION_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{store}/versions"))
    return len(changed)
