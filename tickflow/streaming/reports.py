"""Report tables of complete-mode streams: one snapshot per micro-batch.

Each trigger appends its complete result under ``epoch=N/run=<id>``; nothing
is overwritten.  The current report is the newest epoch's snapshot (from the
newest run that wrote it, should a batch have been replayed), and earlier
snapshots stay readable as the report history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.streaming.ingest_job import new_run_id


def snapshot_writer(path: str):
    """A ``foreachBatch`` function appending each complete result as a snapshot."""
    run_id = new_run_id()

    def write(batch: DataFrame, epoch: int) -> None:
        (batch.select("*", F.lit(epoch).cast("bigint").alias("epoch"), F.lit(run_id).alias("run"))
         .write.mode("append").partitionBy("epoch", "run").parquet(path))

    return write


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest report."""
    reports = spark.read.parquet(path)
    newest = reports.groupBy().agg(F.max(F.struct("epoch", "run")).alias("_n")).select("_n.epoch", "_n.run")
    return reports.join(newest, ["epoch", "run"], "left_semi").drop("epoch", "run")
