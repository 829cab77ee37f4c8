"""Hourly bars kept up to date from the store's write stream.

Late ticks and corrections amend hours reported long ago (see
:mod:`tickflow.streaming.amended`).  A write added to the log twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.common import dealt
from tickflow.operators.store import KEY, WRITE_ORDER, hour_start, hourly_bars
from tickflow.streaming.amended import add_to_log, add_versions, newest_versions, same_hours
from tickflow.streaming.ingest_job import new_run_id

BAR_SCHEMA = ("symbol string, hour_start timestamp, open double, high double, low double, close double, "
              "ticks long, volume long, vwap double, epoch long, run string")
BAR_KEY = ["symbol", "hour_start"]


def log_writes(writes: DataFrame, table: str) -> None:
    add_to_log(writes, "timestamp", KEY, f"{table}/writes")


def report_hours(writes: DataFrame, table: str, epoch: int, run_id: str) -> None:
    """Rebuild the bars of every hour that ``writes`` touch, from all logged writes of these hours.

    Logged writes are shuffled once, by symbol and hour, for all that follows.
    """
    hour = hour_start(F.col("timestamp")).alias("hour_start")
    logged = same_hours(writes, "timestamp", f"{table}/writes").select("*", hour)
    placed = dealt(logged, logged.count(), *BAR_KEY)
    touched = placed.join(writes.select("symbol", hour).distinct(), BAR_KEY, "left_semi")
    add_versions(hourly_bars(touched), epoch, run_id, f"{table}/bars")


def start_bars(writes: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Keep the bars in ``table`` up to date with a stream of store writes."""
    run_id = new_run_id()

    def write(batch: DataFrame, epoch: int) -> None:
        log_writes(batch, table)
        report_hours(batch, table, epoch, run_id)

    return (writes.select(*KEY, "price", "volume", *WRITE_ORDER).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_bars(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of every bar."""
    return newest_versions(spark.read.schema(BAR_SCHEMA).parquet(f"{table}/bars"), BAR_KEY)
