"""Tables that a stream amends: each micro-batch rebuilds just the rows that it touches.

A micro-batch first adds its input to a log partitioned by UTC hour, then computes the
touched rows anew from the log and appends them as a newer version.  So late input
amends what was reported long ago, no state has to expire, and a micro-batch repeated
after a failure, at any point inside it, leaves the same table: copies in the log are
told by their key, and the newest version of a row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _log_hour(at: str) -> Column:
    return F.date_format(at, "yyyy-MM-dd-HH").alias("log_hour")


def add_to_log(rows: DataFrame, at: str, order: list[str], path: str) -> None:
    """Add rows to the log under the hour of their timestamp ``at``, clustered so that an
    hour's files stay few."""
    (rows.select("*", _log_hour(at)).repartitionByRange("log_hour", *order)
     .write.mode("append").partitionBy("log_hour").parquet(path))


def same_hours(rows: DataFrame, at: str, path: str) -> DataFrame:
    """The log's rows of the hours in which ``rows`` lie."""
    # One value per hour: names the folders to read.
    hours = [r.log_hour for r in rows.select(_log_hour(at)).distinct().collect()]
    log = rows.sparkSession.read.schema(rows.select("*", _log_hour(at)).schema).parquet(path)
    return log.where(F.col("log_hour").isin(hours)).drop("log_hour")


def add_versions(rows: DataFrame, epoch: int, run_id: str, path: str, *within: str) -> None:
    """Add rows as those of a micro-batch's run, in folders by the columns ``within`` first."""
    (rows.select("*", F.lit(epoch).cast("long").alias("epoch"), F.lit(run_id).alias("run"))
     .write.mode("append").partitionBy(*within, "epoch", "run").parquet(path))


def newest_versions(versions: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: the one that the latest micro-batch, and its latest run, wrote."""
    values = [c for c in versions.columns if c not in (*key, "epoch", "run")]
    newest = F.max(F.struct("epoch", "run", *values)).alias("_newest")
    return versions.groupBy(*key).agg(newest).select(*key, *[f"_newest.{c}" for c in values])
