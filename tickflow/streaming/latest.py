"""Continuously maintained tables from the store's write stream and the record stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import ingest
from tickflow.operators.common import one_per_key
from tickflow.streaming.ingest_job import ALERT_COLUMNS
from tickflow.streaming.reports import snapshot_writer

# What the latest price is made of.
PRICE_COLUMNS = ["timestamp", "batch_id", "position", "price", "price_change", "pct_change"]


def latest_price_stream(writes: DataFrame) -> DataFrame:
    """Latest price per symbol from a stream of store writes.

    The newest instant wins; among writes of that instant the latest write
    (greatest batch_id, position) wins, so a late write of an old instant never
    displaces a newer tick.  State is one row per symbol.
    """
    newest = F.max(F.struct(*PRICE_COLUMNS))
    return writes.groupBy("symbol").agg(newest.alias("_n")).select(
        "symbol", F.col("_n.timestamp").alias("timestamp"),
        F.col("_n.price").cast("double").alias("price"),
        F.col("_n.price_change").cast("double").alias("price_change"),
        F.col("_n.pct_change").cast("double").alias("pct_change"))


def start_latest_price(writes: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Publish the complete latest-price table after every micro-batch as a
    new snapshot (see :mod:`tickflow.streaming.reports`)."""
    return (latest_price_stream(writes).writeStream.outputMode("complete")
            .foreachBatch(snapshot_writer(table)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def alerts_stream(records: DataFrame) -> DataFrame:
    """Anomaly alerts raised as delivery records arrive, again for a record delivered again."""
    return ingest.alerts(ingest.classify(ingest.decode(records.select(*ingest.RECORD_COLUMNS))))


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts raised so far, one per record."""
    return one_per_key(spark.read.schema(ALERT_COLUMNS).parquet(path), ingest.RECORD_KEY)


def start_alerts(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append alerts to a Parquet table; the file sink's log makes it exactly once."""
    return (alerts_stream(records).writeStream.outputMode("append").format("parquet")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
