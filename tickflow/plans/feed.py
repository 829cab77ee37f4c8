"""Producer jobs over the quote send attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import quotes
from tickflow.session import job_folder, use_utc
from tickflow.sources import tables


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return tables.wire_quotes(spark, base_dir), tables.instruments(spark, base_dir)


def tick_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quote with its change against the symbol's previous quote."""
    wire, inst = _inputs(spark, base_dir)
    return quotes.tick_changes(wire, inst).select("symbol", "quote_time", "price", "prev_price",
                                                  "price_change", "pct_change")


def calendar_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """ISO timestamp text and UTC date, hour and minute of every attempt."""
    wire, _ = _inputs(spark, base_dir)
    return quotes.calendar_fields(wire)


def publish_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quote as a JSON tick message keyed by symbol, written in time order per key."""
    wire, inst = _inputs(spark, base_dir)
    messages = quotes.messages(wire, inst)
    target = f"{job_folder(spark, 'published-ticks')}/messages"
    quotes.publish(messages, target, "parquet")
    return spark.read.schema(messages.schema).parquet(target)


def feed_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered, failed and anomalous sends per symbol."""
    wire, inst = _inputs(spark, base_dir)
    return quotes.feed_totals(wire, inst)


def producer_feed(spark: SparkSession, base_dir: str, sink: str | None = None, fmt: str = "json") -> DataFrame:
    """The producer job: publish every quote's message keyed by symbol to
    ``sink`` (a new folder below the checkpoint root by default) and return
    the delivered, failed and anomalous totals."""
    wire, inst = _inputs(spark, base_dir)
    target = sink or f"{job_folder(spark, 'producer-feed')}/messages"
    quotes.publish(quotes.messages(wire, inst), target, fmt)
    return quotes.producer_totals(wire, inst)
