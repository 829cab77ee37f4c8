"""Streaming jobs run over a replay of the stored tables.

Each job lands its input table as a file stream (see :mod:`tickflow.sources.replay`),
runs the streaming job over it with a checkpoint, and returns the final state of its
output table.  All folders are
new folders below the session's checkpoint root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from tickflow import schemas
from tickflow.operators import quotes, serving
from tickflow.operators.common import tasks_for
from tickflow.session import job_folder, materialized, use_utc
from tickflow.sources import replay, tables
from tickflow.streaming import feed as feed_streams
from tickflow.streaming import bars, ingest_job, latest
from tickflow.streaming.reports import latest_snapshot

# Micro-batches of a replay, at least.
REPLAY_BATCHES = 4
# Files of published messages, each the work of one task, that a micro-batch takes at most.
PUBLISHED_FILES = 24


def _replayed(spark: SparkSession, df: DataFrame, job: str, batches: int) -> tuple[str, Callable[[], DataFrame]]:
    """A new job folder, and a function that opens the table as a stream of about ``batches`` micro-batches."""
    folder = job_folder(spark, job)
    files = replay.land_for_batches(df, folder, batches)
    return folder, lambda: replay.feed_stream(spark, folder, df.schema, files)


def run_consumer(spark: SparkSession, records: DataFrame, batches: int = REPLAY_BATCHES,
                 stop_in_epoch: int | None = None) -> ingest_job.IngestSinks:
    """Replay ``records`` through the consumer stream, in any order, and
    return its sinks.

    With ``stop_in_epoch`` the consumer is stopped in the middle of that
    micro-batch (after it has written its archive and store output, before
    the rest), then restarted from its checkpoint and run to the end.
    """
    folder, stream = _replayed(spark, records, "stream-ingest", batches)
    sinks = ingest_job.IngestSinks(f"{folder}/out")
    if stop_in_epoch is not None:
        def interrupted(batch: DataFrame, epoch: int, run_id: str) -> None:
            if epoch < stop_in_epoch:
                ingest_job.write_batch(batch, epoch, sinks, run_id)
                return
            ingest_job.write_batch(batch, epoch, sinks, run_id, only=("archive", "store"))
            raise _Interrupted(f"stopped inside micro-batch {epoch}")

        try:
            ingest_job.start(stream(), sinks, batch_writer=interrupted).awaitTermination()
        except StreamingQueryException:
            pass
    ingest_job.start(stream(), sinks).awaitTermination()
    return sinks


class _Interrupted(RuntimeError):
    """Raised inside a micro-batch to stop the consumer part-way through it."""


def stream_ingest(spark: SparkSession, base_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Run the consumer stream over the delivered records and
    return its per-batch summary (archive, store, alerts and dead letters are
    written beside it)."""
    use_utc(spark)
    sinks = run_consumer(spark, tables.delivery_records(spark, base_dir), batches)
    return ingest_job.read_summaries(spark, sinks)


def ingest_restart_recovery(spark: SparkSession, base_dir: str, batches: int = REPLAY_BATCHES,
                            stop_in_epoch: int = 2) -> DataFrame:
    """Recovery drill: stop the consumer inside a micro-batch, restart it from
    its checkpoint, finish, and return the final tick store."""
    use_utc(spark)
    sinks = run_consumer(spark, tables.delivery_records(spark, base_dir), batches, stop_in_epoch)
    return ingest_job.read_store(spark, sinks).select(*schemas.TICK_COLUMNS)


def stream_anomaly_alerts(spark: SparkSession, base_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Alerts raised continuously from the delivered record stream."""
    use_utc(spark)
    records = tables.delivery_records(spark, base_dir)
    folder, stream = _replayed(spark, records, "stream-alerts", batches)
    latest.start_alerts(stream(), f"{folder}/alerts", f"{folder}/_checkpoint").awaitTermination()
    return latest.read_alerts(spark, f"{folder}/alerts")


def stream_feed_totals(spark: SparkSession, base_dir: str, batches: int = 2,
                       every: str = feed_streams.REPORT_EVERY) -> DataFrame:
    """Running send totals over the quote stream, reported on
    a processing-time trigger; returns the last report."""
    use_utc(spark)
    wire, inst = tables.wire_quotes(spark, base_dir), tables.instruments(spark, base_dir)
    folder, stream = _replayed(spark, wire, "stream-feed-totals", batches)
    q = feed_streams.start_totals(stream(), inst, folder, f"{folder}/_checkpoint", {"processingTime": every})
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return latest_snapshot(spark, f"{folder}/totals")


def stream_tick_changes(spark: SparkSession, base_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Live tick changes with each symbol's last quote carried between batches."""
    use_utc(spark)
    wire, inst = tables.wire_quotes(spark, base_dir), tables.instruments(spark, base_dir)
    folder = job_folder(spark, "stream-tick-changes")
    for part in replay.ranges(wire, "attempt_id", batches):
        replay.land(part, folder)
        stream = replay.feed_stream(spark, folder, wire.schema)
        feed_streams.start_changes(stream, inst, f"{folder}/live", f"{folder}/_checkpoint").awaitTermination()
    return feed_streams.read_changes(spark, f"{folder}/live")


def stream_latest_price(spark: SparkSession, base_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Latest price per symbol maintained from the store's write stream."""
    use_utc(spark)
    stored = tables.stored_ticks(spark, base_dir).select("symbol", *latest.PRICE_COLUMNS)
    folder, stream = _replayed(spark, stored, "stream-latest-price", batches)
    latest.start_latest_price(stream(), f"{folder}/latest", f"{folder}/_checkpoint").awaitTermination()
    return latest_snapshot(spark, f"{folder}/latest")


def stream_hourly_bars(spark: SparkSession, base_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Hourly bars maintained from the store's write stream; late ticks and corrections amend them.

    Writes arrive in their order, so that a micro-batch touches few hours reported before.
    """
    use_utc(spark)
    stored = tables.stored_ticks(spark, base_dir)
    folder = job_folder(spark, "stream-hourly-bars")
    for part in replay.ranges(stored, "batch_id", batches):
        replay.land(part, folder)
        stream = replay.feed_stream(spark, folder, stored.schema)
        bars.start_bars(stream, f"{folder}/hours", f"{folder}/_checkpoint").awaitTermination()
    return bars.read_bars(spark, f"{folder}/hours")


def quotes_to_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole chain: publish the quotes' messages, run the consumer stream over what was
    published into a fresh store, and rank the watchlist from that store."""
    use_utc(spark)
    wire = tables.wire_quotes(spark, base_dir)
    messages = quotes.messages(wire, tables.instruments(spark, base_dir))
    folder = job_folder(spark, "quotes-to-ranking")
    # Written first, as ranging the messages reads them twice.
    delivered = materialized(quotes.delivered_messages(messages, wire), "delivered")
    quotes.publish(delivered, f"{folder}/feed", "parquet", tasks_for(delivered, delivered.count()))
    published = replay.feed_stream(spark, folder, messages.schema, PUBLISHED_FILES)
    sinks = ingest_job.IngestSinks(f"{folder}/out")
    ingest_job.start(quotes.as_records(published), sinks).awaitTermination()
    # One write per key is left, so that their order no longer matters.
    store = materialized(ingest_job.read_store(spark, sinks).withColumns({"batch_id": F.lit(0), "position": F.lit(0)}))
    ranked = serving.rank_by_confidence(serving.analyse_universe(store, tables.watchlist(spark, base_dir)))
    return ranked.select("rank", "symbol", "position", "status", "latest_price", "short_term", "long_term", "confidence")
