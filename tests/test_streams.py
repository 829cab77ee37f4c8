"""Streaming jobs end where the batch jobs over the whole table end."""

import json

import pyarrow.parquet as pq
import pytest

from tickflow.operators import ingest, quotes, serving
from tickflow.plans import streams
from tickflow.sources import replay, tables
from tickflow.streaming import feed, ingest_job


def same_rows(a, b):
    a = a.select(*sorted(a.columns))
    b = b.select(*sorted(b.columns))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_equals_batch_summary(spark, odd):
    assert same_rows(streams.stream_ingest(spark, odd, batches=3),
                     ingest.ingest_summary(tables.delivery_records(spark, odd)))


def test_restart_mid_batch_loses_and_repeats_nothing(spark, odd):
    store = streams.ingest_restart_recovery(spark, odd, batches=4, stop_in_epoch=1)
    assert same_rows(store, ingest.upsert_ticks(tables.delivery_records(spark, odd)))


def test_every_sink_after_a_restart_equals_the_batch_jobs(spark, odd):
    records = tables.delivery_records(spark, odd)
    sinks = streams.run_consumer(spark, records, batches=4, stop_in_epoch=2)
    assert same_rows(ingest_job.read_summaries(spark, sinks), ingest.ingest_summary(records))
    assert same_rows(ingest_job.read_store(spark, sinks), ingest.upsert_ticks(records))
    assert same_rows(ingest_job.read_alerts(spark, sinks), ingest.anomaly_alerts(records))
    assert same_rows(ingest_job.read_dead_letters(spark, sinks), ingest.rejected_records(records))
    got = {r.archive_key: r for r in ingest_job.read_archive(spark, sinks).collect()}
    want = {r.archive_key: r for r in ingest.archive_raw(records).collect()}
    assert got.keys() == want.keys()
    assert all(json.loads(got[k].payload) == json.loads(want[k].payload) for k in want)


def test_stream_alerts_equal_batch_alerts(spark, odd):
    assert same_rows(streams.stream_anomaly_alerts(spark, odd, batches=3),
                     ingest.anomaly_alerts(tables.delivery_records(spark, odd)))


def test_stream_latest_price(spark, odd):
    assert same_rows(streams.stream_latest_price(spark, odd, batches=3),
                     serving.latest_ticks(tables.stored_ticks(spark, odd)))


def test_latest_price_reads_no_other_columns(spark, odd, monkeypatch):
    landed, land = [], replay.land_for_batches
    monkeypatch.setattr(replay, "land_for_batches", lambda df, *a: landed.extend(df.columns) or land(df, *a))
    streams.stream_latest_price(spark, odd, batches=1)
    assert set(landed) == {"symbol", "timestamp", "batch_id", "position", "price", "price_change", "pct_change"}


def test_stream_totals_reach_producer_totals(spark, odd):
    got = streams.stream_feed_totals(spark, odd, batches=2, every="1 second")
    want = quotes.producer_totals(tables.wire_quotes(spark, odd), tables.instruments(spark, odd))
    assert same_rows(got, want)


@pytest.mark.parametrize("chunk", [7, 65_536])
def test_stream_tick_changes_follow_attempt_order(spark, odd, monkeypatch, chunk):
    monkeypatch.setattr(feed, "CHUNK_ATTEMPTS", chunk)
    import pandas as pd
    wire = pd.read_parquet(f"{odd}/wire_quotes.parquet").sort_values("attempt_id")
    inst = pd.read_parquet(f"{odd}/instruments.parquet")
    opening = {s: (None if pd.isna(p) else float(p)) for s, p in zip(inst.symbol, inst.open_price)}
    state, want = {}, {}
    for aid, sym, qt, price in zip(wire.attempt_id, wire.symbol, wire.quote_time, wire.price):
        last_t, last_p = state.get(sym, (None, opening.get(sym)))
        if last_t is None or qt > last_t:
            change = None if last_p is None else round(price - last_p, 2)
            pct = None if last_p is None or last_p == 0 else round(change / last_p * 100, 4)
            want[aid] = (last_p, change, pct)
            state[sym] = (qt, float(price))
        else:
            want[aid] = (None, None, None)
    got = {r.attempt_id: (r.prev_price, r.price_change, r.pct_change)
           for r in streams.stream_tick_changes(spark, odd, batches=3).collect()}
    assert got == want


def test_lagging_shards_and_late_copies_lose_nothing(spark, odd):
    """Half of the shards arrive 12 hours behind, and records come again a day later."""
    from pyspark.sql import functions as F

    from tickflow.session import job_folder
    from tickflow.sources import replay

    records = tables.delivery_records(spark, odd)
    behind = F.crc32("shard_id") % 2 == 0
    moved = records.withColumn("arrival_time", F.when(behind, F.col("arrival_time") - F.expr("interval 12 hours"))
                               .otherwise(F.col("arrival_time")))
    folder = job_folder(spark, "lagging")
    sinks = ingest_job.IngestSinks(f"{folder}/out")
    for part in (moved.where(~behind), moved.where(behind), moved.where(F.crc32("sequence_number") % 10 == 0)):
        replay.land(part, folder)
        ingest_job.start(replay.feed_stream(spark, folder, moved.schema), sinks).awaitTermination()
    assert same_rows(ingest_job.read_summaries(spark, sinks), ingest.ingest_summary(moved))
    assert same_rows(ingest_job.read_store(spark, sinks), ingest.upsert_ticks(moved))
    assert same_rows(ingest_job.read_alerts(spark, sinks), ingest.anomaly_alerts(moved))
    assert same_rows(ingest_job.read_dead_letters(spark, sinks), ingest.rejected_records(moved))
    assert ingest_job.read_archive(spark, sinks).count() == ingest.archive_raw(moved).count()


def test_a_feed_without_alerts_or_ticks_gives_empty_tables(spark, odd):
    records = tables.delivery_records(spark, odd).limit(3).selectExpr("* EXCEPT (data)", "'e30=' AS data")  # {}
    sinks = streams.run_consumer(spark, records.select(tables.delivery_records(spark, odd).columns), batches=1)
    assert ingest_job.read_alerts(spark, sinks).count() == 0
    assert ingest_job.read_store(spark, sinks).columns == ingest.upsert_ticks(records).columns
    assert ingest_job.read_store(spark, sinks).count() == 0


def test_a_replay_lands_in_bounded_files_where_rows_are_read(spark, odd, tmp_path):
    from tickflow.sources import replay

    records = tables.delivery_records(spark, odd)
    per_batch = replay.land_for_batches(records, str(tmp_path), 4, file_rows=50)
    files = [pq.ParquetFile(f).metadata.num_rows for f in (tmp_path / "feed").glob("*.parquet")]
    assert sum(files) == records.count() and max(files) <= 50
    assert per_batch == len(files) // 4


def test_a_restarted_consumer_takes_batches_as_large_as_before(spark, odd):
    records = tables.delivery_records(spark, odd).repartition(12)
    sinks = streams.run_consumer(spark, records, batches=4, stop_in_epoch=1)
    assert spark.read.parquet(sinks.outcomes).select("epoch").distinct().count() == 4
