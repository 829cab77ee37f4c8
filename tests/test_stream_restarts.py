"""Stateful streams resume from their checkpoints: a run that stops after one
micro-batch and a second run from the same checkpoint end where one run ends."""

import pandas as pd

from tickflow.operators import quotes, serving
from tickflow.session import job_folder
from tickflow.sources import replay, tables
from tickflow.streaming import feed, latest, reports


def two_runs(spark, df, order, start, files=2, files_per_batch=None):
    """Land the first half of the feed, run, stop; land the rest, restart from
    the checkpoint and run to the end."""
    folder = job_folder(spark, "restart-test")
    cut = df.approxQuantile(order[0], [0.5], 0.0)[0]
    halves = [df.where(df[order[0]] <= cut), df.where(df[order[0]] > cut)]
    for half in halves:
        replay.land(half, folder, files)
        q = start(replay.feed_stream(spark, folder, df.schema, files_per_batch), folder, {"availableNow": True})
        q.awaitTermination()
    return folder


def test_totals_continue_after_restart(spark, odd):
    wire, inst = tables.wire_quotes(spark, odd), tables.instruments(spark, odd)
    folder = two_runs(spark, wire, ["attempt_id"],
                      lambda s, f, t: feed.start_totals(s, inst, f, f"{f}/_cp", t),
                      files_per_batch=1)
    history = spark.read.parquet(f"{folder}/totals").select("epoch", "run").distinct().collect()
    assert len({r.run for r in history}) == 2 and len(history) >= 4
    got = reports.latest_snapshot(spark, f"{folder}/totals").first()
    want = quotes.producer_totals(wire, inst).first()
    assert (got.delivered, got.failed, got.anomalies) == (want.delivered, want.failed, want.anomalies)


def test_every_report_covers_the_quotes_seen_so_far(spark, odd):
    """Quotes arrive newest first, so that each batch changes what the next quote moved from."""
    wire, inst = tables.wire_quotes(spark, odd), tables.instruments(spark, odd)
    cut = wire.approxQuantile("attempt_id", [0.6], 0.0)[0]
    folder, late, early = job_folder(spark, "totals-test"), wire.where(wire.attempt_id > cut), wire.where(wire.attempt_id <= cut)
    for part, seen in ((late, late), (early, wire)):
        replay.land(part, folder, 2)
        stream = replay.feed_stream(spark, folder, wire.schema)
        feed.start_totals(stream, inst, folder, f"{folder}/_cp", {"availableNow": True}).awaitTermination()
        assert reports.latest_snapshot(spark, f"{folder}/totals").collect() == quotes.producer_totals(seen, inst).collect()


def test_tick_change_state_survives_restart(spark, odd):
    wire, inst = tables.wire_quotes(spark, odd), tables.instruments(spark, odd)
    folder = two_runs(spark, wire, ["attempt_id"],
                      lambda s, f, t: feed.start_changes(s, inst, f"{f}/changes", f"{f}/_cp", t))
    got = feed.read_changes(spark, f"{folder}/changes")
    one_run_folder = job_folder(spark, "restart-test-single")
    replay.land(wire, one_run_folder, 3)
    feed.start_changes(replay.feed_stream(spark, one_run_folder, wire.schema), inst,
                       f"{one_run_folder}/changes", f"{one_run_folder}/_cp").awaitTermination()
    want = feed.read_changes(spark, f"{one_run_folder}/changes")
    assert got.count() == wire.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_latest_price_resumes(spark, odd):
    stored = tables.stored_ticks(spark, odd)
    folder = two_runs(spark, stored, ["batch_id", "position"],
                      lambda s, f, t: latest.start_latest_price(s, f"{f}/latest", f"{f}/_cp", t))
    got = reports.latest_snapshot(spark, f"{folder}/latest")
    want = serving.latest_ticks(stored)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
