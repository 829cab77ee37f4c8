"""Volume scores, signal returns, live bars and the quote-to-ranking chain, against plain Python."""

import statistics
from bisect import bisect_left
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from helpers import START, stored_frame, stored_rows

from tickflow.operators import backtest, history, quotes, serving
from tickflow.operators.store import current_ticks, hourly_bars
from tickflow.plans import history as history_jobs
from tickflow.plans import store as store_jobs
from tickflow.plans import streams
from tickflow.session import job_folder
from tickflow.sources import replay, tables
from tickflow.streaming import bars


def test_volume_signal(spark, odd):
    by = defaultdict(list)
    for r in current_ticks(tables.stored_ticks(spark, odd), ["volume"]).collect():
        by[r.symbol].append((r.timestamp, r.volume))
    got = {(r.symbol, r.timestamp): r for r in history_jobs.volume_signal(spark, odd).collect()}
    assert len(got) == sum(map(len, by.values()))
    for symbol, ticks in by.items():
        ticks.sort(key=lambda t: t[0])
        for i, (at, volume) in enumerate(ticks):
            before = [v for _, v in ticks[max(0, i - 20):i] if v is not None]
            mean = statistics.fmean(before) if before else None
            std = statistics.stdev(before) if len(before) > 1 else None
            score = (volume - mean) / std if volume is not None and std else None
            row = got[symbol, at]
            assert row.volume == volume
            assert (row.trailing_mean, row.trailing_std, row.volume_score) == pytest.approx((mean, std, score), abs=1e-8)


def test_volume_signal_crosses_chunks(spark):
    rows = [r[:6] + (None if i % 7 == 0 else i * i % 101,) + r[7:]
            for i, r in enumerate(stored_rows("A", [1] * 5000))]
    got = history.volume_signal(stored_frame(spark, rows), period=30).orderBy("timestamp").collect()
    for i in (0, 1, 2, 2047, 2048, 2050, 4096, 4999):
        before = [r[6] for r in rows[max(0, i - 30):i] if r[6] is not None]
        assert got[i].trailing_mean == pytest.approx(statistics.fmean(before) if before else None)


def brute_force_returns(ticks, horizon):
    """``ticks``: per symbol, (timestamp, price, label or None) in time order."""
    out = defaultdict(lambda: [0, 0, 0, 0, []])
    for rows in ticks.values():
        times = [r[0] for r in rows]
        for at, price, label in rows:
            if label is None:
                continue
            stats = out[label]
            stats[0] += 1
            i = bisect_left(times, at + horizon)
            if i < len(rows) and price != 0:
                stats[1] += 1
                stats[2] += rows[i][1] > price
                stats[3] += rows[i][1] < price
                stats[4].append((rows[i][1] / price - 1) * 100)
    return {k: (*v[:4], statistics.fmean(v[4]) if v[4] else None) for k, v in out.items()}


def returns_of(df):
    return {r.short_term: (r.signals, r.closed, r.rose, r.fell, r.mean_return_pct) for r in df.collect()}


def test_signal_backtest(spark, odd):
    ticks = defaultdict(list)
    for r in history_jobs.signal_timeline(spark, odd).orderBy("timestamp").collect():
        ticks[r.symbol].append((r.timestamp, r.price, r.short_term if r.score is not None else None))
    got, want = returns_of(history_jobs.signal_backtest(spark, odd)), brute_force_returns(ticks, timedelta(days=1))
    assert got.keys() == want.keys() and len(want) > 2
    for label in want:
        assert got[label] == pytest.approx(want[label], abs=1e-8)


def test_exits_at_the_instant_after_gaps_and_without_price(spark):
    second = timedelta(seconds=1)
    at = [0, 1, 5, 10, 2000, 2001, 9000]
    price = [10.0, 0.0, 12.0, 9.0, 9.0, 8.0, 20.0]
    rows = [("A", START + s * second, p, None if s == 5 else "BUY") for s, p in zip(at, price)]
    rows.append(("B", START, 1.0, "HOLD"))
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, price double, short_term string")
    ticks = {s: [r[1:] for r in rows if r[0] == s] for s in "AB"}
    for horizon in (1, 5, 600, 8999):
        got = returns_of(backtest.label_returns(backtest.with_exits(df, horizon * 1_000_000)))
        want = brute_force_returns(ticks, horizon * second)
        assert got == {k: pytest.approx(v) for k, v in want.items()}


def as_rows(df):
    return {(r.symbol, r.hour_start): (r.open, r.high, r.low, r.close, r.ticks, r.volume, pytest.approx(r.vwap))
            for r in df.collect()}


def test_live_bars_equal_batch_bars(spark, odd):
    got = streams.stream_hourly_bars(spark, odd)
    want = store_jobs.hourly_bars(spark, odd)
    assert got.columns == want.columns and as_rows(got) == as_rows(want)


def test_bars_take_corrections_and_survive_a_stop_inside_a_batch(spark):
    """The first run stops between the log and the bars; a correction and a late tick come after it."""
    first = stored_frame(spark, stored_rows("A", [5, 6, 7]) + stored_rows("B", [1, 2]))
    correction = stored_rows("A", [9], batch_id=1)
    late = stored_rows("A", [Decimal("0.5")], start=START - timedelta(seconds=1), batch_id=1)
    second = stored_frame(spark, correction + late + correction)
    folder = job_folder(spark, "bars-test")
    table, checkpoint = f"{folder}/hours", f"{folder}/_checkpoint"
    replay.land(first, folder, 1)
    stopped = replay.feed_stream(spark, folder, first.schema).writeStream.foreachBatch(
        lambda batch, epoch: (bars.log_writes(batch, table), 1 / 0)).option("checkpointLocation", checkpoint)
    with pytest.raises(Exception, match="division by zero"):
        stopped.trigger(availableNow=True).start().awaitTermination()
    for more in (None, second):
        if more is not None:
            replay.land(more, folder, 1)
        bars.start_bars(replay.feed_stream(spark, folder, first.schema), table, checkpoint).awaitTermination()
    assert as_rows(bars.read_bars(spark, table)) == as_rows(hourly_bars(first.union(second)))


def test_quotes_to_ranking(spark, odd):
    wire, inst, watchlist = (read(spark, odd) for read in (tables.wire_quotes, tables.instruments, tables.watchlist))
    delivered = {(r.symbol, r.quote_time) for r in wire.where("send_status = 200").collect()}
    rows = []
    for r in quotes.tick_changes(wire, inst).collect():
        if (r.symbol, r.quote_time) in delivered and r.pct_change is not None:
            rows.append((r.symbol, r.quote_time, "", Decimal(repr(r.price)), Decimal(repr(r.price_change)),
                         Decimal(repr(r.pct_change)), r.volume, "", "", "", 0, 0))
    want = serving.rank_by_confidence(serving.analyse_universe(stored_frame(spark, rows), watchlist))
    got = streams.quotes_to_ranking(spark, odd)
    assert got.orderBy("rank").collect() == want.select(got.columns).orderBy("rank").collect()
    assert got.count() == watchlist.count()
