"""Play-money trading, rule tuning and price correlation, against plain Python."""

import math
import statistics
from bisect import bisect_left
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pytest
from helpers import START

from tickflow.operators import backtest, correlation, history, trading
from tickflow.plans import history as history_jobs
from tickflow.plans import store as store_jobs
from tickflow.session import materialized
from tickflow.sources import tables


@pytest.fixture(scope="module")
def timeline(spark, odd):
    """Short chunks, so that orders and holdings cross them."""
    return materialized(history.signal_timeline(tables.stored_ticks(spark, odd), chunk_rows=64))


def traded(ticks):
    """``ticks``: (price, label) in time order."""
    money, shares, trades = 1.0, 0.0, 0
    for price, label in ticks:
        if price > 0 and not shares and label in ("BUY", "STRONG BUY"):
            money, shares, trades = 0.0, money / price, trades + 1
        elif price > 0 and shares and label in ("SELL", "STRING SELL"):
            money, shares, trades = shares * price, 0.0, trades + 1
    newest = ticks[-1][0]
    first = next((price for price, _ in ticks if price > 0), None)
    return (trades, pytest.approx((money + shares * newest - 1) * 100, abs=2e-6),
            None if first is None else pytest.approx((newest / first - 1) * 100, abs=2e-6))


def test_trading_over_whole_histories(spark, odd, timeline):
    ticks = defaultdict(list)
    for r in timeline.orderBy("timestamp").collect():
        ticks[r.symbol].append((r.price_d, r.short_term))
    want = {symbol: traded(rows) for symbol, rows in ticks.items()}
    assert {r.symbol: tuple(r)[1:] for r in trading.simulate(timeline).collect()} == want
    assert {r.symbol: tuple(r)[1:] for r in history_jobs.simulate_trading(spark, odd).collect()} == want
    assert max(trades for trades, *_ in want.values()) > 10


def test_trading_without_orders_and_at_odd_prices(spark):
    cases = {
        "never": [(5.0, "HOLD"), (6.0, "INSUFFICIENT DATA"), (7.5, "SELL")],
        "worthless": [(0.0, "BUY"), (2.0, "BUY"), (4.0, "STRONG BUY"), (0.0, "SELL")],
        "no price": [(0.0, "BUY"), (-1.0, "SELL")],
        "across chunks": [(2.0, "BUY"), (3.0, "HOLD"), (4.0, "HOLD"), (5.0, "BUY"), (6.0, "STRING SELL"), (1.0, "SELL"), (3.0, "BUY")],
    }
    rows = [(name, i // 2, i, *tick) for name, ticks in cases.items() for i, tick in enumerate(ticks)]
    df = spark.createDataFrame(rows, "symbol string, chunk long, idx long, price_d double, short_term string")
    assert {r.symbol: tuple(r)[1:] for r in trading.simulate(df).collect()} == {k: traded(v) for k, v in cases.items()}


def tuned(ticks, horizon, split):
    """``ticks``: per symbol (timestamp, price, rsi, points of the other rules or None) in time order."""
    closed = []
    for rows in ticks.values():
        times = [r[0] for r in rows]
        for at, price, rsi, other in rows:
            i = bisect_left(times, at + horizon)
            if other is not None and i < len(rows) and price != 0:
                closed.append((times[i] < split, rsi, other, (rows[i][1] / price - 1) * 100))
    out = {}
    for low in (20, 25, 30, 35, 40):
        for least in (1, 2, 3, 4):
            sides = {True: [], False: []}
            for train, rsi, other, gain in closed:
                points = 0 if rsi is None else 2 if rsi < low else -2 if rsi > 100 - low else 0
                if other + points >= least:
                    sides[train].append(gain)
            out[low, least] = [x for side in (True, False) for x in
                               (len(sides[side]), statistics.fmean(sides[side]) if sides[side] else None)]
    best = min(out, key=lambda k: (-round(out[k][1], 6) if out[k][1] is not None else math.inf, k))
    return {k: (*map(pytest.approx, v), k == best) for k, v in out.items()}


def test_tuned_rules(spark, odd, timeline):
    ticks = defaultdict(list)
    for r in timeline.orderBy("timestamp").collect():
        ticks[r.symbol].append((r.timestamp.replace(tzinfo=timezone.utc), r.price_d, r.rsi,
                                None if r.score is None else r.score - r.rsi_points))
    rows = history_jobs.tune_signal_rules(spark, odd).collect()
    want = tuned(ticks, timedelta(days=1), datetime(2026, 3, 5, tzinfo=timezone.utc))
    assert len(rows) == 20 and {(r.rsi_low, r.min_score): tuple(r)[2:] for r in rows} == want
    assert all(r.train_signals and r.test_signals for r in rows)


def test_every_setting_has_a_row_without_signals(spark):
    none = spark.createDataFrame([("A", START, 1.0, None)], "symbol string, timestamp timestamp, price double, "
                                 "rules struct<rsi: double, other: int>")
    rows = backtest.tune_rules(backtest.with_exits(none, signal_column="rules"), START).collect()
    assert [(r.rsi_low, r.min_score) for r in rows if r.chosen] == [(20, 1)]
    assert len(rows) == 20 and {tuple(r)[2:6] for r in rows} == {(0, None, 0, None)}


def correlated(bars, listed):
    """``bars``: (symbol, hour, close)."""
    closes, returns = {(s, h): close for s, h, close in bars}, defaultdict(dict)
    for (symbol, hour), close in closes.items():
        before = closes.get((symbol, hour - timedelta(hours=1)))
        if symbol in listed and before:
            returns[symbol][hour] = close / before - 1
    out = {}
    for a, b in combinations(sorted(returns), 2):
        common = returns[a].keys() & returns[b].keys()
        if len(common) < 2:
            continue
        x, y = ([returns[s][h] for h in common] for s in (a, b))
        flat = max(x) - min(x) < 1e-14 or max(y) - min(y) < 1e-14
        out[a, b] = (len(x), None if flat else pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9))
    return out


def pairs_of(df):
    rows = df.collect()
    assert len({(r.symbol_a, r.symbol_b) for r in rows}) == len(rows)
    return {(r.symbol_a, r.symbol_b): (r.hours, r.correlation) for r in rows}


def test_correlation_of_every_two_symbols(spark, odd):
    bars, instruments = store_jobs.hourly_bars(spark, odd), tables.instruments(spark, odd)
    want = correlated([(r.symbol, r.hour_start, r.close) for r in bars.collect()], {r.symbol for r in instruments.collect()})
    assert len(want) > 100
    assert pairs_of(store_jobs.correlated_symbols(spark, odd)) == want
    assert pairs_of(correlation.correlated_symbols(bars, instruments, block_symbols=7)) == want


def test_correlation_of_odd_series(spark):
    series = {
        "A": [1, 2, 1, 3, 2, 5], "B": [10, 20, 10, 30, 20, 50],  # the same but for a factor
        "C": [1.1 ** k for k in range(6)],  # always the same return
        "D": [4, 0, 3, 2, None, 7], "E": [None, None, None, None, 3, 4],
        "unlisted": [1, 2, 1, 3, 2, 5], "é": [5, 4, 6, 3, 7, 1],
    }
    bars = [(s, START.replace(minute=0, second=0, microsecond=0) + timedelta(hours=h), float(close))
            for s, closes in series.items() for h, close in enumerate(closes) if close is not None]
    df = spark.createDataFrame(bars, "symbol string, hour_start timestamp, close double")
    listed = spark.createDataFrame([(s,) for s in [*series, "A", "none"] if s != "unlisted"], "symbol string")
    got = pairs_of(correlation.correlated_symbols(df, listed, block_symbols=2))
    assert got == correlated(bars, set(series) - {"unlisted"})
    assert got["A", "B"] == (5, pytest.approx(1)) and got["A", "C"] == (5, None)
    none = correlation.correlated_symbols(df.limit(0), listed)
    assert none.count() == 0
