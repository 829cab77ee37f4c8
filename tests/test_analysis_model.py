"""Frame indicators, signals and the analysis against the plain-Python model on real rows."""

from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

import analysis_model as model
from tickflow.operators import analysis, history
from tickflow.sources import tables


@pytest.fixture(scope="module")
def series(odd):
    st = pd.read_parquet(f"{odd}/stored_ticks.parquet")
    cur = st.sort_values(["batch_id", "position"]).drop_duplicates(["symbol", "timestamp"], keep="last")
    out = {}
    for sym, g in cur.sort_values("timestamp").groupby("symbol"):
        out[sym] = [int(round(p * 100)) for p in g.price], list(g.timestamp)
    return out


COLS = ["ma7", "ma20", "ma50", "rsi", "bb_lower", "bb_upper", "macd", "signal"]


def test_frame_indicators_and_scores(spark, odd, series):
    got = {(r.symbol, pd.Timestamp(r.timestamp).tz_localize("UTC") if pd.Timestamp(r.timestamp).tzinfo is None
            else pd.Timestamp(r.timestamp)): r
           for r in analysis.scored_frames(tables.stored_ticks(spark, odd)).collect()}
    checked = 0
    for sym, (cents, stamps) in series.items():
        rows = model.indicators(cents[-100:])
        for i, (r, ts) in enumerate(zip(rows, stamps[-100:])):
            g = got[(sym, pd.Timestamp(ts))]
            for c in COLS:
                assert getattr(g, c) == pytest.approx(r[c], abs=1e-9), (sym, i, c)
            if i:
                s = model.score(r)
                assert g.score == s and (g.short_term, g.long_term, g.confidence) == model.labels(s)
            else:
                assert g.score is None and g.short_term == "INSUFFICIENT DATA"
            checked += 1
    assert checked == len(got)


def test_analysis_rows(spark, odd, series):
    for mode, corrected in (("reference", False), ("corrected", True)):
        got = {r.symbol: r for r in analysis.analyse_symbols(tables.stored_ticks(spark, odd), mode).collect()}
        assert set(got) == set(series)
        for sym, (cents, _) in series.items():
            frame = cents[-100:]
            g = got[sym]
            assert g.data_points == len(frame) and g.latest_price == frame[-1] / 100
            if len(frame) < 2:
                assert g.status == "INSUFFICIENT DATA" and g.reasons == []
                continue
            last = model.indicators(frame)[-1]
            s = model.score(last, corrected)
            assert (g.score, (g.short_term, g.long_term, g.confidence)) == (s, model.labels(s, corrected))
            assert g.rsi == round(Fraction(last["rsi_h"], 10)) / 10


def test_timeline_scores_over_whole_history(spark, odd, series):
    tl = history.signal_timeline(tables.stored_ticks(spark, odd), chunk_rows=128)
    got = {(r.symbol, r.idx): r.score for r in tl.select("symbol", "idx", "score").collect()}
    for sym, (cents, _) in series.items():
        rows = model.indicators(cents)
        for i, r in enumerate(rows):
            assert got[(sym, i)] == (model.score(r) if i else None), (sym, i)


def test_as_of_analysis_uses_only_earlier_ticks(spark, odd):
    from tickflow.plans import analysis as jobs
    as_of = pd.Timestamp("2026-03-04T17:00:00Z")
    st = pd.read_parquet(f"{odd}/stored_ticks.parquet")
    cur = st.sort_values(["batch_id", "position"]).drop_duplicates(["symbol", "timestamp"], keep="last")
    cur = cur[cur.timestamp <= as_of]
    got = {r.symbol: r for r in jobs.analyse_symbols_asof(spark, odd).collect()}
    assert set(got) == set(cur.symbol)
    for sym, g in cur.sort_values("timestamp").groupby("symbol"):
        frame = [int(round(p * 100)) for p in g.price][-100:]
        r = got[sym]
        assert r.data_points == len(frame) and r.latest_price == frame[-1] / 100
        if len(frame) >= 2:
            s = model.score(model.indicators(frame)[-1])
            assert (r.score, (r.short_term, r.long_term, r.confidence)) == (s, model.labels(s))


def test_crossover_labels_both_modes(spark, odd, series):
    from tickflow.plans import analysis as jobs
    for job, corrected in ((jobs.macd_crossovers, False), (jobs.macd_crossovers_corrected, True)):
        got = {}
        for r in job(spark, odd).collect():
            ts = pd.Timestamp(r.timestamp)
            got[(r.symbol, ts.tz_localize("UTC") if ts.tzinfo is None else ts)] = r.crossover
        for sym, (cents, stamps) in series.items():
            for i, (r, ts) in enumerate(zip(model.indicators(cents[-100:]), stamps[-100:])):
                if i == 0:
                    want = None
                else:
                    m, s, pm = r["macd"], r["signal"], r["prev_macd"]
                    ps = r["prev_signal"] if corrected else 0
                    want = ("BULLISH_CROSS" if m > s and pm <= ps else "BEARISH_CROSS" if m < s and pm >= ps
                            else "ABOVE" if m > s else "BELOW")
                assert got[(sym, pd.Timestamp(ts))] == want, (sym, i)


def reasons(r):
    p, out = r["price"], []
    out.append("RSI_OVERSOLD" if r["rsi"] < 30 else "RSI_OVERBOUGHT" if r["rsi"] > 70 else "RSI_NEUTRAL")
    if p > r["ma7"] > r["ma20"]:
        out.append("SHORT_TREND_UP")
    elif p < r["ma7"] < r["ma20"]:
        out.append("SHORT_TREND_DOWN")
    if r["ma7"] > r["ma50"]:
        out.append("LONG_TREND_UP")
    elif r["ma7"] < r["ma50"]:
        out.append("LONG_TREND_DOWN")
    m, s, pm = r["macd"], r["signal"], r["prev_macd"]
    out.append("MACD_CROSS_UP" if m > s and pm <= 0 else "MACD_CROSS_DOWN" if m < s and pm >= 0
               else "MACD_ABOVE" if m > s else "MACD_BELOW")
    if p <= r["bb_lower"]:
        out.append("AT_LOWER_BAND")
    elif p >= r["bb_upper"]:
        out.append("AT_UPPER_BAND")
    return out


def test_reason_codes_in_rule_order(spark, odd, series):
    from tickflow.plans import analysis as jobs
    got = {}
    for r in jobs.signal_reasons(spark, odd).collect():
        ts = pd.Timestamp(r.timestamp)
        got[(r.symbol, ts.tz_localize("UTC") if ts.tzinfo is None else ts)] = list(r.reasons)
    expected = 0
    for sym, (cents, stamps) in series.items():
        for i, (r, ts) in enumerate(zip(model.indicators(cents[-100:]), stamps[-100:])):
            if i:
                assert got[(sym, pd.Timestamp(ts))] == reasons(r), (sym, i)
                expected += 1
    assert expected == len(got)


def test_corrected_scores_on_every_frame_tick(spark, odd, series):
    from tickflow.plans import analysis as jobs
    got = {}
    for r in jobs.signal_score_corrected(spark, odd).collect():
        ts = pd.Timestamp(r.timestamp)
        got[(r.symbol, ts.tz_localize("UTC") if ts.tzinfo is None else ts)] = r.score
    n = 0
    for sym, (cents, stamps) in series.items():
        for i, (r, ts) in enumerate(zip(model.indicators(cents[-100:]), stamps[-100:])):
            if i:
                assert got[(sym, pd.Timestamp(ts))] == model.score(r, corrected=True), (sym, i)
                n += 1
    assert n == len(got)
