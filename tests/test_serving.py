"""Watchlist analysis, rankings and tool lookups."""

import json

import pandas as pd

from helpers import stored_frame, stored_rows
from tickflow.operators import serving
from tickflow.sources import tables


def universe(spark):
    rows = (stored_rows("UP", [100 + 0.5 * i for i in range(60)])
            + stored_rows("DOWN", [100 - 0.5 * i for i in range(50)])
            + stored_rows("FLAT", [50] * 30) + stored_rows("ONE", [10]))
    wl = spark.createDataFrame([("DOWN", 1), ("UP", 2), ("NONE", 3), ("ONE", 4), ("FLAT", 5), ("up", 6)],
                               "symbol string, position int")
    return serving.analyse_universe(stored_frame(spark, rows), wl)


def test_universe_rows_and_no_data(spark):
    u = {r.symbol: r for r in universe(spark).collect()}
    assert set(u) == {"DOWN", "UP", "NONE", "ONE", "FLAT", "up"}
    assert (u["NONE"].status, u["NONE"].error, u["NONE"].short_term) == ("NO DATA", "No price history found", "NO DATA")
    assert u["up"].status == "NO DATA"
    assert u["ONE"].status == "INSUFFICIENT DATA" and u["UP"].status == "OK"


def test_rank_by_confidence_breaks_ties_by_position(spark):
    r = serving.rank_by_confidence(universe(spark)).orderBy("rank").collect()
    assert [x.symbol for x in r] == ["UP", "DOWN", "NONE", "ONE", "FLAT", "up"]
    assert [x.rank for x in r] == [1, 2, 3, 4, 5, 6]


def test_reference_timeframe_only_moves_buy_and_sell(spark):
    r = serving.rank_by_timeframe(universe(spark), "short_term").orderBy("rank").collect()
    # UP is STRONG BUY, which the original label list ranks as HOLD; DOWN is SELL.
    assert [x.symbol for x in r] == ["UP", "NONE", "ONE", "FLAT", "up", "DOWN"]
    other = serving.rank_by_timeframe(universe(spark), "weekly").orderBy("rank").collect()
    assert [x.symbol for x in other][:2] == ["UP", "DOWN"]


def test_top_pick_skips_no_data(spark):
    wl = spark.createDataFrame([("NONE", 1), ("ONE", 2)], "symbol string, position int")
    u = serving.analyse_universe(stored_frame(spark, stored_rows("ONE", [10])), wl)
    p = serving.top_pick(serving.rank_by_confidence(u)).collect()
    assert [x.symbol for x in p] == ["ONE"]


def test_json_documents_keep_numbers_and_nulls(spark):
    docs = {r.symbol: json.loads(r.document) for r in serving.results_to_json(universe(spark)).collect()}
    assert docs["NONE"]["confidence"] is None and "position" not in docs["NONE"]
    assert isinstance(docs["UP"]["latest_price"], float) and isinstance(docs["UP"]["reasons"], list)


def current(odd):
    st = pd.read_parquet(f"{odd}/stored_ticks.parquet")
    return st.sort_values(["batch_id", "position"]).drop_duplicates(["symbol", "timestamp"], keep="last")


def test_latest_price_matches_pandas(spark, odd):
    cur = current(odd)
    newest = cur.sort_values("timestamp").drop_duplicates("symbol", keep="last").set_index("symbol")
    for r in serving.latest_price(tables.tool_calls(spark, odd), tables.stored_ticks(spark, odd)).collect():
        if r.symbol in newest.index:
            assert r.found and r.price == float(newest.loc[r.symbol, "price"])
        else:
            assert not r.found and r.price is None


def test_price_history_matches_pandas(spark, odd):
    cur = current(odd)
    calls = pd.read_parquet(f"{odd}/tool_calls.parquet")
    calls = calls[calls.tool == "get_price_history"].set_index("call_id")
    got = serving.price_history(tables.tool_calls(spark, odd), tables.stored_ticks(spark, odd)).collect()
    assert len(got) == len(calls)
    for r in got:
        c = calls.loc[r.call_id]
        limit = 20 if pd.isna(c.history_limit) else int(c.history_limit)
        if c.symbol is None or limit < 1:
            assert r.found is False and r.history is None
            continue
        ticks = cur[cur.symbol == c.symbol.upper()].sort_values("timestamp").tail(limit)
        assert r["count"] == len(ticks) and [h.price for h in r.history] == [float(p) for p in ticks.price]


def test_volume_quantiles_within_rank_error(spark, odd):
    import numpy as np
    from tickflow.operators import store
    cur = current(odd)
    got = {r.symbol: r for r in store.volume_quantiles(tables.stored_ticks(spark, odd)).collect()}
    for sym, g in cur[cur.volume.notna()].groupby("symbol"):
        v = np.sort(g.volume.to_numpy())
        r = got[sym]
        assert r.n == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right")
            assert lo - 0.01 * len(v) - 1 <= q * len(v) <= hi + 0.01 * len(v) + 1


def test_every_tool_call_gets_a_json_reply(spark, odd):
    calls = pd.read_parquet(f"{odd}/tool_calls.parquet")
    replies = {r.call_id: r for r in serving.serve_tool_calls(
        tables.tool_calls(spark, odd), tables.stored_ticks(spark, odd), tables.watchlist(spark, odd)).collect()}
    assert set(replies) == set(calls.call_id)
    live = {r.call_id: r for r in serving.latest_price(tables.tool_calls(spark, odd), tables.stored_ticks(spark, odd)).collect()}
    for cid, r in replies.items():
        body = json.loads(r.reply)
        if r.tool == "get_live_price":
            assert (body.get("price") == live[cid].price) if live[cid].found else ("error" in body)
        if r.tool == "get_price_history" and body.get("history"):
            stamps = [h["timestamp"] for h in body["history"]]
            assert all(len(t) == len("2026-03-02T13:30:58.232918+00:00") for t in stamps) and stamps == sorted(stamps)
        if r.tool == "compare_all_stocks":
            ranks = [s["rank"] for s in body["stocks"]]
            asked = calls.timeframe[calls.call_id == cid].iloc[0]
            assert body["timeframe"] == (asked if isinstance(asked, str) else "both")
            assert ranks == sorted(ranks) and len(ranks) == spark.read.parquet(f"{odd}/watchlist.parquet").count()


def test_universe_and_ranking_on_the_odd_watchlist(spark, odd):
    from tickflow.plans import serving as jobs
    wl = pd.read_parquet(f"{odd}/watchlist.parquet")
    cur = current(odd)
    counts = cur.groupby("symbol").size()
    u = {r.symbol: r for r in jobs.analyse_universe(spark, odd).collect()}
    assert set(u) == set(wl.symbol)
    for sym in wl.symbol:
        n = int(counts.get(sym, 0))
        expected = "NO DATA" if n == 0 else "INSUFFICIENT DATA" if n == 1 else "OK"
        assert u[sym].status == expected
    ranked = sorted(jobs.rank_by_confidence(spark, odd).collect(), key=lambda r: r["rank"])
    keys = [(-(r.confidence or 0), r.position) for r in ranked]
    assert keys == sorted(keys) and [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
