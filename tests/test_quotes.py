"""Producer side: quote changes, calendar text, messages and totals against plain Python."""

import json
from datetime import timezone

import pandas as pd
import pytest

from tickflow.operators import quotes
from tickflow.sources import tables


@pytest.fixture(scope="module")
def wire_pd(odd):
    return pd.read_parquet(f"{odd}/wire_quotes.parquet")


def expected_changes(wire_pd, inst_pd):
    opening = dict(zip(inst_pd.symbol, inst_pd.open_price))
    first = wire_pd.sort_values("attempt_id").drop_duplicates(["symbol", "quote_time"])
    out = {}
    for sym, g in first.sort_values("quote_time").groupby("symbol"):
        prev = opening.get(sym)
        prev = None if prev is None or pd.isna(prev) else float(prev)
        for qt, p in zip(g.quote_time, g.price):
            change = None if prev is None else round(p - prev, 2)
            pct = None if prev is None or prev == 0 else round(change / prev * 100, 4)
            out[(sym, qt.to_pydatetime())] = (prev, change, pct)
            prev = float(p)
    return out


def test_tick_changes_match_python(spark, odd, wire_pd):
    inst_pd = pd.read_parquet(f"{odd}/instruments.parquet")
    want = expected_changes(wire_pd, inst_pd)
    got = {}
    for r in quotes.tick_changes(tables.wire_quotes(spark, odd), tables.instruments(spark, odd)).collect():
        got[(r.symbol, r.quote_time.replace(tzinfo=timezone.utc))] = (r.prev_price, r.price_change, r.pct_change)
    assert got == want


def test_calendar_text_matches_isoformat(spark, odd, wire_pd):
    got = {r.attempt_id: (r.ts_text, r.date, r.hour, r.minute)
           for r in quotes.calendar_fields(tables.wire_quotes(spark, odd)).collect()}
    for aid, qt in zip(wire_pd.attempt_id, wire_pd.quote_time):
        t = qt.to_pydatetime().astimezone(timezone.utc)
        assert got[aid] == (t.isoformat(), t.strftime("%Y-%m-%d"), t.strftime("%H"), t.strftime("%M"))


def test_messages_in_time_order_per_key(spark, odd):
    msgs = quotes.keyed_in_time_order(quotes.messages(tables.wire_quotes(spark, odd), tables.instruments(spark, odd)), 4)
    seen = {}
    for part in msgs.rdd.glom().collect():
        keys_here = set()
        for r in part:
            keys_here.add(r.key)
            assert seen.get(r.key, r.quote_time) <= r.quote_time
            seen[r.key] = r.quote_time
            body = json.loads(r.value)
            assert body["symbol"] == r.key and body["source"] == "simulator"
        for k in keys_here:
            assert sum(k in {x.key for x in p} for p in [part]) == 1


def test_totals_add_up(spark, odd, wire_pd):
    t = quotes.producer_totals(tables.wire_quotes(spark, odd), tables.instruments(spark, odd)).first()
    assert t.delivered == int((wire_pd.send_status == 200).sum())
    assert t.delivered + t.failed == len(wire_pd)
    per = quotes.feed_totals(tables.wire_quotes(spark, odd), tables.instruments(spark, odd)).collect()
    assert sum(r.anomalies for r in per) == t.anomalies


def test_feed_totals_per_symbol_match_python(spark, odd, wire_pd):
    inst_pd = pd.read_parquet(f"{odd}/instruments.parquet")
    changes = expected_changes(wire_pd, inst_pd)
    want = {}
    for sym, qt, status in zip(wire_pd.symbol, wire_pd.quote_time, wire_pd.send_status):
        d, f, a = want.get(sym, (0, 0, 0))
        delivered = status == 200
        pct = changes[(sym, qt.to_pydatetime())][2]
        want[sym] = (d + delivered, f + (not delivered), a + (delivered and pct is not None and abs(pct) > 1.0))
    got = {r.symbol: (r.delivered, r.failed, r.anomalies)
           for r in quotes.feed_totals(tables.wire_quotes(spark, odd), tables.instruments(spark, odd)).collect()}
    assert got == want


def test_message_bodies_match_python(spark, odd, wire_pd):
    inst_pd = pd.read_parquet(f"{odd}/instruments.parquet")
    names = {s: n for s, n in zip(inst_pd.symbol, inst_pd.name)}
    changes = expected_changes(wire_pd, inst_pd)
    first = wire_pd.sort_values("attempt_id").drop_duplicates(["symbol", "quote_time"])
    got = {(r.key, r.quote_time.replace(tzinfo=timezone.utc)): json.loads(r.value)
           for r in quotes.messages(tables.wire_quotes(spark, odd), tables.instruments(spark, odd)).collect()}
    assert len(got) == len(first)
    for sym, qt, price, vol in zip(first.symbol, first.quote_time, first.price, first.volume):
        t = qt.to_pydatetime().astimezone(timezone.utc)
        prev, change, pct = changes[(sym, t)]
        name = names.get(sym)
        want = {"symbol": sym, "name": "" if name is None or pd.isna(name) else name, "price": price,
                "price_change": change, "pct_change": pct, "volume": int(vol), "timestamp": t.isoformat(),
                "date": t.strftime("%Y-%m-%d"), "hour": t.strftime("%H"), "minute": t.strftime("%M"),
                "source": "simulator"}
        assert got[(sym, t)] == want


def test_published_files_keep_each_key_in_time_order(spark, odd, tmp_path):
    target = str(tmp_path / "messages")
    msgs = quotes.messages(tables.wire_quotes(spark, odd), tables.instruments(spark, odd))
    quotes.publish(msgs, target, "json", partitions=4)
    files = sorted((tmp_path / "messages").glob("part-*"))
    rows = [json.loads(line) for file in files for line in file.read_text().splitlines()]
    assert len(files) > 1 and len(rows) == msgs.count()
    seen = {}
    for r in rows:  # file after file, as a reader follows a key
        assert seen.get(r["key"], r["quote_time"]) <= r["quote_time"]
        seen[r["key"]] = r["quote_time"]
