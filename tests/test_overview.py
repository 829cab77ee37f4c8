"""Risk ranking, the day's table and the store rebuilt from the archive, against plain Python."""

import json
import statistics
from collections import defaultdict
from datetime import datetime

import consumer_model as model
import pytest

from tickflow.operators import ingest
from tickflow.operators.store import current_ticks
from tickflow.plans import ingest as ingest_jobs
from tickflow.plans import serving
from tickflow.sources import tables


@pytest.fixture(scope="module")
def ticks(spark, odd):
    by = defaultdict(list)
    for r in current_ticks(tables.stored_ticks(spark, odd)).collect():
        by[r.symbol].append((r.timestamp, float(r.price), float(r.pct_change), r.volume))
    return {s: sorted(rows, key=lambda r: r[0]) for s, rows in by.items()}


def test_rank_by_risk(spark, odd, ticks):
    want = {}
    for w in tables.watchlist(spark, odd).collect():
        p = [r[1] for r in ticks.get(w.symbol, []) if r[1] > 0][-100:]
        moves = [(b / a - 1) * 100 for a, b in zip(p, p[1:])]
        falls = [(1 - p[j] / max(p[:j + 1])) * 100 for j in range(len(p))]
        want[w.symbol] = (statistics.stdev(moves) if len(moves) > 1 else 0.0, max(falls)) if moves else (None, None)
    rows = serving.rank_by_risk(spark, odd).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(want) + 1))
    for r in rows:
        assert (r.volatility_pct, r.drawdown_pct) == pytest.approx(want[r.symbol], abs=6e-5)
    known = [r for r in rows if r.volatility_pct is not None]
    places = lambda r: sum(1 + sum(o[c] > r[c] for o in known) for c in ("volatility_pct", "drawdown_pct"))
    assert rows == sorted(known, key=lambda r: (places(r), r.position)) + sorted(
        (r for r in rows if r.volatility_pct is None), key=lambda r: r.position)


def test_market_overview(spark, odd, ticks):
    day = max(r[-1][0] for r in ticks.values()).date()
    for r in serving.market_overview(spark, odd).collect():
        own = ticks.get(r.symbol, [])
        today, before = [t for t in own if t[0].date() == day], [t for t in own if t[0].date() < day]
        assert (r.latest_price, r.last_tick) == ((own[-1][1], own[-1][0]) if own else (None, None))
        assert (r.day_high, r.day_low) == ((max(t[1] for t in today), min(t[1] for t in today)) if today else (None, None))
        assert (r.day_volume, r.day_anomalies) == (sum(t[3] or 0 for t in today), sum(abs(t[2]) > 1 for t in today))
        change = round(own[-1][1] - before[-1][1], 2) if before else None
        assert (r.prev_close, r.day_change) == ((before[-1][1], change) if before else (None, None))
        assert r.day_change_pct == (round(change / before[-1][1] * 100, 4) if before else None)


def test_store_rebuilt_from_the_archive(spark, odd):
    objects = ingest.archive_raw(tables.delivery_records(spark, odd)).select("archive_key", "payload").collect()
    want = {}
    for r in sorted(objects, key=lambda r: r.archive_key.encode()):
        tick = json.loads(r.payload)
        if model.storable(tick):
            want[tick["symbol"], datetime.fromisoformat(tick["timestamp"])] = model.exact_decimal(tick["price"])
    got = {(r.symbol, r.timestamp): r.price for r in ingest_jobs.rebuild_store(spark, odd).collect()}
    assert len(got) == len(want) and sorted(got.values()) == sorted(want.values())
    assert {s for s, _ in got} == {s for s, _ in want}
