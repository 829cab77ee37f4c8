"""Plan shape: skew-safe limits, no Python UDFs in the analysis, pruning and pushdown."""

import re
from datetime import timedelta

from helpers import START, stored_frame, stored_rows
from pyspark.sql import functions as F

from tickflow.operators import analysis, store
from tickflow.plans import analysis as analysis_jobs
from tickflow.sources import tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_frame_limit_runs_before_the_shuffle(spark, sf001):
    p = plan(analysis.frames(tables.stored_ticks(spark, sf001)))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_analysis_has_no_python_and_two_bounded_exchanges(spark, sf001):
    p = plan(analysis.analyse_symbols(tables.stored_ticks(spark, sf001)))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    # Writes are combined per key before the first exchange and limited per
    # symbol before the second; the frame steps reuse the symbol partitioning.
    assert p.count("Exchange hashpartitioning") == 2
    assert "partial_max" in p and "WindowGroupLimit" in p


def newest(ticks, n):
    return {s: sorted(times)[-n:] for s, times in ticks.items()}


def test_only_recent_hours_are_reduced(spark, odd):
    """Every symbol keeps at least its newest n instants, and busy ones little more."""
    stored = tables.stored_ticks(spark, odd)
    instants, kept = {}, {}
    for out, df in ((instants, stored), (kept, store.in_recent_hours(stored, 20))):
        for r in df.select("symbol", "timestamp").distinct().collect():
            out.setdefault(r.symbol, []).append(r.timestamp)
    assert newest(kept, 20) == newest(instants, 20)
    busiest = max(instants, key=lambda s: len(instants[s]))
    assert len(kept[busiest]) < len(instants[busiest]) / 4
    assert "BroadcastHashJoin" in plan(store.recent_ticks(stored))


def test_recent_hours_of_usable_ticks(spark):
    """Every third minute of A, and all but three ticks of B, were written at price 0, some corrected later."""
    prices = {"A": [k % 3 for k in range(600)], "B": [int(k in (5, 300, 301)) for k in range(600)]}
    rows = [r for s, p in prices.items() for r in stored_rows(s, p, step_seconds=60)]
    rows += stored_rows("A", [0] * 100, start=START + 480 * timedelta(minutes=1), step_seconds=60, batch_id=1)
    stored = stored_frame(spark, rows)
    recent = store.in_recent_hours(stored, 20, F.col("price") > 0)
    usable = {}, {}
    for out, df in zip(usable, (stored, recent)):
        for r in store.current_ticks(df, ["price"]).where("price > 0").collect():
            out.setdefault(r.symbol, []).append(r.timestamp)
    assert newest(usable[0], 20) == newest(usable[1], 20) and len(usable[1]["A"]) < len(usable[0]["A"]) / 2


def test_a_busy_symbol_is_spread_where_nothing_is_broadcast(spark, odd):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    stored = tables.stored_ticks(spark, odd)
    want = store.recent_ticks(stored).collect()
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        df = store.recent_ticks(stored)
        p = plan(df)
        assert "BroadcastHashJoin" not in p and re.search(r"hashpartitioning\(symbol#\d+, _hour#\d+", p)
        assert set(df.collect()) == set(want)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_as_of_filter_reaches_the_scan(spark, sf001):
    p = plan(analysis_jobs.analyse_symbols_asof(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), LessThanOrEqual(timestamp" in p


def test_store_reduction_reads_only_needed_columns(spark, sf001):
    p = plan(store.hourly_bars(tables.stored_ticks(spark, sf001)))
    assert "ReadSchema: struct<symbol:string,timestamp:timestamp,price:decimal(38,18),volume:bigint," in p
    assert "name:string" not in p


def test_compacted_store_reads_back_as_the_current_store(spark, odd, tmp_path):
    from tickflow.schemas import STORED_TICKS
    stored = tables.stored_ticks(spark, odd)
    target = str(tmp_path / "compacted")
    store.write_compacted(stored, target, 4)
    back = spark.read.schema(STORED_TICKS).parquet(target)
    cur = store.compact_store(stored)
    assert back.exceptAll(cur).count() == 0 and cur.exceptAll(back).count() == 0
    assert store.compact_store(back).exceptAll(cur).count() == 0
