"""Whole-history indicators: chunking changes nothing, the EMA is exact."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickflow.operators import history, series
from tickflow.sources import tables

COLS = ["symbol", "timestamp", "idx", "ma7", "ma20", "ma50", "rsi", "bb_mid", "bb_std", "bb_upper",
        "bb_lower", "ema12", "ema26", "macd", "signal", "macd_hist", "prev_macd", "prev_signal"]


def full(stored, chunk_rows):
    s = history.history_series(stored, chunk_rows)
    return history.real_rows(history.with_macd(history.with_rolling(s, stored), chunk_rows)).select(*COLS)


@pytest.fixture(scope="module")
def both(spark, odd):
    st = tables.stored_ticks(spark, odd)
    return full(st, 64).toPandas(), full(st, 2048).toPandas()


def test_small_chunks_equal_large_chunks(both):
    small, big = both
    m = small.merge(big, on=["symbol", "timestamp"], suffixes=("_s", "_b"))
    assert len(m) == len(small) == len(big)
    assert (m.idx_s == m.idx_b).all()
    for c in COLS[3:]:
        a, b = m[c + "_s"].astype(float), m[c + "_b"].astype(float)
        if c.startswith("ema"):
            assert np.allclose(a, b, rtol=1e-12, equal_nan=True), c
        else:
            assert ((a == b) | (a.isna() & b.isna())).all(), c


def test_index_is_dense_and_ordered(both):
    _, big = both
    for _, g in big.groupby("symbol"):
        g = g.sort_values("timestamp")
        assert list(g.idx) == list(range(len(g)))


def test_exact_ema_against_loop(spark):
    rng = np.random.default_rng(11)
    prices = np.round(100 + np.cumsum(rng.normal(0, 0.3, 700)), 2)
    df = spark.createDataFrame([("S", i, float(p)) for i, p in enumerate(prices)], "symbol string, idx long, price_d double")
    chunked = series.chunked(df, 64, 5)
    out = series.with_exact_ema(chunked, "symbol", "price_d", {"e12": 12, "e26": 26}, 64)
    got = out.where(~F.col("lead_in")).orderBy("idx").toPandas()
    for span, col in ((12, "e12"), (26, "e26")):
        a, e, seq = 2 / (span + 1), prices[0], []
        for i, p in enumerate(prices):
            e = p if i == 0 else (1 - a) * e + a * p
            seq.append(e)
        assert np.allclose(got[col].to_numpy(), seq, rtol=1e-13)


def test_signal_changes_match_timeline(spark, odd):
    st = tables.stored_ticks(spark, odd)
    tl = history.signal_timeline(st, chunk_rows=64).select("symbol", "idx", "short_term").toPandas()
    want = set()
    for sym, g in tl.sort_values("idx").groupby("symbol"):
        labels = list(g.short_term)
        for i in range(2, len(labels)):
            if labels[i] != labels[i - 1]:
                want.add((sym, i))
    ch = history.signal_changes(st, chunk_rows=64)
    got = ch.join(history.signal_timeline(st, chunk_rows=64).select("symbol", "timestamp", "idx"),
                  ["symbol", "timestamp"]).select("symbol", "idx").collect()
    assert {(r.symbol, r.idx) for r in got} == want


def test_index_over_several_partitions(spark, odd):
    """A busy symbol fills several partitions, which a small number of rows each makes sure of."""
    from tickflow.operators.store import current_ticks
    cur = current_ticks(tables.stored_ticks(spark, odd), ["price"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        a = series.sequence_index(cur, "symbol", "timestamp").select("symbol", "timestamp", "idx").persist()
        plan = a._jdf.queryExecution().executedPlan().toString()
        a.count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    w = Window.partitionBy("symbol").orderBy("timestamp")
    b = cur.select("symbol", "timestamp", (F.row_number().over(w) - 1).cast("bigint").alias("idx"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
