"""Frame indicators and signals on the hand-derived price series."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import stored_frame, stored_rows
from tickflow.operators import analysis, indicators, signals


def last_row(spark, prices, mode="reference"):
    st = stored_frame(spark, stored_rows("AAA", prices))
    scored = analysis.scored_frames(st, mode)
    return scored.orderBy(F.col("timestamp").desc()).first()


CASES = {
    # name: (prices, ma7, ma20, ma50, rsi, macd, bb_lower, bb_upper, score, short, long, conf)
    "flat": ([100] * 60, 100, 100, 100, 50, 0, 100, 100, 0, "HOLD", "HOLD", 0),
    "rising": ([100 + 0.5 * i for i in range(60)], 128, 124.75, 117.25, 50, 3.4335, 118.83, 130.67,
               4, "STRONG BUY", "BUY", 80),
    "falling": ([100 - 0.5 * i for i in range(50)], 77, 80.25, 87.75, 0, -3.3568, 74.33, 86.17,
                -2, "SELL", "SELL", 40),
    "down_pair": ([101, 100], 100.5, 100.5, 100.5, 0, -0.0798, 99.08, 101.92, 0, "HOLD", "HOLD", 0),
    "up_pair": ([100, 101], 100.5, 100.5, 100.5, 50, 0.0798, 99.08, 101.92, 0, "HOLD", "HOLD", 0),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_last_row_of_price_series(spark, name):
    prices, ma7, ma20, ma50, rsi, macd, lo, hi, score, short, long_, conf = CASES[name]
    r = last_row(spark, prices)
    assert (r.ma7, r.ma20, r.ma50, r.rsi) == (ma7, ma20, ma50, rsi)
    assert r.macd == macd
    assert (r.bb_lower, r.bb_upper) == (lo, hi)
    assert (r.score, r.short_term, r.long_term, r.confidence) == (score, short, long_, conf)


def test_corrected_mode_scores_the_bullish_cross(spark):
    r = last_row(spark, [100, 101], "corrected")
    assert (r.score, r.short_term, r.long_term, r.confidence) == (2, "BUY", "HOLD", 40)
    assert r.reasons[:1] == ["RSI_NEUTRAL"] and "MACD_CROSS_UP" in r.reasons


def test_invariants_on_waves_and_noise(spark):
    rng = np.random.default_rng(3)
    series = {"W": [round(100 + 5 * math.sin(0.3 * i), 2) for i in range(50)],
              "N": [round(100 + rng.normal(0, 1), 2) for i in range(50)]}
    rows = []
    for sym, prices in series.items():
        rows += stored_rows(sym, prices)
    scored = analysis.scored_frames(stored_frame(spark, rows)).collect()
    for r in scored:
        assert 0 <= r.rsi <= 100
        assert r.bb_upper >= r.bb_lower
        if r.reasons is not None:
            assert 2 <= len(r.reasons) <= 5


def test_frame_uses_newest_100_and_moves_the_ema_seed(spark):
    prices = [round(100 + 3 * math.sin(i / 7) + i * 0.01, 2) for i in range(160)]
    # Input rows arrive shuffled; order comes from the timestamps only.
    rows = stored_rows("LONG", prices)
    rows = rows[::2] + rows[1::2]
    f = analysis.frame_macd(stored_frame(spark, rows)).orderBy("timestamp").toPandas()
    assert len(f) == 100
    tail = pd.Series(prices[-100:])
    e12 = tail.ewm(span=12, adjust=False).mean().to_numpy()
    assert np.allclose(f.ema12.to_numpy(), e12, rtol=1e-12)
    assert f.ema12.iloc[0] == prices[-100]


def test_flat_frame_ema_is_exactly_flat(spark):
    f = analysis.frame_macd(stored_frame(spark, stored_rows("FLAT", [37.11] * 80))).collect()
    assert {r.ema12 for r in f} == {37.11} and {r.ema26 for r in f} == {37.11}


def test_one_tick_symbol_is_insufficient(spark):
    st = stored_frame(spark, stored_rows("ONE", [42.5]))
    r = analysis.analyse_symbols(st).first()
    assert (r.status, r.short_term, r.long_term, r.confidence) == (
        signals.INSUFFICIENT, signals.INSUFFICIENT, signals.INSUFFICIENT, 0)
    assert r.score is None and r.rsi is None and r.reasons == [] and r.data_points == 1


def test_current_write_wins_before_the_frame(spark):
    base = stored_rows("FIX", [10, 11, 12])
    # A later batch corrects the newest tick; an older batch repeats itself.
    correction = stored_rows("FIX", [10, 11, 99], batch_id=5)[2:]
    replay = stored_rows("FIX", [10], batch_id=0)
    r = analysis.analyse_symbols(stored_frame(spark, base + correction + replay)).first()
    assert r.latest_price == 99.0 and r.data_points == 3


def half_even_root(num, den):
    q = math.isqrt(num // den)
    return q + ((2 * q + 1) ** 2 * den < 4 * num or ((2 * q + 1) ** 2 * den == 4 * num and q % 2))


def test_roots_and_shares_next_to_a_half(spark):
    """A double can't tell these from a half, or from one side of it."""
    halves = [(2 * k + 1) ** 2 * 95 for k in (0, 1, 2, 731, 10 ** 6, 10 ** 6 + 1, 10 ** 12, 10 ** 12 + 1)]
    roots = [(n + d, 380) for n in halves for d in (-1, 0, 1)] + [(0, 1), (10 ** 33 + 7, 380 * 10 ** 8)]
    df = spark.createDataFrame([(str(n), d) for n, d in roots], "num string, den long").withColumn("num", F.expr("CAST(num AS DECIMAL(38,0))"))
    got = indicators.with_rounded_sqrt_ratio(df, "num", "den", "root").collect()
    assert [r.root for r in got] == [half_even_root(n, d) for n, d in roots]

    moves = [(0, 5), (5, 0), (1, 19999), (3, 19997), (10 ** 10 + 1, 3 * 10 ** 10), (10 ** 13, 19999 * 10 ** 13),
             (10 ** 13 + 1, 19999 * 10 ** 13), (3 * 10 ** 13, 19997 * 10 ** 13), (3 * 10 ** 13 - 1, 19997 * 10 ** 13)]
    share = indicators.rounded_share(F.col("gain"), F.col("loss")).alias("share")
    got = spark.createDataFrame(moves, "gain long, loss long").select(share).collect()
    assert [r.share for r in got] == [5000 if b == 0 else round(Fraction(a * 10000, a + b)) for a, b in moves]
