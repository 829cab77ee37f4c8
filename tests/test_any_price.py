"""Indicators over every price that the store can hold, in one store, against exact fractions."""

import random
from decimal import Decimal, getcontext
from fractions import Fraction

import pytest

from helpers import START, stored_frame
from tickflow.operators import analysis, history

getcontext().prec = 120
CENT = Fraction(1, 100)


def cents(x):
    """Rounded half-even to a cent."""
    return round(x / CENT) * CENT


def model(prices):
    """ma7, ma20, ma50, rsi, bb_std, bb_lower and bb_upper at each price."""
    prices, rows = [Fraction(p) for p in prices], []
    moves = [0, *(b - a for a, b in zip(prices, prices[1:]))]
    for i in range(len(prices)):
        last = lambda n: prices[max(0, i - n + 1):i + 1]
        means = [cents(sum(last(n)) / len(last(n))) for n in (7, 20, 50)]
        recent = moves[max(0, i - 13):i + 1]
        gain, loss = sum(m for m in recent if m > 0), -sum(m for m in recent if m < 0)
        rsi = Fraction(50) if loss == 0 else round(10000 * gain / (gain + loss)) * CENT
        frame, std = last(20), Fraction(0)
        if len(frame) > 1:
            middle = sum(frame) / len(frame)
            variance = sum((x - middle) ** 2 for x in frame) / (len(frame) - 1)
            std = cents(Fraction((Decimal(variance.numerator) / Decimal(variance.denominator)).sqrt()))
        rows.append([float(x) for x in (*means, rsi, std, means[1] - 2 * std, means[1] + 2 * std)])
    return rows


def made_up_series():
    rng = random.Random(3)
    walk = lambda start, step, digits, n=130: [
        round(Decimal(start) + Decimal(rng.uniform(-1, 1)) * Decimal(step), digits) for _ in range(n)]
    usual = walk(100, 2, 2)
    spiked = walk(100, 2, 2)
    spiked[40], spiked[90] = Decimal("1e13"), Decimal("9999999999999999999.99")
    mixed = [Decimal(rng.choice(["1e-18", "3.5e-7", "0.01", "7", "1e8", "99999999.99999", "1e19", "12345678901.23"]))
             for _ in range(130)]
    return {"USUAL": usual, "SPIKED": spiked, "MIXED": mixed, "TINY": walk("4e-7", "2e-7", 18), "SMALLEST": walk("1e-17", "9e-18", 18),
            "ROUND": walk(100_000_000, 3, 2), "HUGE": walk("5e18", "4e18", 6), "FINE": walk(1, "0.5", 18)}


@pytest.fixture(scope="module")
def store(spark):
    rows = []
    for batch, (symbol, prices) in enumerate(made_up_series().items()):
        rows += [(symbol, START.replace(minute=i // 60, second=i % 60), "", p, Decimal(0), Decimal(0), 1, "", "", "", batch, i)
                 for i, p in enumerate(prices)]
    return stored_frame(spark, rows).persist()


COLUMNS = ["ma7", "ma20", "ma50", "rsi", "bb_std", "bb_lower", "bb_upper"]


@pytest.mark.parametrize("which", ["newest", "history"])
def test_every_price_has_right_indicators(store, which):
    found = analysis.frame_rolling(store) if which == "newest" else history.rolling_history(store, 64)
    got = {}
    for r in found.orderBy("timestamp").collect():
        got.setdefault(r.symbol, []).append([r[c] for c in COLUMNS])
    for symbol, prices in made_up_series().items():
        want = model(prices[-100:] if which == "newest" else prices)
        assert len(want) == len(got[symbol])
        for i, (have, expected) in enumerate(zip(got[symbol], want)):
            for name, x, y in zip(COLUMNS, have, expected):
                # Bands lie off the mean: they are as exact as doubles of its size, which may be further apart than a cent.
                assert x == pytest.approx(y, rel=1e-14, abs=max(1e-9, 1e-15 * max(expected))), (symbol, i, name)


def test_no_job_fails(store):
    """A score at every tick needs every indicator."""
    assert analysis.analyse_symbols(store).count() == 8
    assert history.signal_timeline(store).where("score is null").count() == 8
