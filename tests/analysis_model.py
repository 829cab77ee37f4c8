"""A plain-Python model of the per-symbol analysis (exact fractions for means,
sequential recursion for EMAs), the brute-force side of the analysis tests."""

from decimal import Decimal, getcontext
from fractions import Fraction

import numpy as np

getcontext().prec = 50


def half_even(q: Fraction) -> int:
    return round(q)  # Python rounds Fractions half to even


def rnd(x, d):
    return float(np.round(x, d)) + 0.0


def ema(values, span):
    a, out, e = 2 / (span + 1), [], None
    for x in values:
        e = x if e is None or x == e else (1 - a) * e + a * x
        out.append(e)
    return out


def indicators(cents):
    """Per tick: ma7, ma20, ma50, rsi (and rsi hundredths), bb_lower, bb_upper, macd, signal."""
    n = len(cents)
    rows = []
    prices = [c / 100 for c in cents]
    e12, e26 = ema(prices, 12), ema(prices, 26)
    macd = [rnd(a - b, 4) for a, b in zip(e12, e26)]
    sig = ema(macd, 9)
    moves = [0] + [cents[i] - cents[i - 1] for i in range(1, n)]
    for i in range(n):
        r = {"price": prices[i], "macd": macd[i], "signal": rnd(sig[i], 4),
             "prev_macd": macd[i - 1] if i else None, "prev_signal": rnd(sig[i - 1], 4) if i else None}
        for k in (7, 20, 50):
            w = cents[max(0, i - k + 1): i + 1]
            r[f"ma{k}"] = half_even(Fraction(sum(w), len(w))) / 100
        w = moves[max(0, i - 13): i + 1]
        g, l = sum(max(m, 0) for m in w), sum(max(-m, 0) for m in w)
        r["rsi_h"] = 5000 if l == 0 else half_even(Fraction(10000 * g, g + l))
        r["rsi"] = r["rsi_h"] / 100
        w = cents[max(0, i - 19): i + 1]
        mid = half_even(Fraction(sum(w), len(w)))
        if len(w) == 1:
            std = 0
        else:
            var = Fraction(len(w) * sum(x * x for x in w) - sum(w) ** 2, len(w) * (len(w) - 1))
            root = Decimal(var.numerator) / Decimal(var.denominator)
            std = int(root.sqrt().to_integral_value(rounding="ROUND_HALF_EVEN"))
        r["bb_lower"], r["bb_upper"] = (mid - 2 * std) / 100, (mid + 2 * std) / 100
        rows.append(r)
    return rows


def score(r, corrected=False):
    p = r["price"]
    pts = 2 if r["rsi"] < 30 else -2 if r["rsi"] > 70 else 0
    pts += 2 if p > r["ma7"] > r["ma20"] else -2 if p < r["ma7"] < r["ma20"] else 0
    pts += 1 if r["ma7"] > r["ma50"] else -1 if r["ma7"] < r["ma50"] else 0
    ps = r["prev_signal"] if corrected else 0
    m, s, pm = r["macd"], r["signal"], r["prev_macd"]
    if m > s and pm <= ps:
        pts += 2 if corrected else 0
    elif m < s and pm >= ps:
        pts -= 2
    elif m > s:
        pts += 1
    else:
        pts -= 1
    pts += 1 if p <= r["bb_lower"] else -1 if p >= r["bb_upper"] else 0
    return pts


def labels(score_value, corrected=False):
    s = score_value
    short = ("STRONG SELL" if corrected else "STRING SELL") if s <= -3 else "SELL" if s <= -1 else \
        "HOLD" if s == 0 else "BUY" if s <= 2 else "STRONG BUY"
    long_ = "SELL" if s <= -2 else "BUY" if s >= 4 else "HOLD"
    return short, long_, min(100, 20 * abs(s))
