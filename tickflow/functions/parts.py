"""Prices of up to 38 digits in exact window sums.

A stored price has up to 20 digits before its point and 18 behind it, as many as a Spark
decimal holds, so a sum of prices may not fit one.  Here a price is three whole numbers of
13 digits: its multiples of 10^8, of 10^-5 and of 10^-18, least significant first.  Parts
are added up on their own and never overflow.  Ordinary prices, below 10^8 and with up to
five decimals, have a middle part only.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.functions.numeric import half_even_div, rnd

WIDE = "decimal(38,0)"
BASE = 10 ** 13


def _whole(value: int) -> Column:
    return F.lit(Decimal(value)).cast(f"decimal({len(str(value))},0)")


def _div(num: Column, den: int) -> Column:
    """Floor division of a whole decimal; the quotient fits a long."""
    return F.call_function("div", num - F.pmod(num, _whole(den)), _whole(den))


def price_parts(price: Column) -> list[Column]:
    below = F.pmod(price, _whole(10 ** 8))
    step = F.lit("0.00001").cast("decimal(5,5)")
    return [(F.pmod(price, step).cast("decimal(18,18)") * _whole(10 ** 18)).cast("bigint"),
            F.floor(below.cast("decimal(26,18)") * _whole(10 ** 5)).cast("bigint"),
            _div(F.floor(price).cast("decimal(21,0)"), 10 ** 8)]


def squared(parts: list[Column]) -> list[Column]:
    """The parts of the square, of twice as many digits each, least significant first."""
    low, middle, high = [p.cast("decimal(19,0)") for p in parts]
    terms = [low * low, low * middle * 2, middle * middle + low * high * 2, middle * high * 2, high * high]
    return [t.cast(WIDE) for t in terms]


def rarely(value: Callable[..., Column], *inputs: Column) -> Column:
    """``value(*inputs)`` as a function of its own, for long expressions that few rows need: written
    into the code for all rows, they would make it too long for the JVM to compile."""
    row = F.struct(*[c.alias(f"c{i}") for i, c in enumerate(inputs)])
    return F.transform(F.array(row), lambda r: value(*[r[f"c{i}"] for i in range(len(inputs))]))[0]


def only_middle(parts: list[Column]) -> Column:
    """Whether the middle part alone is the value."""
    return (parts[0] == 0) & (parts[-1] == 0)


def _any_mean(low: Column, middle: Column, high: Column, count: Column) -> Column:
    # Whole cents of the sum, and what is left of it in units of 10^-18.
    fine = middle.cast(WIDE) * _whole(BASE) + low
    cents = high.cast(WIDE) * _whole(10 ** 10) + _div(fine, 10 ** 16)
    left = F.pmod(cents, count).cast("bigint") * 10 ** 16 + F.pmod(fine, _whole(10 ** 16)).cast("bigint")
    floor = ((cents - F.pmod(cents, count)) / count.cast("decimal(2,0)")).cast(WIDE)
    half = count * (10 ** 16 // 2)
    up = (left > half) | ((left == half) & (F.pmod(floor, _whole(2)) == 1))
    return ((floor + up.cast("int")) * F.lit("0.01").cast("decimal(2,2)")).cast("double")


def mean(parts: list[Column], count: Column) -> Column:
    """The mean of ``count`` (up to 50) prices from their summed parts: rounded half-even to a cent, exactly."""
    return (F.when(only_middle(parts), half_even_div(parts[1], count * 1000) / 100.0)
            .otherwise(rarely(_any_mean, *parts, count)))


def as_double(parts: list[Column]) -> Column:
    """The value in units of 10^-18, correct to a double's precision though parts may differ in sign."""
    return (parts[2].cast(WIDE) * _whole(BASE) + parts[1]).cast("double") * float(BASE) + parts[0]


def _any_share(*sums: Column) -> Column:
    a, b = as_double(sums[:3]), as_double(sums[3:])
    return F.when(b == 0, 5000).otherwise(F.rint(a / (a + b) * 10000.0)).cast("bigint")


def share(gain: list[Column], loss: list[Column]) -> Column:
    """gain / (gain + loss) in ten thousandths, rounded half-even; a half without a loss."""
    usual = F.when(loss[1] == 0, 5000).otherwise(half_even_div(gain[1] * 10000, gain[1] + loss[1]))
    return F.when(only_middle(gain) & only_middle(loss), usual).otherwise(rarely(_any_share, *gain, *loss))


def _any_spread(*sums: Column) -> Column:
    *squares, low, middle, high, count = sums
    c = [count * q - s for q, s in zip(squares, squared([low, middle, high]))]
    low = c[0] + F.pmod(c[1], _whole(BASE)) * _whole(BASE)
    middle = c[2] + _div(c[1], BASE) + F.pmod(c[3], _whole(BASE)) * _whole(BASE) + _div(low, BASE ** 2)
    high = c[4] + _div(c[3], BASE) + _div(middle, BASE ** 2)
    square = (high.cast("double") * 1e52 + F.pmod(middle, _whole(BASE ** 2)).cast("double") * 1e26
              + F.pmod(low, _whole(BASE ** 2)).cast("double"))
    return rnd(F.sqrt(square / (count * (count - 1))) / 1e18, 2)


def spread(squares: list[Column], parts: list[Column], count: Column) -> Column:
    """The sample deviation of ``count`` (over 1, up to 50) prices, rounded to a cent, from the summed
    parts of their squares and of themselves.

    count * sum(x^2) - sum(x)^2 is exact; its parts are carried over till none is negative,
    so that nothing cancels in the floating root.
    """
    return rarely(_any_spread, *squares, *parts, count)
