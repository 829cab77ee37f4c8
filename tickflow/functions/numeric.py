"""Exact and reproducible rounding as Spark column expressions.

Three rounding rules appear in tick analytics and they are not the same:

* ``half_even_div``  -- an exact rational (integer numerator and denominator)
  rounded to the nearest integer, ties to even.  Means of prices are computed
  this way from integer price units, so a mean never depends on the order in
  which a distributed sum adds its terms.
* ``rnd``            -- ``rint(x * 10^d) / 10^d``, the rounding NumPy and
  pandas apply to floating results such as MACD values.
* ``round_like_python`` -- the correctly rounded value of the exact binary
  double, ties to even, as Python's ``round(x, d)`` and ``format(x, '.2f')``
  compute it.  Spark's ``round`` and ``bround`` round the shortest decimal text
  instead, which differs on values such as 1.005 or 2.675.

All helpers stay inside Spark's expression engine (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(num, den) -> Column:
    """Exact floor division of two integer columns (den > 0)."""
    num, den = _col(num), _col(den)
    rem = F.pmod(num, den)
    return F.call_function("div", num - rem, den)


def half_even_div(num, den) -> Column:
    """round(num / den) to an integer, ties to even, computed exactly (den > 0)."""
    num, den = _col(num), _col(den)
    rem = F.pmod(num, den)
    q = F.call_function("div", num - rem, den)
    twice = rem * 2
    return (F.when(twice > den, q + 1)
             .when(twice < den, q)
             .otherwise(q + F.pmod(q, F.lit(2))))


def rnd(x, digits: int) -> Column:
    """NumPy rounding: rint(x * 10^d) / 10^d, with -0.0 folded into 0.0."""
    scale = float(10 ** digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


# Decimal places of usual prices.
PRICE_SCALE = 6


def units(price, scale: int = PRICE_SCALE) -> Column:
    """A decimal price as an exact integer count of 10^-scale units (millionths by default)."""
    return F.round(_col(price) * F.lit(10 ** scale), 0).cast("bigint")


def sign_of_exact_product_minus(x: Column, factor: float, k: Column) -> Column:
    """Sign of (exact x*factor) - k for a double x, a small integer-valued factor
    and an integer-valued double k close to x*factor.

    x is split into two halves of at most 26 significant bits (Veltkamp), so
    each half times ``factor`` is exact; the first difference is exact by
    Sterbenz' lemma and the final sum keeps the sign.
    """
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    return F.signum((hi * F.lit(factor) - k) + lo * F.lit(factor))


def _correctly_rounded(x: Column, digits: int) -> Column:
    """Decimal(28 + digits, digits) holding x correctly rounded (ties to even).

    Valid for |x| < 1e12; callers route other values elsewhere.
    """
    dec = x.try_cast("decimal(30,18)")
    tie_scale = 10 ** (digits + 1)
    scaled = dec * F.lit(tie_scale).cast("decimal(6,0)")
    is_tie = (scaled == F.floor(scaled)) & (F.pmod(F.abs(scaled), F.lit(10)) == 5)
    half = F.lit(5).cast("decimal(1,0)") / F.lit(tie_scale).cast("decimal(6,0)")
    half = half.cast(f"decimal({digits + 2},{digits + 1})")
    sign = sign_of_exact_product_minus(x, float(tie_scale), scaled.cast("double"))
    at_tie = (F.when(sign > 0, dec + half)
                .when(sign < 0, dec - half)
                .otherwise(F.bround(dec, digits)))
    rounded = F.when(is_tie, at_tie).otherwise(dec)
    return F.bround(rounded, digits).cast(f"decimal({28 + digits},{digits})")


def _large_rounded(x: Column, digits: int) -> Column:
    """Decimal holding x correctly rounded (ties to even), for 1e12 <= |x| < 2**52.

    The whole part and the fraction of such a double are exact on their own, and
    the fraction has at most 13 binary and so 13 decimal places.
    """
    size = F.abs(x)
    whole = F.floor(size)
    fraction = (size - whole.cast("double")).cast("decimal(14,13)")
    value = whole.cast("decimal(17,0)") + F.bround(fraction, digits)
    return F.when(x < 0, -value).otherwise(value).cast(f"decimal({20 + digits},{digits})")


LARGE, WHOLE = 1e12, float(1 << 52)


def round_like_python(x, digits: int) -> Column:
    """Python's round(x, digits) for a double column (correctly rounded, ties to even).

    The shortest decimal text of a double rounds the same way as its exact
    binary value unless that text is itself a tie (``...5`` one place past the
    kept digits).  Only then is the exact value compared with the tie.
    Magnitudes of 2**52 and more have no fraction and stay as they are.
    """
    x = _col(x)
    result = _correctly_rounded(x, digits).cast("double") + F.lit(0.0)
    return (F.when(x.isNull(), F.lit(None).cast("double"))
             .when(F.isnan(x) | (F.abs(x) >= F.lit(WHOLE)), x)
             .when(F.abs(x) >= F.lit(LARGE), _large_rounded(x, digits).cast("double"))
             .otherwise(result))


def fixed_text(x, digits: int = 2, signed: bool = False) -> Column:
    """Text of a double with a fixed number of decimals, as Python's
    ``format(x, '.2f')`` (or ``'+.2f'`` when ``signed``) writes it."""
    x = _col(x)
    body = _correctly_rounded(x, digits).cast("string")
    # A negative value that rounds to zero keeps its minus sign ("-0.00").
    negative = (x < 0) | ((x == 0) & (F.atan2(x, F.lit(-1.0)) < 0))
    body = F.when(negative & ~body.startswith("-"), F.concat(F.lit("-"), body)).otherwise(body)
    if signed:
        body = F.when(negative, body).otherwise(F.concat(F.lit("+"), body))
    huge_text = F.format_string(("%+." if signed else "%.") + f"{digits}f", x)
    large_text = _large_rounded(x, digits).cast("string")
    if signed:
        large_text = F.when(x < 0, large_text).otherwise(F.concat(F.lit("+"), large_text))
    inf_text = F.when(x > 0, F.lit("+inf" if signed else "inf")).otherwise(F.lit("-inf"))
    nan_text = F.lit("+nan" if signed else "nan")
    return (F.when(x.isNull(), F.lit(None).cast("string"))
             .when(F.isnan(x), nan_text)
             .when(F.abs(x) == F.lit(float("inf")), inf_text)
             .when(F.abs(x) >= F.lit(WHOLE), huge_text)
             .when(F.abs(x) >= F.lit(LARGE), large_text)
             .otherwise(body))
