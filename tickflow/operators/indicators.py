"""Technical indicators over per-symbol price series.

All frames count rows, not time, and a partial frame near the start of a
series still yields a value.  Rolling means, RSI and Bollinger bands are
computed from exact sums of all digits of the stored prices, so their rounded
values never depend on floating summation order, and a price far off the others
changes the frames that hold it only:

* ``maN``  -- mean of the last N prices, rounded half-even to a cent;
* ``rsi``  -- 100 * G / (G + L) for the summed gains G and losses L of the last
  ``period`` moves (the means' common divisor cancels), rounded half-even to
  hundredths, 50 when there is no loss;
* Bollinger -- the rounded mean and the rounded sample deviation (the exact
  square root of an exact rational, rounded half-even), bands at two
  deviations.

Where a frame holds a price of 10^10 or more, or one with over six decimals, its RSI
and deviation are rounded from a double that is right to its last digits.

The recursive EMA has no window-function form.  For a frame of at most a few
hundred ticks it is a left fold over the frame's sorted array (``aggregate``),
run where the frame already sits after its shuffle.  Whole histories use the
chunked formulation in :mod:`tickflow.operators.series`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import parts
from tickflow.functions.numeric import PRICE_SCALE, floor_div, half_even_div, rnd, units
from tickflow.session import materialized

MA_PERIODS = (7, 20, 50)
RSI_PERIOD = 14
BOLLINGER_PERIOD = 20
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9


def _trailing(w: Window, n: int) -> Window:
    return w.rowsBetween(-(n - 1), 0)


def _exact_sqrt_ratio(num: Column, den: Column) -> Column:
    """round(sqrt(num / den)) half-even: a floating estimate is corrected to the exact integer
    square root and the half is decided by integer comparison."""
    n, d = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    q0 = F.floor(F.sqrt(n.cast("double") / d.cast("double"))).cast("decimal(38,0)")
    q = (F.when((q0 + 1) * (q0 + 1) * d <= n, q0 + 1)
         .when(q0 * q0 * d > n, q0 - 1).otherwise(q0))
    h, four = (q * 2 + 1) * (q * 2 + 1) * d, n * 4   # compare sqrt(num/den) with q + 1/2
    return F.when(four > h, q + 1).when(four < h, q).otherwise(q + F.pmod(q, F.lit(2))).cast("bigint")


def with_rounded_sqrt_ratio(df: DataFrame, num: str, den: str, out: str) -> DataFrame:
    """Add ``out`` = round(sqrt(num / den)) half-even, exactly, for whole-number
    columns num >= 0 and den > 0.

    The double's root rounds the same way unless it lies next to a half, closer than its own
    error; only then are whole numbers compared.
    """
    df = df.withColumn("_est", F.sqrt(F.col(num).cast("double") / F.col(den).cast("double")))
    est = F.col("_est")
    unsure = F.abs(est - F.floor(est) - 0.5) <= est * 1e-14
    return df.withColumn(out, F.when(unsure, parts.rarely(_exact_sqrt_ratio, F.col(num), F.col(den)))
                         .otherwise(F.rint(est).cast("bigint"))).drop("_est")


# Below this sum of moves, the double nearest to a share in ten thousandths is a half only if the share is.
_SURE_MOVES = 10 ** 11


def _exact_share(gain: Column, loss: Column) -> Column:
    gain, loss = gain.cast("decimal(24,0)"), loss.cast("decimal(24,0)")
    return half_even_div(gain * 10000, gain + loss).cast("bigint")


def rounded_share(gain: Column, loss: Column) -> Column:
    """gain / (gain + loss) in ten thousandths, rounded half-even, exactly; a half without a loss."""
    return (F.when(loss == 0, 5000)
            .when(gain + loss < _SURE_MOVES, F.rint(gain * 10000.0 / (gain + loss)).cast("bigint"))
            .otherwise(parts.rarely(_exact_share, gain, loss)))


# Running totals of a whole chunk fit a long when prices and moves are summed in two parts.
_PART = 10 ** 8


def _two_parts(value: Column) -> tuple[Column, Column]:
    return floor_div(value, F.lit(_PART)), F.pmod(value, F.lit(_PART))


def with_rolling_sums(df: DataFrame, u: Column, w: Window) -> DataFrame:
    """Add the raw window sums every rolling indicator is derived from (``RAW_COLUMNS``).

    Each is materialised once as a column; the exact rounding is applied in a
    later projection, so every window aggregate is computed a single time.
    """
    means = sorted({*MA_PERIODS, BOLLINGER_PERIOD})
    staged = df.withColumn("_u", u)
    u = F.col("_u")
    move = F.coalesce(u - F.lag(u).over(w), F.lit(0))
    staged = staged.withColumn("_move", move)
    wide, periods = u.cast("decimal(19,0)"), {"s": means, "gain": [RSI_PERIOD], "loss": [RSI_PERIOD]}
    sides = {"s": F.coalesce(u, F.lit(0)), "gain": F.greatest("_move", F.lit(0)), "loss": F.greatest(-F.col("_move"), F.lit(0))}
    sums = {f"_{name}_{part}": (value, periods[name])
            for name, side in sides.items() for part, value in zip(("high", "low"), _two_parts(side))}
    sums |= {"_c": (F.when(u.isNotNull(), 1).otherwise(0).cast("bigint"), means),
             "_q": (F.coalesce(wide * wide, F.lit(0)), [BOLLINGER_PERIOD])}
    summed = with_trailing_sums(staged, w, sums)
    whole = lambda name, n: F.col(f"_{name}_high_{n}") * _PART + F.col(f"_{name}_low_{n}")
    some = lambda n, value: F.when(F.col(f"_c_{n}") > 0, value)  # frames of nulls only have no sum
    return summed.select(
        *df.columns, *[some(n, whole("s", n)).alias(f"_s{n}") for n in means], *[F.col(f"_c_{n}").alias(f"_c{n}") for n in means],
        some(BOLLINGER_PERIOD, F.col(f"_q_{BOLLINGER_PERIOD}")).alias("_q"),
        whole("gain", RSI_PERIOD).alias("_gain"), whole("loss", RSI_PERIOD).alias("_loss"))


def with_rolling_values(raw: DataFrame, scale: int = PRICE_SCALE) -> DataFrame:
    """Add ma7, ma20, ma50, rsi (and rsi_h in hundredths) and the Bollinger
    columns from the raw sums of :func:`with_rolling_sums`."""
    # Results are in cents, sums in finer units.
    unit, cent = 100.0, 10 ** (scale - 2)
    n = BOLLINGER_PERIOD
    rows = F.col(f"_c{n}")
    cnt = rows.cast("decimal(38,0)")
    s = F.col(f"_s{n}").cast("decimal(38,0)")
    staged = raw.withColumns({
        **{f"_m{k}": half_even_div(F.col(f"_s{k}"), F.col(f"_c{k}") * cent) for k in sorted(set(MA_PERIODS) | {n})},
        "rsi_h": rounded_share(F.col("_gain"), F.col("_loss")),
        "_vnum": cnt * F.col("_q").cast("decimal(38,0)") - s * s,   # n * sum(x^2) - sum(x)^2
        # sample variance = num / den; one-value windows use den 1 and report 0
        "_vden": F.when(rows > 1, rows * (rows - 1) * (cent * cent)).otherwise(1),
    })
    staged = with_rounded_sqrt_ratio(staged, "_vnum", "_vden", "_root")
    std = F.when(F.col(f"_c{n}") <= 1, F.lit(0)).otherwise(F.col("_root")).cast("bigint")
    staged = staged.withColumn("_std", std)
    mid, sd = F.col(f"_m{n}"), F.col("_std")
    out = staged.withColumns({
        **{f"ma{k}": F.col(f"_m{k}") / F.lit(unit) for k in MA_PERIODS},
        "rsi": F.col("rsi_h") / F.lit(100.0),
        "bb_mid": mid / F.lit(unit),
        "bb_std": sd / F.lit(unit),
        "bb_upper": (mid + sd * 2) / F.lit(unit),
        "bb_lower": (mid - sd * 2) / F.lit(unit),
    })
    return out.drop(*[f"_m{k}" for k in sorted(set(MA_PERIODS) | {n})], "_vnum", "_vden", "_root", "_std")


RAW_COLUMNS = ([f"_s{n}" for n in sorted(set(MA_PERIODS) | {BOLLINGER_PERIOD})]
               + [f"_c{n}" for n in sorted(set(MA_PERIODS) | {BOLLINGER_PERIOD})]
               + ["_q", "_gain", "_loss"])


def _with_usual_prices(df: DataFrame, partition: Sequence[str], order: str) -> DataFrame:
    """The rolling indicators from prices in whole millionths."""
    w = Window.partitionBy(*partition).orderBy(order)
    return with_rolling_values(with_rolling_sums(df, units(F.col("price")), w)).drop(*RAW_COLUMNS)


def with_trailing_sums(df: DataFrame, w: Window, sums: dict[str, tuple[Column, Sequence[int]]]) -> DataFrame:
    """Add ``<name>_<n>``, the sum over the last n rows, for each ``{name: (whole number, ns)}``.

    It is the running total less that of n rows before, so its cost doesn't depend on n;
    whole numbers don't lose digits on the way.
    """
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    totals = df.withColumns({f"_{name}": F.sum(value).over(running) for name, (value, _) in sums.items()})
    return totals.withColumns({
        f"{name}_{n}": F.col(f"_{name}") - F.coalesce(F.lag(f"_{name}", n).over(w), F.lit(0))
        for name, (_, ns) in sums.items() for n in ns}).drop(*[f"_{name}" for name in sums])


def _with_any_prices(df: DataFrame, partition: Sequence[str], order: str) -> DataFrame:
    """The rolling indicators from prices in parts (see :mod:`tickflow.functions.parts`)."""
    w = Window.partitionBy(*partition).orderBy(order)
    means = sorted({*MA_PERIODS, BOLLINGER_PERIOD})
    three, five = range(3), range(5)
    cols = lambda name, count, n: [F.col(f"_{name}{i}_{n}") for i in count]
    # Moves against the row before; the first row of a series has none.
    now = df.withColumns({f"_p{i}": p for i, p in enumerate(parts.price_parts(F.col("price")))})
    now = now.withColumns({f"_d{i}": F.col(f"_p{i}") - F.lag(f"_p{i}").over(w) for i in three}
                          | {"_up": F.col("price") > F.lag("price").over(w), "_row": F.row_number().over(w)})
    moved = lambda up, i: F.when(F.col("_up") == up, F.col(f"_d{i}")).otherwise(0)
    squares = parts.squared([F.col(f"_p{i}") for i in three])
    summed = with_trailing_sums(now, w, {
        **{f"_s{i}": (F.col(f"_p{i}"), means) for i in three}, **{f"_q{i}": (squares[i], [BOLLINGER_PERIOD]) for i in five},
        **{f"_g{i}": (moved(True, i), [RSI_PERIOD]) for i in three}, **{f"_l{i}": (-moved(False, i), [RSI_PERIOD]) for i in three}})
    gain, loss = cols("g", three, RSI_PERIOD), cols("l", three, RSI_PERIOD)
    count = lambda n: F.least(F.lit(n), "_row").cast("bigint")
    n = BOLLINGER_PERIOD
    total, squared, rows = cols("s", three, n), cols("q", five, n), count(n)
    usual = parts.only_middle(squared) & (rows > 1)
    staged = summed.withColumns({
        **{f"_m{k}": parts.mean(cols("s", three, k), count(k)) for k in means},
        "rsi_h": parts.share(gain, loss),
        # Sample variance in cents for usual prices: n * sum(x^2) - sum(x)^2 by n * (n - 1).
        "_vnum": F.when(usual, rows * squared[2] - (total[1].cast("decimal(19,0)") * total[1]).cast(parts.WIDE)).otherwise(0),
        "_vden": F.when(usual, rows * (rows - 1) * 1_000_000).otherwise(1),
        "_wide": F.when(~parts.only_middle(squared) & (rows > 1), parts.spread(squared, total, rows)),
    })
    staged = with_rounded_sqrt_ratio(staged, "_vnum", "_vden", "_root")
    staged = staged.withColumn("bb_std", F.coalesce("_wide", F.col("_root").cast("bigint") / 100.0))
    mid, std = F.col(f"_m{n}"), F.col("bb_std")
    out = staged.withColumns({
        **{f"ma{k}": F.col(f"_m{k}") for k in MA_PERIODS}, "rsi": F.col("rsi_h") / 100.0, "bb_mid": mid,
        "bb_upper": rnd(mid + std * 2, 2), "bb_lower": rnd(mid - std * 2, 2)})
    return out.select(*df.columns, *[f"ma{k}" for k in MA_PERIODS], "rsi", "rsi_h", "bb_mid", "bb_std", "bb_upper", "bb_lower")


def unusual_symbols(stored: DataFrame) -> DataFrame:
    """The symbols with any price of 10^10 or more or with over six decimals, written once."""
    price = F.col("price")
    return materialized(stored.where((F.abs(price) >= 10 ** 10) | (price != F.round(price, 6))).select("symbol").distinct(),
                        "unusual-symbols")


def with_rolling_indicators(df: DataFrame, partition: Sequence[str], order: str, unusual: DataFrame) -> DataFrame:
    """Add ma7, ma20, ma50, rsi, bb_mid, bb_std, bb_upper, bb_lower (doubles)
    plus ``rsi_h`` (RSI in integer hundredths) to a series DataFrame.

    The ``unusual`` symbols, few if any, are computed apart, with sums that take every storable price.
    """
    if unusual.isEmpty():
        return _with_usual_prices(df, partition, order)
    usual = _with_usual_prices(df.join(unusual, "symbol", "left_anti"), partition, order)
    return usual.unionByName(_with_any_prices(df.join(unusual, "symbol", "left_semi"), partition, order))


# ---------------------------------------------------------------------------
# Frame EMA / MACD as a fold over each symbol's sorted frame array.

def _dbl(v: float) -> str:
    return f"CAST({v!r} AS DOUBLE)"


def _rnd_sql(expr: str, digits: int) -> str:
    scale = float(10 ** digits)
    return f"(rint(({expr}) * {_dbl(scale)}) / {_dbl(scale)} + CAST(0.0 AS DOUBLE))"


def _let(value_sql: str, name: str, body_sql: str) -> str:
    """Bind ``value_sql`` to ``name`` inside ``body_sql`` (evaluated once)."""
    return f"transform(array({value_sql}), {name} -> {body_sql})[0]"


def _ema_step_sql(prev: str, x: str, span: int) -> str:
    a = 2.0 / (span + 1)
    return (f"CASE WHEN {prev} IS NULL THEN {x} WHEN {x} = {prev} THEN {prev} "
            f"ELSE {_dbl(1.0 - a)} * {prev} + {_dbl(a)} * {x} END")


def macd_fold_sql(rows: str) -> str:
    """One left fold over a sorted array of rows (fields ``_t``, ``_p``) that
    emits, per row, ema12, ema26, macd, the unrounded signal state and the
    previous row's macd and signal state.

    The accumulator is the output array itself; each step reads only its last
    element, and intermediate values are bound once (``_let``), so a frame of
    n rows costs O(n) evaluations plus the array appends.
    """
    last = "try_element_at(acc, -1)"
    out_type = ("ARRAY<STRUCT<r: STRUCT<_t: TIMESTAMP, _p: DOUBLE>, ema12: DOUBLE, ema26: DOUBLE, "
                "macd: DOUBLE, sig_state: DOUBLE, prev_macd: DOUBLE, prev_sig_state: DOUBLE>>")
    final = ("named_struct('r', named_struct('_t', v.x._t, '_p', v.x._p), 'ema12', v.e12, 'ema26', v.e26, "
             "'macd', v.m, 'sig_state', "
             + _ema_step_sql("v.p.sig_state", "v.m", MACD_SIGNAL)
             + ", 'prev_macd', v.p.macd, 'prev_sig_state', v.p.sig_state)")
    with_macd = _let(f"named_struct('p', u.p, 'x', u.x, 'e12', u.e12, 'e26', u.e26, 'm', {_rnd_sql('u.e12 - u.e26', 4)})",
                     "v", final)
    with_emas = _let("named_struct('p', s.p, 'x', s.x, "
                     f"'e12', {_ema_step_sql('s.p.ema12', 's.x._p', MACD_FAST)}, "
                     f"'e26', {_ema_step_sql('s.p.ema26', 's.x._p', MACD_SLOW)})",
                     "u", with_macd)
    step = _let(f"named_struct('p', {last}, 'x', named_struct('_t', x._t, '_p', x._p))", "s", with_emas)
    return f"aggregate({rows}, CAST(array() AS {out_type}), (acc, x) -> concat(acc, array({step})))"


def with_frame_macd(frame: DataFrame, value_cols: Sequence[str], price: str = "price_d",
                    order: str = "timestamp") -> DataFrame:
    """Add ema12, ema26, macd, signal, macd_hist, prev_macd and prev_signal.

    ``frame`` holds one bounded series per symbol (such as its newest 100
    ticks).  The series is gathered per symbol, folded in time order and
    exploded back, then joined to the other columns positionally through the
    sorted row array; the grouping reuses the frame's symbol partitioning, so
    no extra exchange of the ticks is needed.
    """
    keep = [c for c in value_cols if c not in ("symbol", order, price)]
    row = F.struct(F.col(order).alias("_t"), F.col(price).alias("_p"),
                   F.struct(*[F.col(c) for c in keep]).alias("_v"))
    grouped = frame.groupBy("symbol").agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    folded = grouped.select("symbol", "_rows", F.expr(macd_fold_sql("_rows")).alias("_f"))
    pairs = folded.select("symbol", F.size("_rows").alias("frame_size"),
                          F.explode(F.arrays_zip(F.col("_rows").alias("a"), F.col("_f").alias("b"))).alias("_x"))
    flat = pairs.select(
        "symbol",
        F.col("_x.a._t").alias(order), F.col("_x.a._p").alias(price),
        *[F.col(f"_x.a._v.{c}").alias(c) for c in keep],
        F.col("_x.b.ema12").alias("ema12"), F.col("_x.b.ema26").alias("ema26"),
        F.col("_x.b.macd").alias("macd"),
        rnd(F.col("_x.b.sig_state"), 4).alias("signal"),
        F.col("_x.b.prev_macd").alias("prev_macd"),
        rnd(F.col("_x.b.prev_sig_state"), 4).alias("prev_signal"),
        F.col("frame_size").cast("bigint").alias("frame_size"))
    return flat.withColumn("macd_hist", rnd(F.col("macd") - F.col("signal"), 4))


def frame_series(frame: DataFrame) -> DataFrame:
    """The price as a double, which the recursive indicators start from."""
    return frame.withColumn("price_d", F.col("price").cast("double"))
