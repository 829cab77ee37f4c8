"""Buy/hold/sell signals from the rounded indicators.

Five rule groups score each tick against its predecessor; the sum maps to a
short-term and a long-term label and a confidence.  Two modes exist:

* ``"reference"`` scores exactly as the original analyser does, including two
  slips in its MACD rule: the previous signal line is read from a column that
  does not exist (so it is always 0) and the bullish crossover adds nothing.
  Its lowest short-term label is spelled ``STRING SELL``.
* ``"corrected"`` uses the previous tick's real signal line, scores a bullish
  crossover +2 and spells ``STRONG SELL``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODES = ("reference", "corrected")

# Reason codes, in the order the rules are evaluated.
RSI_OVERSOLD, RSI_OVERBOUGHT, RSI_NEUTRAL = "RSI_OVERSOLD", "RSI_OVERBOUGHT", "RSI_NEUTRAL"
SHORT_TREND_UP, SHORT_TREND_DOWN = "SHORT_TREND_UP", "SHORT_TREND_DOWN"
LONG_TREND_UP, LONG_TREND_DOWN = "LONG_TREND_UP", "LONG_TREND_DOWN"
MACD_CROSS_UP, MACD_CROSS_DOWN, MACD_ABOVE, MACD_BELOW = "MACD_CROSS_UP", "MACD_CROSS_DOWN", "MACD_ABOVE", "MACD_BELOW"
AT_LOWER_BAND, AT_UPPER_BAND = "AT_LOWER_BAND", "AT_UPPER_BAND"

# Label spellings. The original analyser spells its lowest label "STRING SELL".
REFERENCE_STRONG_SELL = "STRING SELL"
STRONG_SELL, SELL, HOLD, BUY, STRONG_BUY = "STRONG SELL", "SELL", "HOLD", "BUY", "STRONG BUY"
INSUFFICIENT = "INSUFFICIENT DATA"
NO_DATA = "NO DATA"


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def _prev_signal(mode: str) -> Column:
    return F.col("prev_signal") if mode == "corrected" else F.lit(0.0)


def crossover(mode: str = "reference") -> Column:
    """BULLISH_CROSS / BEARISH_CROSS / ABOVE / BELOW against the previous tick."""
    _check_mode(mode)
    macd, sig, pm, ps = F.col("macd"), F.col("signal"), F.col("prev_macd"), _prev_signal(mode)
    return (F.when(F.col("prev_macd").isNull(), F.lit(None).cast("string"))
             .when((macd > sig) & (pm <= ps), "BULLISH_CROSS")
             .when((macd < sig) & (pm >= ps), "BEARISH_CROSS")
             .when(macd > sig, "ABOVE")
             .otherwise("BELOW"))


def with_scores(df: DataFrame, mode: str = "reference") -> DataFrame:
    """Add rsi_points, short_points, long_points, macd_points, band_points and score.

    Expects price (double ``price_d``), ma7, ma20, ma50, rsi, macd, signal,
    prev_macd, prev_signal, bb_lower and bb_upper.  Rows without a previous
    tick (``prev_macd`` null) get null scores.
    """
    _check_mode(mode)
    p = F.col("price_d")
    ma7, ma20, ma50, rsi = F.col("ma7"), F.col("ma20"), F.col("ma50"), F.col("rsi")
    macd, sig, pm, ps = F.col("macd"), F.col("signal"), F.col("prev_macd"), _prev_signal(mode)
    bull = 2 if mode == "corrected" else 0
    has_prev = F.col("prev_macd").isNotNull()
    pts = {
        "rsi_points": F.when(rsi < 30, 2).when(rsi > 70, -2).otherwise(0),
        "short_points": F.when((p > ma7) & (ma7 > ma20), 2).when((p < ma7) & (ma7 < ma20), -2).otherwise(0),
        "long_points": F.when(ma7 > ma50, 1).when(ma7 < ma50, -1).otherwise(0),
        "macd_points": (F.when((macd > sig) & (pm <= ps), bull)
                         .when((macd < sig) & (pm >= ps), -2)
                         .when(macd > sig, 1).otherwise(-1)),
        "band_points": F.when(p <= F.col("bb_lower"), 1).when(p >= F.col("bb_upper"), -1).otherwise(0),
    }
    out = df.withColumns({k: F.when(has_prev, v).cast("int") for k, v in pts.items()})
    total = sum((F.col(k) for k in pts), F.lit(0))
    return out.withColumn("score", total.cast("int"))


def with_reasons(df: DataFrame, mode: str = "reference") -> DataFrame:
    """Add ``reasons``: the codes of the rules that fired, in rule order (2 to 5)."""
    _check_mode(mode)
    p = F.col("price_d")
    ma7, ma20, ma50, rsi = F.col("ma7"), F.col("ma20"), F.col("ma50"), F.col("rsi")
    macd, sig, pm, ps = F.col("macd"), F.col("signal"), F.col("prev_macd"), _prev_signal(mode)
    codes = F.array(
        F.when(rsi < 30, RSI_OVERSOLD).when(rsi > 70, RSI_OVERBOUGHT).otherwise(RSI_NEUTRAL),
        F.when((p > ma7) & (ma7 > ma20), SHORT_TREND_UP).when((p < ma7) & (ma7 < ma20), SHORT_TREND_DOWN),
        F.when(ma7 > ma50, LONG_TREND_UP).when(ma7 < ma50, LONG_TREND_DOWN),
        (F.when((macd > sig) & (pm <= ps), MACD_CROSS_UP)
          .when((macd < sig) & (pm >= ps), MACD_CROSS_DOWN)
          .when(macd > sig, MACD_ABOVE).otherwise(MACD_BELOW)),
        F.when(p <= F.col("bb_lower"), AT_LOWER_BAND).when(p >= F.col("bb_upper"), AT_UPPER_BAND),
    )
    return df.withColumn("reasons", F.when(F.col("prev_macd").isNotNull(), F.array_compact(codes)))


def short_term_label(score: Column, mode: str = "reference") -> Column:
    lowest = STRONG_SELL if mode == "corrected" else REFERENCE_STRONG_SELL
    return (F.when(score <= -3, lowest).when(score <= -1, SELL).when(score == 0, HOLD)
             .when(score <= 2, BUY).otherwise(STRONG_BUY))


def long_term_label(score: Column) -> Column:
    return F.when(score <= -2, SELL).when(score >= 4, BUY).otherwise(HOLD)


def confidence(score: Column) -> Column:
    return F.least(F.lit(100), F.abs(score) * 20).cast("int")


def with_labels(df: DataFrame, mode: str = "reference") -> DataFrame:
    """Add short_term, long_term and confidence; a tick without a predecessor
    is INSUFFICIENT DATA with confidence 0."""
    _check_mode(mode)
    s = F.col("score")
    has = s.isNotNull()
    return df.withColumns({
        "short_term": F.when(has, short_term_label(s, mode)).otherwise(INSUFFICIENT),
        "long_term": F.when(has, long_term_label(s)).otherwise(INSUFFICIENT),
        "confidence": F.when(has, confidence(s)).otherwise(F.lit(0)).cast("int"),
    })


def analysis_rows(scored: DataFrame) -> DataFrame:
    """The per-symbol analysis at each symbol's newest frame tick.

    ``scored`` is a frame with indicators, scores, labels and reasons plus
    ``recency`` (1 = newest) and ``frame_size``.
    """
    newest = scored.where(F.col("recency") == 1)
    ok = F.col("frame_size") >= 2
    rsi_1dp = F.expr("bround(CAST(rsi_h AS DECIMAL(20,0)) / 100, 1)").cast("double")
    return newest.select(
        "symbol",
        F.when(ok, F.lit("OK")).otherwise(INSUFFICIENT).alias("status"),
        F.lit(None).cast("string").alias("error"),
        F.col("frame_size").cast("bigint").alias("data_points"),
        F.col("price_d").alias("latest_price"),
        F.when(ok, F.col("short_term")).otherwise(INSUFFICIENT).alias("short_term"),
        F.when(ok, F.col("long_term")).otherwise(INSUFFICIENT).alias("long_term"),
        F.when(ok, F.col("confidence")).otherwise(F.lit(0)).cast("int").alias("confidence"),
        F.when(ok, F.col("score")).cast("int").alias("score"),
        F.when(ok, rsi_1dp).alias("rsi"),
        F.when(ok, F.col("macd")).alias("macd"),
        F.when(ok, F.col("ma7")).alias("ma7"),
        F.when(ok, F.col("ma20")).alias("ma20"),
        F.when(ok, F.col("ma50")).alias("ma50"),
        F.when(ok, F.col("reasons")).otherwise(F.array().cast("array<string>")).alias("reasons"),
    )
