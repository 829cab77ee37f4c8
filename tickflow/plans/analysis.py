"""Analysis jobs over the tick store: indicators, signals and per-symbol analysis.

Every job takes a session and the folder holding the tick tables and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import analysis, signals
from tickflow.session import use_utc
from tickflow.sources import tables

DEFAULT_AS_OF = "2026-03-04T17:00:00Z"


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.stored_ticks(spark, base_dir)


def moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 7/20/50-tick means on each symbol's newest 100 ticks."""
    r = analysis.frame_rolling(_stored(spark, base_dir))
    return r.select("symbol", "timestamp", F.col("price_d").alias("price"), "ma7", "ma20", "ma50")


def rsi(spark: SparkSession, base_dir: str) -> DataFrame:
    """14-tick simple-mean RSI on each symbol's newest 100 ticks."""
    return analysis.frame_rolling(_stored(spark, base_dir)).select("symbol", "timestamp", "rsi")


def bollinger_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-tick Bollinger bands at two sample deviations on each symbol's newest 100 ticks."""
    r = analysis.frame_rolling(_stored(spark, base_dir))
    return r.select("symbol", "timestamp", "bb_mid", "bb_std", "bb_upper", "bb_lower")


def ema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recursive 12/26-span EMAs seeded at the first of each symbol's newest 100 ticks."""
    return analysis.frame_macd(_stored(spark, base_dir)).select("symbol", "timestamp", "ema12", "ema26")


def macd(spark: SparkSession, base_dir: str) -> DataFrame:
    """MACD line, 9-span signal line and histogram on each symbol's newest 100 ticks."""
    m = analysis.frame_macd(_stored(spark, base_dir))
    return m.select("symbol", "timestamp", "macd", "signal", "macd_hist")


def _crossovers(spark: SparkSession, base_dir: str, mode: str) -> DataFrame:
    m = analysis.frame_macd(_stored(spark, base_dir))
    return m.select("symbol", "timestamp", "macd", "signal", signals.crossover(mode).alias("crossover"))


def macd_crossovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """MACD position against its signal line, read as the original analyser does."""
    return _crossovers(spark, base_dir, "reference")


def macd_crossovers_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """MACD crossover classification with the previous tick's real signal value."""
    return _crossovers(spark, base_dir, "corrected")


POINT_COLUMNS = ["rsi_points", "short_points", "long_points", "macd_points", "band_points", "score"]


def _scores(spark: SparkSession, base_dir: str, mode: str) -> DataFrame:
    s = analysis.scored_frames(_stored(spark, base_dir), mode)
    return s.where(F.col("score").isNotNull()).select("symbol", "timestamp", *POINT_COLUMNS)


def signal_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five rule scores and their sum on every frame tick but each symbol's first."""
    return _scores(spark, base_dir, "reference")


def signal_score_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule scores with the real previous signal and +2 for a bullish cross."""
    return _scores(spark, base_dir, "corrected")


def signal_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short- and long-term labels and confidence per frame tick."""
    s = analysis.scored_frames(_stored(spark, base_dir), "reference")
    return s.select("symbol", "timestamp", "score", "short_term", "long_term", "confidence")


def signal_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered rule codes that fired on each frame tick but the first."""
    s = analysis.scored_frames(_stored(spark, base_dir), "reference")
    return s.where(F.col("reasons").isNotNull()).select("symbol", "timestamp", "reasons")


def analyse_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full analysis of every symbol at its newest tick (original scoring)."""
    return analysis.analyse_symbols(_stored(spark, base_dir), "reference")


def analyse_symbols_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full analysis of every symbol with the scoring slips fixed."""
    return analysis.analyse_symbols(_stored(spark, base_dir), "corrected")


def analyse_symbols_asof(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The per-symbol analysis replayed at a past instant."""
    return analysis.analyse_symbols_asof(_stored(spark, base_dir), as_of, "reference")
