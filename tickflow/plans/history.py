"""Whole-history indicator and signal jobs over the tick store."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import backtest, history, trading
from tickflow.session import materialized, use_utc
from tickflow.sources import tables


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.stored_ticks(spark, base_dir)


def moving_averages_full_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 7/20/50-tick means on every tick of every symbol's history."""
    r = history.rolling_history(_stored(spark, base_dir))
    return r.select("symbol", "timestamp", r.price_d.alias("price"), "ma7", "ma20", "ma50")


def rsi_full_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """14-tick simple-mean RSI on every tick of every symbol's history."""
    return history.rolling_history(_stored(spark, base_dir)).select("symbol", "timestamp", "rsi")


def bollinger_full_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-tick Bollinger bands on every tick of every symbol's history."""
    r = history.rolling_history(_stored(spark, base_dir))
    return r.select("symbol", "timestamp", "bb_mid", "bb_std", "bb_upper", "bb_lower")


def ema_full_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact recursive 12/26-span EMAs seeded at each symbol's first tick."""
    return history.macd_history(_stored(spark, base_dir)).select("symbol", "timestamp", "ema12", "ema26")


def macd_full_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """MACD, signal and histogram on every tick of every symbol's history."""
    m = history.macd_history(_stored(spark, base_dir))
    return m.select("symbol", "timestamp", "macd", "signal", "macd_hist")


def signal_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and labels at every tick of every symbol's whole history."""
    tl = history.signal_timeline(_stored(spark, base_dir))
    return tl.select("symbol", "timestamp", tl.price_d.alias("price"), "score",
                     "short_term", "long_term", "confidence")


def signal_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks where a symbol's short-term label changes."""
    return history.signal_changes(_stored(spark, base_dir))


def volume_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tick's volume scored against its symbol's trailing volume."""
    return history.volume_signal(_stored(spark, base_dir))


def signal_backtest(spark: SparkSession, base_dir: str, horizon_micros: int = backtest.DAY_MICROS) -> DataFrame:
    """Per short-term label, how often and how far prices rose or fell over the next day."""
    timeline = history.signal_timeline(_stored(spark, base_dir))
    label = F.when(F.col("score").isNotNull(), F.col("short_term")).alias("short_term")
    # Read twice: by the signals and by the table of the buckets' first ticks.
    ticks = materialized(timeline.select("symbol", "timestamp", F.col("price_d").alias("price"), label), "signals")
    return backtest.label_returns(backtest.with_exits(ticks, horizon_micros))


# Signals that closed before this instant choose the rules, later ones confirm them.
SPLIT = datetime(2026, 3, 5, tzinfo=timezone.utc)


def tune_signal_rules(spark: SparkSession, base_dir: str, split: datetime = SPLIT,
                      horizon_micros: int = backtest.DAY_MICROS) -> DataFrame:
    """Which RSI bounds and buying threshold picked the best rises early on, and how they did later."""
    timeline = history.signal_timeline(_stored(spark, base_dir))
    rules = F.when(F.col("score").isNotNull(), F.struct("rsi", (F.col("score") - F.col("rsi_points")).alias("other")))
    ticks = materialized(timeline.select("symbol", "timestamp", F.col("price_d").alias("price"), rules.alias("rules")), "rules")
    return backtest.tune_rules(backtest.with_exits(ticks, horizon_micros, signal_column="rules"), split)


def simulate_trading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gain of following the short-term advice with play money, and of holding, per symbol."""
    return trading.simulate(history.signal_timeline(_stored(spark, base_dir)))
