"""Serving jobs: the watchlist analysis, rankings, exports and tool lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import overview, serving
from tickflow.session import use_utc
from tickflow.sources import tables

RANK_COLUMNS = ["rank", "symbol", "position", "status", "short_term", "long_term", "confidence"]
TIMEFRAME_COLUMNS = ["rank", "symbol", "position", "short_term", "long_term", "confidence"]


def _universe(spark: SparkSession, base_dir: str, mode: str = "reference") -> DataFrame:
    use_utc(spark)
    return serving.analyse_universe(tables.stored_ticks(spark, base_dir),
                                    tables.watchlist(spark, base_dir), mode)


def analyse_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One analysis row per watchlist symbol, NO DATA where a listed symbol has no ticks."""
    return _universe(spark, base_dir)


def rank_by_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watchlist analyses ranked by confidence, ties in watchlist order."""
    return serving.rank_by_confidence(_universe(spark, base_dir)).select(*RANK_COLUMNS)


def rank_by_timeframe(spark: SparkSession, base_dir: str, timeframe: str | None = "short_term") -> DataFrame:
    """The confidence ranking re-ordered by a timeframe's label, original label list."""
    ranked = serving.rank_by_timeframe(_universe(spark, base_dir), timeframe, "reference")
    return ranked.select(*TIMEFRAME_COLUMNS)


def rank_by_timeframe_corrected(spark: SparkSession, base_dir: str,
                                timeframe: str | None = "short_term") -> DataFrame:
    """Directional ranking STRONG BUY .. STRONG SELL over corrected analyses."""
    ranked = serving.rank_by_timeframe(_universe(spark, base_dir, "corrected"), timeframe, "corrected")
    return ranked.select(*TIMEFRAME_COLUMNS)


def top_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest-confidence watchlist symbol that has data."""
    return serving.top_pick(serving.rank_by_confidence(_universe(spark, base_dir)))


def results_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each watchlist analysis as a JSON document."""
    return serving.results_to_json(_universe(spark, base_dir))


def latest_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to every live-price request."""
    use_utc(spark)
    return serving.latest_price(tables.tool_calls(spark, base_dir), tables.stored_ticks(spark, base_dir))


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to every price-history request."""
    use_utc(spark)
    return serving.price_history(tables.tool_calls(spark, base_dir), tables.stored_ticks(spark, base_dir))


def serve_tool_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The JSON reply to every logged tool request."""
    use_utc(spark)
    return serving.serve_tool_calls(tables.tool_calls(spark, base_dir), tables.stored_ticks(spark, base_dir),
                                    tables.watchlist(spark, base_dir))


def rank_by_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The watchlist ranked by recent volatility and drawdown, riskiest first."""
    use_utc(spark)
    return overview.rank_by_risk(tables.stored_ticks(spark, base_dir), tables.watchlist(spark, base_dir))


def market_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's table: price, day's move, range, volume, anomalies and signal of every watchlist symbol."""
    return overview.market_overview(tables.stored_ticks(spark, base_dir), _universe(spark, base_dir),
                                    tables.watchlist(spark, base_dir), tables.instruments(spark, base_dir))
