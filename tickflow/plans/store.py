"""Jobs over the tick store as written: current view, audits and hourly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import correlation, store
from tickflow.session import use_utc
from tickflow.sources import tables


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.stored_ticks(spark, base_dir)


def current_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store reduced to its last write per (symbol, timestamp), all columns kept."""
    return store.compact_store(_stored(spark, base_dir))


def recent_ticks(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The newest n current ticks of every symbol."""
    return store.recent_ticks(_stored(spark, base_dir), n)


def scan_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored history of the watchlist symbols (upper-cased as requested), cast for analysis."""
    return store.scan_history(_stored(spark, base_dir), tables.watchlist(spark, base_dir))


def symbol_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tick count and first and last instant of every watchlist symbol."""
    return store.symbol_coverage(_stored(spark, base_dir), tables.watchlist(spark, base_dir))


def upsert_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys written more than once with differing values."""
    return store.upsert_conflicts(_stored(spark, base_dir))


def hourly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly OHLC, volume and VWAP per symbol."""
    return store.hourly_bars(_stored(spark, base_dir))


def anomaly_counts_by_hour(spark: SparkSession, base_dir: str, threshold: float = 1.0) -> DataFrame:
    """Per symbol and UTC hour: ticks and ticks moving more than the threshold."""
    return store.anomaly_counts_by_hour(_stored(spark, base_dir), threshold)


def volume_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of volume per symbol."""
    return store.volume_quantiles(_stored(spark, base_dir))


def correlated_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely the hourly prices of every two listed symbols move together."""
    return correlation.correlated_symbols(store.hourly_bars(_stored(spark, base_dir)), tables.instruments(spark, base_dir))
