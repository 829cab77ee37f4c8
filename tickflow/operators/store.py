"""The tick store: reading it as written and reducing it to current ticks.

The store is an append-only log of writes.  A write is identified by
``(batch_id, position)`` and a later write of the same ``(symbol, timestamp)``
replaces an earlier one.  Whole batches may have been written twice, so
identical rows occur.

No reduction here sends a symbol to one task.  Reductions that keep few values have a
map-side partial step; those that keep the whole store shuffle the writes by their key
first, over as many tasks as the store needs, and sort them once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.common import dealt
from tickflow.schemas import TICK_COLUMNS
from tickflow.session import materialized

KEY = ["symbol", "timestamp"]
WRITE_ORDER = ["batch_id", "position"]


def current_ticks(stored: DataFrame, columns: Sequence[str] | None = None, parts: Sequence[str] = ()) -> DataFrame:
    """One row per (symbol, timestamp): the write with the greatest (batch_id, position).

    ``columns`` limits the value columns carried through the shuffle; the
    default keeps every stored column.  Rows equal in (batch_id, position) are
    copies, so taking the maximum of (batch_id, position, values...) picks the
    winning write whole.  ``parts`` are columns that follow from the key: writes that
    already lie by symbol and them are reduced where they are.
    """
    values = [c for c in (columns if columns is not None else TICK_COLUMNS + WRITE_ORDER)
              if c not in KEY and c not in WRITE_ORDER]
    keep_order = columns is None or any(c in WRITE_ORDER for c in columns)
    winner = F.max(F.struct(*[F.col(c) for c in WRITE_ORDER + values])).alias("_w")
    reduced = stored.groupBy(*parts, *KEY).agg(winner)
    out = [F.col(k) for k in (*parts, *KEY)] + [F.col(f"_w.{c}").alias(c) for c in values]
    if keep_order:
        out += [F.col(f"_w.{c}").alias(c) for c in WRITE_ORDER]
    return reduced.select(*out)


def all_current_ticks(stored: DataFrame, columns: Sequence[str] | None = None, rows: int | None = None) -> DataFrame:
    """:func:`current_ticks` of a whole store, of ``rows`` writes, in tasks whose size doesn't grow with it."""
    return current_ticks(dealt(stored, stored.count() if rows is None else rows, *KEY), columns)


def compact_store(stored: DataFrame) -> DataFrame:
    """The store rewritten in its one-row-per-key form, all columns kept."""
    return all_current_ticks(stored).select(*TICK_COLUMNS, *WRITE_ORDER)


def write_compacted(stored: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the compacted store to ``path`` (a new folder), clustered by symbol
    and sorted by time within each file, so later reads of a symbol's history
    touch few files and arrive in order.  Readers of the compacted form get
    the same current ticks as from the full log."""
    compact = compact_store(stored)
    parted = compact.repartitionByRange(partitions, "symbol", "timestamp") if partitions \
        else compact.repartitionByRange("symbol", "timestamp")
    parted.sortWithinPartitions("symbol", "timestamp").write.mode("errorifexists").parquet(path)


def recent_hours(stored: DataFrame, n: int, usable: Column | None = None) -> DataFrame:
    """The hours that hold each symbol's newest n current ticks, at most n rows a symbol.

    Minutes with ticks are never more than instants with ticks, and fit one number per
    symbol and hour, so copies and rewrites don't matter and little is shuffled.  An hour is
    left out once later ones have n minutes with ticks.  With ``usable``, the newest n among
    the usable ticks are meant; then a minute counts if every write in it is usable.
    """
    minute = F.expr("shiftleft(1L, minute(timestamp))")
    seen = F.bit_or(minute)
    if usable is not None:
        seen = seen.bitwiseAND(F.bitwise_not(F.coalesce(F.bit_or(F.when(~usable, minute)), F.lit(0))))
    newer = Window.partitionBy("symbol").orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (stored.groupBy("symbol", hour_start(F.col("timestamp")).alias("hour")).agg(F.bit_count(seen).alias("_minutes"))
            .withColumn("_newer", F.coalesce(F.sum("_minutes").over(newer), F.lit(0))).where(F.col("_newer") < n)
            .select("symbol", "hour"))


def in_recent_hours(stored: DataFrame, n: int, usable: Column | None = None) -> DataFrame:
    """The writes in each symbol's :func:`recent_hours`.

    The table of hours is written first, so that the planner knows its size: where it is
    small it is broadcast, else both sides are shuffled by symbol and hour, which spreads a
    busy symbol over many tasks.
    """
    hours = materialized(recent_hours(stored, n, usable), "recent-hours")
    return (stored.withColumn("_hour", hour_start(F.col("timestamp")))
            .join(hours.select("symbol", F.col("hour").alias("_hour")), ["symbol", "_hour"], "left_semi").drop("_hour"))


def newest_current(stored: DataFrame, n: int = 100, columns: Sequence[str] = ("price",)) -> DataFrame:
    """The n newest current ticks of every symbol, with ``recency`` 1 = newest.

    Only :func:`recent_hours` are read in full.  Their writes are reduced to current ticks by
    an aggregation whose partial step runs map-side, so repeated writes and copies of one
    key collapse before any shuffle.  The per-symbol limit then runs once per map
    partition before the second shuffle (a partial ``WindowGroupLimit``), so
    at most n ticks per symbol and partition move there, however large a
    symbol is.
    """
    values = [c for c in columns if c not in KEY and c not in WRITE_ORDER]
    cur = current_ticks(in_recent_hours(stored, n), values)
    by_time = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())
    return (cur.withColumn("recency", F.row_number().over(by_time))
            .where(F.col("recency") <= n)
            .select(*KEY, *values, F.col("recency").cast("int").alias("recency")))


def recent_ticks(stored: DataFrame, n: int = 100) -> DataFrame:
    """Newest n current ticks per symbol with price and pct_change as doubles."""
    frame = newest_current(stored, n, ["price", "pct_change", "volume"])
    return frame.select("symbol", "timestamp",
                        F.col("price").cast("double").alias("price"),
                        F.col("pct_change").cast("double").alias("pct_change"),
                        "volume", "recency")


def requested_symbols(requests: DataFrame, column: str = "symbol") -> DataFrame:
    """Symbols as the serving tools look them up: upper-cased, never trimmed."""
    return requests.select(F.upper(F.col(column)).alias("symbol")).where(F.col("symbol").isNotNull()).distinct()


def scan_history(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Current ticks of the requested symbols, cast for analysis.

    The request list is reduced to distinct symbols and semi-joined before the
    store is de-duplicated, so only requested symbols are shuffled.
    """
    wanted = requested_symbols(requests)
    ticks = stored.join(wanted, "symbol", "left_semi")
    return current_ticks(ticks, ["price", "pct_change", "volume"]).select(
        "symbol", "timestamp",
        F.col("price").cast("double").alias("price"),
        F.col("pct_change").cast("double").alias("pct_change"),
        "volume")


def symbol_coverage(stored: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watchlist symbol: number of current ticks and first and last instant."""
    instants = stored.select(*KEY).distinct()
    per_symbol = instants.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("timestamp").alias("first_tick"),
        F.max("timestamp").alias("last_tick"))
    return (watchlist.select("symbol", "position")
            .join(per_symbol, "symbol", "left")
            .select("symbol", "position",
                    F.coalesce(F.col("ticks"), F.lit(0)).cast("bigint").alias("ticks"),
                    "first_tick", "last_tick"))


def upsert_conflicts(stored: DataFrame) -> DataFrame:
    """Keys written more than once with differing values.

    Two aggregation levels, both with partial aggregation: first per distinct
    version of a key (nulls compare equal in grouping), then per key.
    """
    value_cols = ["name", "price", "price_change", "pct_change", "volume", "date", "hour", "source"]
    writes = stored.select(*KEY, *WRITE_ORDER, *value_cols).distinct()
    versions = writes.groupBy(*KEY, *value_cols).agg(
        F.count(F.lit(1)).alias("writes"),
        F.max(F.struct(*WRITE_ORDER)).alias("last_write"))
    per_key = versions.groupBy(*KEY).agg(
        F.sum("writes").alias("writes"),
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct(F.col("last_write"), F.col("price"))).alias("_w"))
    return (per_key.where(F.col("versions") >= 2)
            .select(*KEY, F.col("writes").cast("bigint").alias("writes"),
                    F.col("versions").cast("bigint").alias("versions"),
                    F.col("_w.price").alias("final_price")))


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def hourly_bars(stored: DataFrame) -> DataFrame:
    """Hourly open, high, low, close, volume and VWAP per symbol from current ticks.

    Writes that already lie by symbol and ``hour_start`` are not shuffled again.
    """
    hours = stored if "hour_start" in stored.columns else stored.withColumn("hour_start", hour_start(F.col("timestamp")))
    cur = current_ticks(hours, ["price", "volume"], ["hour_start"]).withColumn("price", F.col("price").cast("double"))
    with_vol = F.col("volume").isNotNull()
    bars = (cur.groupBy("symbol", "hour_start")
            .agg(F.min_by("price", "timestamp").alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", "timestamp").alias("close"),
                 F.count(F.lit(1)).alias("ticks"),
                 F.sum("volume").alias("_vol"),
                 F.sum(F.when(with_vol, F.col("price") * F.col("volume"))).alias("_pv")))
    return bars.select(
        "symbol", "hour_start", "open", "high", "low", "close",
        F.col("ticks").cast("bigint").alias("ticks"),
        F.coalesce(F.col("_vol"), F.lit(0)).cast("bigint").alias("volume"),
        F.when(F.coalesce(F.col("_vol"), F.lit(0)) != 0, F.col("_pv") / F.col("_vol")).alias("vwap"))


def anomaly_counts_by_hour(stored: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Per symbol and UTC hour: current ticks and those moving more than threshold percent."""
    cur = all_current_ticks(stored, ["pct_change"])
    moved = F.abs(F.col("pct_change")) > F.lit(threshold).cast("decimal(38,18)")
    return (cur.withColumn("hour_start", hour_start(F.col("timestamp")))
            .groupBy("symbol", "hour_start")
            .agg(F.count(F.lit(1)).alias("ticks"), F.count_if(moved).alias("anomalies"))
            .select("symbol", "hour_start", F.col("ticks").cast("bigint"),
                    F.col("anomalies").cast("bigint")))


def volume_quantiles(stored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of tick volume per symbol.

    ``percentile_approx`` merges per-partition sketches, so the hot symbol's
    volumes are summarised map-side; rank error is at most 1/accuracy.
    """
    cur = all_current_ticks(stored, ["volume"]).where(F.col("volume").isNotNull())
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    return (cur.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", F.col("n").cast("bigint"),
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))
