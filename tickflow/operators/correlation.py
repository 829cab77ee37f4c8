"""How closely the prices of every two symbols move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import materialized

# Symbols of a block; a task compares two blocks.
BLOCK_SYMBOLS = 64
HOUR_SECONDS = 3600
# Quotients of equal prices can differ by their rounding.
ROUNDING = 1e-15


def hourly_returns(bars: DataFrame) -> DataFrame:
    """symbol, hour (since 1970) and the change of the close since exactly one hour earlier, as a part of it."""
    closes = bars.select("symbol", F.expr(f"unix_seconds(hour_start) div {HOUR_SECONDS}").alias("hour"), "close")
    earlier = closes.where("close != 0").select("symbol", (F.col("hour") + 1).alias("hour"), F.col("close").alias("_before"))
    return closes.join(earlier, ["symbol", "hour"]).select("symbol", "hour", (F.col("close") / F.col("_before") - 1).alias("change"))


def correlations(first: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common hours of one symbol with each of ``others``, and the correlation over them.

    Missing hours are NaN.  The correlation is NaN where one side doesn't vary.
    """
    common = ~np.isnan(others) & ~np.isnan(first)
    hours = common.sum(axis=1)
    varies, parts = hours > 1, []
    for changes in (np.broadcast_to(first, others.shape), others):
        low = np.where(common, changes, np.inf).min(axis=1, initial=np.inf)
        high = np.where(common, changes, -np.inf).max(axis=1, initial=-np.inf)
        varies &= high - low > ROUNDING * np.maximum(1, 1 + high)
        mean = np.where(common, changes, 0).sum(axis=1) / np.maximum(hours, 1)
        parts.append(np.where(common, changes - mean[:, None], 0))
    a, b = parts
    spread = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
    found = np.full(len(others), np.nan)
    np.divide((a * b).sum(axis=1), spread, out=found, where=varies & (spread > 0))
    return hours, np.clip(found, -1, 1)


def compare_blocks(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
    """The pairs of symbols of two blocks, or within one."""
    rows = rows.sort_values("symbol", ignore_index=True)
    every = np.unique(np.concatenate(rows.hours.to_list()))
    changes = np.full((len(rows), len(every)), np.nan)
    for i, (hours, own) in enumerate(zip(rows.hours, rows.changes)):
        changes[i, np.searchsorted(every, hours)] = own
    symbols, block, found = rows.symbol.to_numpy(), rows.block.to_numpy(), []
    for i in range(len(rows) - 1):
        later = np.arange(i + 1, len(rows))
        if key[0] != key[1]:
            later = later[block[later] != block[i]]
        hours, correlation = correlations(changes[i], changes[later])
        found.append(pd.DataFrame({"symbol_a": symbols[i], "symbol_b": symbols[later], "hours": hours, "correlation": correlation})
                     [hours > 1])
    return pd.concat(found) if found else pd.DataFrame({"symbol_a": [], "symbol_b": [], "hours": [], "correlation": []})


def correlated_symbols(bars: DataFrame, instruments: DataFrame, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """Every two listed symbols with at least two hours in common, and the correlation of their hourly returns.

    Each symbol becomes one row of its hourly returns.  Symbols are cut into blocks, and
    every two blocks meet in a task of their own, so a task's memory follows from the hours
    of history and not from the number of symbols or ticks.
    """
    listed = bars.join(instruments.select("symbol").distinct(), "symbol", "left_semi")
    by_hour = F.array_sort(F.collect_list(F.struct("hour", "change")))
    series = materialized(hourly_returns(listed).groupBy("symbol").agg(by_hour.alias("_r"))
                          .select("symbol", F.col("_r.hour").alias("hours"), F.col("_r.change").alias("changes")), "returns")
    blocks = -(-series.count() // block_symbols) or 1
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = (series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")).withColumn("_other", other)
           .withColumns({"_low": F.least("block", "_other"), "_high": F.greatest("block", "_other")}).drop("_other"))
    pairs = met.groupBy("_low", "_high").applyInPandas(
        compare_blocks, "symbol_a string, symbol_b string, hours long, correlation double")
    return pairs.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))
