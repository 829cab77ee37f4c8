"""Indicators and signals over every symbol's whole history.

Same definitions as the frame indicators, but over all current ticks of a
symbol, computed on chunks of the series (see :mod:`tickflow.operators.series`)
so no task ever holds a whole symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numeric import rnd
from tickflow.operators import indicators, series, signals
from tickflow.operators.common import dealt, tasks_for
from tickflow.operators.store import KEY, current_ticks
from tickflow.session import materialized

# Lead-in rows per chunk: the 49 ticks before a row for the 50-tick mean, and
# one more so the first real row of a chunk sees its predecessor.
LEAD = max(indicators.MA_PERIODS + (indicators.RSI_PERIOD + 1, indicators.BOLLINGER_PERIOD))
CHUNK_ROWS = series.CHUNK_ROWS


def numbered_ticks(stored: DataFrame, column: str, rows: int) -> DataFrame:
    """Current ticks of a store of ``rows`` writes, numbered per symbol in time order.

    Writes are dealt by ranges of their key before they are reduced, so that one shuffle
    serves both steps and nothing is reduced twice to find the ranges.
    """
    writes = series.ranged(stored, *KEY, tasks=tasks_for(stored, rows))
    return series.numbered(current_ticks(writes, [column]), *KEY)


def history_series(stored: DataFrame, chunk_rows: int = CHUNK_ROWS, shared: bool = True) -> DataFrame:
    """Current ticks numbered per symbol and cut into chunks with lead-in.

    ``shared`` writes the chunks once for plans that read them in several
    branches (the EMA passes); a plan reading them once streams them."""
    rows = stored.count()
    chunks = (series.chunked(numbered_ticks(stored, "price", rows), chunk_rows, LEAD)
              .withColumn("price_d", F.col("price").cast("double")))
    return dealt(materialized(chunks) if shared else chunks, rows, "symbol", "chunk")


def with_rolling(chunks: DataFrame, stored: DataFrame) -> DataFrame:
    """Moving averages, RSI and Bollinger bands on every row of every chunk of ``stored``."""
    return indicators.with_rolling_indicators(chunks, ["symbol", "chunk"], "idx", indicators.unusual_symbols(stored))


def with_macd(chunks: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """EMA 12/26, MACD, signal line, histogram and the previous tick's MACD
    and signal, exact over each symbol's whole history."""
    emas = series.with_exact_ema(chunks, "symbol", "price_d", {"ema12": 12, "ema26": 26}, chunk_rows)
    with_line = materialized(emas.withColumn("macd", F.when(F.col("ema12").isNotNull(),
                                                            rnd(F.col("ema12") - F.col("ema26"), 4))))
    sig = series.with_exact_ema(with_line, "symbol", "macd", {"_sig_state": 9}, chunk_rows)
    return sig.withColumns({
        "signal": rnd(F.col("_sig_state"), 4),
        "prev_macd": series.lag_in_chunk("macd"),
        "prev_signal": rnd(series.lag_in_chunk("_sig_state"), 4),
    }).withColumn("macd_hist", rnd(F.col("macd") - F.col("signal"), 4)).drop("_sig_state")


def real_rows(chunks: DataFrame) -> DataFrame:
    return chunks.where(~F.col("lead_in"))


def rolling_history(stored: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    return real_rows(with_rolling(history_series(stored, chunk_rows, shared=False), stored))


def macd_history(stored: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    return real_rows(with_macd(history_series(stored, chunk_rows), chunk_rows))


def signal_timeline(stored: DataFrame, mode: str = "reference", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Score, labels and confidence at every tick of every symbol's history."""
    # The rules don't read these columns, which would be written with the MACD line.
    rolling = with_rolling(history_series(stored, chunk_rows), stored).drop("price", "rsi_h", "bb_mid", "bb_std")
    full = with_macd(rolling, chunk_rows)
    scored = signals.with_labels(signals.with_scores(real_rows(full), mode), mode)
    return scored


def signal_changes(stored: DataFrame, mode: str = "reference", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Ticks (after each symbol's first two) whose short-term label differs from
    the previous tick's; the predecessor is matched on (symbol, idx - 1)."""
    # The timeline is read twice (each tick and its predecessor): written once.
    tl = materialized(signal_timeline(stored, mode, chunk_rows).select(
        "symbol", "idx", "timestamp", "price_d", "score", "short_term"), "signal-timeline")
    prev = tl.select("symbol", (F.col("idx") + 1).alias("idx"), F.col("short_term").alias("from_label"))
    return (tl.where(F.col("idx") >= 2).join(prev, ["symbol", "idx"])
            .where(F.col("from_label") != F.col("short_term"))
            .select("symbol", "timestamp", "from_label", F.col("short_term").alias("to_label"),
                    F.col("price_d").alias("price"), F.col("score").cast("int").alias("score")))


VOLUME_PERIOD = 20


def volume_signal(stored: DataFrame, period: int = VOLUME_PERIOD) -> DataFrame:
    """How unusual each tick's volume is: its distance from the mean volume of the up to
    ``period`` ticks before it, in their sample deviations.

    A tick without volume takes a place among the ``period`` but adds no value.  The score
    is null without a volume or where the volumes before it don't differ.
    """
    chunk_rows = max(CHUNK_ROWS, 2 * period)
    before = Window.partitionBy("symbol", "chunk").orderBy("idx").rowsBetween(-period, -1)
    scored = series.chunked(numbered_ticks(stored, "volume", stored.count()), chunk_rows, period).withColumns({
        "trailing_mean": F.avg("volume").over(before), "trailing_std": F.stddev_samp("volume").over(before)})
    spread = F.when(F.col("trailing_std") != 0, F.col("trailing_std"))
    return real_rows(scored).select("symbol", "timestamp", "volume", "trailing_mean", "trailing_std",
                                    ((F.col("volume") - F.col("trailing_mean")) / spread).alias("volume_score"))
