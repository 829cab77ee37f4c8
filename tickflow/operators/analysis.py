"""Per-symbol technical analysis over each symbol's newest ticks.

The pipeline for every symbol at once:

1. leave out the hours before each symbol's newest ``n`` instants;
2. pick each remaining instant's current write, combined before the first shuffle;
3. keep the newest ``n`` ticks, limited per map partition before the second shuffle;
4. rolling windows (averages, RSI, bands) over the frame, ordered by time;
5. one fold per symbol for the EMAs, MACD and signal line;
6. rule scores, labels and reasons as plain projections.

Steps 4 to 6 reuse the symbol partitioning of step 3, which holds the bounded frames only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators import indicators, signals
from tickflow.operators.store import newest_current

FRAME_SIZE = 100


def frames(stored: DataFrame, n: int = FRAME_SIZE) -> DataFrame:
    """Each symbol's newest n current ticks, with the price as a double too."""
    return indicators.frame_series(newest_current(stored, n, ["price"]))


def frame_rolling(stored: DataFrame, n: int = FRAME_SIZE) -> DataFrame:
    """Frames with moving averages, RSI and Bollinger bands."""
    return indicators.with_rolling_indicators(frames(stored, n), ["symbol"], "timestamp", indicators.unusual_symbols(stored))


def frame_macd(stored: DataFrame, n: int = FRAME_SIZE) -> DataFrame:
    """Frames with EMA 12/26, MACD, signal line and histogram."""
    f = frames(stored, n)
    return indicators.with_frame_macd(f, f.columns)


def frame_indicators(stored: DataFrame, n: int = FRAME_SIZE) -> DataFrame:
    """Frames with every indicator the signal rules read."""
    rolled = frame_rolling(stored, n)
    return indicators.with_frame_macd(rolled, rolled.columns)


def scored_frames(stored: DataFrame, mode: str = "reference", n: int = FRAME_SIZE) -> DataFrame:
    """Frames with rule points, score, labels, confidence and reasons per tick."""
    ind = frame_indicators(stored, n)
    return signals.with_labels(signals.with_reasons(signals.with_scores(ind, mode), mode), mode)


def analyse_symbols(stored: DataFrame, mode: str = "reference", n: int = FRAME_SIZE) -> DataFrame:
    """One analysis row per symbol with a current tick, at its newest tick."""
    return signals.analysis_rows(scored_frames(stored, mode, n))


def analyse_symbols_asof(stored: DataFrame, as_of, mode: str = "reference", n: int = FRAME_SIZE) -> DataFrame:
    """The analysis as it would have been at ``as_of``: only ticks up to that instant.

    Current writes are chosen over all writes (later corrections of old
    instants included); the time filter reaches the Parquet scan.
    """
    bound = F.lit(as_of).cast("timestamp")
    return analyse_symbols(stored.where(F.col("timestamp") <= bound), mode, n)
