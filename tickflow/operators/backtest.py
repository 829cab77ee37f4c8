"""What followed the signals: each signal's price against the symbol's price some time later."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numeric import floor_div

DAY_MICROS = 86_400_000_000
# Ticks and signals meet in groups of one symbol and this span of time.
BUCKET_MICROS = 600_000_000


def with_exits(ticks: DataFrame, horizon_micros: int = DAY_MICROS, bucket_micros: int = BUCKET_MICROS,
               signal_column: str = "short_term") -> DataFrame:
    """Each signal with ``exit`` and ``exit_time``: the symbol's earliest price at or after the
    signal's instant plus the horizon and its instant, null if there is none yet.

    ``ticks`` has symbol, timestamp, price and the signal's own column, which is null on a tick
    that gives no signal.  A signal looks for its exit within its bucket of time; where that
    has no later tick, it takes the first one of the next bucket with ticks, found in a
    table with one row per symbol and bucket.  So no task holds a symbol's whole history.
    """
    c, at = F.col, F.unix_micros("timestamp")
    tick = F.struct(at.alias("at"), F.lit(True).alias("is_tick"), c("price"), c(signal_column))
    signal = F.struct((at + horizon_micros).alias("at"), F.lit(False).alias("is_tick"), c("price"), c(signal_column))
    both = F.array_compact(F.array(tick, F.when(c(signal_column).isNotNull(), signal)))
    events = ticks.select("symbol", F.inline(both)).withColumn("bucket", floor_div(c("at"), F.lit(bucket_micros)))

    later = Window.partitionBy("symbol").orderBy(c("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # Two plain columns, as Spark sorts all rows to find the least struct.
    tick_at = F.when(c("is_tick"), c("at"))
    firsts = events.groupBy("symbol", "bucket").agg(F.min(tick_at).alias("at"), F.min_by("price", tick_at).alias("price"))
    first = F.when(c("at").isNotNull(), F.struct("at", "price"))
    following = firsts.select("symbol", "bucket", F.last(first, ignorenulls=True).over(later).alias("_next"))
    # Newest first, and a tick before the signals that wait for its very instant.
    newest = (Window.partitionBy("symbol", "bucket").orderBy(c("at").desc(), c("is_tick").desc())
              .rowsBetween(Window.unboundedPreceding, 0))
    own = F.last(F.when(c("is_tick"), F.struct("at", "price")), ignorenulls=True).over(newest)
    return (events.withColumn("_own", own).where(~c("is_tick")).join(following, ["symbol", "bucket"])
            .withColumn("_exit", F.coalesce("_own", "_next"))
            .select("symbol", signal_column, "price", c("_exit.price").alias("exit"),
                    F.timestamp_micros("_exit.at").alias("exit_time")))


def label_returns(signals: DataFrame) -> DataFrame:
    """Per label: its signals, the closed ones, how many rose and fell, and their mean return in percent.

    A signal is closed when it has an exit and its own price isn't 0.
    """
    price, exit_price = F.col("price"), F.when(F.col("price") != 0, F.col("exit"))
    return signals.groupBy("short_term").agg(
        F.count(F.lit(1)).alias("signals"), F.count(exit_price).alias("closed"),
        F.count_if(exit_price > price).alias("rose"), F.count_if(exit_price < price).alias("fell"),
        F.avg((exit_price / F.when(price != 0, price) - 1) * 100).alias("mean_return_pct"))


RSI_LOWS, MIN_SCORES = (20, 25, 30, 35, 40), (1, 2, 3, 4)


def rsi_points(rsi: Column, low: int) -> Column:
    return F.when(rsi < low, 2).when(rsi > 100 - low, -2).otherwise(0)


def tune_rules(signals: DataFrame, split: datetime) -> DataFrame:
    """How signals would have done under each pair of a lower RSI bound and a score from which on to buy.

    ``signals`` has price, exit, exit_time and ``rules``: a signal's rsi and the points of all
    its other rules.  Signals that closed before ``split`` train, later ones test; the pair with
    the best mean return in training is chosen (6 decimals; the smaller bound, then the smaller
    score on a tie).

    All that a pair needs to know of a signal is its score under each bound, so signals are
    added up by those scores in one pass, to a table whose size the rules bound.
    """
    c = F.col
    closed = signals.where(c("exit").isNotNull() & (c("price") != 0))
    by_scores = closed.groupBy(
        (c("exit_time") < F.lit(split)).alias("train"),
        F.array(*[c("rules.other") + rsi_points(c("rules.rsi"), low) for low in RSI_LOWS]).alias("scores"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum((c("exit") / c("price") - 1) * 100).alias("total"))
    settings = signals.sparkSession.createDataFrame(
        [(low, score, i) for i, low in enumerate(RSI_LOWS) for score in MIN_SCORES], "rsi_low int, min_score int, place int")
    scored = by_scores.select("train", "n", "total", F.posexplode("scores").alias("place", "score"))
    found = settings.join(scored, "place", "left").withColumn("bought", c("score") >= c("min_score"))

    def side(name: str, own: Column) -> list[Column]:
        n = F.coalesce(F.sum(F.when(own, c("n"))), F.lit(0))
        return [n.alias(f"{name}_signals"), (F.sum(F.when(own, c("total"))) / F.when(n > 0, n)).alias(f"{name}_return_pct")]

    results = found.groupBy("rsi_low", "min_score").agg(
        *side("train", c("bought") & c("train")), *side("test", c("bought") & ~c("train")))
    best_first = Window.orderBy(F.round("train_return_pct", 6).desc_nulls_last(), "rsi_low", "min_score")
    return results.withColumn("chosen", F.row_number().over(best_first) == 1)
