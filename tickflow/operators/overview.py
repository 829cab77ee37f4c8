"""Watchlist views beyond the technical analysis: recent risk and the day's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numeric import round_like_python
from tickflow.operators.quotes import with_changes
from tickflow.operators.store import current_ticks, hour_start, in_recent_hours

FRAME = 100


def symbol_risk(stored: DataFrame, n: int = FRAME) -> DataFrame:
    """Volatility and drawdown in percent over each symbol's newest n ticks with a price above 0.

    Volatility is the sample deviation of the changes between neighbours, drawdown the
    greatest fall from one price to a later one.  Both are null with fewer than two ticks.
    """
    ticks = current_ticks(in_recent_hours(stored, n, F.col("price") > 0), ["price"]).where("price > 0")
    newest = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())
    frame = (ticks.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= n)
             .select("symbol", "timestamp", F.col("price").cast("double").alias("p")))
    by_time = Window.partitionBy("symbol").orderBy("timestamp")
    peak = F.max("p").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    moves = frame.select("symbol", ((F.col("p") / F.lag("p").over(by_time) - 1) * 100).alias("move"),
                         ((1 - F.col("p") / peak) * 100).alias("fall"))
    deviation = F.when(F.count("move") == 1, 0.0).otherwise(F.stddev_samp("move"))
    return (moves.groupBy("symbol").agg(deviation.alias("v"), F.max("fall").alias("d"), F.count("move").alias("_moves"))
            .where("_moves > 0").select("symbol", round_like_python("v", 4).alias("volatility_pct"),
                                        round_like_python("d", 4).alias("drawdown_pct")))


def rank_by_risk(stored: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The watchlist by its places in volatility and drawdown together, riskiest first.

    The ranking windows hold one row per watchlist symbol.
    """
    wanted = watchlist.select("symbol", "position")
    rows = wanted.join(symbol_risk(stored.join(wanted, "symbol", "left_semi")), "symbol", "left")
    place = lambda c: F.rank().over(Window.orderBy(F.col(c).desc_nulls_last()))
    placed = rows.withColumn("_places", F.when(F.col("volatility_pct").isNotNull(), place("volatility_pct") + place("drawdown_pct")))
    order = Window.orderBy(F.col("_places").asc_nulls_last(), "position")
    return placed.select(F.row_number().over(order).cast("int").alias("rank"), "symbol", "position",
                         "volatility_pct", "drawdown_pct")


def market_overview(stored: DataFrame, universe: DataFrame, watchlist: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per watchlist symbol: latest price, the day's move, range, volume and anomalies, and its signal.

    The day is the UTC date of the newest tick of any symbol.  Besides that day's ticks only
    the last hour with ticks before it is reduced, which holds the previous close.
    """
    newest = stored.agg(F.max("timestamp").alias("t")).select(F.to_date("t").alias("day")).first().day
    wanted = watchlist.select("symbol", "position")
    today, hour = F.to_date("timestamp") == F.lit(newest), hour_start(F.col("timestamp"))
    watched = stored.join(wanted, "symbol", "left_semi")
    last_hours = watched.where(~today).groupBy("symbol").agg(F.max(hour).alias("_last_hour"))
    needed = watched.join(last_hours, "symbol", "left").where(today | (hour == F.col("_last_hour")))
    ticks = current_ticks(needed, ["price", "pct_change", "volume"])
    price = F.col("price").cast("double")
    last = lambda condition: F.max(F.when(condition, F.struct("timestamp", price.alias("price"))))
    days = ticks.groupBy("symbol").agg(
        last(F.lit(True)).alias("_last"), last(~today).alias("_before"), F.max(F.when(today, price)).alias("day_high"),
        F.min(F.when(today, price)).alias("day_low"), F.sum(F.when(today, F.col("volume"))).alias("_volume"),
        F.count_if(today & (F.abs("pct_change") > 1)).alias("_anomalies"))
    joined = (wanted.join(days, "symbol", "left").join(instruments.select("symbol", "name"), "symbol", "left")
              .join(universe.select("symbol", "short_term", "long_term", "confidence"), "symbol", "left")
              .withColumns({"latest_price": F.col("_last.price"), "prev_close": F.col("_before.price")}))
    return with_changes(joined, "latest_price", "prev_close").select(
        "symbol", "position", "name", "latest_price", F.col("_last.timestamp").alias("last_tick"), "prev_close",
        F.col("price_change").alias("day_change"), F.col("pct_change").alias("day_change_pct"), "day_high", "day_low",
        F.coalesce("_volume", F.lit(0)).cast("long").alias("day_volume"),
        F.coalesce("_anomalies", F.lit(0)).cast("long").alias("day_anomalies"), "short_term", "long_term", "confidence")
