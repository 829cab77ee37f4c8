"""What following the short-term advice would have earned, against simply holding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.signals import BUY, REFERENCE_STRONG_SELL, SELL, STRONG_BUY, STRONG_SELL


def percent_gain(factor: Column) -> Column:
    return F.round((factor - 1) * 100, 6)


def simulate(timeline: DataFrame) -> DataFrame:
    """Play money on every symbol: all in at a tick that advises buying, all out at one that advises selling.

    ``timeline`` has symbol, chunk, idx, price_d and short_term.  An order at a price of 0 or
    less is not filled.  Returns trades (buys and sells) and the gain in percent of following
    the advice and of holding from the first positive price on; shares still held count at
    the newest price.

    Money changes hands where advice differs from the advice before it, so ticks need
    only their predecessor: within a chunk of the history a window finds it, and the chunks
    of a symbol then meet as one row each.  No task holds a symbol's ticks.
    """
    c = F.col
    buys = F.when(c("short_term").isin(BUY, STRONG_BUY), True).when(
        c("short_term").isin(SELL, STRONG_SELL, REFERENCE_STRONG_SELL), False)
    ticks = timeline.select("symbol", "chunk", "idx", c("price_d").alias("price"),
                            F.when(c("price_d") > 0, buys).alias("buys"))
    in_chunk = Window.partitionBy("symbol", "chunk").orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last("buys", ignorenulls=True).over(in_chunk)
    # What a buy costs and a sale brings multiply up, so their logarithms add up.
    worth = F.when(c("buys"), -F.ln("price")).otherwise(F.ln("price"))
    advised, order = c("buys").isNotNull(), c("buys") != c("before")
    chunks = ticks.withColumn("before", before).groupBy("symbol", "chunk").agg(
        F.min(F.when(advised, F.struct("idx", "buys", worth.alias("worth")))).alias("first"),
        F.max(F.when(advised, F.struct("idx", "buys"))).alias("last"),
        F.count_if(order).alias("trades"), F.sum(F.when(order, worth)).alias("worth"),
        F.min(F.when(c("price") > 0, F.struct("idx", "price"))).alias("start"),
        F.max(F.struct("idx", "price")).alias("end"))

    earlier = Window.partitionBy("symbol").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.last("last.buys", ignorenulls=True).over(earlier), F.lit(False))
    opens = c("first.buys") != c("held")
    result = chunks.withColumn("held", held).groupBy("symbol").agg(
        (F.sum("trades") + F.count_if(opens)).alias("trades"),
        (F.coalesce(F.sum("worth"), F.lit(0.0)) + F.coalesce(F.sum(F.when(opens, c("first.worth"))), F.lit(0.0))).alias("worth"),
        F.max("last").alias("last"), F.min("start").alias("start"), F.max("end").alias("end"))
    shares = F.when(c("trades") > 0, c("last.buys")).otherwise(False)
    followed = F.exp("worth") * F.when(shares, c("end.price")).otherwise(1.0)
    return result.select("symbol", "trades", percent_gain(followed).alias("strategy_return_pct"),
                         percent_gain(c("end.price") / c("start.price")).alias("hold_return_pct"))
