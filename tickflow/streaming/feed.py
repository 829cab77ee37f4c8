"""Producer-side streams: running send totals and live tick changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.numeric import floor_div
from tickflow.operators import quotes
from tickflow.streaming.amended import add_to_log, add_versions, newest_versions, same_hours
from tickflow.streaming.ingest_job import new_run_id, newest_run
from tickflow.streaming.reports import snapshot_writer

REPORT_EVERY = "10 seconds"


# Running totals --------------------------------------------------------------

# A symbol's quotes are summed up per span of this length, and its spans per day.
SPAN_MICROS = 600_000_000
SUMS = "delivered long, failed long, anomalies long, first_price double, first_delivered long, last_price double"
SPAN_SCHEMA = f"symbol string, span long, {SUMS}, day date, epoch long, run string"
DAY_SCHEMA = f"symbol string, day date, {SUMS}, epoch long, run string"
SPAN_KEY, DAY_KEY = ["symbol", "day", "span"], ["symbol", "day"]


def _span() -> list[Column]:
    return [F.to_date("quote_time").alias("day"),
            floor_div(F.unix_micros("quote_time"), F.lit(SPAN_MICROS)).cast("long").alias("span")]


def _moved():
    return F.coalesce(F.abs("pct_change") > 1.0, F.lit(False))


def span_sums(attempts: DataFrame) -> DataFrame:
    """What the totals need of each symbol and span: sends, anomalies among all quotes but the
    first, whose previous price lies in an earlier span, and the first and last price."""
    delivered = F.coalesce(F.col("send_status") == quotes.DELIVERED, F.lit(False))
    by_time = Window.partitionBy(*SPAN_KEY).orderBy("quote_time")
    each = (attempts.groupBy(*SPAN_KEY, "quote_time").agg(
        F.min_by("price", "attempt_id").alias("price"), F.count_if(delivered).alias("delivered"),
        F.count_if(~delivered).alias("failed")).withColumn("prev_price", F.lag("price").over(by_time)))
    return quotes.with_changes(each).groupBy(*SPAN_KEY).agg(
        F.sum("delivered").alias("delivered"), F.sum("failed").alias("failed"),
        F.sum(F.when(_moved(), F.col("delivered")).otherwise(0)).alias("anomalies"),
        F.min_by("price", "quote_time").alias("first_price"), F.min_by("delivered", "quote_time").alias("first_delivered"),
        F.max_by("price", "quote_time").alias("last_price"))


def joined_sums(parts: DataFrame, key: list[str], order: str) -> DataFrame:
    """The sums of successive spans or days as those of one: the first quote of each part but the first
    is compared with the last price of the part before it."""
    before = F.lag("last_price").over(Window.partitionBy(*key).orderBy(order))
    moved = quotes.with_changes(parts.withColumn("prev_price", before), "first_price")
    return moved.groupBy(*key).agg(
        F.sum("delivered").alias("delivered"), F.sum("failed").alias("failed"),
        F.sum(F.col("anomalies") + F.when(_moved(), F.col("first_delivered")).otherwise(0)).alias("anomalies"),
        F.min_by("first_price", order).alias("first_price"), F.min_by("first_delivered", order).alias("first_delivered"),
        F.max_by("last_price", order).alias("last_price"))


def totals_of_days(days: DataFrame, instruments: DataFrame) -> DataFrame:
    """The totals over all days (one row); a symbol's very first quote is compared with its opening price."""
    firsts = (joined_sums(days, ["symbol"], "day").join(instruments.select("symbol", "open_price"), "symbol", "left")
              .withColumnRenamed("open_price", "prev_price"))
    anomalies = F.col("anomalies") + F.when(_moved(), F.col("first_delivered")).otherwise(0)
    total = lambda column, name: F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(name)
    return quotes.with_changes(firsts, "first_price").agg(
        total("delivered", "delivered"), total("failed", "failed"), total(anomalies, "anomalies"))


def start_totals(attempts: DataFrame, instruments: DataFrame, table: str, checkpoint: str,
                 trigger: dict | None = None):
    """Report the delivered, failed and anomalous totals over all attempts seen so far on every
    trigger, as a new snapshot in ``table``/totals (see :mod:`tickflow.streaming.reports`).

    A quote that arrives late changes the move of the one after it, so the spans that a micro-batch
    touches are summed up anew from their hours of the log (see :mod:`tickflow.streaming.amended`),
    then their days from the spans. All other days keep the sums that the micro-batch before left:
    one row per symbol and day is all that a report reads of what hasn't changed.
    """
    run_id, report = new_run_id(), snapshot_writer(f"{table}/totals")

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        add_to_log(batch, "quote_time", ["symbol", "quote_time"], f"{table}/attempts")
        logged = same_hours(batch, "quote_time", f"{table}/attempts").select("*", *_span())
        spans = batch.select("symbol", *_span()).distinct()
        add_versions(span_sums(logged.join(spans, SPAN_KEY, "left_semi").distinct()), epoch, run_id, f"{table}/spans", "day")
        # One value per calendar day: names the folders to read.
        touched = [r.day for r in spans.select("day").distinct().collect()]
        summed = spark.read.schema(SPAN_SCHEMA).parquet(f"{table}/spans").where(F.col("day").isin(touched))
        days = joined_sums(newest_versions(summed, SPAN_KEY), DAY_KEY, "span")
        if epoch:
            held = newest_run(spark.read.schema(DAY_SCHEMA).parquet(f"{table}/days").where(F.col("epoch") == epoch - 1))
            days = days.unionByName(held.where(~F.col("day").isin(touched)))
        add_versions(days, epoch, run_id, f"{table}/days")
        written = spark.read.schema(DAY_SCHEMA).parquet(f"{table}/days").where(F.col("epoch") == epoch)
        report(totals_of_days(newest_run(written), instruments), epoch)

    return (attempts.select("attempt_id", "symbol", "quote_time", "price", "send_status").writeStream
            .foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": REPORT_EVERY})).start())


# Live tick changes ----------------------------------------------------------

# A symbol's attempts are searched in ranges of this many attempt ids.
CHUNK_ATTEMPTS = 65_536
CHANGE_SCHEMA = ("attempt_id long, symbol string, quote_time timestamp, price double, prev_price double, "
                 "price_change double, pct_change double, epoch long, run string")
# The newest quote taken of each symbol; of equal instants the first one taken, which is the greatest here.
NEWEST_SCHEMA = "symbol string, quote struct<quote_time: timestamp, first: long, price: double>, epoch long, run string"
BEFORE_ALL = (1 << 63) - 1


def changes_since(attempts: DataFrame, instruments: DataFrame, newest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each attempt's change against the newest quote taken before it, and the newest quotes after all of them.

    Attempts count in the order of their ids. A quote later than the newest one so far gets changes
    against its price and becomes the newest; a retry or an out-of-order quote gets none. The newest
    quote so far is a running maximum, so it is found in chunks of a symbol's attempts, with what each
    chunk carries over from earlier ones and from ``newest``: no task needs all attempts of a symbol.
    """
    quote = F.struct("quote_time", (-F.col("attempt_id")).alias("first"), "price")
    rows = attempts.withColumns({"quote": quote, "chunk": floor_div("attempt_id", F.lit(CHUNK_ATTEMPTS))})
    chunks = rows.groupBy("symbol", "chunk").agg(F.max("quote").alias("quote"))
    held = newest.select("symbol", F.col("quote").alias("held"))
    before = lambda key, order: Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.join(held, "symbol", "left").select(
        "symbol", "chunk", F.greatest(F.max("quote").over(before(["symbol"], "chunk")), "held").alias("carried"))
    last = F.greatest(F.max("quote").over(before(["symbol", "chunk"], "attempt_id")), "carried")
    seen = (rows.join(carried, ["symbol", "chunk"]).withColumn("last", last)
            .join(instruments.select("symbol", "open_price"), "symbol", "left"))
    taken = F.col("last").isNull() | (F.col("quote_time") > F.col("last.quote_time"))
    previous = F.when(F.col("last").isNull(), F.col("open_price")).when(taken, F.col("last.price"))
    changes = quotes.with_changes(seen.withColumn("prev_price", previous)).select(
        "attempt_id", "symbol", "quote_time", "price", "prev_price", "price_change", "pct_change")
    after = (held.withColumnRenamed("held", "quote").union(chunks.select("symbol", "quote"))
             .groupBy("symbol").agg(F.max("quote").alias("quote")))
    return changes, after.withColumn("quote", F.col("quote").withField("first", F.lit(BEFORE_ALL)))


def start_changes(attempts: DataFrame, instruments: DataFrame, table: str, checkpoint: str,
                  trigger: dict | None = None):
    """Append every attempt's changes to ``table``, which also keeps each symbol's newest quote after
    each micro-batch. A micro-batch repeated after a failure starts from the same quotes."""
    run_id = new_run_id()

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        newest = (newest_run(spark.read.schema(NEWEST_SCHEMA).parquet(f"{table}/newest").where(F.col("epoch") == epoch - 1))
                  if epoch else spark.createDataFrame([], NEWEST_SCHEMA).drop("epoch", "run"))
        changes, after = changes_since(batch, instruments, newest)
        add_versions(changes, epoch, run_id, f"{table}/changes")
        add_versions(after, epoch, run_id, f"{table}/newest")

    return (attempts.select("attempt_id", "symbol", "quote_time", "price").writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_changes(spark: SparkSession, table: str) -> DataFrame:
    """The changes of every attempt so far."""
    return newest_run(spark.read.schema(CHANGE_SCHEMA).parquet(f"{table}/changes"))
