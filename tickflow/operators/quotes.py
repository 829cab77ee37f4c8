"""The producer side: quotes to enriched, keyed tick messages and send totals.

A quote is a distinct ``(symbol, quote_time)``; failed sends are retried as
new attempts of the same quote, so the quote's price and volume are those of
its first attempt.  Changes are computed against the symbol's previous quote
in time, the first quote against the instrument's opening price, with
Python's rounding of the producer (correctly rounded binary, ties to even).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numeric import floor_div, round_like_python
from tickflow.functions.timefmt import calendar_parts, iso_text
from tickflow.operators import series
from tickflow.operators.common import computed_once, dealt, tasks_for

DELIVERED = 200
SOURCE = "simulator"
HOUR_MICROS = 3_600_000_000


def quotes(wire: DataFrame) -> DataFrame:
    """One row per (symbol, quote_time) with the price and volume of its first attempt."""
    first = F.min(F.struct("attempt_id", "price", "volume"))
    return wire.groupBy("symbol", "quote_time").agg(first.alias("_f")).select(
        "symbol", "quote_time", F.col("_f.price").alias("price"), F.col("_f.volume").alias("volume"))


def with_changes(df: DataFrame, price: str = "price", prev: str = "prev_price") -> DataFrame:
    """Add price_change = round(price - prev, 2) and pct_change =
    round(price_change / prev * 100, 4), null without a previous price (and
    pct_change null when it is 0).  Each rounding is its own projection, so
    the second never re-expands the first."""
    p, q = F.col(price), F.col(prev)
    df = df.withColumn("_diff", F.when(q.isNotNull(), p - q))
    df = df.withColumn("price_change", round_like_python(F.col("_diff"), 2))
    df = df.withColumn("_ratio", F.when(q.isNotNull() & (q != 0), F.col("price_change") / q * F.lit(100.0)))
    df = df.withColumn("pct_change", round_like_python(F.col("_ratio"), 4))
    return df.drop("_diff", "_ratio")


def _changes_and_names(wire: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each quote with its previous price, the changes against it and its instrument's name.

    A symbol's quotes are cut into chunks that begin with a copy of the last quote before
    them.  Instruments are repeated for each chunk of their symbol, so that a symbol with a
    large share of all quotes is spread over many tasks here, too.
    """
    rows = wire.count()
    q = quotes(dealt(wire, rows, "symbol", "quote_time"))
    indexed = series.sequence_index(q, "symbol", "quote_time", tasks=tasks_for(wire, rows))
    chunks = dealt(series.chunked(indexed, lead=1), rows, "symbol", "chunk")
    with_previous = chunks.withColumn("_prev", series.lag_in_chunk("price")).where(~F.col("lead_in"))
    last_chunk = floor_div(F.max("idx"), F.lit(series.CHUNK_ROWS))
    listed = (indexed.groupBy("symbol").agg(last_chunk.alias("_last")).join(instruments, "symbol")
              .select("symbol", F.explode(F.sequence(F.lit(0).cast("bigint"), "_last")).alias("chunk"), "name", "open_price"))
    joined = with_previous.join(listed, ["symbol", "chunk"], "left")
    prev_price = F.when(F.col("idx") == 0, F.col("open_price")).otherwise(F.col("_prev"))
    out = with_changes(joined.withColumn("prev_price", prev_price))
    return computed_once(out.select("symbol", "quote_time", "price", "volume", "prev_price",
                                    "price_change", "pct_change", "name"))


def tick_changes(wire: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each quote with its previous price and the changes against it."""
    return _changes_and_names(wire, instruments).drop("name")


def calendar_fields(wire: DataFrame) -> DataFrame:
    """ISO timestamp text and UTC date, hour and minute of every attempt."""
    ts = F.col("quote_time")
    parts = calendar_parts(ts)
    return wire.select("attempt_id", iso_text(ts).alias("ts_text"), *[v.alias(k) for k, v in parts.items()])


def messages(wire: DataFrame, instruments: DataFrame) -> DataFrame:
    """One JSON tick message per quote, keyed by symbol."""
    changes = _changes_and_names(wire, instruments)
    ts = F.col("quote_time")
    parts = calendar_parts(ts)
    body = F.struct(
        F.col("symbol"), F.coalesce(F.col("name"), F.lit("")).alias("name"), F.col("price"),
        F.col("price_change"), F.col("pct_change"), F.col("volume"),
        iso_text(ts).alias("timestamp"), parts["date"].alias("date"), parts["hour"].alias("hour"),
        parts["minute"].alias("minute"), F.lit(SOURCE).alias("source"))
    return changes.select(F.col("symbol").alias("key"), "quote_time",
                          F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def delivered_messages(msgs: DataFrame, wire: DataFrame) -> DataFrame:
    """The messages of quotes that some attempt delivered, however many attempts it took."""
    sent = wire.where(F.col("send_status") == DELIVERED).select(F.col("symbol").alias("key"), "quote_time")
    rows = wire.count()
    order = ("key", "quote_time")
    return dealt(msgs, rows, *order).join(dealt(sent, rows, *order), [*order], "left_semi")


def as_records(msgs: DataFrame) -> DataFrame:
    """Published messages the way the consumer receives them: one shard per key, numbered by
    time, in batches of an hour."""
    at = F.unix_micros("quote_time")
    data = F.translate(F.base64(F.encode("value", "UTF-8")), "\r\n", "")  # base64() breaks long lines
    return msgs.select(
        F.col("key").alias("shard_id"), at.cast("string").alias("sequence_number"),
        floor_div(at, F.lit(HOUR_MICROS)).cast("long").alias("batch_id"), F.lit(0).alias("position"),
        F.col("quote_time").alias("arrival_time"), data.alias("data"))


def keyed_in_time_order(msgs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Messages ranged and sorted by key and time, the layout a keyed log needs: each
    key's messages follow each other in order, a busy key's over several partitions."""
    order = ("key", "quote_time")
    parted = msgs.repartitionByRange(partitions, *order) if partitions else msgs.repartitionByRange(*order)
    return parted.sortWithinPartitions("key", "quote_time")


def publish(msgs: DataFrame, path: str, fmt: str = "json", partitions: int | None = None) -> None:
    """Write messages keyed by symbol, in quote_time order within each key."""
    keyed_in_time_order(msgs, partitions).write.mode("errorifexists").format(fmt).save(path)


def send_flags(wire: DataFrame, instruments: DataFrame) -> DataFrame:
    """Each attempt with delivered / failed / anomalous flags."""
    changes = tick_changes(wire, instruments).select("symbol", "quote_time", "pct_change")
    delivered = F.coalesce(F.col("send_status") == DELIVERED, F.lit(False))
    moved = F.coalesce(F.abs(F.col("pct_change")) > F.lit(1.0), F.lit(False))
    return (wire.join(changes, ["symbol", "quote_time"], "left")
            .select("attempt_id", "symbol", "quote_time", delivered.alias("delivered"),
                    (~delivered).alias("failed"), (delivered & moved).alias("anomalous")))


def totals(flags: DataFrame, *keys: str) -> DataFrame:
    agg = [F.count_if(F.col("delivered")).cast("bigint").alias("delivered"),
           F.count_if(F.col("failed")).cast("bigint").alias("failed"),
           F.count_if(F.col("anomalous")).cast("bigint").alias("anomalies")]
    return flags.groupBy(*keys).agg(*agg) if keys else flags.agg(*agg)


def feed_totals(wire: DataFrame, instruments: DataFrame) -> DataFrame:
    """Delivered, failed and anomalous sends per symbol."""
    return totals(send_flags(wire, instruments), "symbol")


def producer_totals(wire: DataFrame, instruments: DataFrame) -> DataFrame:
    """Delivered, failed and anomalous sends over all attempts (one row)."""
    return totals(send_flags(wire, instruments))
