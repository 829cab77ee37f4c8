"""Declared schemas of the tick tables and of the main results.

Tables are always read with these schemas, never inferred, so a stray file
or a partition folder such as ``month=07`` cannot change a column's type.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(38, 18)

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("volatility", T.DoubleType()),
])

WATCHLIST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

WIRE_QUOTES = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("quote_time", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("send_status", T.IntegerType()),
])

DELIVERY_RECORDS = T.StructType([
    T.StructField("shard_id", T.StringType()),
    T.StructField("sequence_number", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("data", T.StringType()),
])

# A stored tick as the consumer writes it (one write of the store).
TICK_FIELDS = [
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("price_change", PRICE),
    T.StructField("pct_change", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("source", T.StringType()),
]
TICK = T.StructType(TICK_FIELDS)
TICK_COLUMNS = [f.name for f in TICK_FIELDS]

STORED_TICKS = T.StructType(TICK_FIELDS + [
    T.StructField("batch_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
])

TOOL_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("tool", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("history_limit", T.IntegerType()),
    T.StructField("timeframe", T.StringType()),
])

TABLES = {
    "instruments": INSTRUMENTS,
    "watchlist": WATCHLIST,
    "wire_quotes": WIRE_QUOTES,
    "delivery_records": DELIVERY_RECORDS,
    "stored_ticks": STORED_TICKS,
    "tool_calls": TOOL_CALLS,
}

# One analysis row per symbol.
ANALYSIS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("data_points", T.LongType()),
    T.StructField("latest_price", T.DoubleType()),
    T.StructField("short_term", T.StringType()),
    T.StructField("long_term", T.StringType()),
    T.StructField("confidence", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("rsi", T.DoubleType()),
    T.StructField("macd", T.DoubleType()),
    T.StructField("ma7", T.DoubleType()),
    T.StructField("ma20", T.DoubleType()),
    T.StructField("ma50", T.DoubleType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])
ANALYSIS_COLUMNS = [f.name for f in ANALYSIS.fields]
