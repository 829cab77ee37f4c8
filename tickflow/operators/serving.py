"""Serving queries: the watchlist analysis, rankings, exports and tool lookups.

The watchlist and the per-symbol results are one row per symbol, so their
joins and the global ranking window touch only that many rows; ticks are
restricted to watchlist symbols with a semi-join before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators import analysis, series, signals
from tickflow.functions.timefmt import iso_text
from tickflow.operators.store import current_ticks
from tickflow.session import materialized
from tickflow.schemas import ANALYSIS_COLUMNS

NO_HISTORY = "No price history found"
DEFAULT_HISTORY_LIMIT = 20


def analyse_universe(stored: DataFrame, watchlist: DataFrame, mode: str = "reference") -> DataFrame:
    """One analysis row per watchlist row; listed symbols without ticks get NO DATA.

    Symbols match exactly (case and spaces count); unlisted symbols are
    dropped before the analysis runs.
    """
    listed = watchlist.select("symbol", "position")
    ticks = stored.join(listed.select("symbol").distinct(), "symbol", "left_semi")
    results = analysis.analyse_symbols(ticks, mode)
    joined = listed.join(results, "symbol", "left")
    missing = F.col("status").isNull()
    cols = []
    for c in ANALYSIS_COLUMNS:
        if c == "symbol":
            cols.append(F.col("symbol"))
            cols.append(F.col("position"))
        elif c == "status":
            cols.append(F.when(missing, signals.NO_DATA).otherwise(F.col("status")).alias("status"))
        elif c == "error":
            cols.append(F.when(missing, NO_HISTORY).otherwise(F.col("error")).alias("error"))
        elif c in ("short_term", "long_term"):
            cols.append(F.when(missing, signals.NO_DATA).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def _confidence_order():
    return [F.coalesce(F.col("confidence"), F.lit(0)).desc(), F.col("position").asc()]


def rank_by_confidence(universe: DataFrame) -> DataFrame:
    """Confidence descending (missing counts as 0), ties in watchlist order.

    The ranking window has no partition: it runs over one row per watchlist
    symbol only.
    """
    w = Window.orderBy(*_confidence_order())
    return universe.withColumn("rank", F.row_number().over(w).cast("int"))


REFERENCE_LABEL_ORDER = {"BUY": 1, "SELL": 3}
CORRECTED_LABEL_ORDER = {"STRONG BUY": 0, "BUY": 1, "HOLD": 2, "SELL": 3, "STRONG SELL": 4}
TIMEFRAMES = ("short_term", "long_term")


def _label_ordinal(label, table: dict) -> F.Column:
    expr = None
    for text, value in table.items():
        expr = (F.when(label == text, value) if expr is None else expr.when(label == text, value))
    return expr.otherwise(2)


def rank_by_timeframe(universe: DataFrame, timeframe: str | None = "short_term",
                      mode: str = "reference") -> DataFrame:
    """Re-rank the confidence ranking by the timeframe's label, best first.

    In reference mode only BUY (1) and SELL (3) move; every other label,
    including the strong ones, ranks as HOLD (2), because the original label
    list misspells them.  Corrected mode orders STRONG BUY .. STRONG SELL.
    Any other timeframe keeps the confidence order.
    """
    table = CORRECTED_LABEL_ORDER if mode == "corrected" else REFERENCE_LABEL_ORDER
    keys = []
    if timeframe in TIMEFRAMES:
        keys.append(_label_ordinal(F.col(timeframe), table).asc())
    w = Window.orderBy(*keys, *_confidence_order())
    return universe.withColumn("rank", F.row_number().over(w).cast("int"))


def top_pick(ranked: DataFrame) -> DataFrame:
    """The best-ranked row that has data (INSUFFICIENT DATA qualifies)."""
    return (ranked.where(F.col("status") != signals.NO_DATA)
            .orderBy("rank").limit(1)
            .select("symbol", "short_term", "long_term", "confidence", "reasons"))


def results_to_json(universe: DataFrame) -> DataFrame:
    """Each analysis row as a JSON document: numbers stay numbers, nulls are kept."""
    body = F.struct(*[F.col(c) for c in ANALYSIS_COLUMNS])
    return universe.select("symbol", F.to_json(body, {"ignoreNullFields": "false"}).alias("document"))


def latest_ticks(stored: DataFrame) -> DataFrame:
    """Per symbol, its newest instant's current write (one aggregation, map-side combined)."""
    newest = F.max(F.struct("timestamp", "batch_id", "position", "price", "price_change", "pct_change"))
    return stored.groupBy("symbol").agg(newest.alias("_n")).select(
        "symbol",
        F.col("_n.timestamp").alias("timestamp"),
        F.col("_n.price").cast("double").alias("price"),
        F.col("_n.price_change").cast("double").alias("price_change"),
        F.col("_n.pct_change").cast("double").alias("pct_change"))


def latest_price(tool_calls: DataFrame, stored: DataFrame) -> DataFrame:
    """Answer every live-price request with the newest tick of its upper-cased symbol."""
    requests = (tool_calls.where(F.col("tool") == "get_live_price")
                .select("call_id", F.upper(F.col("symbol")).alias("symbol")))
    wanted = requests.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    latest = latest_ticks(stored.join(wanted, "symbol", "left_semi"))
    joined = requests.join(latest, "symbol", "left")
    return joined.select("call_id", "symbol", F.col("timestamp").isNotNull().alias("found"),
                         "price", "price_change", "pct_change", "timestamp")


def price_history(tool_calls: DataFrame, stored: DataFrame) -> DataFrame:
    """Answer every history request with its symbol's newest ``limit`` ticks, oldest first.

    The requested symbols' current ticks are numbered with the skew-safe
    sequence index (no task holds a whole symbol), so a tick's recency is
    ``count - idx``.  Each symbol's ticks are first cut to the most that any
    request wants of them.  One reply is then built for each distinct symbol and
    number of ticks, and requests pick theirs up.
    """
    requests = (tool_calls.where(F.col("tool") == "get_price_history")
                .select("call_id", F.upper(F.col("symbol")).alias("symbol"),
                        F.coalesce(F.col("history_limit"), F.lit(DEFAULT_HISTORY_LIMIT)).alias("limit")))
    valid = requests.where(F.col("symbol").isNotNull() & (F.col("limit") >= 1))
    wanted = valid.select("symbol").distinct()
    ticks = current_ticks(stored.join(wanted, "symbol", "left_semi"), ["price", "pct_change"])
    indexed = series.sequence_index(ticks, "symbol", "timestamp")
    sizes = indexed.groupBy("symbol").agg((F.max("idx") + 1).alias("_n"))
    ranked = indexed.join(sizes, "symbol").withColumn("_recency", F.col("_n") - F.col("idx"))
    item = F.struct(F.col("timestamp"), F.col("price").cast("double").alias("price"),
                    F.col("pct_change").cast("double").alias("pct_change"))
    asked = valid.join(sizes, "symbol").select("call_id", "symbol", F.least("limit", "_n").alias("_ticks"))
    replies = asked.select("symbol", "_ticks").distinct()
    most = replies.groupBy("symbol").agg(F.max("_ticks").alias("_most"))
    recent = ranked.join(most, "symbol").where(F.col("_recency") <= F.col("_most"))
    built = (replies.join(recent, "symbol").where(F.col("_recency") <= F.col("_ticks"))
             .groupBy("symbol", "_ticks").agg(F.sort_array(F.collect_list(item)).alias("history")))
    hits = asked.join(built, ["symbol", "_ticks"]).select("call_id", "history")
    out = requests.join(hits, "call_id", "left")
    ok = F.col("symbol").isNotNull() & (F.col("limit") >= 1)
    history = F.when(ok, F.coalesce(F.col("history"), F.array().cast(
        "array<struct<timestamp:timestamp,price:double,pct_change:double>>")))
    return out.select("call_id", "symbol", ok.alias("found"), history.alias("history"),
                      F.when(ok, F.size(history)).cast("int").alias("count"))


# JSON replies keep nulls and write instants as ISO text with microseconds.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}


def _json(struct) -> F.Column:
    return F.to_json(struct, JSON_OPTIONS)


def serve_tool_calls(tool_calls: DataFrame, stored: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The JSON reply to every logged tool request, as the serving tools answer.

    * ``get_live_price``: the newest tick, or an error naming the symbol;
    * ``get_price_history``: the symbol's newest ticks, oldest first, and their count;
    * ``get_technical_analysis``: the symbol's analysis, or NO DATA;
    * ``compare_all_stocks``: the watchlist analyses ranked for the requested
      timeframe, or for ``both`` where none is named.  The three possible rankings
      are one row each and written first, so that the planner knows their size and
      broadcasts them to the requests only where they are small.
    """
    calls = tool_calls.select("call_id", "tool", F.upper(F.col("symbol")).alias("_sym"), "timeframe")

    live = latest_price(tool_calls, stored)
    live_reply = live.select("call_id", F.when(
        F.col("found"), _json(F.struct("symbol", "price", "price_change", "pct_change",
                                       iso_text(F.col("timestamp")).alias("timestamp"))))
        .otherwise(_json(F.struct(F.concat(F.lit("No data found for "), F.coalesce(F.col("symbol"), F.lit("None")))
                                  .alias("error")))).alias("reply"))

    hist = price_history(tool_calls, stored)
    hist_reply = hist.select("call_id", F.when(
        F.col("found"), _json(F.struct("symbol", "history", "count")))
        .otherwise(_json(F.struct(F.lit("invalid symbol or limit").alias("error")))).alias("reply"))

    wanted = (tool_calls.where(F.col("tool") == "get_technical_analysis")
              .select(F.upper(F.col("symbol")).alias("symbol")).where(F.col("symbol").isNotNull()).distinct())
    per_symbol = analysis.analyse_symbols(stored.join(wanted, "symbol", "left_semi"))
    tech_calls = calls.where(F.col("tool") == "get_technical_analysis")
    tech = tech_calls.join(per_symbol, tech_calls["_sym"] == per_symbol["symbol"], "left")
    tech_reply = tech.select("call_id", F.when(
        F.col("status").isNotNull(),
        _json(F.struct(F.col("_sym").alias("symbol"), *[F.col(c) for c in ANALYSIS_COLUMNS if c != "symbol"])))
        .otherwise(_json(F.struct(F.col("_sym").alias("symbol"), F.lit(NO_HISTORY).alias("error"),
                                  F.lit(signals.NO_DATA).alias("short_term"),
                                  F.lit(signals.NO_DATA).alias("long_term")))).alias("reply"))

    # One row per watchlist symbol, read by all three rankings: computed once.
    universe = materialized(analyse_universe(stored, watchlist), "watchlist-analysis")
    entry = F.struct(F.col("rank"), *[F.col(c) for c in ANALYSIS_COLUMNS])
    rankings = None
    for label, frame in (("short_term", "short_term"), ("long_term", "long_term"), ("other", None)):
        ranked = rank_by_timeframe(universe, frame)
        one = ranked.agg(F.sort_array(F.collect_list(entry)).alias("stocks")).select(
            F.lit(label).alias("_frame"), "stocks")
        rankings = one if rankings is None else rankings.unionByName(one)
    cmp_calls = calls.where(F.col("tool") == "compare_all_stocks").withColumn(
        "_frame", F.when(F.col("timeframe").isin(*TIMEFRAMES), F.col("timeframe")).otherwise(F.lit("other")))
    cmp = cmp_calls.join(materialized(rankings, "rankings"), "_frame")
    cmp_reply = cmp.select("call_id", _json(F.struct("stocks", F.coalesce("timeframe", F.lit("both")).alias("timeframe"))).alias("reply"))

    replies = live_reply.unionByName(hist_reply).unionByName(tech_reply).unionByName(cmp_reply)
    known = calls.join(replies, "call_id", "left")
    unknown = _json(F.struct(F.concat(F.lit("Unknown tool: "), F.col("tool")).alias("error")))
    return known.select("call_id", "tool", F.coalesce(F.col("reply"), unknown).alias("reply"))
