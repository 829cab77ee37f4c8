"""Larger tables get more tasks instead of larger ones."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tickflow.operators import common, history, indicators, quotes, series, store

START = datetime(2026, 3, 2, 10)
ROWS = 1000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 50)


@pytest.fixture(scope="module")
def stored(spark):
    # Made up for the test: two busy symbols.
    return spark.range(ROWS).select(
        F.concat(F.lit("BUSY"), F.col("id") % 2).alias("symbol"), (F.lit(START) + F.make_dt_interval(secs=F.col("id") * 30)).alias("timestamp"),
        F.lit("Busy Inc").alias("name"), *[F.col("id").cast("decimal(38,18)").alias(c) for c in ("price", "price_change", "pct_change")],
        F.col("id").alias("volume"), *[F.lit("").alias(c) for c in ("date", "hour", "source")],
        F.col("id").alias("batch_id"), F.lit(0).alias("position"))


def test_a_larger_store_is_reduced_by_more_tasks(stored, small_tasks):
    compact = store.compact_store(stored)
    assert compact.rdd.getNumPartitions() == ROWS // 50
    assert compact.count() == ROWS


def test_more_quotes_of_one_symbol_are_published_by_more_tasks(spark, small_tasks):
    wire = spark.createDataFrame(
        [(i, "BUSY", START + timedelta(seconds=i), 10.0 + i, i, 200) for i in range(ROWS)],
        "attempt_id long, symbol string, quote_time timestamp, price double, volume long, send_status int")
    listed = spark.createDataFrame([("BUSY", "Busy Inc", 9.0)], "symbol string, name string, open_price double")
    sent = quotes.delivered_messages(quotes.messages(wire, listed), wire)
    assert sent.rdd.getNumPartitions() == ROWS // 50
    changes = sent.select(F.get_json_object("value", "$.price_change").alias("change"),
                          F.get_json_object("value", "$.name").alias("name")).distinct().collect()
    assert [tuple(r) for r in changes] == [("1.0", "Busy Inc")]


def test_bars_of_writes_placed_by_hour_need_no_other_shuffle(stored):
    placed = stored.withColumn("hour_start", store.hour_start(F.col("timestamp"))).repartition("symbol", "hour_start")
    bars = store.hourly_bars(placed)
    assert bars._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert bars.agg(F.sum("ticks")).first()[0] == ROWS


def test_longer_histories_are_read_by_more_tasks(stored, small_tasks):
    assert history.history_series(stored, chunk_rows=100).rdd.getNumPartitions() == ROWS // 50


def test_rolling_sums_do_not_add_up_each_frame_anew(stored):
    plan = history.rolling_history(stored)._jdf.queryExecution().optimizedPlan().toString()
    assert "specifiedwindowframe(RowFrame, " in plan and "specifiedwindowframe(RowFrame, -49, currentrow" not in plan


def test_ticks_are_reduced_where_their_ranges_lie(stored):
    ticks = store.current_ticks(series.ranged(stored, *store.KEY), ["price"]).sortWithinPartitions(*store.KEY)
    plan = ticks._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_rolling_indicators_are_short_enough_to_be_compiled(spark, stored, capsys):
    """The JVM interprets methods of over 8000 bytes, which takes many times as long."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        indicators.with_rolling_indicators(stored, ["symbol"], "batch_id", stored.limit(0).select("symbol")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
