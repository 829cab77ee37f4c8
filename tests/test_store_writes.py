"""The batch consumer writes its tables; merging the same records again changes nothing."""

import json
from collections import Counter

from pyspark.sql import functions as F

from tickflow.operators import ingest
from tickflow.operators.persistent_store import merge_ticks, read_store
from tickflow.operators.store import current_ticks
from tickflow.plans import ingest as jobs
from tickflow.schemas import TICK_COLUMNS
from tickflow.session import materialized, remove_job_folders
from tickflow.sources import tables

TEXTS = ["symbol", "name", "date", "hour", "minute", "source"]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def versions(store):
    return {str(p.relative_to(store)) for p in store.glob("ticks/day=*/version=*")}


def test_store_outlives_its_runs_and_ignores_replays(spark, odd, tmp_path):
    records, store = tables.delivery_records(spark, odd), tmp_path / "store"
    want = ingest.upsert_ticks(records)
    writes = lambda some: ingest.store_writes(ingest.classified(some))
    days = want.select(F.to_date("timestamp")).distinct().count()
    # The later half first: what it wrote wins over the earlier half.
    assert merge_ticks(writes(records.where("batch_id % 2 = 1")), str(store)) <= days
    merge_ticks(writes(records.where("batch_id % 2 = 0")), str(store))
    remove_job_folders(spark)
    assert same(read_store(spark, str(store)), want)
    before = versions(store)
    assert merge_ticks(writes(records), str(store)) == 0 and versions(store) == before


def test_merge_rewrites_only_the_days_it_changes(spark, odd, tmp_path):
    store = tmp_path / "store"
    writes = ingest.store_writes(ingest.classified(tables.delivery_records(spark, odd))).persist()
    merge_ticks(writes, str(store))
    before, held = versions(store), read_store(spark, str(store)).count()
    last = writes.orderBy(F.desc("arrival_time")).limit(1)
    new = last.withColumns({"symbol": F.lit("NEW"), "arrival_time": F.expr("arrival_time + interval 1 day")})
    assert merge_ticks(new, str(store)) == 1 and len(versions(store) - before) == 1
    after = read_store(spark, str(store))
    assert after.count() == held + 1 and after.where("symbol = 'NEW'").count() == 1


def test_unfinished_versions_are_not_read(spark, odd, tmp_path):
    """A merge that fails after writing ticks and before naming their versions changes nothing."""
    store = tmp_path / "store"
    merge_ticks(ingest.store_writes(ingest.classified(tables.delivery_records(spark, odd))), str(store))
    want = read_store(spark, str(store)).persist()
    rows = spark.read.parquet(f"{store}/ticks").limit(5)
    rows.withColumn("version", F.lit("9")).write.mode("append").partitionBy("day", "version").parquet(f"{store}/ticks")
    assert want.count() and same(read_store(spark, str(store)), want)


def test_regular_run_over_the_existing_store(spark, odd, tmp_path):
    records, ticks = tables.delivery_records(spark, odd), tables.stored_ticks(spark, odd)
    got = jobs.ingest_into_store(spark, odd)
    new, held = ingest.upsert_ticks(records), current_ticks(ticks).select(*TICK_COLUMNS)
    assert same(got, new.union(held.join(new, ["symbol", "timestamp"], "left_anti").select(*TICK_COLUMNS)))

    to = jobs.Destinations.below(str(tmp_path))
    parts = [records.where(f"arrival_time {sign} '2026-03-04'") for sign in ("<", ">=")]
    for part in parts:
        jobs.consume(part, to)
    assert same(read_store(spark, to.store), new)
    letters = spark.read.parquet(to.dead_letters).drop("run")
    assert same(letters, ingest.rejected_records(records))
    assert same(spark.read.parquet(to.alerts).drop("run"), ingest.anomaly_alerts(records))


def test_archive_as_a_table(spark, odd):
    """Each message read with Python's json gives the row's text columns."""
    got = Counter((r.arrival_hour.strftime("%Y%m%d%H"), *[r[c] for c in TEXTS]) for r in jobs.archive_to_table(spark, odd).collect())
    want = Counter()
    for r in ingest.archive_raw(tables.delivery_records(spark, odd)).collect():
        message = json.loads(r.payload)
        text = [message.get(c) if isinstance(message.get(c), str) else None for c in TEXTS]
        want[(r.year + r.month + r.day + r.hour, *text)] += 1
    assert got == want


def test_archive_holds_each_object_once_in_its_hour(spark, odd):
    written = jobs.archive_raw(spark, odd)
    assert same(written, ingest.archive_raw(tables.delivery_records(spark, odd)))
    assert written.count() == written.select("archive_key").distinct().count()
    assert all("/year=" in f and "/hour=" in f for f in written.inputFiles())


def test_writes_placed_by_day_are_merged_where_they_lie(spark, odd, capsys):
    writes = ingest.store_writes(ingest.classified(tables.delivery_records(spark, odd))).withColumn("day", F.to_date("timestamp"))
    placed = materialized(writes).repartitionByRange("day", "symbol", "timestamp")
    merged = ingest.merged_writes(placed, "day")
    merged.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    want = ingest.merged_writes(writes)
    assert merged.count() == want.count() and merged.drop("day").exceptAll(want).count() == 0
