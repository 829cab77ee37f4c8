"""Jobs with a reference SQL statement agree with DuckDB over the raw tables."""

import datetime as dt
import decimal

import duckdb
import pytest

from tickflow.plans import feed, ingest, reference_sql, reference_sql_names, serving, store
from tickflow.plans import analysis

JOBS = {
    "current_store": store.current_store, "recent_ticks": store.recent_ticks,
    "scan_history": store.scan_history, "symbol_coverage": store.symbol_coverage,
    "upsert_conflicts": store.upsert_conflicts, "hourly_bars": store.hourly_bars,
    "anomaly_counts_by_hour": store.anomaly_counts_by_hour, "moving_averages": analysis.moving_averages,
    "latest_price": serving.latest_price, "duplicate_deliveries": ingest.duplicate_deliveries,
    "calendar_fields": feed.calendar_fields, "rsi": analysis.rsi,
    "bollinger_bands": analysis.bollinger_bands,
}
TABLES = ["stored_ticks", "watchlist", "tool_calls", "delivery_records", "wire_quotes", "instruments"]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def test_every_sql_file_has_a_job():
    assert set(reference_sql_names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(reference_sql(name))
    cols = [d[0] for d in rel.description]
    want = sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=repr)
    got_df = JOBS[name](spark, base)
    assert got_df.columns == cols
    got = sorted((tuple(norm(v) for v in r) for r in got_df.collect()), key=repr)
    assert got == want
