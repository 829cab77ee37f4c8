"""Small builders shared by the tests."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tickflow import schemas

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def stored_rows(symbol, prices, start=START, step_seconds=1, batch_id=0):
    """Store writes of one symbol, one tick per second from ``start``."""
    rows = []
    for i, p in enumerate(prices):
        rows.append((symbol, start + timedelta(seconds=step_seconds * i), "Name", Decimal(str(p)),
                     Decimal("0"), Decimal("0"), 10000, "2026-01-01", "00", "simulator", batch_id, i))
    return rows


def stored_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.STORED_TICKS)


def rows_as_set(df, digits=9):
    out = set()
    for r in df.collect():
        out.add(tuple(round(v, digits) if isinstance(v, float) else
                      (tuple(v) if isinstance(v, list) else v) for v in r))
    return out
