"""Timestamp text in the formats the tick producer and consumer write.

The session time zone must be UTC (see :func:`tickflow.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``: the fraction is left out when the
    microseconds are 0, as Python's ``datetime.isoformat`` writes UTC instants."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00")))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """UTC date, hour and minute as zero-padded text."""
    return {
        "date": F.date_format(ts, "yyyy-MM-dd"),
        "hour": F.date_format(ts, "HH"),
        "minute": F.date_format(ts, "mm"),
    }


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in seconds (microsecond resolution)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
