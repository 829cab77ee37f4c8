"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Pass every row through a one-element generator.

    A filter on a derived column is normally pushed down with the column's
    definition substituted, so a filter on, say, a rounded change or a
    decoded-message flag would recompute (and re-inline) the whole
    derivation for every condition that reads it.  Columns that come out of
    a generator are values, not definitions: later filters and projections
    read them as computed here, once per row.
    """
    return df.select(F.inline_outer(F.array(F.struct(*[F.col(c) for c in df.columns]))))


# Rows that one task sorts, joins or numbers, about.
TASK_ROWS = 250_000


def tasks_for(df: DataFrame, rows: int) -> int | None:
    """How many tasks ``rows`` rows need; None where the session's own number of partitions is enough."""
    needed = math.ceil(rows / TASK_ROWS)
    return needed if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys``, over more partitions the more ``rows`` it has.

    The groupings, joins and windows by these keys that follow use the same partitions, so
    the memory of their tasks doesn't grow with the table.
    """
    tasks = tasks_for(df, rows)
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each key, the smallest in its other columns; copies collapse before the shuffle."""
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_row"))
            .select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns]))
