"""Whole per-symbol histories, processed without one task per symbol.

A window partitioned by symbol sends a symbol's entire history to one task.
One symbol may hold a large share of all ticks, so whole-history indicators
are computed on fixed-size *chunks* of each symbol's series instead:

1. :func:`sequence_index` numbers each symbol's rows 0, 1, 2, ... in time
   order.  The rows are sorted over all partitions once, so a busy symbol fills
   several of them; its rows' places follow from one offset per symbol and
   partition.
2. :func:`chunked` cuts the series into chunks of ``chunk_rows`` rows.  The
   last ``lead`` rows of each chunk are copied into the next chunk as
   read-only lead-in, so every trailing row window (up to ``lead + 1`` rows)
   is complete inside one chunk.  Partitions are (symbol, chunk): bounded and
   evenly sized however skewed the symbols are.
3. :func:`with_exact_ema` computes the recursive EMA exactly across chunk
   boundaries.  The recurrence is linear, so within chunk k

       e[t] = r^(t-s+1) * E(k) + a * r^(t-s) * sum_{j=s..t} r^-(j-s) * x[j]

   with r = 1 - a, s the chunk's first index and E(k) the EMA just before the
   chunk.  E(k) is the sum of every earlier chunk's own contribution decayed
   to index s - 1, plus the seed.  Contributions of chunks more than K chunks
   back carry the factor r^(chunk_rows * K), which is exactly 0.0 in double
   precision, so summing only the last K chunks is the full sum, not a
   truncation.  ``chunk_rows`` is kept small enough that r^-(chunk_rows)
   stays finite.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numeric import floor_div
from tickflow.session import materialized

CHUNK_ROWS = 2048
# Largest exponent of the decay factor whose power still exceeds the smallest
# positive double; beyond it pow() is exactly 0.0.
_UNDERFLOW = 745.2


def ranged(df: DataFrame, key: str, *order: str, tasks: int | None = None) -> DataFrame:
    """``df`` dealt to partitions by ranges of its key and ``order``; ``tasks`` is their number,
    where the session's is too small."""
    return df.repartitionByRange(tasks, key, *order) if tasks else df.repartitionByRange(key, *order)


def sequence_index(df: DataFrame, key: str, *order: str, tasks: int | None = None) -> DataFrame:
    """Add ``idx``: the 0-based position of each row among the rows of its key, in ``order``."""
    return numbered(ranged(df, key, *order, tasks=tasks), key, *order)


def numbered(placed: DataFrame, key: str, *order: str) -> DataFrame:
    """:func:`sequence_index` of rows that lie in ranges of their key and order already.

    Each row is written with its place in the sorted partitions.  Where a key's rows
    begin in a partition, and how many it has in earlier ones, fits a table of one row
    per key and partition; the rows are joined to it where they lie, without another
    shuffle, as long as Spark finds that table small enough to broadcast.  Rows equal
    in ``order`` get neighbouring positions.
    """
    placed = materialized(placed.sortWithinPartitions(key, *order)
                          .withColumn("_place", F.monotonically_increasing_id()))
    # Spark numbers rows from 0 on in each partition and keeps the partition in the upper bits.
    part = F.shiftright("_place", 33).alias("_part")
    runs = placed.groupBy(key, part).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialized(runs.select(key, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first"))
                                       .alias("_offset")), "offsets")
    return (placed.withColumn("_part", part).join(offsets, [key, "_part"])
            .withColumn("idx", F.col("_place") + F.col("_offset")).drop("_part", "_place", "_offset"))


def chunked(indexed: DataFrame, chunk_rows: int = CHUNK_ROWS, lead: int = 50) -> DataFrame:
    """Add ``chunk`` and ``lead_in``; rows in the last ``lead`` places of a
    chunk appear a second time as lead-in of the next chunk."""
    if lead >= chunk_rows:
        raise ValueError("lead must be smaller than chunk_rows")
    own = floor_div(F.col("idx"), F.lit(chunk_rows))
    place = F.col("idx") - own * chunk_rows
    targets = F.when(
        place >= chunk_rows - lead,
        F.array(F.struct(own.alias("c"), F.lit(False).alias("l")),
                F.struct((own + 1).alias("c"), F.lit(True).alias("l")))
    ).otherwise(F.array(F.struct(own.alias("c"), F.lit(False).alias("l"))))
    return (indexed.withColumn("_t", F.explode(targets))
            .withColumn("chunk", F.col("_t.c")).withColumn("lead_in", F.col("_t.l")).drop("_t"))


def _decay(span: int) -> tuple[float, float]:
    a = 2.0 / (span + 1)
    return a, 1.0 - a


def max_chunk_rows(spans) -> int:
    """Largest chunk for which r^-(chunk_rows) stays well inside double range."""
    return min(int(600.0 / math.log(1.0 / _decay(s)[1])) for s in spans)


def chunks_back(span: int, chunk_rows: int) -> int:
    """Number of earlier chunks whose decayed contribution is not exactly 0.0."""
    r = _decay(span)[1]
    return int(math.ceil(_UNDERFLOW / (chunk_rows * math.log(1.0 / r)))) + 1


def with_exact_ema(df: DataFrame, key: str, value: str, spans: dict[str, int],
                   chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add one exact recursive EMA column per ``{name: span}``, seeded with
    each key's first value (index 0).

    ``df`` is chunked (``chunk``, ``idx``, ``lead_in``); ``value`` is set on
    its real rows.  Real rows get the EMA; the last lead-in row of a chunk
    gets the EMA just before the chunk (the carried state); other lead-in
    rows get NULL.
    """
    for span in spans.values():
        if chunk_rows > max_chunk_rows([span]):
            raise ValueError(f"chunk_rows {chunk_rows} too large for span {span}")
    c = F.col
    start = c("chunk") * chunk_rows
    real = df.where(~c("lead_in"))
    # Per chunk: its own contribution at its last row, and the key's seed.
    sums = []
    for name, span in spans.items():
        a, r = _decay(span)
        weighted = F.pow(F.lit(r), -(c("idx") - start).cast("double")) * c(value)
        sums.append(F.sum(weighted).alias(f"_S_{name}"))
    summary = real.groupBy(key, "chunk").agg(
        F.max("idx").alias("_last"), F.min_by(c(value), c("idx")).alias("_x0"), *sums)
    # Spread each chunk's contribution to the next K chunks (and the seed to
    # the first K + 1), then add up per receiving chunk.
    back = max(chunks_back(span, chunk_rows) for span in spans.values())
    is_first = c("chunk") == 0
    targets = F.sequence(F.when(is_first, F.lit(0)).otherwise(c("chunk") + 1).cast("bigint"),
                         (c("chunk") + 1 + back).cast("bigint"))
    spread = summary.withColumn("_k", F.explode(targets))
    contrib = {}
    for name, span in spans.items():
        a, r = _decay(span)
        own_end = F.lit(a) * F.pow(F.lit(r), (c("_last") - start).cast("double")) * c(f"_S_{name}")
        from_chunk = F.when(c("_k") > c("chunk"),
                            own_end * F.pow(F.lit(r), ((c("_k") - 1 - c("chunk")) * chunk_rows).cast("double")))
        from_seed = F.when(is_first, c("_x0") * F.pow(F.lit(r), (c("_k") * chunk_rows).cast("double")))
        contrib[f"_E_{name}"] = F.coalesce(from_chunk, F.lit(0.0)) + F.coalesce(from_seed, F.lit(0.0))
    carried = (spread.select(key, F.col("_k").alias("chunk"), *[v.alias(k) for k, v in contrib.items()])
               .groupBy(key, "chunk").agg(*[F.sum(k).alias(k) for k in contrib]))
    joined = df.join(carried, [key, "chunk"], "left")
    w = Window.partitionBy(key, "chunk").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    out = joined
    for name, span in spans.items():
        a, r = _decay(span)
        offset = (c("idx") - start).cast("double")
        running = F.sum(F.when(~c("lead_in"), F.pow(F.lit(r), -offset) * c(value))).over(w)
        out = out.withColumn(f"_R_{name}", running)
        ema = (F.pow(F.lit(r), offset + 1) * c(f"_E_{name}")
               + F.lit(a) * F.pow(F.lit(r), offset) * c(f"_R_{name}"))
        ema = (F.when(c("lead_in"), F.when(c("idx") == start - 1, c(f"_E_{name}")))
                .when(c("idx") == 0, c(value))
                .otherwise(ema))
        out = out.withColumn(name, ema).drop(f"_R_{name}", f"_E_{name}")
    return out


def lag_in_chunk(col: str) -> Column:
    """The previous row's value within the chunk (the lead-in supplies it at a chunk's start)."""
    return F.lag(col).over(Window.partitionBy("symbol", "chunk").orderBy("idx"))
