"""Comparing the members of hash buckets inside tasks, whatever a bucket's size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_cells(members: DataFrame, item: str, limit: int) -> DataFrame:
    """Deal the members of each bucket (column ``key``) to cells that one task can compare.

    A bucket of up to ``limit`` members is one cell. A larger one is cut into parts
    and every two parts, and each part with itself, meet in a cell: every pair of
    members still meets exactly once. Adds ``cell`` and ``side`` (0, or 1 for the
    second part of a cell of two) and orders each partition by cell.
    """
    large = (members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > limit)
             .select("key", F.ceil(F.col("size") / limit).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own, other = F.col("own"), F.col("other")
    return (members.join(large, "key", "left")
            .withColumn("own", F.pmod(F.xxhash64(item), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("side", (own > other).cast("int"))
            .withColumn("two", own != other)
            .withColumn("cell", F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
            .drop("key", "parts", "own", "other").repartition("cell").sortWithinPartitions("cell"))


def whole_cells(batches: Iterator[pa.RecordBatch], single: bool = False) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs of complete cells, and where each of them starts; cells of one row only if ``single``."""
    kept: list[pa.RecordBatch] = []

    def joined(parts: list[pa.RecordBatch]):
        table = pa.Table.from_batches(parts).combine_chunks()
        cell = table["cell"].to_numpy()
        first = np.r_[True, cell[1:] != cell[:-1]]
        alone = first & np.r_[first[1:], True] & (not single)
        if not alone.all():
            yield table.filter(pa.array(~alone)), np.flatnonzero(first[~alone])

    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column(batch.schema.get_field_index("cell")).to_numpy()
        last = int(np.searchsorted(cell, cell[-1]))
        if last or kept and kept[-1]["cell"][-1].as_py() != cell[0]:
            if last:
                kept.append(batch.slice(0, last))
            yield from joined(kept)
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield from joined(kept)


class Forest:
    """Union of linked items; the root of a set is its smallest index."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.parent[a], self.parent[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))
            while (up := self.parent[self.parent]).tobytes() != self.parent.tobytes():
                self.parent = up

    def links(self) -> np.ndarray:
        """Items that hang below another one, their root."""
        return np.flatnonzero(self.parent != np.arange(len(self.parent)))
