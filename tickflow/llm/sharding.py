"""Shards of near-equal size from an ordered list of groups that stay whole.

Groups follow each other by their hash, so that every shard gets a mix of them. Those
that weigh much against a shard are dealt over the list so that small ones lie between them, where the cuts can be fine. The
smallest capacity that lets so many shards hold everything is found by binary search,
filling shards greedily for each try, and the list is cut within that capacity.
"""

from __future__ import annotations

from heapq import heapreplace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.series import sequence_index
from tickflow.session import materialized

# Hash ranges into which ordinary groups are gathered: a shard's size can't be tuned finer.
RANGE_BITS = 16
# A group that takes up more than this part of a shard is placed by itself.
LARGE_PART = 16


def shards_needed(ends: np.ndarray, capacity: int) -> int:
    """Shards that greedy filling needs for groups whose sizes add up to ``ends``, one after another."""
    full, shards = 0, 0
    while full < ends[-1]:
        full = ends[np.searchsorted(ends, full + capacity, "right") - 1]
        shards += 1
    return shards


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least size of the largest of ``shards`` contiguous shards."""
    ends = np.cumsum(sizes)
    low = max(int(sizes.max()), -(-int(ends[-1]) // shards))
    high = low + int(sizes.max())
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def contiguous_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group of an ordered list of positive sizes.

    No shard exceeds the smallest capacity. Within it each cut lies as near as it can to
    an equal share of what is left, and what follows still fits.
    """
    if not len(sizes):
        return np.empty(0, np.int64)
    capacity, ends = smallest_capacity(sizes, shards), np.r_[0, np.cumsum(sizes)]
    # The last k shards can hold everything from place latest[k] on.
    latest = [len(sizes)]
    for _ in range(shards):
        latest.append(int(np.searchsorted(ends, ends[latest[-1]] - capacity)))
    cuts = [0]
    for left in range(shards - 1, -1, -1):
        start = cuts[-1]
        target = ends[start] + (ends[-1] - ends[start]) / (left + 1)
        near = int(np.searchsorted(ends, target))
        if near and target - ends[near - 1] < ends[near] - target:
            near -= 1
        most = int(np.searchsorted(ends, ends[start] + capacity, "right")) - 1
        cuts.append(min(max(near, start + 1, latest[left]), most))
    return np.repeat(np.arange(shards), np.diff(cuts))


def spread(sizes: list[int], total: int, shards: int) -> list[float]:
    """A place in the list for each large group, the largest first. Those that fill a shard
    alone lead the list; each other one goes to the middle, from 0 to 1, of the shard with the
    least of them so far."""
    alone = 0
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) > total:
        total -= sizes[alone]
        alone += 1
    loads = [(0, shard) for shard in range(shards - alone)]
    places = [float(i - alone) for i in range(alone)]
    for size in sizes[alone:]:
        load, shard = loads[0]
        heapreplace(loads, (load + size, shard))
        places.append((shard + 0.5) / len(loads))
    return places


def balanced_shards(rows: DataFrame, shards: int, unique: str) -> DataFrame:
    """Add ``shard`` (from 0 on) and ``slot`` (the place in the shard, without gaps).

    ``rows`` has a positive ``size`` and a ``group``, a well-mixed 64-bit hash: rows of one
    group share a shard, so a shard may be larger than the others by no more than its
    largest group. ``unique`` names a column that tells the rows of a group apart; rows
    equal in it too get a slot each. An empty table gives no rows, and with fewer groups
    than shards some shards stay empty. Only sizes by hash range reach Spark's driver.
    """
    spark, rows = rows.sparkSession, materialized(rows, "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    hash_range = F.shiftrightunsigned("group", 64 - RANGE_BITS)
    large = F.col("size") * (shards * LARGE_PART) > F.lit(total)
    # At most 2^RANGE_BITS rows, and shards * LARGE_PART for the large groups.
    sizes = (rows.groupBy("group").agg(F.sum("size").alias("size"))
             .groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(hash_range).alias("key"))
             .agg(F.sum("size").alias("size")).toPandas())
    sizes = sizes.sort_values(["size", "key"], ascending=False, ignore_index=True)
    sizes["place"] = sizes["key"] / 2 ** RANGE_BITS
    sizes.loc[sizes["large"], "place"] = spread(sizes.loc[sizes["large"], "size"].tolist(), total, shards)
    sizes = sizes.sort_values(["place", "key"], ignore_index=True)
    sizes["shard"] = contiguous_shards(sizes["size"].to_numpy(np.int64), shards)

    def shard_of(large: bool, key: str) -> DataFrame:
        known = sizes.loc[sizes["large"] == large, ["key", "shard"]]
        return F.broadcast(spark.createDataFrame(known.to_numpy().tolist(), f"{key} long, _{key} int"))

    placed = (rows.withColumns({"own": F.col("group"), "range": hash_range})
              .join(shard_of(True, "own"), "own", "left").join(shard_of(False, "range"), "range", "left")
              .select(*rows.columns, F.coalesce("_own", "_range").alias("shard")))
    return sequence_index(placed, "shard", "group", unique).withColumnRenamed("idx", "slot")
