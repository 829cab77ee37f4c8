"""Shards against dynamic programming over all cuts, and as laid out by Spark."""

import numpy as np

from tickflow.llm.sharding import balanced_shards, contiguous_shards, smallest_capacity


def least_maximum(sizes, shards):
    ends = np.r_[0, np.cumsum(sizes)].tolist()
    best = [0] + [ends[-1]] * len(sizes)
    for _ in range(shards):
        best = [min(max(best[i], end - ends[i]) for i in range(j + 1)) for j, end in enumerate(ends)]
    return best[-1]


def test_no_cuts_give_a_smaller_largest_shard():
    rng = np.random.default_rng(3)
    for _ in range(500):
        sizes = rng.integers(1, int(rng.choice([3, 100, 10_000])), int(rng.integers(1, 30)))
        shards = int(rng.integers(1, 9))
        best, placed = least_maximum(sizes, shards), contiguous_shards(sizes, shards)
        assert smallest_capacity(sizes, shards) == best
        assert len(placed) == len(sizes) and (np.diff(placed) >= 0).all() and placed.max() < shards
        assert np.bincount(placed, sizes).max() <= best


def test_hot_group_and_repeated_rows(spark):
    """One group holds a third of all rows; two rows are the same in all columns."""
    rows = spark.range(3000).selectExpr("id", "1 + id % 50 size", "xxhash64(if(id % 3 = 0, 0, id)) `group`", "'x' shard_name")
    rows = rows.union(rows.where("id = 7"))
    made = balanced_shards(rows, 8, "id").toPandas()
    assert len(made) == 3001 and made.groupby("group")["shard"].nunique().max() == 1
    for _, shard in made.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = made.groupby("shard")["size"].sum().sort_values()
    hot = made.groupby("group")["size"].sum().max()
    assert len(sizes) == 8 and sizes.iloc[-1] == hot
    # All others are as near to each other as single rows allow.
    assert sizes.iloc[-2] - sizes.iloc[0] <= 2 * 50


def test_empty_table(spark):
    rows = spark.range(0).selectExpr("id", "id size", "id `group`")
    assert balanced_shards(rows, 4, "id").count() == 0
