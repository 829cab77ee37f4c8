"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A document's 64-bit fingerprint is the bitwise majority of its word shingles'
hashes. Documents whose fingerprints differ in a few bits are linked.

The fingerprints are cut into blocks of bits. Two that differ in at most r bits agree
on at least ``blocks - r`` blocks, so they meet in the shard of some such choice of
blocks. Each shard becomes a BK-tree, whose children are keyed by their Hamming
distance to the parent; a query follows only edges within the radius. A shard's tree
is searched in the task that holds the shard instead of being broadcast, since all
trees together grow with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.buckets import Forest, in_cells, whole_cells
from tickflow.llm.common import one_row_of_each_group, texts
from tickflow.llm.components import components
from tickflow.session import materialized

# Fingerprints of a shard that one task searches; larger shards are cut.
SHARD_LIMIT = 8192
# Pairs of a query and a tree node looked at together.
FRONTIER = 1 << 17
# Shingles of a text whose bits are spread out together.
SPREAD = 1 << 14


def simhash(text: str, words: int = 4) -> int:
    """Majority of the XXH64 hashes (seed 42) of all shingles, repeats included, as signed 64 bits."""
    import xxhash

    parts = text.encode().lower().split()  # of bytes: A-Z and ASCII white space only
    if not parts:
        return 0
    plain, ends = b" ".join(parts), [0, *accumulate([len(p) + 1 for p in parts])]
    digest = xxhash.xxh64_intdigest
    if len(parts) <= words:
        hashes = [digest(plain, 42)]
    else:
        hashes = [digest(plain[a:b - 1], 42) for a, b in zip(ends, ends[words:])]
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(octets[i:i + SPREAD], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, len(octets), SPREAD))
    most = ones * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 4) -> Column:
    @F.arrow_udf("long")
    def made(column: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or "", words) for t in column], pa.int64())

    return made(text)


class Trees:
    """A BK-tree for each group of values, all built and searched side by side."""

    def __init__(self, values: np.ndarray, group: np.ndarray):
        """``group`` numbers each value's tree from 0 and never decreases."""
        self.values = values
        self.roots = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        self.tree = group[self.roots]
        parent, edge = np.full(len(values), -1), np.zeros(len(values), np.int64)
        waiting = np.setdiff1d(np.arange(len(values)), self.roots)
        above = self.roots[np.searchsorted(self.tree, group[waiting])]
        while len(waiting):
            key = above * 65 + np.bitwise_count(values[waiting] ^ values[above])
            _, first, place = np.unique(key, return_index=True, return_inverse=True)
            child = waiting[first]  # the first value at a distance is the child there, the rest go below it
            parent[child], edge[child] = above[first], key[first] % 65
            above = child[place]
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            waiting, above = waiting[rest], above[rest]
        self.children = np.lexsort((edge, parent))
        self.keys = parent[self.children] * 65 + edge[self.children]

    def near(self, queries: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and a value of the same group within the radius, in portions."""
        at = np.searchsorted(self.tree, group)
        known = (at < len(self.tree)) & (self.tree[np.minimum(at, len(self.tree) - 1)] == group)
        todo = [(np.flatnonzero(known), self.roots[at[known]])]
        while todo:
            query, node = todo.pop()
            if len(query) > FRONTIER:
                todo += [(query[FRONTIER:], node[FRONTIER:])]
                query, node = query[:FRONTIER], node[:FRONTIER]
            away = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            hit = away <= radius
            if hit.any():
                yield query[hit], node[hit]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(away - radius, 1))
            many = np.searchsorted(self.keys, node * 65 + np.minimum(away + radius, 64), side="right") - low
            if total := int(many.sum()):
                start = np.repeat(low - (np.cumsum(many) - many), many)
                todo.append((np.repeat(query, many), self.children[start + np.arange(total)]))


def linked(radius: int):
    """Cells of fingerprints to a few links that keep all near ones connected."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_cells(batches):
            values = table["fingerprint"].to_numpy().view(np.uint64)
            group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(values)]))
            side, two = table["side"].to_numpy(), table["two"].to_numpy(zero_copy_only=False)
            stored, asked = np.flatnonzero(side == 0), np.flatnonzero(~two | (side == 1))
            if not len(stored) or not len(asked):
                continue
            forest = Forest(len(values))
            trees = Trees(values[stored], group[stored])
            for query, node in trees.near(values[asked], group[asked], radius):
                forest.link(asked[query], stored[node])
            below = forest.links()
            ids = table["fingerprint"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[below]), pa.array(ids[forest.parent[below]])], ["a", "b"])

    return link


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4, blocks: int = 6,
                    shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """Each document's fingerprint and the smallest id it is linked to, over any number of links.

    Returns doc_id, fingerprint (long), component_id and root, a fingerprint that names the
    group even where one id stands in several. Texts without words (null,
    empty, blank) have fingerprint 0 and are linked like any other; repeated rows give
    a row each; an empty table gives no rows. ``blocks`` must exceed ``radius``; with
    more blocks, shards are smaller and documents lie in more of them.
    """
    marked = materialized(texts(docs).select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "simhash")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    members = distinct.select("fingerprint", F.explode(shards).alias("key"))
    links = in_cells(members, "fingerprint", shard_limit).mapInArrow(linked(radius), "a long, b long")
    roots = components(links)
    joined = distinct.join(roots, F.col("node") == F.col("fingerprint"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = joined.join(smallest, "root").select("fingerprint", "component_id", "root")
    return marked.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def one_of_each_group(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group of near ones, with all its columns, also where documents share an id."""
    found = near_duplicates(docs, words, radius).select(
        "doc_id", F.col("fingerprint").alias("mark"), F.col("root").alias("group"),
        (F.col("doc_id") == F.col("component_id")).alias("kept"))
    return one_row_of_each_group(docs, found, fingerprint(F.col("text"), words))
