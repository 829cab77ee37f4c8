"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

Each table of the hash takes the signs of a vector's products with its own random
hyperplanes. Vectors that share a bucket in some table are compared exactly. A pair
that shares several buckets counts in the first of them alone, so links are counted
without ever listing the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.buckets import Forest, in_cells, whole_cells
from tickflow.llm.components import components
from tickflow.session import materialized

# Part of the pairs right at the least cosine that share a bucket; closer pairs do so more often.
RECALL = 0.98
# Vectors per bucket that the number of hash bits aims at.
BUCKET_SIZE = 8
CELL_LIMIT = 2048


def hash_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """Bits a table and number of tables for so many vectors."""
    bits = max(4, min(30, math.ceil(math.log2(max(vectors, 1) / BUCKET_SIZE + 1))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - same)))


def signatures(bits: int, tables: int, seed: int):
    """Vectors (little-endian doubles) to their bucket in each table, 32 bits each."""
    planes: dict[int, np.ndarray] = {}

    def sign(column: pa.Array) -> pa.Array:
        out = []
        for data in column:
            vector = np.frombuffer(data.as_py(), "<f8")
            size = len(vector)
            if size not in planes:
                planes[size] = np.random.default_rng([seed, size]).standard_normal((size, tables * bits))
            side = (vector @ planes[size] > 0).reshape(tables, bits)
            out.append((side @ (1 << np.arange(bits))).astype("<u4").tobytes())
        return pa.array(out, pa.binary())

    return F.arrow_udf(sign, "binary")


def unit_vectors(column: pa.Array) -> pa.Array:
    """Vectors of length 1 as bytes; null where there is no direction."""
    out = []
    for vector in column:
        values = np.array(vector.as_py() or [], "f8")  # a null component becomes NaN
        with np.errstate(over="ignore", invalid="ignore"):
            top = np.abs(values).max(initial=0)
            scaled = values / top if 0 < top < np.inf else np.array([])
        out.append((scaled / np.linalg.norm(scaled) + 0.0).astype("<f8").tobytes()
                   if len(scaled) and np.isfinite(scaled).all() else None)
    return pa.array(out, pa.binary())


def compared(cosine: float):
    """Cells of vectors to each member's links found there, and a root that it is linked to."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_cells(batches):
            ids, copies = table["class"].to_numpy(), table["copies"].to_numpy()
            turn, side = table["turn"].to_numpy(), table["side"].to_numpy()
            two = table["two"].to_numpy(zero_copy_only=False)
            unit, marks = table["unit"].to_pylist(), table["marks"].to_pylist()
            found, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
                size = {len(u) for u in unit[start:end]}
                if len(size) > 1:  # of different length: a chance meeting of hashes
                    continue
                vectors = np.frombuffer(b"".join(unit[start:end]), "<f8").reshape(end - start, -1)
                mark = np.frombuffer(b"".join(marks[start:end]), "<u4").reshape(end - start, -1)
                left = np.flatnonzero(side[start:end] == 0)
                right = np.flatnonzero(side[start:end] == 1) if two[start] else left
                for k in range(0, len(left), 128):
                    a, b = np.nonzero(vectors[left[k:k + 128]] @ vectors[right].T >= cosine)
                    a, b = left[a + k], right[b]
                    if not two[start]:
                        a, b = a[a < b], b[a < b]
                    new = (mark[a] == mark[b]).argmax(axis=1) == turn[start]
                    a, b = a[new] + start, b[new] + start
                    np.add.at(found, a, copies[b])
                    np.add.at(found, b, copies[a])
                    forest.link(a, b)
            some = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(found[some]), pa.array(ids[forest.parent[some]])],
                                             ["class", "links", "root"])

    return compare


def linked_vectors(embeddings: DataFrame, cosine: float = 0.9, seed: int = 7) -> DataFrame:
    """Each vector's number of direct links and the smallest id it can reach.

    Returns vec_id, n_links and component_id. Equal vectors are one class, compared
    once; they count as each other's links. A vector that is null, empty or zero, or
    has a null or non-finite component, links with nothing, and vectors of different
    length never link. Rows without an id are left out; repeated rows count as copies;
    an empty table gives no rows.
    """
    unit = F.arrow_udf(unit_vectors, "binary")
    rows = materialized(embeddings.where("vec_id is not null")
                        .select("vec_id", unit("embedding").alias("unit")), "unit-vectors")
    classes = materialized(rows.where("unit is not null").groupBy("unit")
                           .agg(F.min("vec_id").alias("class"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    bits, tables = hash_shape(classes.count(), cosine)
    marked = classes.withColumn("marks", signatures(bits, tables, seed)("unit"))
    turns = marked.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))))
    bucket = F.expr("substring(marks, turn * 4 + 1, 4)")
    members = turns.withColumn("key", F.xxhash64("turn", F.octet_length("unit"), bucket))
    met = materialized(in_cells(members, "class", CELL_LIMIT).mapInArrow(compared(cosine), "class long, links long, root long"),
                       "vector-links")
    roots = components(met.select(F.col("class").alias("a"), F.col("root").alias("b")))
    links = met.groupBy("class").agg(F.sum("links").alias("links"))
    known = (classes.join(links, "class", "left").join(roots, F.col("class") == F.col("node"), "left")
             .select("unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("root", "class").alias("component_id")))
    return rows.join(known, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
