"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import job_folder


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two long columns ``a`` and ``b``. Returns ``node`` and ``root`` for
    every node but the roots themselves. Every round hangs each node's neighbours
    below the smallest node around it, first the larger neighbours, then the
    smaller ones, till nothing moves. Each round's links are written to the shared
    checkpoint folder, so a lost executor costs that round alone, and no node's
    neighbours ever meet in one row.
    """
    spark, folder = links.sparkSession, job_folder(links.sparkSession, "components")

    def written(frame: DataFrame, turn: int) -> tuple[DataFrame, tuple]:
        frame.where("a <> b").distinct().write.parquet(f"{folder}/{turn}")
        back = spark.read.schema("a long, b long").parquet(f"{folder}/{turn}")
        mark = back.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        return back, tuple(mark)

    edges, mark = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    turn = 0
    while mark[0]:
        turn += 1
        around = edges.union(edges.select("b", "a"))
        lowest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = (around.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        before = mark
        edges, mark = written(smaller.union(lowest), turn)
        if mark == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
