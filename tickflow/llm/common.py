"""What the text operators share: the input columns they read and its odd cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.session import materialized


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every identified document.

    A null text counts as empty. A row without an id can't be reported on and is
    left out. Other columns are not read, so their names can't clash.
    """
    return (docs.where(F.col("doc_id").isNotNull())
            .select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")))


def one_row_of_each_group(docs: DataFrame, found: DataFrame, mark: Column) -> DataFrame:
    """One row of each group of documents, with all its columns; rows without an id stay.

    ``found`` has a row for each identified document: doc_id, mark, group, and whether it is
    kept, which holds for one id a group. Several rows may have that id, in one group or in
    different ones; ``mark``, made from a row of ``docs``, tells them apart.
    """
    found = materialized(found.select("doc_id", "mark", "group", "kept"), "groups")
    by_id = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.max("kept").alias("kept"))
    # An id of one row, or of none to keep, decides alone.
    once = docs.join(by_id.where("n > 1 or not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    several = by_id.where("n > 1 and kept").select("doc_id")
    if several.isEmpty():
        return once
    rows = docs.join(several, "doc_id", "left_semi").select("doc_id", mark.alias("mark"), F.struct(*docs.columns).alias("row"))
    kept = found.where("kept").join(several, "doc_id", "left_semi").select("doc_id", "mark", "group").distinct()
    return once.union(rows.join(kept, ["doc_id", "mark"]).dropDuplicates(["doc_id", "group"]).select("row.*"))
