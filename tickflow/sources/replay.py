"""Replaying a stored table through a streaming job.

A backfill runs the live job over history: the table is landed in a feed folder and
read back with a file-stream source.  Jobs whose result doesn't depend on the order
of arrival get the whole table at once, in files written where its rows are read.  Jobs that
follow an order get one range of it after another, each written by many tasks and
worked off before the next one lands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows of a landed file, at most: a task that reads one needs no more memory for a larger table.
FILE_ROWS = 100_000


def land(df: DataFrame, folder: str, files: int | None = None) -> None:
    """Append ``df`` to the feed in ``folder``, in ``files`` files or as many as it has partitions."""
    (df.repartition(files) if files else df).write.mode("append").parquet(f"{folder}/feed")


def land_for_batches(df: DataFrame, folder: str, batches: int, file_rows: int = FILE_ROWS) -> int:
    """Write ``df`` to a new feed in ``folder`` without moving rows between tasks; return how many of its
    files to read at once for about ``batches`` micro-batches."""
    rows = min(file_rows, max(1, math.ceil(df.count() / batches)))
    df.write.option("maxRecordsPerFile", rows).parquet(f"{folder}/feed")
    files = len(df.sparkSession.read.schema(df.schema).parquet(f"{folder}/feed").inputFiles())
    return max(1, files // batches)


def ranges(df: DataFrame, order: str, parts: int) -> Iterator[DataFrame]:
    """``df`` cut at quantiles of the column ``order`` into at most ``parts`` ranges, in order, nulls first."""
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted(set(df.approxQuantile(order, shares, 0.01))) if shares else []
    column = F.col(order)
    for low, high in zip([None, *cuts], [*cuts, None]):
        above = F.lit(True) if low is None else column > low
        yield df.where(above & (F.lit(True) if high is None else F.coalesce(column <= high, F.lit(True))))


def feed_stream(spark, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The landed files as a stream; every new file at once, or so many per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/feed")
