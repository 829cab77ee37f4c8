"""The consumer as a Structured Streaming job.

Per micro-batch the delivered records are decoded once (persisted for the
batch) and written to five sinks: the raw archive (JSON partitioned by
arrival hour), the tick store (a log of writes), the alerts table, the
dead-letter table and the outcome of each record, from which the per-batch counters
come.  Every sink is appended under the
micro-batch's ``epoch=N`` and the writing run's ``run=<id>`` (run ids sort by
start time).  A batch replayed after a failure, at any point inside it, is
written again completely by the newer run, and readers keep, per epoch, only
the newest run's rows: no record is lost or counted twice, and nothing that
was written is ever deleted.  Readers then reduce the logs to their final
form (last write per key, summed counters).

Records re-delivered after a producer restart are identical rows.  They may come
any time later and shards may lag any time behind each other, so the stream drops
nothing and keeps no state: every sink carries the record's key or the store's, and
readers reduce copies by it.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators import ingest
from tickflow.operators.common import dealt, one_per_key

# Sinks are read with their declared columns: one that got no rows is an empty table.
RUN_COLUMNS = ", epoch long, run string"
OUTCOME_SCHEMA = ("shard_id string, sequence_number string, batch_id long, decode_error string, is_obj boolean, "
                  "storable boolean, anomaly boolean, check_error boolean") + RUN_COLUMNS
ALERT_COLUMNS = ("shard_id string, sequence_number string, arrival_time timestamp, symbol string, pct_change double, "
                 "price double, message string")
ALERT_SCHEMA = ALERT_COLUMNS + RUN_COLUMNS
DEAD_LETTER_SCHEMA = ("shard_id string, sequence_number string, stage string, batch_id long, arrival_time timestamp, "
                      "data string") + RUN_COLUMNS
DECIMAL = "decimal(38,18)"
STORE_SCHEMA = (f"symbol string, timestamp timestamp, name string, price {DECIMAL}, price_change {DECIMAL}, "
                f"pct_change {DECIMAL}, volume long, date string, hour string, source string, "
                "arrival_time timestamp, batch_id long, position int, shard_id string") + RUN_COLUMNS

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("archive_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("run", T.StringType()),
])


@dataclass(frozen=True)
class IngestSinks:
    """Output folders of one consumer deployment."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def new_run_id() -> str:
    """An id that sorts after every earlier run's id."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _append_epoch(df: DataFrame, path: str, fmt: str, extra_partitions=()) -> None:
    df.write.mode("append").partitionBy(*extra_partitions, "epoch", "run").format(fmt).save(path)


def newest_run(df: DataFrame) -> DataFrame:
    """Rows of the newest run per epoch (a replayed epoch supersedes earlier attempts)."""
    newest = df.groupBy("epoch").agg(F.max("run").alias("run"))
    return df.join(newest, ["epoch", "run"], "left_semi").drop("epoch", "run")


SINK_ORDER = ("archive", "store", "alerts", "dead_letters", "outcomes")


def write_batch(records: DataFrame, epoch_id: int, sinks: IngestSinks, run_id: str,
                threshold: float = ingest.DEFAULT_THRESHOLD, only=SINK_ORDER) -> None:
    """Decode one micro-batch and append its sinks (all five by default, in
    ``SINK_ORDER``) under this epoch and run."""
    cl = ingest.classify(ingest.decode(records), threshold).persist()
    tags = [F.lit(epoch_id).cast("bigint").alias("epoch"), F.lit(run_id).alias("run")]
    outputs = {
        "archive": lambda: _append_epoch(ingest.archive_entries(cl).select("*", *tags), sinks.archive,
                                         "json", ("year", "month", "day", "hour")),
        "store": lambda: _append_epoch(ingest.store_writes(cl).select("*", *tags), sinks.store, "parquet"),
        "alerts": lambda: _append_epoch(ingest.alerts(cl).select("*", *tags), sinks.alerts, "parquet"),
        "dead_letters": lambda: _append_epoch(ingest.rejections(cl).select("*", *tags),
                                              sinks.dead_letters, "parquet"),
        "outcomes": lambda: _append_epoch(ingest.outcomes(cl).select("*", *tags), sinks.outcomes, "parquet"),
    }
    try:
        for name in SINK_ORDER:
            if name in only:
                outputs[name]()
    finally:
        cl.unpersist()


def start(records: DataFrame, sinks: IngestSinks, trigger: dict | None = None,
          batch_writer=None, query_name: str | None = None):
    """Start the consumer over a stream of delivery records.

    ``batch_writer(df, epoch, run_id)`` replaces the default writer."""
    run_id = new_run_id()
    if batch_writer is None:
        def writer(df, epoch):
            write_batch(df, epoch, sinks, run_id)
    else:
        def writer(df, epoch):
            batch_writer(df, epoch, run_id)
    q = (records.select(*ingest.RECORD_COLUMNS).writeStream
         .foreachBatch(writer)
         .option("checkpointLocation", sinks.checkpoint))
    if query_name:
        q = q.queryName(query_name)
    return q.trigger(**(trigger or {"availableNow": True})).start()


# Readers of the sinks' final state -------------------------------------------------

def read_summaries(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """Per (shard_id, batch_id) counters; each record counts once."""
    seen = newest_run(spark.read.schema(OUTCOME_SCHEMA).parquet(sinks.outcomes))
    return ingest.batch_counters(one_per_key(seen, ingest.RECORD_KEY))


def read_store(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """The tick store: last write per (symbol, timestamp)."""
    written = spark.read.schema(STORE_SCHEMA).parquet(sinks.store)
    return ingest.last_writes(dealt(newest_run(written), written.count(), "symbol", "timestamp"))


def read_archive(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """The archive's final content: one object per archive name."""
    entries = newest_run(spark.read.schema(ARCHIVE_SCHEMA).json(sinks.archive))
    return ingest.latest_archive(entries)


def read_alerts(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """One alert per anomalous record."""
    return one_per_key(newest_run(spark.read.schema(ALERT_SCHEMA).parquet(sinks.alerts)), ingest.RECORD_KEY)


def read_dead_letters(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """One row per record and failed stage."""
    letters = newest_run(spark.read.schema(DEAD_LETTER_SCHEMA).parquet(sinks.dead_letters))
    return one_per_key(letters, [*ingest.RECORD_KEY, "stage"])
