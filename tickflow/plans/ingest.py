"""Consumer jobs over the delivered record feed, run as batch jobs over the whole table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import ingest
from tickflow.operators.persistent_store import ROW_SCHEMA, merge_ticks, read_store
from tickflow.operators.store import current_ticks
from tickflow.schemas import TICK_COLUMNS
from tickflow.session import job_folder, materialized, use_utc
from tickflow.sources import tables
from tickflow.streaming.ingest_job import new_run_id


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.delivery_records(spark, base_dir)


def decode_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded message text per record, or the first check it fails."""
    return ingest.decode_ticks(_records(spark, base_dir))


def normalize_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storable tick objects in the stored tick shape."""
    return ingest.normalize_ticks(_records(spark, base_dir))


def flag_anomalies(spark: SparkSession, base_dir: str, threshold: float = 1.0) -> DataFrame:
    """Anomaly flag per decoded tick object."""
    return ingest.flag_anomalies(_records(spark, base_dir), threshold)


def anomaly_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per anomalous tick, written as a table and read back."""
    return materialized(ingest.anomaly_alerts(_records(spark, base_dir)), "anomaly-alerts")


def rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead letters: records failing decoding, storing or the anomaly check, written as a table."""
    return materialized(ingest.rejected_records(_records(spark, base_dir)), "dead-letters")


def reject_reasons_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead-lettered records per arrival hour and stage."""
    return ingest.reject_reasons_by_hour(_records(spark, base_dir))


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery batch: processed, archived, stored, anomalies, errors."""
    return ingest.ingest_summary(_records(spark, base_dir))


def archive_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly raw archive: JSON lines in a folder per year, month, day and hour.

    Objects are reduced to one per name before they are written, so a batch that
    was delivered again adds no second copy."""
    objects = ingest.archive_raw(_records(spark, base_dir))
    path = f"{job_folder(spark, 'raw-archive')}/archive"
    objects.write.partitionBy("year", "month", "day", "hour").json(path)
    return spark.read.schema(objects.schema).json(path).select(objects.columns)


def upsert_ticks(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merge the feed into the tick store in the folder ``store``, last write per key, and return
    the store. Without a folder, a new store is made for this run."""
    store = store or f"{job_folder(spark, 'tick-store')}/store"
    merge_ticks(ingest.store_writes(ingest.classified(_records(spark, base_dir))), store)
    return read_store(spark, store)


HOUR = ["year", "month", "day", "hour"]


def write_archive(objects: DataFrame, path: str) -> None:
    """Write archived objects as plain messages, one a line, in a folder for each arrival hour."""
    # A line break in a message stands between its values, where a space does as well.
    (objects.select(F.translate("payload", "\r\n", "  ").alias("value"), *HOUR).repartitionByRange(*HOUR, "value")
     .write.partitionBy(*HOUR).text(path))


def archive_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw archive's files as one typed table, with a row for every message, storable or not."""
    objects = ingest.archive_raw(_records(spark, base_dir))
    path = f"{job_folder(spark, 'message-archive')}/archive"
    write_archive(objects, path)
    lines = spark.read.schema("value string, " + ", ".join(f"{c} string" for c in HOUR)).text(path)
    return materialized(ingest.table_of_messages(lines), "messages")


@dataclass(frozen=True)
class Destinations:
    """Where a consumer run leaves its results: one folder each."""

    store: str
    archive: str
    alerts: str
    dead_letters: str

    @staticmethod
    def below(root: str) -> Destinations:
        return Destinations(*[f"{root}/{name}" for name in ("store", "archive", "alerts", "dead_letters")])


def consume(records: DataFrame, to: Destinations) -> None:
    """One run of the consumer over newly delivered records.

    Storable ticks are merged into the store, and every decoded object is archived as its plain
    message under its arrival hour. The archive, alerts and dead letters grow by a folder for
    each run. A run that failed can be repeated: the store then changes no more than once.
    """
    run = f"run={new_run_id()}"
    seen = materialized(ingest.classified(records), "records")
    merge_ticks(ingest.store_writes(seen), to.store)
    write_archive(ingest.latest_archive(ingest.archive_entries(seen)), f"{to.archive}/{run}")
    ingest.alerts(seen).write.parquet(f"{to.alerts}/{run}")
    ingest.rejections(seen).write.parquet(f"{to.dead_letters}/{run}")


def ingest_into_store(spark: SparkSession, base_dir: str, to: Destinations | None = None) -> DataFrame:
    """The consumer's regular run: merge the delivered records into the store that exists, write
    archive, alerts and dead letters beside it, and return the store.

    Without destinations, new ones are made for this run, and the store starts with the ticks of
    the table ``stored_ticks``."""
    if to is None:
        to = Destinations.below(job_folder(spark, "consumer-run"))
        held = current_ticks(tables.stored_ticks(spark, base_dir), TICK_COLUMNS)
        unplaced = {f.name: F.lit(None).cast(f.dataType) for f in ROW_SCHEMA if f.name in ingest.WRITE_ORDER}
        merge_ticks(held.withColumns(unplaced), to.store)
    consume(_records(spark, base_dir), to)
    return read_store(spark, to.store)


def rebuild_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recover a lost tick store from the raw archive's files alone."""
    return materialized(ingest.ticks_of_archive(archive_raw(spark, base_dir)), "rebuilt-store")


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages delivered under more than one sequence number."""
    return ingest.duplicate_deliveries(_records(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str, limit_seconds: float = 3600.0) -> DataFrame:
    """Per symbol, ticks arriving more than an hour late and the worst delay."""
    return ingest.late_arrivals(_records(spark, base_dir), limit_seconds)


def ingest_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 99th percentile delivery lag per arrival hour."""
    return ingest.ingest_lag_quantiles(_records(spark, base_dir))
