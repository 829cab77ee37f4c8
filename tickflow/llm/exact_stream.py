"""Exact duplicates found by a stream with disk-backed state that never expires.

Every document's digest goes through a Structured Streaming aggregation keyed by
digest. Its state (RocksDB, kept under the stream's checkpoint) holds, for ever,
the digest, the smallest document id seen with it and a locator of that
document's content. A digest seen more than once is only a hit: the whole texts
behind it are then grouped byte by byte, which decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import one_row_of_each_group, texts
from tickflow.session import job_folder

# State on disk. Each partition has a store of its own, so none reserves space it doesn't use,
# and a micro-batch uploads its changes only.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def normalised(text):
    """Each run of ASCII white space as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def arrivals(docs: DataFrame) -> DataFrame:
    """What the stream carries for each document instead of its text.

    ``second`` is an independent hash: with it a digest collision, should there
    ever be one, still splits into its true groups.
    """
    text = normalised(F.col("text"))
    return texts(docs).select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("second"),
                              F.input_file_name().alias("locator"))


def start_state(stream: DataFrame, sink: str, checkpoint: str, trigger: dict):
    """Start the keyed stream; each micro-batch appends the state of the digests it touched.

    ``stream`` has the columns of ``arrivals``. A replayed micro-batch writes the
    same states again, which readers reduce away.
    """
    spark = stream.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        state = stream.groupBy("text_sha256", "second").agg(
            F.min(F.struct("doc_id", "locator")).alias("first"), F.count(F.lit(1)).alias("copies"))
        return (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(sink)).trigger(**trigger).start())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def latest_state(spark: SparkSession, sink: str) -> DataFrame:
    """Per digest: the first document, its locator and the number of copies so far."""
    schema = "text_sha256 string, second long, first struct<doc_id: long, locator: string>, copies long"
    return (spark.read.schema(schema).parquet(sink).groupBy("text_sha256", "second")
            .agg(F.min("first").alias("first"), F.max("copies").alias("copies")))


def exact_duplicates(docs: DataFrame, files_per_batch: int = 1000) -> DataFrame:
    """One row per document: the id that stays for its text, and the group's size.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and keep_locator (the
    file that holds the kept text, where the rows come from files). Texts are
    equal when the same after white space runs become one space; the smallest id stays.
    Empty and null texts form one group like any other. Repeated rows (same id,
    same text) count in the size and share one decision. An empty table gives no
    rows.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "exact-duplicates")
    arrivals(docs).write.parquet(f"{folder}/arrivals")
    seen = spark.read.parquet(f"{folder}/arrivals")
    stream = (spark.readStream.schema(seen.schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(f"{folder}/arrivals"))
    start_state(stream, f"{folder}/state", f"{folder}/checkpoint", {"availableNow": True}).awaitTermination()
    hits = latest_state(spark, f"{folder}/state").where("copies > 1").select(
        "text_sha256", "second", F.col("first.locator").alias("first_locator"))

    # Full bytes of the hits only. Equal texts collapse before the shuffle.
    members = seen.join(hits, ["text_sha256", "second"], "left_semi").select("doc_id").distinct()
    groups = (texts(docs).join(members, "doc_id", "left_semi")
              .select("doc_id", normalised(F.col("text")).alias("bytes"))
              .groupBy("bytes").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select(F.sha2("bytes", 256).alias("text_sha256"), F.xxhash64("bytes").alias("second"),
                      "keep_id", "group_size")
              .join(hits, ["text_sha256", "second"]))
    keep = F.coalesce("keep_id", "doc_id")
    return (seen.join(groups, ["text_sha256", "second"], "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (keep == F.col("doc_id")).alias("kept"), "text_sha256",
                    F.coalesce("first_locator", "locator").alias("keep_locator")))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each text, with all its columns, also where rows are repeated or share an id."""
    found = exact_duplicates(docs).withColumns({"mark": F.col("text_sha256"), "group": F.col("text_sha256")})
    return one_row_of_each_group(docs, found, F.sha2(normalised(F.coalesce("text", F.lit(""))), 256))
