"""The operators over whole tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import texts
from tickflow.llm.embedding_links import linked_vectors
from tickflow.llm.exact_stream import exact_duplicates
from tickflow.llm.license_templates import license_matches
from tickflow.llm.packing import pack
from tickflow.llm.periodic_runs import repeated_runs
from tickflow.llm.sharding import balanced_shards
from tickflow.llm.suffix_dedup import without_repeats
from tickflow.llm.simhash import near_duplicates
from tickflow.llm.token_alignment import aligned_tokens
from tickflow.llm.token_counts import token_count
from tickflow.llm.toxicity import learn_lexicon, toxicity
from tickflow.llm.vocabulary import read_model, read_tokenizer
from tickflow.llm.word_table import encode_and_decode

# Documents with more tokens than this don't fit a short training context.
TOKEN_LIMIT = 512
# Shards of the corpus, and the bytes that a document takes up there beside its text.
SHARDS, ROW_BYTES = 40, 16
# Probability from which on a document counts as toxic.
TOXIC_FROM = 0.3


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of each group stays."""
    return exact_duplicates(documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = pack(documents(spark, base_dir), read_tokenizer("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens."""
    docs = texts(documents(spark, base_dir))
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                          token_count(F.col("text"), read_tokenizer("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoded_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    coded = encode_and_decode(documents(spark, base_dir), read_tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document names, and how sure that is: 1 for a whole notice or text, 0.75 for
    the opening of a text that goes on differently, 0.5 for a name."""
    found = license_matches(documents(spark, base_dir))
    base = F.filter("matches", lambda m: m["kind"] == "name")
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(base, lambda m: m["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.when(F.exists("matches", lambda m: m["kind"] == "notice"), 1.0)
        .when(F.exists("matches", lambda m: m["kind"] == "opening"), 0.75).when(F.size("matches") > 0, 0.5).otherwise(0.0).alias("score"))


def held_out(doc_id):
    """A fixed quarter of the documents, never trained on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of three quarters of them."""
    docs = documents(spark, base_dir)
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    lexicon = learn_lexicon(docs, labels)
    return (texts(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                               toxicity(F.col("text"), lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints lie within four bits, link by link."""
    found = near_duplicates(documents(spark, base_dir), words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more, as groups of which one vector stays."""
    found = linked_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"), cosine=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def unrepeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages that stand elsewhere too."""
    left = without_repeats(documents(spark, base_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return left.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs of words: their number, the one with the most copies, and
    digests of all runs and of the text without their repeats."""
    found = repeated_runs(docs)
    more = lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    best = F.reduce("runs", F.try_element_at("runs", F.lit(1)), more)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document and its place there; shards are near equal in bytes, and equal texts meet."""
    sized = texts(documents(spark, base_dir)).select(
        "doc_id", (F.octet_length("text") + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("group"))
    return balanced_shards(sized, SHARDS, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level tokenizer's tokens lie against those of a sentencepiece model, per document."""
    found = aligned_tokens(documents(spark, base_dir), read_tokenizer("byte_bpe_50k.json"), read_model("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
