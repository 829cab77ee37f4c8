"""From raw documents to packed training sequences.

Toxic documents go, then exact and near copies, then passages that stand in several
documents; what is left is packed. Each stage reads what its predecessor wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.exact_stream import without_exact_copies
from tickflow.llm.packing import pack
from tickflow.llm.queries import TOXIC_FROM, held_out
from tickflow.llm.simhash import one_of_each_group
from tickflow.llm.suffix_dedup import readable, text_hash, without_repeats
from tickflow.llm.toxicity import learn_lexicon, toxicity
from tickflow.llm.vocabulary import read_tokenizer
from tickflow.session import job_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return docs.where(toxicity(F.col("text"), learn_lexicon(docs, labels)) < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs, words=4, radius=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents stay, with what is left of their text; cut characters go as a whole."""
    key = ["doc_id", "text_hash"]
    left = without_repeats(docs).select(*key, "kept").dropDuplicates(key)
    new = {"text": F.col("text")} | ({"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
                                     if "n_chars" in docs.columns else {})
    rest = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"),
                       F.struct(*[c for c in docs.columns if c not in new]).alias("rest"))
    # Read after the shuffle, so that no task runs this and the cutting at once, in two Python workers.
    joined = rest.join(left, key).select("rest", readable("kept").alias("text"))
    return joined.select("rest.*", *[made.alias(name) for name, made in new.items()]).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, read_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage over the whole table ``documents``; returns the packed pieces."""
    folder = job_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
