"""The corpus pipeline, stage by stage, over odd rows and made-up toxic texts."""

from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def corpus(spark, odd_docs, tmp_path_factory):
    """Odd rows, clean texts, copies of one of them, and texts with an invented insult; a folder with both tables."""
    rng = np.random.default_rng(8)
    words = lambda n: " ".join(f"w{k}x" for k in rng.integers(0, 400, n))
    clean = [(100 + i, words(60)) for i in range(120)]
    near = clean[0][1].split()
    copies = [(300, clean[0][1].replace(" ", "\n")), (301, " ".join(near[:-1] + ["end"])), (302, f"{words(70)} {clean[1][1]}")]
    toxic = [(400 + i, f"{words(20)} gruntoid {words(20)} gruntoid") for i in range(80)]
    made = spark.createDataFrame(clean + copies + toxic, "doc_id long, text string").selectExpr(
        "doc_id", "text", "doc_id a", "'k' packed", "0.5D score")
    docs = odd_docs.union(made).withColumn("n_chars", F.length("text").cast("int"))
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    (docs.where("doc_id >= 100").selectExpr("doc_id", "1 quality", "int(doc_id >= 400) toxic")
     .union(spark.createDataFrame([(None, 1, 1), (5, 1, None), (99999, 1, 1)], "doc_id long, quality int, toxic int"))
     .write.parquet(f"{folder}/labels.parquet"))
    return folder


def test_each_stage_drops_only_what_it_is_for(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.collect()}
    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).persist()
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.collect()}
        dropped[name], before = before - left, left
    assert dropped["toxicity"] == set(range(400, 480))
    # Null and empty texts are copies of each other, as are the blank ones and the two that differ in white space.
    assert dropped["exact copies"] == {1, 3, 15, 300}
    assert 301 in dropped["near copies"] and not dropped["near copies"] & set(range(100, 220))
    assert dropped["repeated passages"] <= {None}
    left = {r.doc_id: r for r in docs.collect()}
    assert len(left[302].text) < 500 and left[302].n_chars == len(left[302].text)


def test_run_packs_every_token_once(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    by = {}
    for p in pieces:
        by.setdefault(p.doc_id, []).append(p)
    for own in by.values():
        assert sum(p.length for p in own) % own[0].doc_tokens == 0
    assert 100 in by and 400 not in by


def test_empty_tables_pass_every_stage(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0


def test_repeated_rows_and_shared_ids_keep_their_texts(spark, byte_tokenizer, tmp_path):
    """A repeated row, one id with two texts, and one with two near texts; all words are made up."""
    rng = np.random.default_rng(9)
    words = lambda n: [f"w{k}x" for k in rng.integers(0, 4000, n)]
    whole, one, other, near, copy, last = (" ".join(words(120)) for _ in range(6))
    rows = [(1, whole), (1, whole), (2, one), (2, other), (3, near), (3, near + "s"), (4, copy), (5, copy), (5, last)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = [(1, whole), (2, one), (2, other), (3, near), (4, copy), (5, last)]
    size, library = Counter(), Tokenizer.from_str(byte_tokenizer)
    for i, text in left:
        size[i] += len(library.encode(text, add_special_tokens=False).ids) + 1
    pieces = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    got = {p.doc_id: p.n for p in pieces}
    assert set(got) == set(size) and all(got[i] == size[i] for i in (1, 2, 4, 5)) and abs(got[3] - size[3]) <= 2
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted((r.doc_id, r.text.removesuffix("s")) for r in docs.collect()) == sorted(left)


def test_cutting_passages_needs_one_python_worker_a_task(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    plan = corpus_pipeline.cut_repeated_passages(spark, docs, corpus)._jdf.queryExecution().executedPlan().toString()
    # From the last step down: the texts are read, and only behind a shuffle they are cut.
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange hashpartitioning" in plan[plan.index("ArrowEvalPython"):plan.index("MapInArrow")]
