"""Licences, toxicity, web derivatives and vectors. All texts are made up for the tests."""

import gzip
import math
import re

import numpy as np
from odd_texts import texts_of
from pyspark.sql import functions as F

from tickflow.llm.embedding_links import linked_vectors
from tickflow.llm.license_templates import NOTICES, Template, license_matches, words_of
from tickflow.llm.queries import license_notices
from tickflow.llm.toxicity import Lexicon, folded, learn_lexicon, toxicity
from tickflow.llm.warc import derivatives, plain_text, write_warc


def test_templates_need_their_mandatory_wording():
    notice = Template("Licensed <<beginOptional>>only<<endOptional>> under <<var;words=2>> version 3 <<beginOptional>>or later<<endOptional>>")
    for text, words in [("licensed under version 3", 4), ("LICENSED only\nunder the GPL, version 3", 7),
                        ("licensed under a version 3 or later x", 7), ("licensed under the new gpl version 3", 0),
                        ("licensed only version 3", 0), ("licensed under version", 0)]:
        assert notice.accept(words_of(text), 0) == words, text
    assert Template(NOTICES["mit-notice"]).accept(words_of("Released under the MIT License."), 0) == 5


def test_licence_names_and_notices(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "MIT license, mit LICENSE! x"), (2, "Summit license"), (3, "This work is licensed under the GNU "
                                  "General Public License, version 3.")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, {(m.label, m.start) for m in r.matches}) for r in license_matches(docs).collect()}
    assert got == {1: (5, {("mit", 0), ("mit", 2)}), 2: (2, set()), 3: (12, {("gpl", 7), ("gpl-3.0", 3)})}
    assert license_matches(odd_docs).count() == len(texts_of(odd_docs)) and license_matches(no_docs).count() == 0


def test_licence_texts_need_all_their_conditions(spark, tmp_path):
    """Whole texts, with names put in, and texts with a condition changed, added or left out."""
    def filled(label):
        plain = re.sub(r"<<beginOptional>>.*?<<endOptional>>", "", NOTICES[label])
        return "Copyright 2020 A. Nobody\n" + re.sub(r"<<var.*?>>", "A. Nobody and friends", plain)
    mit, two, three, four = map(filled, ("mit-text", "bsd-2-clause-text", "bsd-3-clause-text", "bsd-4-clause-text"))
    assert "NONINFRINGEMENT" in mit and "Neither the name" in three and "advertising" in four
    want = [(mit, "mit-text", 1.0), (two, "bsd-2-clause-text", 1.0), (three, "bsd-3-clause-text", 1.0), (four, "bsd-4-clause-text", 1.0),
            (mit.replace("THE SOFTWARE IS", "The Software shall be used for Good. THE SOFTWARE IS"), "mit-opening", 0.75),
            (mit.replace("sell", "lend"), "mit-opening", 0.75), (mit[:200], "mit-opening", 0.75),
            (two.replace("THIS SOFTWARE IS", "3. No use on Sundays. THIS SOFTWARE IS"), "bsd-opening", 0.75),
            (f"{mit} {two[:200]}", "bsd-opening,mit-text", 1.0), ("the MIT License", "mit", 0.5)]
    spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(want)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.labels, r.score, r.n_base) for r in license_notices(spark, str(tmp_path)).collect()}
    assert got == {i: (labels, score, int(score == 0.5)) for i, (_, labels, score) in enumerate(want)}


def test_disguises_fold_and_exceptions_count_for_nothing():
    lexicon = Lexicon({"badword ".replace("l", "i"): 5.0, "vexo": 4.0, "trash ": 3.0})
    same = lexicon.evidence("a badword here")
    assert same > 0 and lexicon.evidence("a B4DW0RD here") == same and lexicon.evidence("a bаdword here") == same
    assert lexicon.evidence("vexoring") > 0 and lexicon.evidence("convexo badwords") == 0
    assert lexicon.evidence("the trash can") == 0 < lexicon.evidence("the trash")
    assert lexicon.evidence("a badword here" + " word" * 500) < same
    assert folded("ＡＢ 1l") == " ab ii "


def test_learned_lexicon_separates_unseen_documents(spark, odd_docs):
    rng = np.random.default_rng(4)
    text = lambda toxic: " ".join([f"w{rng.integers(300)}x" for _ in range(40)] + ["gruntoid" + rng.choice(["", "en", "al"])] * toxic)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = docs.where("doc_id >= 400").select("toxic", toxicity(F.col("text"), lexicon).alias("score")).collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in scored)
    odd = odd_docs.select(toxicity(F.col("text"), lexicon).alias("score")).collect()
    assert all(0 <= r.score < 0.3 for r in odd)
    nothing = learn_lexicon(docs, docs.where("false").select("doc_id", "toxic"))
    assert nothing.weights == {} and nothing.score("gruntoid") < 0.3


def test_lexicon_does_not_depend_on_the_order_of_rows(spark):
    """Every text stands twice, once labelled toxic and once clean; the insult is invented."""
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{w}x" for w in rng.integers(0, 300, 30)) + " gruntoid" * (i < 40) for i in range(200)]
    rows = [(i + 1000 * copy, text, int(i < 40) * copy) for copy in (0, 1) for i, text in enumerate(texts)]
    learned = set()
    for parts in (1, 3, 7):
        docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(parts)
        lexicon = learn_lexicon(docs, docs.select("doc_id", "toxic"))
        learned.add((lexicon.score("w1x gruntoid w2x"), lexicon.score("w1x w2x")))
    assert len(learned) == 1 and learned.pop()[0] > 0.3


def test_web_derivatives(spark, tmp_path):
    page = ("HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nServer: s\r\n\r\n<title>A &amp; B</title><script>x('</p>')</script>"
            "<p>One<br>two <a href='/c?d=1'>three</a> <a href=http://[bad>four</a>")
    rows = [("<urn:1>", "http://h.example/a", "2026-01-01T00:00:00Z", page), ("<urn:2>", None, None, None), (None, "u", "d", page),
            ("<urn:3>", "http://h.example/i", "d", "HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\nPNG")]
    made = derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block string"))
    by = {(r.refers_to, r.record_type): r for r in made.collect()}
    assert set(by) == {("<urn:1>", "metadata"), ("<urn:1>", "conversion"), ("<urn:2>", "metadata"), ("<urn:3>", "metadata")}
    meta, text = by["<urn:1>", "metadata"], by["<urn:1>", "conversion"]
    assert text.block == "A & B\nOne\ntwo three four" and text.content_length == len(text.block)
    assert "source-header: Server: s\r\n" in meta.block and "outlink: http://h.example/c?d=1\r\n" in meta.block
    assert meta.concurrent_to == text.record_id and text.concurrent_to == meta.record_id and meta.source_digest == text.source_digest
    write_warc(made.coalesce(1), str(tmp_path / "out"))
    data = b"".join(gzip.open(f).read() for f in (tmp_path / "out").glob("*.gz"))
    assert data.count(b"WARC/1.1\r\n") == 4 and data.endswith(b"\r\n\r\n")
    assert plain_text("") == ""


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 16))
    vectors = [(centres[i % 12] + rng.standard_normal(16) * 0.25).tolist() for i in range(240)]
    vectors += [vectors[0]] * 30 + [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] + [0.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, class string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(table).collect()}
    good = np.array(vectors[:270])
    unit = good / np.linalg.norm(good, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    found = sum(got[i][0] for i in range(270))
    assert set(got) == set(range(len(vectors))) and 0.95 * near.sum() <= found <= near.sum()
    assert all(got[i][0] <= near[i].sum() for i in range(270))
    assert all(got[i] == (0, i) for i in range(270, len(vectors)))
    assert linked_vectors(table.where("false")).count() == 0
