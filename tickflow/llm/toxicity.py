"""Toxicity from a weighted lexicon, matched with Aho-Corasick on disguise-proof text.

Letters are folded first: case, look-alike letters of other scripts and digits
that stand for letters. The lexicon's terms and weights come from labelled
documents. A document's evidence is the weight of the terms it holds, outside
exception phrases, normalised by its length; a logistic curve turns it into a
probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import texts

# Labelled documents that the lexicon is learned from, at most; which ones is fixed by their ids.
TRAINING_ROWS = 20_000
LEXICON_TERMS = 500
# Share of the toxic documents that hold a term, at least. Words of a few toxic documents and
# their near copies are no sign of toxicity.
TERM_SHARE = 0.03
# Lengths of word beginnings that can be terms beside whole words: inflected forms share them.
STEMS = range(4, 8)

# Letters that look like Latin ones, and the Latin ones.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "А": "a", "В": "b", "С": "c", "Е": "e", "Н": "h", "І": "i", "К": "k",
    "М": "m", "О": "o", "Р": "p", "Ѕ": "s", "Т": "t", "У": "y", "Х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ν": "v", "χ": "x",
    "Α": "a", "Β": "b", "Ε": "e", "Η": "h", "Ι": "i", "Κ": "k", "Μ": "m", "Ν": "n", "Ο": "o", "Ρ": "p", "Τ": "t",
    "Χ": "x",
}
# Digits and signs written for letters. A one stands for i or l, so these three fold together.
SUBSTITUTES = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Phrases in which a lexicon term is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish")

OTHER_SCRIPTS = re.compile("[Ͱ-ӿ！-～]")


def _folded_byte(b: int) -> int:
    letter = chr(b).lower()
    letter = SUBSTITUTES.get(letter, letter)
    return ord(letter) if b < 0x80 and letter.isalnum() else b if b >= 0x80 else 0x20


FOLDED = bytes(_folded_byte(b) for b in range(256))
_TO_LATIN = str.maketrans(LOOK_ALIKES | {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)})


def folded(text: str) -> str:
    """The text's words in folded letters, each between spaces; one character a UTF-8 byte."""
    if OTHER_SCRIPTS.search(text):
        text = text.translate(_TO_LATIN)
    return f" {text.encode().translate(FOLDED).decode('latin-1')} "


def candidates(text: str) -> set[str]:
    """Whole words, each with a space after it, and beginnings of words."""
    words = set(folded(text).split())
    found = {f"{w} " for w in words if len(w) > 2}
    for n in STEMS:
        found.update([w[:n] for w in words if len(w) >= n])
    return found


def distinct_terms(ranked: list[tuple[str, float]], limit: int) -> dict[str, float]:
    """The best terms, without those that begin a better one or begin with it."""
    kept: dict[str, float] = {}
    for term, weight in ranked:
        if len(kept) < limit and not any(k.startswith(term) or term.startswith(k) for k in kept):
            kept[term] = weight
    return kept


@dataclass
class Lexicon:
    """Folded terms with weights, exceptions, and the curve from evidence to probability.

    A term is the beginning of a word, or a whole word if it ends with a space.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = 0.0
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def automaton(self):
        if self._automaton is None:
            import ahocorasick

            made = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                made.add_word(f" {term}", weight)
            for phrase in self.exceptions:
                words = folded(phrase).split()
                made.add_word(f" {' '.join(words)} ", -sum(weight for w in words for t, weight in self.weights.items() if f"{w} ".startswith(t)))
            made.make_automaton()
            self._automaton = made
        return self._automaton

    def evidence(self, text: str) -> float:
        """Weight of the terms in the text for its length: one term says less in a long text."""
        plain = folded(text)
        if not self.weights:
            return 0.0
        return sum([weight for _, weight in self.automaton().iter(plain)]) / math.log2(len(plain) + 16)

    def score(self, text: str) -> float:
        x = self.slope * self.evidence(text) + self.offset
        return 1 / (1 + math.exp(-min(max(x, -500), 500)))


def fitted_curve(points: list[tuple[float, int]]) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic regression, by Newton steps."""
    import numpy as np

    x = np.array([[p, 1.0] for p, _ in points])
    y, b, penalty = np.array([t for _, t in points], float), np.zeros(2), np.diag([0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ b)
        b += step
        if abs(step).max() < 1e-8:
            break
    return float(b[0]), float(b[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS,
                  rows: int = TRAINING_ROWS, terms: int = LEXICON_TERMS) -> Lexicon:
    """A lexicon from documents labelled toxic 0 or 1.

    Up to ``rows`` labelled documents serve, chosen by a hash of their ids. A term's
    weight is its log odds between toxic and clean documents; only terms that are far
    commoner in toxic ones are kept, ``terms`` at most. A document or text with several
    labels is toxic if any of them says so, so that the order of rows never matters. Labels
    that are null or of unknown documents are ignored; without toxic examples the lexicon is empty and
    scores everything low.
    """
    any_toxic = F.max(F.col("toxic").cast("int")).alias("toxic")
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(any_toxic)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = texts(docs).join(F.broadcast(chosen), "doc_id").groupBy("text").agg(any_toxic)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, totals = (Counter(), Counter()), [0, 0]
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[toxic].update(candidates(text.as_py()))
                totals[toxic] += 1
        seen[0][""], seen[1][""] = totals
        words = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[0][w] for w in words], pa.int64()),
                                          pa.array([seen[1][w] for w in words], pa.int64())], ["term", "clean", "toxic"])

    counted = sample.mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = F.broadcast(counted.where("term = ''").select(F.col("clean").alias("all_clean"), F.col("toxic").alias("all_toxic")))
    share = lambda n, total: (F.col(n) + 0.5) / (F.col(total) + 1)
    found = (counted.where("term <> '' and toxic >= 3").join(totals)
             .withColumn("weight", F.log(share("toxic", "all_toxic") / share("clean", "all_clean")))
             .where((F.col("weight") > 3) & (F.col("toxic") >= TERM_SHARE * F.col("all_toxic")))
             .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), F.desc(F.length("term")), "term")
             .limit(20 * terms).collect())
    lexicon = Lexicon(distinct_terms([(r.term, r.weight) for r in found], terms), exceptions)

    evidence = F.arrow_udf(lambda column: pa.array([lexicon.evidence(t.as_py()) for t in column], pa.float64()), "double")
    points = sorted((r.x, r.toxic) for r in sample.select(evidence("text").alias("x"), "toxic").collect())
    lexicon.slope, lexicon.offset = fitted_curve(points) if points else (1.0, -5.0)
    return lexicon


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Probability that each text is toxic; null counts as empty."""
    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        return pa.array([lexicon.score(t.as_py() or "") for t in column], pa.float64())

    return scores(text)
