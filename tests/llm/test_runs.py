"""Periodic runs of words against a search of every period from every place."""

import numpy as np
import pytest
from odd_texts import texts_of

from tickflow.llm.periodic_runs import periodic_runs, repeated_runs


def every_run(words):
    """Rows (start, length, period), found by comparing all words at each distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_random_words_with_repeated_stretches():
    rng, found = np.random.default_rng(1), 0
    for _ in range(600):
        n = int(rng.integers(12, 400))
        words = rng.integers(0, int(rng.integers(1, 5)), n)
        for _ in range(int(rng.integers(0, 4))):
            period, start = int(rng.integers(1, n // 5 + 2)), int(rng.integers(0, n))
            for i in range(start + period, min(n, start + int(rng.integers(period, n + 1)))):
                words[i] = words[i - period]
        want = every_run(words.tolist())
        assert [tuple(r) for r in periodic_runs(words, n).tolist()] == want
        found += len(want)
    assert found > 500


def test_long_period_and_long_text():
    rng = np.random.default_rng(2)
    words = np.r_[rng.integers(0, 10 ** 9, 1000), np.tile(rng.integers(0, 10 ** 9, 30_011), 5)[:130_000], 7]
    assert periodic_runs(words, len(words)).tolist() == [[1000, 130_000, 30_011]]


def collapsed(words, runs):
    again = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


@pytest.mark.parametrize("which", ["odd_docs", "some_docs"])
def test_documents(request, which):
    docs = request.getfixturevalue(which)
    want = []
    for doc, text in texts_of(docs):
        words = [w.decode() for w in text.encode().split()]
        runs = every_run(words) if len(words) < 3000 else None
        want.append((doc, len(words), runs, runs is not None and collapsed(words, runs)))
    order = lambda row: (row[0], row[1])
    got = sorted(((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in repeated_runs(docs).collect()), key=order)
    assert len(got) == len(want)
    for have, expected in zip(got, sorted(want, key=order)):
        assert have[:2] == expected[:2] and (expected[2] is None or have[2:] == expected[2:])


def test_empty_table(no_docs):
    assert repeated_runs(no_docs).count() == 0
