"""Runs of words that repeat with a period, found by multi-scale minimizers.

Inside a run with period q, every block of at least q words stands again q words
later, and nowhere between. So do window minima over the hashes of such blocks:
neighbouring equal minima lie one period apart. Each scale has blocks of one
length, twice that of the scale before, and finds the periods from half a block
to a whole one. Each pair of equal minima seeds a run, which is extended word by
word. Periods too short for a scale are found by comparing all words with those
one period on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickflow.llm.common import texts

RUN_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
# Periods up to this are found by direct comparison, longer ones by minimizers.
SHORT_PERIODS = 8
# Characters of text searched together, unless one text alone is longer.
BATCH_CHARS = 2_000_000


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes."""
    h = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of true flags start and end."""
    turns = np.flatnonzero(np.diff(flags.view(np.int8), prepend=0, append=0))
    return turns[::2], turns[1::2]


def over_windows(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (a minimum or maximum) over every window of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def seeds(hashes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of window minima that stand again after half a block to a block of words, and that distance."""
    width = block // 2
    if len(hashes) < width:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    lowest = over_windows(np.minimum, hashes, width)
    # A hash is a minimum if it is the greatest of the minima of all windows around it.
    around = over_windows(np.maximum, np.pad(lowest, width - 1), width)
    places = np.flatnonzero(hashes == around)
    places = places[np.argsort(hashes[places], kind="stable")]
    apart = np.diff(places)
    near = (hashes[places[1:]] == hashes[places[:-1]]) & (apart > width) & (apart <= block)
    return places[:-1][near], apart[near]


def reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal those ``lag`` later."""
    done, size = 0, 64
    while True:
        if step > 0:
            a = words[at + done:min(at + done + size, len(words) - lag)]
            differ = a != words[at + done + lag:at + done + lag + len(a)]
        else:
            low = max(0, at - done - size + 1)
            a = words[low:at - done + 1]
            differ = (a != words[low + lag:low + lag + len(a)])[::-1]
        if differ.any():
            return done + int(differ.argmax())
        done += len(a)
        if len(a) < size:
            return done
        size *= 2


def periodic_runs(words: np.ndarray, longest: int, copies: int = 4, least: int = 6) -> np.ndarray:
    """Rows (start, length, period) of all runs in an array of word numbers, by start and period.

    A run is a stretch with smallest period q, at least ``copies`` * q and ``least`` words
    long, that no neighbouring word extends. ``longest`` bounds the length of a run.
    """
    found = []
    for period in range(1, min(SHORT_PERIODS, longest // copies) + 1):
        start, end = stretches(words[period:] == words[:-period])
        long = end - start + period >= max(least, copies * period)
        found.append(np.stack([start[long], end[long] + period, np.full(long.sum(), period)], 1))
    hashes, block = mixed(words.astype(np.uint64), np.uint64(1)), 1
    while block // 2 < longest // copies and len(hashes) > block:
        if block > SHORT_PERIODS:
            runs, ends = [], {}
            places, lags = seeds(hashes, block)
            order = np.lexsort([places, lags])
            for at, lag in zip(places[order].tolist(), lags[order].tolist()):
                if at < ends.get(lag, 0):  # inside the run found last
                    continue
                after = reach(words, at, lag, 1)
                start = at - reach(words, at - 1, lag, -1) if after else at
                ends[lag] = at + after
                if at + after + lag - start >= max(least, copies * lag):
                    runs.append((start, at + after + lag, lag))
            found.append(np.array(runs, np.int64).reshape(-1, 3))
        hashes, block = mixed(hashes[:-block], hashes[block:]), 2 * block
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    # A run also repeats with multiples of its period.
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)][:len(runs)]]
    runs = runs[np.lexsort([runs[:, 2], runs[:, 0]])]
    return np.stack([runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]], 1)


def searched(docs: list[int], some: pa.Array) -> pa.RecordBatch:
    """The result rows of a few texts."""
    split = pc.ascii_split_whitespace(some)
    doc, words = pc.list_parent_indices(split), pc.list_flatten(split)
    real = pc.not_equal(words, "")  # leading and trailing white space leave an empty word
    doc, words = doc.filter(real).to_numpy(), words.filter(real)
    sizes = np.bincount(doc, minlength=len(docs))
    starts = np.cumsum(sizes) - sizes
    # A number of its own before each text keeps runs from crossing into the next.
    numbers = np.insert(words.dictionary_encode().indices.to_numpy().astype(np.int64), starts, -1 - np.arange(len(docs)))
    runs = periodic_runs(numbers, int(sizes.max(initial=0)))
    owner = np.searchsorted(starts + np.arange(len(docs)), runs[:, 0], "right") - 1
    runs[:, 0] -= owner + 1  # now places in ``words``
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    left = np.r_[0, np.cumsum(np.bincount(doc[kept], minlength=len(docs)))].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(kept))), " ")
    runs[:, 0] -= starts[owner]
    fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
    per_doc = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(docs)))].astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(sizes, pa.int64()),
                                       pa.ListArray.from_arrays(per_doc, fields), collapsed],
                                      ["doc_id", "n_words", "runs", "collapsed"])


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, some = batch.column(0).to_pylist(), batch.column(1)
        chars = np.cumsum(pc.binary_length(some).to_numpy())
        start = 0
        while start < len(docs):
            before = chars[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(chars, before + BATCH_CHARS, "right")))
            yield searched(docs[start:end], some[start:end])
            start = end


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs of words, and its text with each run cut to its first period.

    Words are parted by ASCII white space. Returns doc_id, n_words, runs (start, length,
    period, all in words, by start and period) and collapsed (the words left, joined by a
    space). Null, empty and blank texts have no runs and collapse to ''. Repeated rows give a
    row each, an empty table none. A text is searched as a whole however long it is, in one
    task, with memory of some ten times its size.
    """
    return texts(docs).mapInArrow(search, RUN_SCHEMA)
