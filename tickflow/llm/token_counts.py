"""Token counts by byte-pair merging with a heap and a linked list, without making ids.

A piece of text starts as one symbol per byte. The lowest-ranked adjacent pair is
merged until none is left, so its token count is the initial symbols minus the
merges.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.llm.vocabulary import BYTE_LEVEL_PATTERN, byte_of_char, special_strings

# Words whose counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
# A single space between two other characters: no piece ever spans it.
WORD_GAP = re.compile(r"(?<!\s) (?!\s)")
ADJACENT_SPACE = re.compile(r"\s\s|^\s|\s$")


def merged_length(symbols: list[int], merges: dict[int, tuple[int, int]]) -> int:
    """Symbols left after all merges. ``merges``: left id << 32 | right id to (rank, merged id)."""
    n = len(symbols)
    if n < 2:
        return n
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        if found := merges.get(symbols[i] << 32 | symbols[i + 1]):
            heap.append(found[0] * n + i)
    heapify(heap)
    left = n
    while heap:
        rank, i = divmod(heappop(heap), n)
        j = after[i]
        if j >= n or symbols[i] < 0:
            continue
        found = merges.get(symbols[i] << 32 | symbols[j])
        if not found or found[0] != rank:  # one side has been merged since
            continue
        symbols[i], symbols[j] = found[1], -1
        left -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if found := merges.get(symbols[i] << 32 | symbols[k]):
                heappush(heap, found[0] * n + i)
        h = before[i]
        if h >= 0 and (found := merges.get(symbols[h] << 32 | symbols[i])):
            heappush(heap, found[0] * n + h)
    return left


class TokenCounter:
    """Counts of a byte-level tokenizer; special strings in a text count one each."""

    def __init__(self, tokenizer: str):
        import regex

        spec = json.loads(tokenizer)
        vocab = spec["model"]["vocab"]
        ids = {byte: vocab[char] for char, byte in byte_of_char().items()}
        self.symbol = [ids[b] for b in range(256)]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {vocab[a] << 32 | vocab[b]: (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = re.compile("|".join(map(re.escape, special_strings(spec))) or r"(?!)")
        self.pieces = regex.compile(BYTE_LEVEL_PATTERN).findall
        self.known: dict[str, int] = {}

    def count_whole(self, text: str) -> int:
        parts = self.special.split(text)
        symbol, total = self.symbol, len(parts) - 1
        for part in parts:
            for piece in self.pieces(part):
                total += merged_length([symbol[b] for b in piece.encode()], self.merges)
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; each word met before is only looked up."""
        first, *words = WORD_GAP.split(text) if ADJACENT_SPACE.search(text) else text.split(" ")
        known = self.known
        try:
            return self.count_whole(first) + sum([known[w] for w in words])
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            total = self.count_whole(first)
            for w in words:
                if (n := known.get(w)) is None:
                    n = self.count_whole(" " + w)
                    if len(w) < 100:
                        known[w] = n
                total += n
            return total


@lru_cache(maxsize=2)
def counter(tokenizer: str) -> TokenCounter:
    return TokenCounter(tokenizer)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of each text under a byte-level BPE tokenizer file (its JSON text).

    No begin or end tokens, truncation or padding. Null and empty texts have none.
    """
    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        count = counter(tokenizer).count
        return pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    return counts(text)
