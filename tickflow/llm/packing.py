"""Sum-of-squares packing of tokenised documents into fixed-length training sequences.

Each task packs the documents of its own partition online, without a shuffle. A
document fills as many whole sequences as it can; the rest goes, uncut, into the
partially filled window that keeps the sum of squared window counts per fill level
smallest. That rule keeps windows of every level at hand, so later rests find an
exact fit. Windows still open at the end are joined, cut anew into full sequences,
and the last few tokens into sequences whose lengths are powers of two, which need
no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickflow.llm.common import texts
from tickflow.llm.vocabulary import byte_encoder

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
# Open windows a task holds before it joins and closes them all.
OPEN_WINDOWS = 8192

# A piece of a document: its id, all its token ids, and where the piece starts and ends.
Piece = tuple[int, np.ndarray, int, int]


class Packer:
    """Packs documents one by one; ``rows`` collects the pieces of closed sequences."""

    def __init__(self, size: int, first_sequence: int = 0):
        self.size, self.next_sequence = size, first_sequence
        self.levels = np.zeros(size + 1, np.int64)  # open windows by number of tokens in them
        self.open: dict[int, list[list[Piece]]] = {}
        self.rows: list[tuple] = []

    def close(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc, ids, start, end in pieces:
            self.rows.append((doc, start, end - start, ids[start:end].tobytes(), len(ids), self.next_sequence, offset))
            offset += end - start
        self.next_sequence += 1

    def add(self, doc: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self.close([(doc, ids, start, start + self.size)])
        if rest := len(ids) - whole:
            self.place((doc, ids, whole, len(ids)), rest)

    def place(self, piece: Piece, rest: int) -> None:
        # Moving a window from level h to h + rest changes the sum of squares by
        # 2 (n[h + rest] - n[h] + 1); one that becomes full leaves: 1 - 2 n[h].
        # A new window is a move from level 0, which holds none: 2 n[rest] + 1.
        n, top = self.levels, self.size - rest
        change = 2 * (n[rest:self.size + 1] - n[:top + 1]) + 2
        change[top] -= 1
        change[0] = 2 * n[rest] + 1 if top else 0
        change[1:][n[1:top + 1] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        window = [piece]
        if level:
            n[level] -= 1
            window = self.open[level].pop() + window
        if level + rest == self.size:
            self.close(window)
        else:
            n[level + rest] += 1
            self.open.setdefault(level + rest, []).append(window)
            if n.sum() > OPEN_WINDOWS:
                self.finish()

    def finish(self) -> None:
        """Close every open window without padding."""
        left = [piece for level in sorted(self.open, reverse=True) for window in self.open[level] for piece in window]
        self.open.clear()
        self.levels[:] = 0
        tokens = sum(end - start for _, _, start, end in left)
        goal, sequence = 0, []
        for doc, ids, start, end in left:
            while start < end:
                if not goal:
                    goal = self.size if tokens >= self.size else 1 << (tokens.bit_length() - 1)
                    tokens -= goal
                cut = min(end, start + goal)
                sequence.append((doc, ids, start, cut))
                goal -= cut - start
                start = cut
                if not goal:
                    self.close(sequence)
                    sequence = []


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``size`` tokens.

    A document is its ids under the byte-level tokenizer (special strings in the
    text become their ids) and then ``end_id``; every id lies in one piece. Returns
    doc_id, start (tokens of the document before the piece), length, ids (packed
    little-endian 32-bit), doc_tokens, sequence_id and offset. Null and empty texts
    are the end id alone; repeated rows are packed once each; an empty table gives
    no rows. Sequence ids are unique, not consecutive.
    """
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(tokenizer)
        packer = Packer(size, TaskContext.get().partitionId() << 40)
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def packed() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py())
                ids.append(end_id)
                packer.add(doc, np.array(ids, "<u4"))
                if len(packer.rows) >= 5000:
                    yield packed()
        packer.finish()
        if packer.rows:
            yield packed()

    return texts(docs).mapInArrow(pack_partition, SCHEMA)
