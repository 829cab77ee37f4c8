"""Removal of long passages that also stand elsewhere, found with suffix arrays.

A window is a string of a fixed number of bytes. Every window holds an anchor: of its
shorter substrings the one with the smallest hash. Equal windows have equal anchors,
so each text is cut into pieces, runs of windows with one anchor, and only pieces
that share an anchor can share a window:

* pieces that all equal each other are repeated as a whole;
* different pieces with one anchor go, each once, into a suffix array, where equal
  windows are neighbours;
* where very many different pieces share an anchor (a common line in different
  texts), they are first cut again by much longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.buckets import in_cells, whole_cells
from tickflow.llm.common import texts
from tickflow.llm.suffix_order import suffix_order
from tickflow.session import materialized

WINDOW = 200
# Lengths of anchors: for all texts, and for pieces whose anchor is very common.
ANCHORS = (64, 192)
COMMON = 256
# Windows scanned together, and symbols sorted together: arrays of this size stay in the cache.
SCANNED, SORTED = 1 << 18, 400_000
# Windows of a piece, at most; it shares a number with the piece's start.
RUN = 255

PIECES = "a long, b long, at long, anchor long, content long"


def text_hash(text: Column) -> Column:
    """Tells texts of one id apart. A null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def packed(docs: DataFrame) -> DataFrame:
    """Texts, compressed for the shuffle. ``b`` tells texts of repeated ids apart."""
    def compress(column: pa.Array) -> pa.Array:
        import zstandard

        pack = zstandard.ZstdCompressor(level=3).compress
        return pa.array([pack(t.as_py().encode()) for t in column], pa.binary())

    return texts(docs).select(F.col("doc_id").alias("a"), text_hash(F.col("text")).alias("b"),
                              F.arrow_udf(compress, "binary")("text").alias("packed"))


def unpacked(column: pa.Array) -> Iterator[bytes]:
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(t.as_py()) for t in column)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes. Multiplication wraps round, as meant."""
    h = a * np.uint64(0x9E3779B97F4A7C15)
    h ^= b + (h >> np.uint64(29))
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def widened(values: np.ndarray, width: int, goal: int, join) -> np.ndarray:
    """From values of all strings of ``width`` to those of length ``goal``, by doubling."""
    while width * 2 <= goal:
        values, width = join(values[:-width], values[width:]), width * 2
    return join(values[:width - goal], values[goal - width:]) if width < goal else values


def pieces_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, anchor: int):
    """Pieces of texts that lie one after another in ``data``.

    Returns each piece's text, its first window and number of windows, the anchor's
    hash, and whether the anchor stands in the piece twice.
    """
    found = []
    for first in range(0, len(data) - WINDOW + 1, SCANNED):
        part = data[first:first + SCANNED + WINDOW - 1]
        grams = np.lib.stride_tricks.sliding_window_view(part, 8)
        hashes = widened(mixed(h := np.ascontiguousarray(grams).view("<u8").ravel(), h), 8, anchor, mixed)
        # The low bits give the place: once growing, once falling. The smallest of either
        # is the first or the last place of the smallest hash.
        low = np.uint64(511)
        place = np.arange(len(hashes), dtype=np.uint64) & low
        hashes &= ~low
        one = widened(hashes | place, 1, WINDOW - anchor + 1, np.minimum)
        other = widened(hashes | (low - place), 1, WINDOW - anchor + 1, np.minimum)
        twice = (one & low) + (other & low) != low
        one &= ~low
        cut = np.r_[True, one[1:] != one[:-1]]
        for edge in (starts, ends - WINDOW + 1):
            edge = edge[(edge >= first) & (edge < first + len(cut))]
            cut[edge - first] = True
        begin = np.flatnonzero(cut)
        length = np.diff(np.r_[begin, len(cut)])
        text = np.searchsorted(starts, begin + first, side="right") - 1
        inside = begin + first + WINDOW <= ends[text]
        begin, length, text = begin[inside], length[inside], text[inside]
        if not len(begin):
            continue
        double = np.add.reduceat(np.r_[twice, False].astype(np.int32), np.c_[begin, begin + length].ravel())[::2] > 0
        double |= length > WINDOW - anchor + 1  # more windows than hold one place of the anchor
        parts = -(-length // RUN)
        turn = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
        begin, length = np.repeat(begin, parts) + turn * RUN, np.repeat(length, parts) - turn * RUN
        found.append((np.repeat(text, parts), begin + first, np.minimum(length, RUN), one[begin].view(np.int64),
                      np.repeat(double, parts)))
    return [np.concatenate(x) for x in zip(*found)] if found else None


def cut_pieces(anchor: int):
    """Rows (a, b, packed) to pieces. One whose anchor stands in it twice may repeat itself:
    an extra row without windows makes sure that it is looked at."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        digest = xxhash.xxh3_64_intdigest

        def pieces(a: np.ndarray, b: np.ndarray, some: list[bytes]):
            data = b"".join(some)
            ends = np.cumsum([len(t) for t in some])
            found = pieces_of(np.frombuffer(data, np.uint8), np.r_[0, ends[:-1]], ends, anchor)
            if found is None:
                return
            text, begin, length, key, double = found
            view = memoryview(data)
            content = np.array([digest(view[i:j]) for i, j in zip(begin.tolist(), (begin + length + WINDOW - 1).tolist())],
                               np.uint64).view(np.int64)
            at = (begin - np.r_[0, ends[:-1]][text]) * 256
            rows = [a[text], b[text], at + length, key, content]
            extra = [a[text[double]], b[text[double]], at[double], key[double], ~content[double]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(rows, extra)],
                                             ["a", "b", "at", "anchor", "content"])

        for batch in batches:
            a, b, some, first, size = batch["a"].to_numpy(), batch["b"].to_numpy(), [], 0, 0
            for i, text in enumerate(unpacked(batch["packed"])):
                some.append(text)
                size += len(text)
                if size > 8 * SCANNED:
                    yield from pieces(a[first:i + 1], b[first:i + 1], some)
                    some, first, size = [], i + 1, 0
            if some:
                yield from pieces(a[first:], b[first:], some)

    return cut


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with a list of pieces to the pieces' own texts."""
    for batch in batches:
        rows = []
        for text, wanted in zip(unpacked(batch["packed"]), batch["wanted"].to_pylist()):
            for piece in wanted:
                start, windows = divmod(piece["at"], 256)
                rows.append((piece["anchor"], piece["content"], piece["members"], text[start:start + windows + WINDOW - 1]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["anchor", "content", "members", "text"])


def repeated_places(members: list[bytes], group: np.ndarray) -> np.ndarray:
    """For each byte of all members, one after another with a byte between: does a window
    start there that also starts elsewhere in the same group? ``group`` never decreases."""
    data = np.frombuffer(b"\0".join(members) + b"\0", np.uint8)
    ends = np.cumsum([len(m) + 1 for m in members])
    starts = np.r_[0, ends[:-1]]
    symbols = data.astype(np.int64) + 2
    symbols[ends - 1] = 1
    last = np.r_[group[1:] != group[:-1], True]
    symbols[ends[last] - 1] = 0
    order = suffix_order(symbols, starts[np.r_[True, last[:-1]]])
    room = np.repeat(ends - 1, ends - starts) - np.arange(len(data))  # bytes left in the member
    order = order[room[order] >= WINDOW]
    of = np.repeat(group, ends - starts)[order]
    found = np.zeros(len(data), bool)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW) if len(order) else None
    for k in range(0, len(order) - 1, 20_000):
        one, next_ = order[k:k + 20_000], order[k + 1:k + 20_001]
        one = one[:len(next_)]
        near = np.flatnonzero((of[k:k + len(one)] == of[k + 1:k + 1 + len(one)]) & (data[one] == data[next_])
                              & (data[one + WINDOW - 1] == data[next_ + WINDOW - 1]))
        same = near[(windows[one[near]] == windows[next_[near]]).all(axis=1)]
        found[one[same]] = found[next_[same]] = True
    return found


def compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of different pieces to the runs of windows in each that stand elsewhere too."""
    for table, starts in whole_cells(batches, single=True):  # a piece may repeat itself
        keys, contents = table["anchor"].to_numpy(), table["content"].to_numpy()
        members = table["text"].to_pylist()
        group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(members)]))
        sizes = np.cumsum([len(m) for m in members])
        first = 0
        while first < len(members):  # whole groups, about as many symbols as sort well together
            reach = int(np.searchsorted(sizes, SORTED + (sizes[first - 1] if first else 0)))
            last = int(np.searchsorted(group, group[min(reach, len(members) - 1)], side="right"))
            some = members[first:last]
            found = repeated_places(some, group[first:last])
            edge = np.diff(np.r_[False, found, False].astype(np.int8))
            begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            at = np.r_[0, np.cumsum([len(m) + 1 for m in some])]
            of = np.searchsorted(at, begin, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (keys[first:last][of], contents[first:last][of], begin - at[of], end - at[of] + WINDOW - 1)],
                ["anchor", "content", "start", "end"])
            first = last


def repeated_spans(source: DataFrame, anchors: tuple[int, ...] = ANCHORS, common: int = COMMON) -> DataFrame:
    """Spans of bytes covered by repeated windows, some of them overlapping.

    ``source`` has two long columns ``a`` and ``b`` that name a text, and ``packed``.
    Returns a, b, start, end.
    """
    pieces = materialized(source.mapInArrow(cut_pieces(anchors[0]), PIECES), "pieces")
    shared = (pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"),
                                           F.max("content").alias("high")).where("n > 1")
              .select("anchor", (F.col("low") == F.col("high")).alias("same")))
    met = materialized(pieces.where("at % 256 > 0").join(shared, "anchor"), "shared-pieces")
    start = F.floor(F.col("at") / 256)
    whole_end = start + F.col("at") % 256 + (WINDOW - 1)
    whole = met.where("same").select("a", "b", start.alias("start"), whole_end.alias("end"))

    differing = met.where("not same")
    contents = materialized(differing.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("a", "b", "at")).alias("first")), "contents")
    sizes = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("members"))
    wanted = (contents.join(sizes, "anchor").select("first.*", "anchor", "content", "members").groupBy("a", "b")
              .agg(F.collect_list(F.struct("at", "anchor", "content", "members")).alias("wanted")))
    cut = materialized(source.join(wanted, ["a", "b"]).select("packed", "wanted").mapInArrow(
        cut_texts, "anchor long, content long, members long, text binary"), "piece-texts")
    deeper = len(anchors) > 1
    few = cut.where(F.col("members") <= common) if deeper else cut
    spans = in_cells(few.select(F.col("anchor").alias("key"), "anchor", "content", "text"), "content", 2 * common).mapInArrow(
        compare_pieces, "anchor long, content long, start long, end long")
    if deeper and not (many := cut.where(F.col("members") > common)).isEmpty():
        pack = F.arrow_udf(pack_bytes, "binary")
        again = many.select(F.col("anchor").alias("a"), F.col("content").alias("b"), pack("text").alias("packed"))
        spans = spans.union(repeated_spans(materialized(again, "common-pieces"), anchors[1:], common))
    copied = contents.where("copies > 1").select("anchor", "content", F.lit(0).cast("long"), F.lit(None).cast("long"))
    partly = differing.join(spans.union(copied), ["anchor", "content"]).select(
        "a", "b", (start + F.col("start")).alias("start"), F.coalesce(start + F.col("end"), whole_end).alias("end"))
    return whole.union(partly)


def pack_bytes(column: pa.Array) -> pa.Array:
    import zstandard

    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(t.as_py()) for t in column], pa.binary())


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(unpacked(batch["packed"]), batch["spans"].to_pylist()):
            runs: list[list[int]] = []
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append(list(span))
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept.append(b"".join([text[i:j] for i, j in zip(edges[::2], edges[1::2])]))
            removed.append([{"start": i, "end": j} for i, j in runs])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(kept, pa.binary()), pa.array(removed, span)],
                                         ["doc_id", "text_hash", "kept", "removed"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document's bytes without those covered by a 200-byte string that starts anywhere else too.

    Returns doc_id, text_hash (of the whole text), kept (binary, UTF-8 cut at any byte) and
    removed (the maximal removed runs, start and end). Strings are judged on the input and never cross
    documents; both copies of a passage go. Null, empty and short texts stay as they
    are; a repeated row is a copy of the other; an empty table gives no rows.
    """
    # Written first: two steps of Python in one task would need two workers, whose memory adds up.
    source = materialized(packed(docs), "packed-texts")
    spans = (repeated_spans(source).groupBy("a", "b")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    return source.join(spans, ["a", "b"], "left").select("a", "b", "packed", "spans").mapInArrow(
        remove_spans, "doc_id long, text_hash long, kept binary, removed array<struct<start: long, end: long>>")


def readable(kept) -> Column:
    """Kept bytes as text. Characters of which only some bytes are left go too."""
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([(data.as_py() or b"").decode(errors="ignore") for data in column], pa.string())

    return F.arrow_udf(decode, "string")(kept)
