"""Which tokens of two tokenizers cover the same bytes, and how often each pair of ids does.

Both tokenizers cut the same bytes, so a token overlaps the other side's token that
covers its first byte, or one that starts inside it. ``merge_asof`` finds the covering
token of every start, from each side to the other; both directions together are all
overlaps. Where tokens of both sides start at one byte, a new group begins.

No token reaches over a single space between two words, so a worker encodes and merges
each word it meets once and looks its overlaps up from then on.

Blocks of documents keep their overlaps as places in a list of distinct id pairs. Only
these lists are shuffled: pairs are counted over the whole corpus, and the counts go
back to the blocks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import texts
from tickflow.llm.vocabulary import byte_encoder, byte_of_char
from tickflow.session import job_folder

BLOCK_SCHEMA = ("block long, docs array<long>, n_links array<long>, links binary, "
                "pairs array<struct<a:int,b:int,n:long>>")
RESULT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
# Tokens merged at once, about, and overlaps in a block. A block ends after twice as many bytes: overlaps have
# some two bytes on average, and never less than one.
MERGE_TOKENS, BLOCK_LINKS = 100_000, 1_000_000
# Blocks that are written and read together. A block takes megabytes, and Spark reads thousands of a file's
# rows at once unless a row group ends before.
GROUP_BLOCKS = 2
# Flags of an overlap, above its pair's place: a token of this side starts here.
NEW_A, NEW_B, PLACE = np.uint32(1 << 31), np.uint32(1 << 30), np.uint32((1 << 30) - 1)
# A single space between two other characters.
WORD_GAP = re.compile(r" (?=\S)(?<=\S )")
# Words that are encoded together.
JOINED_WORDS = 500
# Words, and overlaps in them, that a worker remembers before it starts afresh.
REMEMBERED_WORDS, REMEMBERED_LINKS = 400_000, 4_000_000


class Side:
    """One tokenizer: the ids of a text that begins with a space, and the bytes of each id."""

    def __init__(self, encode_text: Callable[[str], list[int]], pieces: list[bytes]):
        self.encode_text, self.pieces = encode_text, pa.array(pieces, pa.large_binary())
        self.sizes = np.array([len(p) for p in pieces])

    def encode(self, words: list[str]) -> np.ndarray:
        return np.array(self.encode_text("".join(words)), "<u4")

    def text(self, ids: np.ndarray) -> bytes:
        """The joined bytes of the ids: taken one after another, they share a buffer."""
        return self.pieces.take(pa.array(ids)).buffers()[2].to_pybytes()[:int(self.sizes[ids].sum())]


@lru_cache(maxsize=2)
def byte_level_side(tokenizer: str) -> Side:
    """From the JSON text of a byte-level BPE file; special strings are plain text."""
    spec, byte = json.loads(tokenizer), byte_of_char()
    pieces = [b""] * (max(spec["model"]["vocab"].values()) + 1)
    for piece, i in spec["model"]["vocab"].items():
        pieces[i] = bytes(byte.get(c, 0) for c in piece)
    return Side(byte_encoder(json.dumps(spec | {"added_tokens": []})), pieces)


@lru_cache(maxsize=2)
def piece_side(model: bytes) -> Side:
    """From a sentencepiece model that puts a space before a text."""
    from sentencepiece import SentencePieceProcessor

    made = SentencePieceProcessor(model_proto=model)
    pieces = [bytes([int(made.id_to_piece(i)[3:5], 16)]) if made.is_byte(i)
              else made.id_to_piece(i).replace("▁", " ").encode() for i in range(made.get_piece_size())]
    return Side(lambda text: made.encode(text[1:]), pieces)


def words_of(text: str) -> list[str]:
    """A text, begun with a space, cut before single spaces between other characters.

    No token of either tokenizer reaches over such a place.
    """
    return [f" {w}" for w in WORD_GAP.split(text)]


def overlaps(parts: list[tuple[np.ndarray, np.ndarray]], a_side: Side, b_side: Side) -> pd.DataFrame:
    """All overlapping tokens (a, b) of texts given as their ids on both sides, in order.

    ``at`` is the place of the overlap's first byte, ``a_at`` and ``b_at`` those of the tokens. Both sides
    of a text have the same bytes, so places count through all texts.
    """
    def tokens(name: str, ids: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
        joined = np.concatenate(ids)
        start = np.cumsum(sizes[joined]) - sizes[joined]
        return pd.DataFrame({"at": start, name: joined, f"{name}_at": start})

    a = tokens("a", [p[0] for p in parts], a_side.sizes)
    b = tokens("b", [p[1] for p in parts], b_side.sizes)
    covered = pd.merge_asof(a, b, on="at")
    covering = pd.merge_asof(b, a, on="at")
    both = pd.concat([covered, covering[covering["a_at"] != covering["at"]]])
    return both.sort_values("at", kind="stable")


def cut_where_both_start(a: np.ndarray, b: np.ndarray, a_side: Side, b_side: Side) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids of a long text in parts of some MERGE_TOKENS tokens."""
    if len(a) + len(b) <= MERGE_TOKENS:
        yield a, b
        return
    a_at, b_at = (np.r_[0, np.cumsum(side.sizes[ids])] for side, ids in ((a_side, a), (b_side, b)))
    _, i, j = np.intersect1d(a_at, b_at, assume_unique=True, return_indices=True)
    some = np.unique(np.r_[np.searchsorted(i, np.arange(0, len(a), MERGE_TOKENS // 2)), len(i) - 1])
    for k, l in zip(some[:-1], some[1:]):
        yield a[i[k]:i[l]], b[j[k]:j[l]]


class KnownWords:
    """The overlaps of every word met so far, one word after another."""

    def __init__(self, a_side: Side, b_side: Side):
        self.a_side, self.b_side = a_side, b_side
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.lossy: set[str] = set()  # words whose bytes a tokenizer doesn't keep; they have no overlaps
        self.ends = np.zeros(1, np.int64)  # of each word's overlaps, after a first 0
        self.pairs, self.flags = np.empty(0, np.uint64), np.empty(0, "<u4")

    def learn(self, words: list[str]) -> None:
        """Add new words, each begun with a space. Any text may be a word."""
        # White space at an end would run on into the next word.
        alone = [w for w in words if w[1].isspace() or w[-1].isspace()]
        plain = list(set(words).difference(alone)) if alone else words
        groups = [plain[i:i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)] + [[w] for w in alone]
        kept, parts = [], []
        while groups:
            group = groups.pop()
            a, b = self.a_side.encode(group), self.b_side.encode(group)
            if self.a_side.text(a) == self.b_side.text(b) == "".join(group).encode():
                kept += group
                parts.append((a, b))
            elif len(group) > 1:
                groups += [[w] for w in group]
            else:
                self.lossy.update(group)
        if parts:
            self.merge(kept, *map(np.concatenate, zip(*parts)))
        self.number.update(zip(self.lossy.difference(self.number), repeat(0)))

    def merge(self, words: list[str], a: np.ndarray, b: np.ndarray) -> None:
        pairs, flags, places, before = [self.pairs], [self.flags], [], 0
        for part in cut_where_both_start(a, b, self.a_side, self.b_side):
            found = overlaps([part], self.a_side, self.b_side)
            at = found["at"].to_numpy()
            pairs.append(found["a"].to_numpy(np.uint64) << np.uint64(32) | found["b"].to_numpy(np.uint64))
            flags.append(np.where(found["a_at"] == at, NEW_A, 0).astype("<u4") | np.where(found["b_at"] == at, NEW_B, 0).astype("<u4"))
            places.append(at + before)
            before += int(self.a_side.sizes[part[0]].sum())
        word_ends = np.cumsum([len(w.encode()) for w in words])
        self.number.update(zip(words, range(len(self.ends), len(self.ends) + len(words))))
        self.ends = np.r_[self.ends, len(self.pairs) + np.searchsorted(np.concatenate(places), word_ends)]
        self.pairs, self.flags = np.concatenate(pairs), np.concatenate(flags)

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places of the overlaps of all texts, in order, and how many each text has."""
        if len(self.number) > REMEMBERED_WORDS or len(self.pairs) > REMEMBERED_LINKS:
            self.forget()
        words = [words_of(t) if t else [] for t in texts]
        self.learn(list(set(chain.from_iterable(words)).difference(self.number)))
        if self.lossy:
            # Whether such a text as a whole keeps its bytes is for its own tokens to say.
            whole = [i for i, some in enumerate(words) if not self.lossy.isdisjoint(some)]
            for i in whole:
                words[i] = [f" {texts[i]}"]
            self.learn(list({words[i][0] for i in whole}.difference(self.number)))
        n_words = np.array([len(some) for some in words])
        number = np.fromiter(map(self.number.__getitem__, chain.from_iterable(words)), np.int64, n_words.sum())
        # Number 0 stands for no overlaps.
        first = np.r_[0, self.ends[:-1]][number]
        size = self.ends[number] - first
        upto = np.r_[0, np.cumsum(size)]
        places = np.repeat(first - upto[:-1], size) + np.arange(upto[-1])
        return places, np.diff(upto[np.r_[0, np.cumsum(n_words)]])


def align_blocks(tokenizer: str, model: bytes, block_links: int):
    """Documents to blocks (see :data:`BLOCK_SCHEMA`) of about ``block_links`` overlaps."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords(byte_level_side(tokenizer), piece_side(model))
        made = TaskContext.get().partitionId() << 32
        docs, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            places, sizes = known.look_up(texts)
            # Words repeat, so few of the known overlaps need sorting.
            uses = np.bincount(places, minlength=len(known.pairs))
            used = np.flatnonzero(uses)
            distinct, pair_of = np.unique(known.pairs[used], return_inverse=True)
            counts = np.bincount(pair_of, uses[used], len(distinct)).astype(np.int64)
            links = known.flags.copy()
            links[used] |= pair_of.astype("<u4")
            pair = pa.StructArray.from_arrays([pa.array((distinct >> np.uint64(32)).astype(np.int32)),
                                               pa.array((distinct & np.uint64(0xFFFFFFFF)).astype(np.int32)), pa.array(counts)],
                                              ["a", "b", "n"])
            columns = [pa.array([made]), pa.array([docs], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
                       pa.array([links[places].tobytes()], pa.binary()),
                       pa.ListArray.from_arrays(np.array([0, len(pair)], np.int32), pair)]
            return pa.RecordBatch.from_arrays(columns, ["block", "docs", "n_links", "links", "pairs"])

        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).to_pylist()
            for doc, text, size in zip(batch.column(0).to_pylist(), batch.column(1), sizes):
                docs.append(doc)
                texts.append(text.as_py())
                held += size
                if held >= 2 * block_links:
                    yield block()
                    made += 1
                    docs, texts, held = [], [], 0
        if docs:
            yield block()

    return align


def groups_text(a: np.ndarray, b: np.ndarray, new_a: np.ndarray, new_b: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The groups of each document as text: a1,a2|b1;a3|b2,b3. ``ends``: where documents' overlaps end."""
    group = np.cumsum(new_a & new_b) - 1
    tokens, places = [], []
    sides = [(a[new_a], group[new_a], "|"), (b[new_b], group[new_b], ";")]
    sizes = [np.bincount(own, minlength=group[-1] + 1 if len(group) else 0) for _, own, _ in sides]
    before = np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])  # the other side's tokens before those of a group
    for (ids, own, last), others in zip(sides, before):
        text = pc.cast(pa.array(ids), pa.string())
        closing = np.r_[own[1:] != own[:-1], True][:len(own)]
        tokens.append(pc.binary_join_element_wise(text, pc.if_else(pa.array(closing), last, ","), ""))
        places.append(np.arange(len(ids)) + others[own])
    order = np.argsort(np.concatenate(places), kind="stable")
    per_doc = np.r_[0, np.cumsum(new_a)[ends - 1] * (ends > 0)] + np.r_[0, np.cumsum(new_b)[ends - 1] * (ends > 0)] if len(a) else np.zeros(len(ends) + 1)
    joined = pc.binary_join(pa.ListArray.from_arrays(per_doc.astype(np.int32), pa.concat_arrays(tokens).take(pa.array(order))), "")
    return pc.utf8_rtrim(joined, ";")


def counted(blocks: pa.Table, known: pa.Table) -> pa.Table:
    """A block and the corpus-wide counts of its pairs to a row for each of its documents."""
    block, order = blocks.to_pylist()[0], np.argsort(known["place"].to_numpy())
    links = np.frombuffer(block["links"], "<u4")
    place, new_a, new_b = (links & PLACE).astype(np.int64), links & NEW_A > 0, links & NEW_B > 0
    a, b, count, best = (known[c].to_numpy()[order] for c in ("a", "b", "count", "best"))
    ends = np.cumsum(np.array(block["n_links"], np.int64))

    def per_doc(values: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][np.r_[0, ends]])

    groups = groups_text(a[place], b[place], new_a, new_b, ends)
    columns = [block["docs"], per_doc(new_a), per_doc(new_b), per_doc(new_a & new_b), block["n_links"],
               per_doc(best[place]), per_doc(count[place])]
    return pa.table([pa.array(c, pa.int64()) for c in columns] + [groups],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def aligned_tokens(docs: DataFrame, tokenizer: str, model: bytes, block_links: int = BLOCK_LINKS) -> DataFrame:
    """How the tokens of two tokenizers cover each document.

    ``tokenizer`` is the JSON text of a byte-level BPE file (side A), ``model`` a sentencepiece
    model without normalisation (side B); both see the text after one space. Returns doc_id;
    n_a, n_b, n_groups and n_links (tokens, groups that end together, and overlapping pairs of
    tokens); n_best (overlaps whose pair of ids is as frequent in the corpus as any with that B id);
    count_sum (how often the corpus has each overlap's pair, added up); and groups, such as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those whose bytes a tokenizer doesn't keep, have
    zeros and ''. Repeated rows count and give a row each; an empty table gives none. A very long text is
    merged in parts, in one task.
    """
    spark, path = docs.sparkSession, f"{job_folder(docs.sparkSession, 'token-alignment')}/blocks"
    (texts(docs).mapInArrow(align_blocks(tokenizer, model, block_links), BLOCK_SCHEMA)
     .write.options(**{"compression": "zstd", "parquet.block.row.count.limit": GROUP_BLOCKS}).parquet(path))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    pairs = (blocks.select(F.col("block").alias("holder"), F.posexplode("pairs").alias("place", "pair"))
             .select("holder", "place", "pair.*"))
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    top = counts.groupBy("b").agg(F.max("count").alias("top"))
    known = counts.join(top, "b").select("a", "b", "count", (F.col("count") == F.col("top")).cast("int").alias("best"))
    back = pairs.drop("n").join(known, ["a", "b"])
    return (blocks.drop("pairs").groupBy("block").cogroup(back.groupBy("holder")).applyInArrow(counted, RESULT_SCHEMA))
