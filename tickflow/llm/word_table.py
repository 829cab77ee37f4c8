"""BPE encoding and decoding through a table of distinct words.

Texts are split into words where the tokenizer can't join anything. Each block of
documents becomes a list of its distinct words and, for each document, the places
of its words in that list. Words from all blocks meet by hash, and each distinct
one is encoded once. The ids go back to the blocks, where the places put them in
order; pieces come from the tokenizer's id-to-piece table.
"""

from __future__ import annotations

import json
import math
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import texts
from tickflow.llm.vocabulary import special_strings
from tickflow.session import job_folder

BLOCK_SCHEMA = "block long, docs array<long>, sizes array<int>, places binary, slots binary, words array<binary>"
RESULT_SCHEMA = "doc_id long, n_tokens long, ids string, decoded string"
# Characters of text in a block, at least, unless its partition ends.
BLOCK_CHARS = 16_000_000
# Slots up to this many bytes of text; four times the text has twice the slots, as the
# number of different words grows about with the square root of the text.
SLOTS, SLOTS_BYTES = 256, 256 << 30
# Words that a task remembers at once.
KNOWN_WORDS = 1_000_000


@lru_cache(maxsize=2)
def loaded(tokenizer: str):
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(tokenizer)
    made.no_truncation()
    made.no_padding()
    return made


@lru_cache(maxsize=2)
def pieces(tokenizer: str) -> dict[int, str]:
    """The id-to-piece table."""
    spec = json.loads(tokenizer)
    return {i: piece for piece, i in spec["model"]["vocab"].items()} | {i: s for s, i in special_strings(spec).items()}


def words_of(text: str) -> list[str]:
    """Parts between ASCII spaces, tabs and line ends; '' where two of these meet."""
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


class Numbers(dict):
    """Numbers new keys from 0 on."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers under 2**32, compressed by byte plane: small ones leave the high planes empty."""
    return zlib.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def split_blocks(slots: int, block_chars: int):
    """Documents to blocks. ``places`` number a block's distinct words by first
    appearance; ``words`` lists them by slot, the word's CRC modulo ``slots``, a line
    each, compressed."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        pack = zstandard.ZstdCompressor(level=3).compress
        made = TaskContext.get().partitionId() << 32
        seen = Numbers()
        docs, sizes, places, chars = [], [], [], 0

        def block() -> pa.RecordBatch:
            slot = np.fromiter((zlib.crc32(w.encode()) % slots for w in seen), np.uint32, len(seen))
            listed: list[list[str]] = [[] for _ in range(slots)]
            for word, s in zip(seen, slot.tolist()):
                listed[s].append(word)
            columns = {"block": pa.array([made]), "docs": pa.array([docs], pa.list_(pa.int64())),
                       "sizes": pa.array([sizes], pa.list_(pa.int32())),
                       "places": pa.array([packed(np.concatenate(places))]), "slots": pa.array([packed(slot)]),
                       "words": pa.array([[pack("\n".join(some).encode()) if some else b"" for some in listed]], pa.list_(pa.binary()))}
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                words = words_of(text)
                places.append(np.array(list(map(seen.__getitem__, words)), np.uint32))
                docs.append(doc)
                sizes.append(len(words))
                chars += len(text)
                if chars >= block_chars:
                    yield block()
                    made += 1
                    seen.clear()
                    docs, sizes, places, chars = [], [], [], 0
        if docs:
            yield block()

    return split


def slots_for(n_bytes: int) -> int:
    return max(SLOTS, math.ceil(SLOTS * math.sqrt(n_bytes / SLOTS_BYTES)))


def encode_words(tokenizer: str, known_words: int = KNOWN_WORDS):
    """Rows (slot, block, words), ordered by slot, to the ids of each word.

    A word is encoded when its slot first shows it, and remembered till the slot ends. A slot
    with more different words than ``known_words`` forgets them and encodes again those it
    meets again, so memory stays bounded.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        model, known, current = loaded(tokenizer), {}, None
        for batch in batches:
            ids, counts = [], []
            for slot, words in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                words = unpack(words).decode().split("\n") if words else []
                if slot != current or len(known) > known_words:
                    known, current = {}, slot
                new = [w for w in words if w not in known]
                for word, found in zip(new, model.encode_batch_fast(new, add_special_tokens=False)):
                    known[word] = array("I", found.ids)
                counts.append(packed(np.array([len(known[w]) for w in words])))
                ids.append(packed(np.frombuffer(b"".join([known[w] for w in words]), np.uint32)))
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(0), pa.array(counts, pa.binary()),
                                              pa.array(ids, pa.binary())], ["block", "slot", "counts", "ids"])

    return encode


def join_back(tokenizer: str):
    """A block and the ids of its words to a row for each of its documents."""
    def join(blocks: pa.Table, encoded: pa.Table) -> pa.Table:
        piece = pieces(tokenizer)
        block, by_slot = blocks.to_pylist()[0], sorted(encoded.select(["slot", "counts", "ids"]).to_pylist(),
                                                       key=lambda row: row["slot"])
        counts = np.concatenate([unpacked(row["counts"]) for row in by_slot])
        ids = np.concatenate([unpacked(row["ids"]) for row in by_slot]).tolist()
        ends = np.cumsum(counts)
        # The k-th word by slot is the word first seen as number order[k].
        order = np.argsort(unpacked(block["slots"]), kind="stable")
        tokens, numbers, decoded = np.zeros(len(order), np.int64), [""] * len(order), [""] * len(order)
        tokens[order] = counts
        for word, start, end in zip(order.tolist(), (ends - counts).tolist(), ends.tolist()):
            numbers[word] = " ".join([str(i) for i in ids[start:end]])
            decoded[word] = " ".join([piece[i] for i in ids[start:end]])
        places, start, rows, done = unpacked(block["places"]), 0, [], []

        def finished() -> pa.Table:
            columns = zip(("doc_id", "n_tokens", "ids", "decoded"), zip(*rows),
                          (pa.int64(), pa.int64(), pa.string(), pa.string()))
            return pa.table({name: pa.array(values, kind) for name, values, kind in columns})

        for doc, size in zip(block["docs"], block["sizes"]):
            own = places[start:start + size]
            own = own[tokens[own] > 0]
            start += size
            words = own.tolist()
            rows.append((doc, int(tokens[own].sum()), " ".join(map(numbers.__getitem__, words)),
                         " ".join(map(decoded.__getitem__, words))))
            if len(rows) == 500:
                done.append(finished())
                rows.clear()
        return pa.concat_tables(done + [finished()] if rows else done)

    return join


def encode_and_decode(docs: DataFrame, tokenizer: str, slots: int | None = None, block_chars: int = BLOCK_CHARS,
                      known_words: int = KNOWN_WORDS) -> DataFrame:
    """Every document's token ids and the text they decode to.

    ``tokenizer`` is the JSON text of a word-level BPE file (white space never
    inside a token, no decoder), used without added begin or end tokens, truncation
    or padding. Returns doc_id, n_tokens, ids (decimal, joined by a space) and
    decoded. Null and empty texts have no ids and decode to ''; repeated rows give
    a row each; an empty table gives no rows. A very long text is encoded like any other
    and fills a block alone. ``slots`` shares out the distinct words; without it, their
    number follows from the size of the texts.
    """
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "word-table")
    slots = slots or slots_for(texts(docs).agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0)
    # Stored by block, so that the places, the bulk of the data, aren't shuffled for the last join.
    name = folder.rsplit("/", 1)[1].replace("-", "_")
    (texts(docs).mapInArrow(split_blocks(slots, block_chars), BLOCK_SCHEMA).write.option("compression", "zstd")
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").option("path", f"{folder}/blocks")
     .saveAsTable(name))
    blocks = spark.table(name)
    # What was read stays readable: the catalog forgets the name, and the files lie in the job's folder.
    spark.sql(f"DROP TABLE {name}")
    words = (blocks.select("block", F.posexplode("words").alias("slot", "words"))
             .select("slot", "block", "words").repartition("slot").sortWithinPartitions("slot"))
    encoded = words.mapInArrow(encode_words(tokenizer, known_words), "block long, slot int, counts binary, ids binary")
    return (blocks.select("block", "docs", "sizes", "places", "slots").groupBy("block")
            .cogroup(encoded.groupBy("block")).applyInArrow(join_back(tokenizer), RESULT_SCHEMA))
