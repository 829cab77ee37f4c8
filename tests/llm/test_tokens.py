"""Counts, ids and packing against the tokenizers library."""

import numpy as np
import pytest
from odd_texts import texts_of
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickflow.llm.packing import Packer, pack
from tickflow.llm.token_counts import token_count
from tickflow.llm.word_table import encode_and_decode, slots_for


@pytest.mark.parametrize("which", ["odd_docs", "some_docs"])
def test_counts_and_packed_ids(request, which, byte_tokenizer):
    docs, library = request.getfixturevalue(which), Tokenizer.from_str(byte_tokenizer)
    want = sorted((i, library.encode(t, add_special_tokens=False).ids) for i, t in texts_of(docs))
    counted = docs.where("doc_id is not null").select("doc_id", token_count(F.col("text"), byte_tokenizer).alias("n")).collect()
    assert sorted((r.doc_id, r.n) for r in counted) == sorted((i, len(ids)) for i, ids in want)

    rows = pack(docs, byte_tokenizer, size=64).collect()
    sequences, pieces = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, ids))
    for parts in sequences.values():
        parts.sort()
        total = sum(n for _, n in parts)
        assert total <= 64 and total & (total - 1) == 0  # no padding anywhere
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    once = {i: ids + [1] for i, ids in want}
    for i, parts in pieces.items():
        if sum(own == i for own, _ in want) == 1:
            assert [x for _, ids in sorted(parts) for x in ids] == once[i]
    assert sum(r.length for r in rows) == sum(len(ids) + 1 for _, ids in want)


def test_very_long_white_space_is_packed(spark, byte_tokenizer):
    texts = ["a" + " " * 1_100_000 + "b <|endoftext|>", "\n" * 1_100_000]
    rows = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), byte_tokenizer).collect()
    library = Tokenizer.from_str(byte_tokenizer)
    for i, text in enumerate(texts):
        parts = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        want = library.encode(text, add_special_tokens=False).ids + [1]
        assert b"".join(ids for _, ids in parts) == np.array(want, "<u4").tobytes()


def test_rests_go_where_squares_grow_least():
    packer, rng = Packer(50), np.random.default_rng(2)
    for doc in range(400):
        size = int(rng.integers(1, 50))
        n, best = packer.levels.copy(), []
        for level in range(0, 51 - size):
            if level == 0 or n[level]:
                after = n.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 50
                best.append((after ** 2).sum())
        packer.add(doc, np.zeros(size, "<u4"))
        assert (packer.levels ** 2).sum() == min(best)


@pytest.mark.parametrize("which", ["odd_docs", "some_docs"])
def test_encoding_and_decoding(request, which, word_tokenizer):
    docs, library = request.getfixturevalue(which), Tokenizer.from_str(word_tokenizer)
    want = []
    for i, text in texts_of(docs):
        ids = library.encode(text, add_special_tokens=False).ids
        want.append((i, len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)))
    for limits in ({}, {"slots": 7, "block_chars": 3000}, {"slots": 2, "block_chars": 3000, "known_words": 20}):
        got = encode_and_decode(docs, word_tokenizer, **limits)
        assert sorted(map(tuple, got.collect())) == sorted(want)
        # The places of the words, the bulk of the data, are joined where they lie.
        plan = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert plan.count("Exchange hashpartitioning(block") == 1
    assert not [t.name for t in docs.sparkSession.catalog.listTables() if t.name.startswith("word_table")]


def test_slots_of_words_follow_the_text():
    assert slots_for(0) == slots_for(1 << 30) == 256
    assert slots_for(100 << 40) == 256 * 20


def test_empty_tables(no_docs, byte_tokenizer, word_tokenizer):
    assert pack(no_docs, byte_tokenizer).count() == encode_and_decode(no_docs, word_tokenizer).count() == 0
