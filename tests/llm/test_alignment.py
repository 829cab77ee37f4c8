"""Token alignment against a walk along both lists of tokens."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from odd_texts import texts_of
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickflow.llm import token_alignment
from tickflow.llm.token_alignment import aligned_tokens, byte_level_side, overlaps, piece_side, words_of
from tickflow.llm.vocabulary import byte_of_char, read_model


@pytest.fixture(scope="module")
def model():
    return read_model("piece_bpe_32k.model")


class Walk:
    """Both libraries' tokens of a text, walked side by side."""

    def __init__(self, tokenizer, model):
        self.a, self.b = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        byte = byte_of_char()
        self.bytes_a = {i: bytes(byte.get(c, 0) for c in piece) for piece, i in self.a.get_vocab().items()}

    def bytes_b(self, i):
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def __call__(self, text):
        """Links (a, b) and groups (a ids, b ids); none where a side loses bytes."""
        a, b = self.a.encode(f" {text}", add_special_tokens=False).ids, self.b.encode(text)
        pieces_a, pieces_b = [self.bytes_a[i] for i in a], [self.bytes_b(i) for i in b]
        if not text or not b"".join(pieces_a) == b"".join(pieces_b) == f" {text}".encode():
            return [], []
        links, groups, i, j, end_a, end_b = [], [([], [])], -1, -1, 0, 0
        while i + 1 < len(a) or j + 1 < len(b):
            both = end_a == end_b
            if both and i >= 0:
                groups.append(([], []))
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a:
                i += 1
                end_a += len(pieces_a[i])
                groups[-1][0].append(a[i])
            if step_b:
                j += 1
                end_b += len(pieces_b[j])
                groups[-1][1].append(b[j])
            links.append((a[i], b[j]))
        return links, groups


# Made up for the test: texts whose bytes one tokenizer changes, and special strings as plain text.
LOSSY = ["a ▁ b", "x▁", "<s> and </s> <unk>", "  two  spaces  ", " lead", "　wide\xa0space  é\x00"]


@pytest.mark.parametrize("which", ["odd_docs", "some_docs"])
def test_documents(request, spark, which, byte_tokenizer, model):
    docs = request.getfixturevalue(which).select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(LOSSY)], docs.schema))
    walk = Walk(byte_tokenizer, model)
    walked = [(doc, *walk(text)) for doc, text in texts_of(docs)]
    count = Counter(link for _, links, _ in walked for link in links)
    top = {}
    for (_, b), n in count.items():
        top[b] = max(top.get(b, 0), n)
    want = []
    for doc, links, groups in walked:
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want.append((doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sum(count[link] == top[link[1]] for link in links), sum(count[link] for link in links), text))
    assert sorted(map(tuple, aligned_tokens(docs, byte_tokenizer, model).collect())) == sorted(want)


def test_long_texts_are_merged_in_parts(monkeypatch, byte_tokenizer, model):
    a_side, b_side = byte_level_side(byte_tokenizer), piece_side(model)
    words = words_of("Überlange Texte, tokenised in parts: 漢字 and 12345 words. " * 200)
    a, b = a_side.encode(words), b_side.encode(words)
    whole = overlaps([(a, b)], a_side, b_side)[["a", "b"]].to_numpy()
    monkeypatch.setattr(token_alignment, "MERGE_TOKENS", 300)
    parts = list(token_alignment.cut_where_both_start(a, b, a_side, b_side))
    assert len(parts) > 10 and max(len(x) for x, _ in parts) < 200
    assert np.array_equal(overlaps(parts, a_side, b_side)[["a", "b"]].to_numpy(), whole)


def test_empty_table(no_docs, byte_tokenizer, model):
    assert aligned_tokens(no_docs, byte_tokenizer, model).count() == 0


def test_few_blocks_are_read_at_once(monkeypatch, tmp_path, some_docs, byte_tokenizer, model):
    monkeypatch.setattr(token_alignment, "job_folder", lambda spark, job: str(tmp_path))
    whole = sorted(map(tuple, aligned_tokens(some_docs.coalesce(1), byte_tokenizer, model, block_links=5_000).collect()))
    [file] = [pq.ParquetFile(f).metadata for f in (tmp_path / "blocks").glob("*.parquet")]
    assert file.num_rows > 10
    assert max(file.row_group(i).num_rows for i in range(file.num_row_groups)) <= token_alignment.GROUP_BLOCKS
    monkeypatch.undo()
    assert sorted(map(tuple, aligned_tokens(some_docs, byte_tokenizer, model).collect())) == whole


def test_words_are_encoded_once_while_remembered(monkeypatch, byte_tokenizer, model):
    rng, words = np.random.default_rng(5), [f"word{i}" for i in range(300)]
    texts = [" ".join(rng.permutation(words)) for _ in range(40)]
    monkeypatch.setattr(token_alignment.TaskContext, "get", lambda: type("Context", (), {"partitionId": lambda self: 0})())
    encoded = []
    encode = token_alignment.Side.encode
    monkeypatch.setattr(token_alignment.Side, "encode", lambda side, some: encoded.append("".join(some)) or encode(side, some))

    def sizes(block_links):
        rows = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
        blocks = token_alignment.align_blocks(byte_tokenizer, model, block_links)(iter([rows]))
        return [n for block in blocks for n in block.column(2)[0].as_py()]

    whole = sizes(1_000_000)
    assert sum(map(len, encoded)) == 2 * sum(len(w) + 1 for w in words)
    monkeypatch.setattr(token_alignment, "REMEMBERED_WORDS", 100)
    assert sizes(1_000) == whole
