"""Public tokenizer files: read once by the caller, sent to tasks with the function that needs them."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_model(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's binary model file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies print each byte as one visible character: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


# How byte-level BPE cuts a text into pieces that merges never cross.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")


def special_strings(spec: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in spec["added_tokens"]}


# White space as long as this goes to the tokenizers library: tiktoken's pattern search keeps
# a step for each character of such a run and fails at a million.
LONG_SPACE = 500_000
LONG_SPACE_RUN = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


@lru_cache(maxsize=2)
def byte_encoder(tokenizer: str) -> Callable[[str], list[int]]:
    """A fast function from a text to its ids under a byte-level tokenizer file.

    Ids follow merge order in such files, so they serve as merge ranks.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec, byte = json.loads(tokenizer), byte_of_char()
    special = special_strings(spec)
    ranks = {bytes(byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    library = lru_cache(Tokenizer.from_str)  # made for the first such text only

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_SPACE and LONG_SPACE_RUN.search(text):
            return library(tokenizer).encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode
