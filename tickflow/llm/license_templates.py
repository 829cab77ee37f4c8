"""Licence notices found by template automata over words.

A template is plain wording with two kinds of marked regions: optional wording
``<<beginOptional>>...<<endOptional>>`` and a replaceable part ``<<var;words=N>>``
that stands for up to N words of any kind. It is compiled into an automaton whose
steps are words. A text is accepted where all the mandatory wording stands exactly,
in order, whatever its case, punctuation and line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tickflow.llm.common import texts

# Names that say which licence is meant, and the labels they give.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# How the texts of licences begin, by label. With other conditions after it, it is another licence.
OPENINGS = {
    "mit-opening": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                   "and associated documentation files <<beginOptional>>(the \"Software\")<<endOptional>>",
    "bsd-opening": "Redistribution and use in source and binary forms, with or without modification, are permitted",
}


def bsd(*clauses: str) -> str:
    """A BSD licence's text with these clauses after the two that all of them have."""
    numbered = "".join(f"<<beginOptional>>{n}<<endOptional>> <<beginOptional>>{'abcd'[n - 1]}<<endOptional>> {clause} " for n, clause in enumerate((
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        *clauses), 1))
    return (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        f"the following conditions are met: {numbered}"
        "THIS SOFTWARE IS PROVIDED BY <<var;words=20>> \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
        "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO "
        "EVENT SHALL <<var;words=20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
        "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR "
        "PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
        "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF "
        "ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")


ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following "
               "<<beginOptional>>acknowledgement<<endOptional>> <<beginOptional>>acknowledgment<<endOptional>>: "
               "This product includes software developed by <<var;words=20>>.")
NO_ENDORSEMENT = ("Neither the name of <<var;words=20>> nor the names of its contributors may be used to endorse or promote "
                  "products derived from this software without specific prior written permission.")

# Wording of notices and whole licence texts, by label. The copyright line above a text is no part of it.
NOTICES = {
    "mit-notice": "<<beginOptional>>released<<endOptional>> <<beginOptional>>licensed<<endOptional>> under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
                "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                "following conditions: The above copyright notice and this permission notice "
                "<<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or "
                "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
                "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
                "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var;words=20>> BE LIABLE FOR ANY CLAIM, DAMAGES "
                "OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
                "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0 "
                  "<<beginOptional>>(the \"License\"); you may not use this file except in compliance with the License"
                  "<<endOptional>>",
    "gpl-3.0": "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License "
               "<<beginOptional>>as published by the Free Software Foundation<<endOptional>> <<var;words=2>> version 3",
    "gpl-text": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation",
    "cc-by-nc-4.0": "licensed under <<var;words=2>> CC BY-NC 4.0",
    "bsd-2-clause-text": bsd(),
    "bsd-3-clause-text": bsd(NO_ENDORSEMENT),
    "bsd-4-clause-text": bsd(ADVERTISING, NO_ENDORSEMENT),
}

SCHEMA = ("doc_id long, n_words long, "
          "matches array<struct<label: string, start: long, words: int, kind: string>>")

# Letters in lower case, digits and all non-ASCII bytes stay; other ASCII separates words.
WORD_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
                   for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class Template:
    """An automaton over words. State 0 is the start, ``last`` accepts."""

    def __init__(self, wording: str):
        self.step: list[dict[bytes, int]] = [{}]
        self.any: dict[int, int] = {}
        self.free: dict[int, list[int]] = {}
        mandatory: list[bytes] = []
        here, optional = 0, []
        for mark, plain in re.findall(r"<<(.*?)>>|((?:(?!<<).)+)", wording, re.S):
            if mark == "beginOptional":
                optional.append(here)
            elif mark == "endOptional":
                self.free.setdefault(optional.pop(), []).append(here)
            elif mark:
                start = here
                skipped = []
                for _ in range(int(re.search(r"words=(\d+)", mark)[1])):
                    skipped.append(here)
                    self.any[here] = here = self.state()
                for state in skipped or [start]:
                    self.free.setdefault(state, []).append(here)
            for word in words_of(plain):
                self.step[here][word] = here = self.state()
                if not optional:
                    mandatory.append(word)
        self.last = here
        self.rarest = max(mandatory, key=len)
        self.first = set().union(*(self.step[s] for s in self.reached({0})))

    def state(self) -> int:
        self.step.append({})
        return len(self.step) - 1

    def reached(self, states: set[int]) -> set[int]:
        """These states and those that optional regions lead to from them."""
        todo = list(states)
        while todo:
            for state in self.free.get(todo.pop(), ()):
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def accept(self, words: list[bytes], start: int) -> int:
        """Words in the longest accepted text from ``start`` on; 0 if there is none."""
        states, longest = self.reached({0}), 0
        for i in range(start, len(words)):
            word = words[i]
            states = self.reached({self.step[s][word] for s in states if word in self.step[s]}
                                  | {self.any[s] for s in states if s in self.any})
            if not states:
                break
            if self.last in states:
                longest = i + 1 - start
        return longest


class Scanner:
    def __init__(self, phrases: dict[str, str], notices: dict[str, str], openings: dict[str, str]):
        self.templates = [(label, Template(wording), "name") for wording, label in phrases.items()]
        self.templates += [(label, Template(wording), kind) for kind, source in (("notice", notices), ("opening", openings))
                           for label, wording in source.items()]

    def scan(self, text: str) -> tuple[int, list[dict]]:
        plain = text.encode().translate(WORD_BYTES)
        words = plain.split()
        near = [t for t in self.templates if t[1].rarest in plain]
        found = []
        if near:
            at: dict[bytes, list[int]] = {w: [] for _, t, _ in near for w in t.first}
            for i, word in enumerate(words):
                if word in at:
                    at[word].append(i)
            whole = set()  # where notices start: what begins there is more than an opening
            for label, template, kind in near:
                for start in sorted(i for w in template.first for i in at[w]):
                    if (kind != "opening" or start not in whole) and (n := template.accept(words, start)):
                        found.append({"label": label, "start": start, "words": n, "kind": kind})
                        if kind == "notice":
                            whole.add(start)
        return len(words), found


def license_matches(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                    openings: dict[str, str] = OPENINGS) -> DataFrame:
    """Each document's words and every place where a licence's name, notice or text stands.

    Returns doc_id, n_words and matches (label, start in words, length in words,
    kind: name, notice, or the opening of a text that goes on differently). Null and empty texts have no words and no matches;
    repeated rows give a row each; an empty table gives no rows.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, notices, openings)
        match = pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int32()), ("kind", pa.string())])
        for batch in batches:
            rows = [scanner.scan(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in rows], pa.int64()),
                 pa.array([found for _, found in rows], pa.list_(match))], ["doc_id", "n_words", "matches"])

    return texts(docs).mapInArrow(scan, SCHEMA)
