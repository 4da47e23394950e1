"""Find credentials in texts with one automaton for all rules.

Every text is read once, byte by byte, by a deterministic automaton that
combines all rules. It marks where a rule's match ends and where no match is
under way, so only the few bytes between those marks are read again, rule by
rule, to fix exact starts and ends. The body of a private key is read from
where its first line ends.

A null or empty text has no findings. Repeated rows give the same findings.
"""

from __future__ import annotations

import re
from functools import cached_property, lru_cache
from itertools import accumulate
from operator import getitem, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.llm.automaton import Automaton, compile_patterns
from rollcall.llm.hashing import batch_texts


class Rule(NamedTuple):
    """A match is ``head`` then ``tail``, as long as possible; it counts if the tail has ``least`` bytes or more.

    A match that counts goes on over ``body``, a plain expression for bytes.
    """

    kind: str
    head: str
    tail: str
    least: int = 1
    body: bytes = b""


def either_case(word: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


NAMES = "|".join(either_case(w) for w in ("password", "passwd", "secret", "token", "api_?key"))

# What follows the first line of a private key: its fields, its base64 lines and, if it is there, its last line. Nothing else
# belongs to a key, so a text that only names the first and the last line keeps what it says in between.
# Line breaks may be escaped and lines quoted or indented. A short piece belongs to the key only as the end of its last line.
_GAP = rb"""(?:\\+[nrt]|[\s"'`>#*|,;&\\]|[+-](?=[\s"'A-Za-z0-9+/]))*+"""
KEY_BODY = (
    rb"(?:" + _GAP + rb"(?:Proc-Type|DEK-Info): ?[A-Za-z0-9,-]+)*+"
    rb"(?:" + _GAP + rb"[A-Za-z0-9+/]{16,}+=*+)*+"
    rb"(?:(?<=[A-Za-z0-9+/=]{16})" + _GAP + rb"""[A-Za-z0-9+/]{1,15}+(?:=++|(?=\s*?(?:\n|\Z)|["'\\-])))?+"""
    rb"(?:" + _GAP + rb"-----END [A-Z ]*PRIVATE KEY-----)?+"
)

# The order settles which of two findings with the same start comes first.
RULES = (
    Rule("assign", rf"""({NAMES})["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 6),
    Rule("access", "AKIA", "[A-Z0-9]+", 16),
    Rule("hex", "", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "", 0, KEY_BODY),
    Rule("code_host", "gh[pousr]_", "[A-Za-z0-9]+", 36),
)

FINDINGS = "array<struct<kind:string,start:int,end:int>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _rows(a: Automaton, labels: np.ndarray) -> tuple:
    """States as nested lists: entry ``byte`` is the next state itself, entry 256 its label."""
    rows = [[None] * 257 for _ in range(len(a.steps))]
    for row, steps, label in zip(rows, a.steps.tolist(), labels.tolist(), strict=True):
        row[:256] = [rows[s] if s >= 0 else None for s in steps]
        row[256] = label
    return rows[0]


class Scanner:
    """Exact findings of a set of rules; the tables are built once and sent to the workers."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.all = compile_patterns([r.head + r.tail for r in rules], anywhere=True)
        self.single = [(compile_patterns([r.head + r.tail], False), compile_patterns([r.head], False)) for r in rules]
        self.labels, self.label_of = np.unique(self.all.accepts * 2 + self.all.idle, return_inverse=True)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_start", "_single_starts")}

    @cached_property
    def _start(self) -> list:
        return _rows(self.all, self.label_of)

    @cached_property
    def _single_starts(self) -> list:
        return [tuple(_rows(a, a.accepts) for a in pair) for pair in self.single]

    @staticmethod
    def _longest(row: list | None, text: bytes, at: int) -> int:
        end, n = -1, len(text)
        while row is not None:
            if row[256]:
                end = at
            if at == n:
                break
            row = row[text[at]]
            at += 1
        return end

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) in bytes, by start, then rule; no two of a rule overlap."""
        marks = np.frombuffer(bytes(map(itemgetter(256), accumulate(text, getitem, initial=self._start))), np.uint8)
        label = self.labels[marks]
        ends = np.flatnonzero(label > 1)
        if not len(ends):
            return []
        quiet = np.flatnonzero(label & 1)
        where = np.searchsorted(quiet, ends)
        found = []
        places, first = np.unique(where, return_index=True)
        for w, kinds in zip(places.tolist(), (np.bitwise_or.reduceat(label[ends], first) >> 1).tolist()):
            start = int(quiet[w - 1])
            stop = int(quiet[w]) if w < len(quiet) else len(text)
            for k, (whole, head) in enumerate(self._single_starts):
                at = start if kinds >> k & 1 else stop
                while at < stop:
                    end = self._longest(whole, text, at)
                    if end <= at:
                        at += 1
                        continue
                    if end - self._longest(head, text, at) >= self.rules[k].least:
                        if body := self.rules[k].body:
                            end = re.compile(body).match(text, end).end()
                        found.append((at, k, end))
                    at = end
        return sorted(found)

    def find_all(self, column: pa.Array) -> pa.Array:
        """Findings of every row, in characters."""
        data, offsets = batch_texts(column)
        counts, kinds, starts, ends = [0], [], [], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if found := self.find(data[a:b].tobytes()):
                characters = np.concatenate([[0], np.cumsum((data[a:b] & 0xC0) != 0x80)])
                at, kind, end = np.array(found).T
                starts.extend(characters[at])
                ends.extend(characters[end])
                kinds.extend(self.rules[k].kind for k in kind)
            counts.append(len(kinds))
        fields = [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_ARROW.value_type)))


@lru_cache(maxsize=4)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of (kind, start, end) in characters, end exclusive, by start, then order of the rules."""
    scanner = _scanner(rules)

    @F.arrow_udf(FINDINGS)
    def scan(column: pa.Array) -> pa.Array:
        return scanner.find_all(column)

    return scan(text)


def mask_secrets(text: Column, findings: Column) -> Column:
    """The text with every finding replaced by ``[kind]``; overlapping findings become one mask.

    ``findings`` must be those of ``text``. Null texts stay null.
    """
    state = "struct<text:string,at:int>"
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at")).cast(state)

    def step(done: Column, f: Column) -> Column:
        fresh = f["start"] >= done["at"]
        between = F.substring(text, done["at"] + 1, F.greatest(f["start"] - done["at"], F.lit(0)))
        mask = F.when(fresh, F.concat(between, F.lit("["), f["kind"], F.lit("]"))).otherwise(F.lit(""))
        return F.struct(F.concat(done["text"], mask).alias("text"), F.greatest(done["at"], f["end"]).alias("at")).cast(state)

    def finish(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(findings) > 0, F.aggregate(findings, begin, step, finish)).otherwise(text)
