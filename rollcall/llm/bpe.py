"""Byte-level BPE: texts to token ids and back.

A text is cut by the split pattern and each piece is encoded on its own. The
bytes of a piece are read as Latin-1 characters, so an Aho-Corasick automaton
over the vocabulary finds the longest token at every byte in one pass. The
encoder walks from longest match to longest match. It steps back to a shorter
token where two neighbours could not have come out of the merges side by side.
No byte boundary is tried again once it has failed, so the time grows with
the length of the piece.

A null text is encoded like an empty one: no tokens, decoded to no bytes.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split of texts into pieces that the published vocabularies were built with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Short pieces and token pairs whose answers a worker keeps; beyond it, it starts afresh.
MEMORY = 500_000


def characters(*kinds: str) -> str:
    """The inside of a regular expression class: all characters below U+10000 of these Unicode categories."""
    codes = [c for c in range(0x10000) if unicodedata.category(chr(c))[0] in kinds]
    firsts = [c for c, before in zip(codes, [-2, *codes]) if c != before + 1]
    lasts = [c for c, after in zip(codes, [*codes[1:], -1]) if c != after - 1]
    return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in zip(firsts, lasts, strict=True))


@lru_cache
def narrow_split() -> re.Pattern:
    """The split pattern for texts without characters above U+FFFF, which the standard library matches faster."""
    letters, numbers = characters("L"), characters("N")
    spaces = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(
        f" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


class Memory(dict):
    """Answers so far; a new question is worked out on first use."""

    def __init__(self, answer) -> None:
        self.answer = answer

    def __missing__(self, question):
        answer = self.answer(question)
        if len(question) <= 64:
            if len(self) >= MEMORY:
                self.clear()
            self[question] = answer
        return answer


class Tokenizer:
    """A vocabulary of byte strings whose ids are also the order of the merges."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Read lines of ``base64-token id``; the ids must be 0, 1, 2 and so on."""
        with open(path, "rb") as lines:
            ranks = dict(reversed(line.split()) for line in lines if line.strip())
        return cls([base64.b64decode(ranks[b"%d" % k]) for k in range(len(ranks))])

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens}

    @cached_property
    def ids(self) -> dict[bytes, int]:
        return {token: k for k, token in enumerate(self.tokens)}

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        # Links are tried in the order they were made: common first bytes come from the early long tokens.
        for k in sorted(range(len(self.tokens)), key=lambda k: (len(self.tokens[k]) == 1, k)):
            found.add_word(self.tokens[k].decode("latin-1"), k)
        found.make_automaton()
        return found

    @cached_property
    def shorter(self) -> dict[int, int]:
        """Per token, the longest other token that it begins with."""
        out = {}
        for k, token in enumerate(self.tokens):
            for end in range(len(token) - 1, 0, -1):
                if (prefix := self.ids.get(token[:end])) is not None:
                    out[k] = prefix
                    break
        return out

    @cached_property
    def halves(self) -> dict[int, tuple[int, int]]:
        """Per token of several bytes, the two tokens whose merge makes it."""
        out = {}
        for k, token in enumerate(self.tokens):
            if len(token) > 1:
                parts = [self.ids[token[i : i + 1]] for i in range(len(token))]
                while len(parts) > 2:
                    pairs = [self.ids.get(self.tokens[a] + self.tokens[b], k) for a, b in zip(parts, parts[1:])]
                    best = min(pairs)
                    if best == k:
                        break
                    at = pairs.index(best)
                    parts[at : at + 2] = [best]
                if len(parts) == 2:
                    out[k] = (parts[0], parts[1])
        return out

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        return {pair: k for k, pair in self.halves.items()}

    @cached_property
    def neighbours(self) -> Memory:
        """Whether the merges can leave two tokens side by side, by pair."""
        return Memory(self._compatible)

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Undo the merges of both tokens, latest first.

        If at some point the two parts that touch would have merged before
        the merge that was just undone, the pair cannot stand.
        """
        left, right = pair
        halves, merges = self.halves, self.merges
        # The merge undone last, and whether a merge of the same rank at the border came before it.
        undone, border_first = len(self.tokens), True
        while True:
            joined = merges.get((left, right))
            if joined is not None and (joined < undone or joined == undone and border_first):
                return False
            can_left, can_right = left in halves, right in halves
            if can_left and (left > right or not can_right):
                undone, border_first = left, False  # equal ranks merge from the left, so the left part goes first
                left = halves[left][1]
            elif can_right:
                undone, border_first = right, True
                right = halves[right][0]
            else:
                return True

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if (whole := self.ids.get(data)) is not None:
            return (whole,)
        n = len(data)
        sizes, shorter, neighbours = self.sizes, self.shorter, self.neighbours
        longest = [0] * n
        for last, token in self.matcher.iter(data.decode("latin-1")):
            longest[last + 1 - sizes[token]] = token  # matches come by their end, so the longest is written last
        open_ends = bytearray(b"\x01") * (n + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < n:
            while token is not None:
                end = at + sizes[token]
                if open_ends[end] and (not out or neighbours[out[-1], token]):
                    break
                token = shorter.get(token)
            if token is None:  # nothing fits here: this boundary is no part of the answer
                open_ends[at] = 0
                last = out.pop()
                at -= sizes[last]
                token = shorter.get(last)
                continue
            out.append(token)
            at = end
            token = longest[at] if at < n else None
        return tuple(out)

    @cached_property
    def sizes(self) -> list[int]:
        return [len(t) for t in self.tokens]

    @cached_property
    def pieces(self) -> Memory:
        return Memory(self.encode_piece)

    @cached_property
    def _wide_split(self) -> regex.Pattern:
        return regex.compile(SPLIT)

    def encode(self, text: str) -> np.ndarray:
        narrow = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        found = (narrow_split() if narrow else self._wide_split).findall(text)
        return np.fromiter(chain.from_iterable(map(self.pieces.__getitem__, found)), np.int32)

    @cached_property
    def _flat(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = np.array(self.sizes)
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.cumsum(size) - size, size

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the tokens, one after another."""
        data, first, size = self._flat
        lengths = size[ids]
        shift = np.repeat(first[ids] - (np.cumsum(lengths) - lengths), lengths)
        return data[shift + np.arange(len(shift))]


def encode_text(text: Column, tokenizer: Tokenizer) -> Column:
    """Token ids of every text as an array of int."""

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        rows = [tokenizer.encode(text.as_py() or "") for text in column]
        offsets = np.cumsum([0, *map(len, rows)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)])))

    # Spark repeats a deterministic function for each use of its result; encoding is worth doing once.
    return encode.asNondeterministic()(text)


def decode_tokens(ids: Column, tokenizer: Tokenizer) -> Column:
    """The bytes that token ids stand for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        flat = column.flatten().to_numpy(zero_copy_only=False)
        counts = column.value_lengths().fill_null(0).to_numpy()
        bounds = np.cumsum([0, *counts])
        return pa.array([tokenizer.decode(flat[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())

    return decode(ids)
