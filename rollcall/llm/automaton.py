"""Byte automata: rule patterns compiled to one minimal deterministic table.

Patterns use literals, ``[classes]``, groups, ``|``, ``? * + {m} {m,}`` and
``\\xHH``. They are read into a nondeterministic automaton, made
deterministic by subset construction over classes of equivalent bytes, and
minimised by partition refinement. The result is a transition array of 256
columns with a label per state.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Automaton(NamedTuple):
    """``steps[state, byte]`` is the next state, -1 is none; state 0 is the start.

    ``accepts`` has a bit for each pattern that matches up to here; ``idle``
    tells that no match is under way.
    """

    steps: np.ndarray
    accepts: np.ndarray
    idle: np.ndarray


class _Nfa:
    def __init__(self) -> None:
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def node(self) -> int:
        self.moves.append(None)
        self.free.append([])
        return len(self.moves) - 1

    def closure(self, nodes: set[int]) -> frozenset[int]:
        seen, todo = set(nodes), list(nodes)
        while todo:
            for n in self.free[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return frozenset(seen)


class _Reader:
    """Builds the part of the automaton that a pattern describes, from a node to a node."""

    def __init__(self, nfa: _Nfa, pattern: str):
        self.nfa, self.text, self.at = nfa, pattern, 0

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self, start: int) -> int:
        end = self.nfa.node()
        while True:
            self.nfa.free[self.sequence(start)].append(end)
            if self.peek() != "|":
                return end
            self.take()

    def sequence(self, start: int) -> int:
        while self.peek() and self.peek() not in "|)":
            begin = self.at
            end = self.item(start)
            least, most = self.repeats()
            after = self.at
            for _ in range(least - 1):
                start, end = end, self.again(begin, end)
            if most is None:  # one more round from the end of the last
                loop = self.again(begin, end if least else start)
                self.nfa.free[loop].append(end if least else start)
                end = end if least else start
            elif least == 0:
                self.nfa.free[start].append(end)
            self.at = after
            start = end
        return start

    def again(self, begin: int, start: int) -> int:
        self.at = begin
        return self.item(start)

    def repeats(self) -> tuple[int, int | None]:
        mark = self.peek()
        if mark and mark in "?*+":
            self.take()
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[mark]
        if mark != "{":
            return 1, 1
        low, comma, _ = self.text[self.at + 1 : (close := self.text.index("}", self.at))].partition(",")
        self.at = close + 1
        return int(low), None if comma else int(low)

    def item(self, start: int) -> int:
        c = self.take()
        if c == "(":
            end = self.choice(start)
            self.take()
            return end
        if c == "[":
            members: set[int] = set()
            while self.peek() != "]":
                low = high = self.byte(self.take())
                if self.peek() == "-" and self.text[self.at + 1] != "]":
                    self.take()
                    high = self.byte(self.take())
                members.update(range(low, high + 1))
            self.take()
        else:
            members = {self.byte(c)}
        source, end = self.nfa.node(), self.nfa.node()
        self.nfa.free[start].append(source)
        self.nfa.moves[source] = (frozenset(members), end)
        return end

    def byte(self, c: str) -> int:
        if c != "\\":
            return ord(c)
        if self.peek() == "x":
            self.at += 3
            return int(self.text[self.at - 2 : self.at], 16)
        return ord(self.take())


def compile_patterns(patterns: list[str], anywhere: bool) -> Automaton:
    """One automaton for all ``patterns``; with ``anywhere`` a match may start at every byte."""
    nfa = _Nfa()
    start = nfa.node()
    ends = []
    for pattern in patterns:
        first = nfa.node()
        nfa.free[start].append(first)
        ends.append(_Reader(nfa, pattern).choice(first))

    kinds = np.zeros(256, np.int64)
    for move in nfa.moves:
        if move:
            inside = np.isin(np.arange(256), list(move[0]))
            kinds = np.unique(kinds * 2 + inside, return_inverse=True)[1]
    samples = [int(np.flatnonzero(kinds == k)[0]) for k in range(kinds.max() + 1)]

    first_set = nfa.closure({start})
    ids, todo, table = {first_set: 0}, [first_set], []
    while len(table) < len(todo):
        nodes = todo[len(table)]
        moves = [nfa.moves[n] for n in nodes if nfa.moves[n]]
        row = []
        for byte in samples:
            reached = {end for members, end in moves if byte in members} | ({start} if anywhere else set())
            target = nfa.closure(reached)
            if not target:
                row.append(-1)
                continue
            if target not in ids:
                ids[target] = len(todo)
                todo.append(target)
            row.append(ids[target])
        table.append(row)
    steps = np.array(table)
    accepts = np.array([sum(1 << k for k, end in enumerate(ends) if end in nodes) for nodes in todo])
    idle = np.array([nodes == first_set for nodes in todo])
    return _minimise(steps, accepts, idle, kinds)


def _minimise(steps: np.ndarray, accepts: np.ndarray, idle: np.ndarray, kinds: np.ndarray) -> Automaton:
    """Merge states that no input tells apart, then widen the columns to all 256 bytes."""
    group = np.unique(accepts * 2 + idle, return_inverse=True)[1]
    while True:
        after = np.where(steps < 0, -1, group[steps])
        refined = np.unique(np.column_stack([group, after]), axis=0, return_inverse=True)[1].ravel()
        if refined.max() == group.max():
            break
        group = refined
    order = np.full(group.max() + 1, -1)
    order[group[0]] = 0
    rest = [g for g in range(len(order)) if g != group[0]]
    order[rest] = np.arange(1, len(order))
    state = order[group]
    one_of_each = np.zeros(len(order), np.int64)
    one_of_each[state] = np.arange(len(state))
    small = steps[one_of_each]
    small = np.where(small < 0, -1, state[small])
    return Automaton(small[:, kinds].astype(np.int32), accepts[one_of_each], idle[one_of_each])
