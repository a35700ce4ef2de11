"""One deterministic automaton over bytes for many search rules.

Rule patterns are read with the parser of Python's own `re` module, turned into one
nondeterministic automaton that may start anywhere, and made deterministic by subset
construction. Equivalent states are merged, and bytes that all states treat alike share a
column, so a scan is one table lookup per byte whatever the number of rules.
"""

from __future__ import annotations

import re
from re import _constants as ops
from re import _parser as parser

import numpy as np

LANE = 512
FEW_LANES = 32


class _Builder:
    """States of a nondeterministic automaton: moves on byte sets, and free moves."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, items, start: int, any_case: bool) -> int:
        """Add a parsed pattern from `start` on; returns the state it ends in."""
        for op, arg in items:
            if op in (ops.LITERAL, ops.NOT_LITERAL, ops.IN, ops.ANY):
                end = self.state()
                self.moves[start].append((_bytes(op, arg, any_case), end))
                start = end
            elif op is ops.SUBPATTERN:
                start = self.add(arg[-1], start, any_case)
            elif op is ops.BRANCH:
                end = self.state()
                for option in arg[1]:
                    self.free[self.add(option, start, any_case)].append(end)
                start = end
            elif op is ops.MAX_REPEAT:
                low, high, item = arg
                for _ in range(low):
                    start = self.add(item, start, any_case)
                if high is ops.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(item, loop, any_case)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    for _ in range(high - low):
                        self.free[start].append(end)
                        start = self.add(item, start, any_case)
                    self.free[start].append(end)
                    start = end
            else:
                raise ValueError(f"patterns with {op} are not supported")
        return start

    def closure(self, states) -> frozenset:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def _bytes(op, arg, any_case: bool) -> frozenset:
    if op is ops.ANY:
        return frozenset(range(256)) - {10}
    negate, values = op is ops.NOT_LITERAL, set()
    for kind, value in ([(ops.LITERAL, arg)] if op in (ops.LITERAL, ops.NOT_LITERAL) else arg):
        if kind is ops.NEGATE:
            negate = True
        elif kind in (ops.LITERAL, ops.RANGE):
            low, high = (value, value) if kind is ops.LITERAL else value
            if high > 127:
                raise ValueError("patterns must be ASCII")
            values.update(range(low, high + 1))
        else:
            raise ValueError(f"character classes with {kind} are not supported")
    if any_case:
        values |= {ord(f(chr(v))) for v in values for f in (str.lower, str.upper)}
    return frozenset(range(256)) - values if negate else frozenset(values)


def _deterministic(patterns: list[tuple[str, bool]], anywhere: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(class of each byte, next state by state and class, rules accepted by state as bits)."""
    nfa = _Builder()
    start = nfa.state()
    accepts = {}
    for k, (pattern, any_case) in enumerate(patterns):
        first = nfa.state()
        nfa.free[start].append(first)
        accepts[nfa.add(parser.parse(pattern), first, any_case)] = 1 << k
    sets = list({chars for moves in nfa.moves for chars, _ in moves})
    kinds: dict[tuple, int] = {}
    classes = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], np.uint8)
    member = [int(np.flatnonzero(classes == c)[0]) for c in range(len(kinds))]
    root = nfa.closure([start])
    known, rows = {root: 0}, []
    for states in (queue := [root]):
        row = []
        for byte in member:
            moved = {end for s in states for chars, end in nfa.moves[s] if byte in chars}
            target = nfa.closure(moved) | root if anywhere else nfa.closure(moved)
            if target not in known:
                known[target] = len(known)
                queue.append(target)
            row.append(known[target])
        rows.append(row)
    bits = np.array([sum({accepts[s] for s in states if s in accepts}) for states in queue], np.int64)
    return classes, *_minimal(np.array(rows, np.int32), bits)


def _minimal(table: np.ndarray, accepted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input can tell apart; state 0 stays the first."""
    group = np.unique(accepted, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, first = np.unique(group, return_index=True)
    order = np.argsort(first)
    name = np.empty(len(first), np.int32)
    name[order] = np.arange(len(first))
    first = first[order]
    return name[group][table[first]].astype(np.int32), accepted[first]


class Automaton:
    """Finds the leftmost, longest, non-overlapping matches of several patterns in many texts.

    Patterns are (regular expression over ASCII, whether letters match in either case). They
    may use literals, classes, groups, alternatives and greedy repeats. Alternatives must not
    depend on order: where `re` prefers an earlier but shorter one, this takes the longest.
    """

    def __init__(self, patterns: list[tuple[str, bool]]):
        self.classes, self.table, self.accepted = _deterministic(patterns, anywhere=True)
        self.single = []
        for pattern in patterns:
            classes, table, accepted = _deterministic([pattern], anywhere=False)
            dead = (table == np.arange(len(table))[:, None]).all(axis=1) & (accepted == 0)
            self.single.append((classes.tolist(), table.tolist(), accepted.tolist(), next(iter(np.flatnonzero(dead).tolist()), -1)))
        # After these bytes no match can be under way, so texts may be cut behind them.
        self.resets = (self.table == 0).all(axis=0)[self.classes]
        self.rows, self.bits, self.codes, self.ends = (x.tolist() for x in (self.table, self.accepted, self.classes, self.resets))

    def _events(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of bytes at which a match could end, with the rules as bits."""
        resets = np.flatnonzero(self.resets[data])
        # Lanes of about equal length, each beginning behind a reset, advance side by side.
        cuts = resets[np.flatnonzero(np.diff(resets // LANE, prepend=0))] + 1
        starts = np.concatenate([[0], cuts])
        lengths = np.diff(np.concatenate([starts, [len(data)]]))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        width = self.table.shape[1]
        flat, codes = self.table.ravel() * width, self.classes[data]
        hit = np.repeat(self.accepted > 0, width)
        state = np.zeros(len(starts), np.int32)
        alive = len(lengths) - np.searchsorted(lengths[::-1], np.arange(int(lengths[0])), side="right")
        found = []
        for i, n in enumerate(alive.tolist()):
            if n <= FEW_LANES:  # long stretches without a reset are faster byte by byte
                found += [self._walk(codes, int(starts[k]) + i, int(starts[k] + lengths[k]), int(state[k]) // width) for k in range(n)]
                break
            at = starts[:n] + i
            state = flat[state[:n] + codes[at]]
            ends = hit[state]
            if ends.any():
                found.append((at[ends], self.accepted[state[ends] // width]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, rules = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(at)
        return at[order], rules[order]

    def _walk(self, codes: np.ndarray, start: int, end: int, state: int) -> tuple[np.ndarray, np.ndarray]:
        """The events of one stretch, from a given state on."""
        table, accepted, at, rules = self.rows, self.bits, [], []
        for i, code in enumerate(codes[start:end].tolist(), start):
            state = table[state][code]
            if accepted[state]:
                at.append(i)
                rules.append(accepted[state])
        return np.array(at, np.int64), np.array(rules, np.int64)

    def _next_end(self, rule: int, data: bytes, start: int) -> tuple[int, bool]:
        """The first place where a match of the rule that begins at or after start can end.

        Without one, the next reset, behind which the events hold again.
        """
        classes, table, accepted, state = self.codes, self.rows, self.bits, 0
        for i in range(start, len(data)):
            state = table[state][classes[data[i]]]
            if accepted[state] >> rule & 1:
                return i, True
            if self.ends[data[i]]:
                return i, False
        return len(data), False

    def _longest(self, rule: int, data: bytes, start: int) -> int:
        """End of the longest match of one rule that begins at start, or -1."""
        classes, table, accepted, dead = self.single[rule]
        state, end = 0, -1
        for i in range(start, len(data)):
            state = table[state][classes[data[i]]]
            if state == dead:
                break
            if accepted[state]:
                end = i + 1
        return end

    def matches(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """For each text, its matches as (rule, start, end) in bytes."""
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        separator = bytes([int(np.flatnonzero(self.resets)[0])])
        joined = separator.join(texts) + separator
        data = np.frombuffer(joined, np.uint8)
        bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
        at, rules = self._events(data)
        resets = np.flatnonzero(self.resets[data])
        for rule in range(len(self.single)):
            done = 0
            ends = at[rules >> rule & 1 > 0]
            stretch = np.concatenate([[0], resets + 1])[np.searchsorted(resets, ends)]
            for i, first in zip(ends.tolist(), stretch.tolist()):
                if i < done:
                    continue
                # An event may stem from a start inside the last match, so the search begins anew behind it.
                first = max(first, done)
                i, real = self._next_end(rule, joined, first)
                if not real:
                    done = i
                    continue
                for start in range(first, i + 1):
                    if (end := self._longest(rule, joined, start)) > i:
                        text = int(np.searchsorted(bounds, start, side="right")) - 1
                        out[text].append((rule, start - int(bounds[text]), end - int(bounds[text])))
                        done = end
                        break
        return out
