"""A minimal acyclic transducer from words to numbers, kept in flat arrays.

Words that end alike share the states of their endings, as in a minimal
automaton.  Every transition carries a number, and the numbers along a word's
path add up to the word's place in the sorted list; a table beside the
automaton then gives that word's ids.  All arrays lie in one file that readers
map into memory, so several Python processes of one machine share its pages.
Look-ups run for a whole array of words at once, one byte position after the
other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

_ARRAYS = (("edges", np.int32), ("first", np.int32), ("symbols", np.uint8), ("targets", np.int32), ("skipped", np.int32), ("final", np.uint8), ("starts", np.int32), ("ids", np.int32))


@dataclass
class _State:
    edges: list[tuple[int, int]]  # (byte, number of the next state)
    final: bool = False


def _minimal_states(words: Sequence[bytes]) -> list[_State]:
    """States of the minimal automaton of sorted distinct ``words``; every state follows those it leads to."""
    states: list[_State] = []
    known: dict[tuple, int] = {}

    def close(state: _State) -> int:
        key = (state.final, *state.edges)
        if key not in known:
            known[key] = len(states)
            states.append(state)
        return known[key]

    path = [_State([])]  # open states along the last word
    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        while len(path) > shared + 1:
            done = close(path.pop())
            path[-1].edges.append((last[len(path) - 1], done))
        path.extend(_State([]) for _ in word[shared:])
        path[-1].final = True
        last = word
    while len(path) > 1:
        done = close(path.pop())
        path[-1].edges.append((last[len(path) - 1], done))
    close(path[0])
    return states


class WordTransducer:
    """Look-up of words in a compiled lexicon."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._a = arrays
        self._root = len(arrays["final"]) - 1

    @staticmethod
    def compile(lexicon: Mapping[bytes, Sequence[int]]) -> WordTransducer:
        """Build the transducer of non-empty words and their id lists."""
        words = sorted(lexicon)
        states = _minimal_states(words)
        below = np.zeros(len(states), np.int64)  # words that can be completed from each state
        first, symbols, targets, skipped = [0], [], [], []
        for number, state in enumerate(states):
            passed = int(state.final)
            for symbol, target in state.edges:
                symbols.append(symbol)
                targets.append(target)
                skipped.append(passed)
                passed += below[target]
            below[number] = passed
            first.append(len(symbols))
        lengths = [len(lexicon[w]) for w in words]
        values = {
            "first": first,
            "symbols": symbols,
            "targets": targets,
            "skipped": skipped,
            "final": [s.final for s in states],
            "starts": np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]),
            "ids": [i for w in words for i in lexicon[w]],
        }
        arrays = {name: np.asarray(values[name], kind) for name, kind in _ARRAYS if name in values}
        # one row of 256 edge numbers for the states with many edges would be sparse: a single sorted key serves all
        state_of = np.repeat(np.arange(len(states)), np.diff(arrays["first"]))
        arrays["edges"] = (state_of * 256 + arrays["symbols"]).astype(np.int32)
        return WordTransducer(arrays)

    def save(self, path: str) -> None:
        """Write all arrays to one file: their sizes, then their contents."""
        with open(path, "wb") as out:
            out.write(np.array([len(self._a[name]) for name, _ in _ARRAYS], np.int64).tobytes())
            for name, kind in _ARRAYS:
                data = np.asarray(self._a[name], kind).tobytes()
                out.write(data + bytes(-len(data) % 8))

    @staticmethod
    def load(path: str) -> WordTransducer:
        """Map a saved transducer into memory."""
        data = np.memmap(path, np.uint8, "r")
        at = 8 * len(_ARRAYS)
        sizes = data[:at].view(np.int64)
        arrays = {}
        for (name, kind), n in zip(_ARRAYS, sizes):
            width = int(n) * np.dtype(kind).itemsize
            arrays[name] = data[at : at + width].view(kind)
            at += width + -width % 8
        return WordTransducer(arrays)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word ``data[start:end]`` in the sorted lexicon, or -1."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self._a["edges"]):
            return found
        edges, targets, skipped, final = (self._a[k] for k in ("edges", "targets", "skipped", "final"))
        live = np.flatnonzero(ends > starts)
        at, stop = starts[live], ends[live]
        state, place = np.full(len(live), self._root), np.zeros(len(live), np.int64)
        while len(live):
            wanted = state * 256 + data[at]
            edge = np.searchsorted(edges, wanted.astype(np.int32))
            edge[edge == len(edges)] = 0
            ok = edges[edge] == wanted
            live, at, stop, edge = live[ok], at[ok] + 1, stop[ok], edge[ok]
            state, place = targets[edge].astype(np.int64), place[ok] + skipped[edge]
            over = at == stop
            hit = over & (final[state] > 0)
            found[live[hit]] = place[hit]
            live, at, stop, state, place = (x[~over] for x in (live, at, stop, state, place))
        return found

    def packed(self, place: int) -> bytes:
        """The ids of the word at a place that :meth:`find` gave, as little-endian 32-bit integers."""
        return self._a["ids"][self._a["starts"][place] : self._a["starts"][place + 1]].astype("<i4").tobytes()
