"""Benchmark items that occur in documents, also with some words changed.

Items and documents are compared as sequences of words.  A random walk (CGK
embedding) reads a window of words: at each step it notes the current word and
moves on or stays, as a random bit of that word says.  Two windows at a small
edit distance soon walk in step again after a difference, so their notes agree
at most steps.  Sampled notes therefore form a hash that near copies often
share; ``REPEATS`` walks with other random bits make it likely that one of them
does.  Windows are sized by the items and begin at a word that begins an item's
window.  Every match is verified by the exact edit distance.

With ``MAX_EDIT_SHARE`` of its words edited at random, an item of any length is
found in at least ``TARGET_RECALL`` of all cases; a copy without edits always.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.llm.text_arrays import mix, small_slices, word_hashes

# What the number of walks and the longest window are chosen for.
TARGET_RECALL = 0.9
REPEATS = 12
SAMPLED_STEPS = 2
# Two walks that meet a difference every few words seldom keep in step for longer.
MAX_WINDOW = 16
# Word insertions, deletions and replacements allowed, as a share of the item's words.
MAX_EDIT_SHARE = 0.25
# Fewer words identify no item.
MIN_WORDS = 5
# Bytes of items that every task holds at once; a larger benchmark is searched in blocks.
BLOCK_BYTES = 64 << 20


def edit_distance(item: np.ndarray, words: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some stretch of ``words``."""
    steps = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for word in item:
        changed = np.minimum(row[1:], row[:-1] - (words == word)) + 1
        row = np.concatenate([row[:1] + 1, changed])
        row = np.minimum.accumulate(row - steps) + steps
    return int(row.min())


def _walk(words: np.ndarray, at: np.ndarray, ends: np.ndarray, sampled: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The hash of the sampled notes of walks that begin ``at`` and see nothing from ``ends`` on."""
    at, key = at.copy(), words[at]
    for step in range(sampled.max() + 1):
        seen = np.where(at < ends, words[np.minimum(at, len(words) - 1)], np.uint64(0))
        if step in sampled:
            key = mix(key * np.uint64(3) + seen)
        at += (seen * bits[step] >> np.uint64(63)).astype(np.int64)
    return key


class _Items:
    """The hashes of all items' windows under each repetition."""

    def __init__(self, ids: list, texts: pa.Array):
        words, first = word_hashes(texts)
        self.words = words
        self.spans = [(i, a, b) for i, a, b in zip(ids, first[:-1].tolist(), first[1:].tolist()) if b - a >= MIN_WORDS]
        # the rarer a word is among the items, the more likely a window begins with it
        items_with = Counter(w for _, a, b in self.spans for w in set(words[a:b].tolist()))
        rng = np.random.default_rng(2)
        self.tables = []
        for size in sorted({self._size(a, b) for _, a, b in self.spans}):
            members = [k for k, (_, a, b) in enumerate(self.spans) if self._size(a, b) == size]
            for _ in range(REPEATS):
                bits = rng.integers(1, 2**63, 2 * size, dtype=np.uint64) | np.uint64(1)
                sampled = rng.choice(np.arange(1, 2 * size), min(SAMPLED_STEPS, 2 * size - 1), replace=False)
                begins = []
                for k in members:
                    _, a, b = self.spans[k]
                    half = words[a : b - size + 1]
                    draw = -np.log((mix(half ^ bits[0]) >> np.uint64(11)).astype(float) / 2**53 + 1e-18)
                    begins.append(a + int(np.argmin(draw * np.array([items_with[w] for w in half.tolist()], float) ** 2)))
                at = np.array(begins)
                keys = _walk(words, at, at + size, sampled, bits)
                order = np.argsort(keys, kind="stable")
                offsets = at - np.array([self.spans[k][1] for k in members])
                self.tables.append((size, bits, sampled, np.unique(words[at]), keys[order], np.array(members)[order], offsets[order]))
        self.first_words = np.unique(np.concatenate([t[3] for t in self.tables] or [np.zeros(0, np.uint64)]))
        self.begins = [np.isin(self.first_words, t[3]) for t in self.tables]

    @staticmethod
    def _size(start: int, end: int) -> int:
        """Words in an item's windows: the largest power of two in half of the item, up to ``MAX_WINDOW``."""
        return min(MAX_WINDOW, 1 << ((end - start + 1) // 2).bit_length() - 1)

    def find(self, words: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """(text, item) -> (fewest edits, first word) for all items found in texts whose words are given."""
        if not len(words) or not len(self.first_words):
            return {}
        place = np.searchsorted(self.first_words, words)
        place[place == len(self.first_words)] = 0
        hits = np.flatnonzero(self.first_words[place] == words)
        place, text = place[hits], np.searchsorted(first, hits, "right") - 1
        matches = set()
        for begins, (size, bits, sampled, _, keys, members, offsets) in zip(self.begins, self.tables):
            here = begins[place]
            at, of = hits[here], text[here]
            if not len(at):
                continue
            found = _walk(words, at, np.minimum(at + size, first[of + 1]), sampled, bits)
            low, high = np.searchsorted(keys, found, "left"), np.searchsorted(keys, found, "right")
            for i in np.flatnonzero(low < high):
                matches.update((int(of[i]), int(members[k]), int(at[i] - offsets[k])) for k in range(low[i], high[i]))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for of, k, start in sorted(matches):
            _, a, b = self.spans[k]
            allowed = int(MAX_EDIT_SHARE * (b - a))
            low, high = max(first[of], start - allowed), min(first[of + 1], start + (b - a) + allowed)
            edits = edit_distance(self.words[a:b], words[low:high])
            if edits <= allowed:
                best[of, k] = min(best.get((of, k), (edits, start)), (edits, max(start, int(first[of]))))
        return best


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The items in blocks that fit every task."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toArrow()
        texts = rows["text"].combine_chunks()
        yield benchmark.sparkSession.sparkContext.broadcast(_Items(rows["item_id"].to_pylist(), texts))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item that it contains: doc_id, item_id, start_word, edits.

    ``start_word`` is about where the item begins, counted from 0.  Null and empty
    texts contain nothing, and items of fewer than ``MIN_WORDS`` words are not
    looked for.  Rows that repeat a doc_id or item_id are reported one by one.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    found = None
    for items in _blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items: Broadcast = items) -> Iterator[pa.RecordBatch]:
            for part in small_slices(batches, "text"):
                words, first = word_hashes(part["text"])
                leaks = items.value.find(words, first)
                ids = part["doc_id"].take(pa.array([of for of, _ in leaks], pa.int64()))
                columns = [
                    ids,
                    pa.array([items.value.spans[k][0] for _, k in leaks], pa.int64()),
                    pa.array([start - int(first[of]) for (of, _), (_, start) in leaks.items()], pa.int64()),
                    pa.array([edits for edits, _ in leaks.values()], pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start_word", "edits"])

        part = rows.mapInArrow(search, "doc_id long, item_id long, start_word long, edits int")
        found = part if found is None else found.union(part)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no item of ``benchmark``, with all their columns."""
    for items in _blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], items: Broadcast = items) -> Iterator[pa.RecordBatch]:
            for part in small_slices(batches, "text"):
                leaking = np.zeros(len(part), bool)
                leaking[[of for of, _ in items.value.find(*word_hashes(part["text"]))]] = True
                yield part.filter(pa.array(~leaking))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
