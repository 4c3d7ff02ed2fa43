"""Language-model scores from a probabilistic suffix tree.

A text is read as the UTF-8 bytes of its words, a blank after each word and a
line feed at the end, so the probability of these symbols is that of the whole
token sequence.  Spark counts how often each byte follows each context of up to
``DEPTH`` bytes.  A context stays in the tree if its next-byte distribution
differs enough from that of the longest shorter context that stays, however rare
it is, so the tree grows with the corpus.  Every distribution is smoothed towards
that shorter one.  A byte is scored by the longest context in the tree that
precedes it.

No task holds the tree.  A window is a byte with its context, nearest byte first,
so windows with the same last bytes before them are neighbours when sorted, and
each such group is tested and smoothed by itself.  The probabilities are a table
that is joined to the distinct windows of every block of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.llm.frequent import most_frequent
from wxframe.llm.text_arrays import LOWER, hashes_of, small_slices, word_spans
from wxframe.session import materialize

DEPTH = 6
# Contexts of up to this many bytes are few in any corpus and are tested at once; longer ones by groups.
SHORT = 2
# Weight, in observations, of the shorter context's distribution.
PRIOR = 4.0
# Words whose counts are sent to every task; those of all others are joined.
FREQUENT_WORDS = 200_000
# Distinct windows or words that a task counts before it hands on their sums.
COUNTED = 4_000_000
# Bytes of text that a task holds as arrays of numbers at once.
SLICE_BYTES = 1 << 20
# Bytes of text whose distinct windows are looked up together.
BLOCK_BYTES = 32 << 20

_END, _BLANK = 10, 32
# stands for the end of a text among the hashes of words
END_HASH = np.uint64(0)


def _symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts one after the other, and the place of each text's line feed."""
    lengths = ends - starts
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # where each word begins: after the earlier words, their blanks and the line feeds of earlier texts
    at = np.concatenate([[0], np.cumsum(lengths + 1)])
    feeds = at[first[1:]] + np.arange(len(first) - 1)
    out = np.full(int(at[-1]) + len(feeds), _BLANK, np.uint8)
    out[feeds] = _END
    shift = at[:-1] + text_of - starts
    solid = np.arange(int(lengths.sum())) + np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    out[solid + np.repeat(shift, lengths)] = LOWER[data[solid]]
    return out, feeds


def _contexts(symbols: np.ndarray, feeds: np.ndarray) -> np.ndarray:
    """The ``DEPTH`` bytes before each symbol, the nearest first; nothing before the preceding line feed counts."""
    line = np.concatenate([np.full(DEPTH, _END, np.uint8), symbols]).astype(np.uint64)
    key = np.zeros(len(symbols), np.uint64)
    for k in range(1, DEPTH + 1):
        key = key << np.uint64(8) | line[DEPTH - k : len(line) - k]
    starts = np.concatenate([[0], feeds[:-1] + 1])
    for seen in range(1, DEPTH):  # bytes known at the first positions of a text
        at = starts[starts + seen - 1 <= feeds] + seen - 1
        key[at] &= np.uint64((1 << 8 * DEPTH) - (1 << 8 * (DEPTH - seen)))
    return key


def _windows(symbols: np.ndarray, feeds: np.ndarray) -> np.ndarray:
    """Each symbol, in the lowest byte, with its context above it."""
    return _contexts(symbols, feeds) << np.uint64(8) | symbols


class _Sums:
    """Sums by 64-bit key, handed on when there are too many keys."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.size += len(self.parts[-1][0])
        if self.size > COUNTED:
            self._join()

    def _join(self) -> None:
        if self.parts:
            keys, counts = (np.concatenate(x) for x in zip(*self.parts))
            keys, place = np.unique(keys, return_inverse=True)
            self.parts = [(keys, np.bincount(place, counts, len(keys)).astype(np.int64))]
            self.size = len(keys)

    def full(self) -> bool:
        return self.size > COUNTED // 2

    def rows(self, kind: int) -> Iterator[pa.RecordBatch]:
        self._join()
        for keys, counts in self.parts:
            for i in range(0, len(keys), 100_000):
                part = keys[i : i + 100_000].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), kind, np.int32)), pa.array(part), pa.array(counts[i : i + 100_000])], ["kind", "key", "n"])
        self.parts, self.size = [], 0


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial sums of words (kind 0) and of contexts with the next byte (kind 1)."""
    words, windows = sums = _Sums(), _Sums()
    for part in small_slices(batches, "text", SLICE_BYTES):
        data, starts, ends, first = word_spans(part["text"])
        symbols, feeds = _symbols(data, starts, ends, first)
        words.add(np.concatenate([hashes_of(data, starts, ends), np.full(len(feeds), END_HASH)]))
        windows.add(_windows(symbols, feeds))
        for kind, s in enumerate(sums):
            if s.full():
                yield from s.rows(kind)
    for kind, s in enumerate(sums):
        yield from s.rows(kind)


def refine(windows: np.ndarray, n: np.ndarray, chance: np.ndarray, price: float, lengths: range) -> np.ndarray:
    """The probability of each window's symbol after contexts of these lengths are tested, from short to long.

    ``chance`` is the probability by the shorter contexts.  All windows that share
    a context of the first length must be given together; ``n`` is 0 for those
    that the training texts do not contain.
    """
    for length in lengths if len(windows) else ():
        pairs = windows >> np.uint64(8 * (DEPTH - length + 1)) << np.uint64(8) | windows & np.uint64(255)
        pairs, first, place = np.unique(pairs, return_index=True, return_inverse=True)
        count, shorter = np.bincount(place, n, len(pairs)), chance[first]
        context = pairs >> np.uint64(8)
        starts = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
        sizes = np.diff(np.append(starts, len(pairs)))
        own = (PRIOR * shorter + count) / (np.repeat(np.add.reduceat(count, starts), sizes) + PRIOR)
        gain = np.add.reduceat(count * np.log(own / shorter) - price * (count > 0), starts)
        chance = np.where(np.repeat(gain > 0, sizes), own, shorter)[place]
    return chance


def _window_scores(windows: DataFrame) -> DataFrame:
    """key and log10 probability of all ``windows`` (key, n), each key once, its counts added up."""
    spark = windows.sparkSession
    low = 8 * (DEPTH - SHORT + 1)
    short = F.shiftleft(F.shiftright("key", low), low).bitwiseOR(F.col("key").bitwiseAND(F.lit(255)))
    # at most 256 ** (SHORT + 1) rows, whatever the corpus
    top = windows.groupBy(short.alias("key")).agg(F.sum("n").alias("n")).toArrow().sort_by("key")
    keys, n = top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()
    symbols = (keys & np.uint64(255)).astype(np.int64)
    total = np.bincount(symbols, n, 256)
    price = float(0.5 * np.log(max(total.sum(), 2)))  # of one more number in the model
    chance = refine(keys, n, ((total + 0.5) / (total.sum() + 128))[symbols], price, range(1, SHORT + 1))
    shared = spark.sparkContext.broadcast((keys, chance))
    group = 8 * (DEPTH - SHORT)

    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, chance = shared.value

        def scores(keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            at = np.searchsorted(top, keys >> np.uint64(low) << np.uint64(low) | keys & np.uint64(255))
            logs = np.log10(refine(keys, n, chance[at], price, range(SHORT + 1, DEPTH + 1)))
            for i in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(keys[i : i + 100_000].view(np.int64)), pa.array(logs[i : i + 100_000].astype(np.float32))], ["key", "log10"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        size, enough = 0, COUNTED // 8
        for batch in batches:
            held.append((batch["key"].to_numpy().view(np.uint64), batch["n"].to_numpy()))
            size += len(batch)
            if size > enough:
                keys, n = (np.concatenate(x) for x in zip(*held))
                # the last group may go on in the next batch
                cut = int(np.searchsorted(keys, keys[-1] >> np.uint64(group) << np.uint64(group)))
                yield from scores(keys[:cut], n[:cut])
                held, size = [(keys[cut:], n[cut:])], len(keys) - cut
                enough = max(COUNTED // 8, 2 * size)
        if held:
            yield from scores(*(np.concatenate(x) for x in zip(*held)))

    # dealt out by group before counts are added up, so that both need one shuffle
    grouped = windows.select(F.shiftright("key", group).alias("group"), "key", "n").repartition("group").groupBy("group", "key").agg(F.sum("n").alias("n"))
    return grouped.select("key", "n").sortWithinPartitions("key").mapInArrow(tested, "key long, log10 float")


def _block_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each block; a block that several tasks read can repeat some."""

    def rows(block: int, parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.unique(np.concatenate(parts)).view(np.int64)
        for i in range(0, len(keys), 100_000):
            some = keys[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), block)), pa.array(some)], ["block", "key"])

    current, parts = None, []
    for part in small_slices(batches, "text", SLICE_BYTES):
        blocks = part["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(part)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if parts and blocks[a] != current:
                yield from rows(current, parts)
                parts = []
            current = blocks[a]
            data, starts, ends, first = word_spans(part["text"].slice(a, b - a))
            parts.append(np.unique(_windows(*_symbols(data, starts, ends, first))))
            if len(parts) == 8:
                parts = [np.unique(np.concatenate(parts))]
    if parts:
        yield from rows(current, parts)


def _block_scores(texts: pa.Table, scores: pa.Table) -> pa.Table:
    """row and log10 probability of the texts of one block, given those of its windows."""
    keys = scores["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, logs = keys[order], scores["log10"].to_numpy()[order]
    sums = []
    for part in small_slices(texts.to_batches(), "text", SLICE_BYTES):
        symbols, feeds = _symbols(*word_spans(part["text"]))
        found = logs[np.searchsorted(keys, _windows(symbols, feeds))]
        sums.append(np.add.reduceat(found.astype(np.float64), np.concatenate([[0], feeds[:-1] + 1])))
    return pa.table({"row": texts["row"], "score": np.concatenate(sums)})


def _tree_scores(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """row and log10 probability of all ``texts`` (row, block, text) by the tree of the counted windows."""
    spark = texts.sparkSession
    wanted = materialize(texts.select("block", "text").mapInArrow(_block_windows, "block long, key long"), spark, "block-windows")
    scores = _window_scores(counts.union(wanted.select("key", F.lit(0).cast("long"))))
    found = wanted.join(scores, "key").select("block", "key", "log10")
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_block_scores, "row long, score double")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` by what ``training`` teaches.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in
    the training texts), train_tokens, base_score (log10 probability by smoothed
    single-token shares) and score (log10 probability by the suffix tree).  A
    null text counts as empty: its only token is the end.  Words are runs of
    anything but ASCII white space, with A-Z lower-cased, and are told apart by
    64-bit hashes.  Rows that repeat a doc_id are scored one by one.
    """
    spark = docs.sparkSession
    counts = training.select(F.col("text").cast("string").alias("text")).mapInArrow(_counted, "kind int, key long, n long")
    counts = materialize(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), spark, "token-counts")
    words = counts.where("kind = 0").select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    common = most_frequent(words, "n", FREQUENT_WORDS).toArrow().to_pandas()
    keys = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((keys[order], np.log10(common["n"].to_numpy()[order] + 0.5)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs = shared.value
        block, size = 0, BLOCK_BYTES
        for part in small_slices(batches, "text", SLICE_BYTES):
            if size >= BLOCK_BYTES:  # a block is named after its first row
                block, size = part["row"][0].as_py(), 0
            data, starts, ends, first = word_spans(part["text"])
            size += len(data)
            # every text's words, then its end
            hashes = np.insert(hashes_of(data, starts, ends), first[1:], END_HASH)
            first = first + np.arange(len(first))
            place = np.searchsorted(keys, hashes)
            place[place == len(keys)] = 0
            known = keys[place] == hashes if len(keys) else np.zeros(len(hashes), bool)
            sums = np.add.reduceat(np.where(known, logs[place] if len(keys) else 0.0, 0.0), first[:-1])
            rest_ends = np.concatenate([[0], np.cumsum(~known)])[first]
            rest = pa.ListArray.from_arrays(pa.array(rest_ends, pa.int32()), pa.array(hashes[~known].view(np.int64)))
            columns = [np.diff(first), np.add.reduceat(known.astype(np.int64), first[:-1]), sums, np.full(len(part), block)]
            yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], *map(pa.array, columns), rest, part["text"]], ["row", "doc_id", "n_tokens", "known", "logs", "block", "rest", "text"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    schema = "row long, doc_id long, n_tokens long, known long, logs double, block long, rest array<long>, text string"
    rows = materialize(rows.mapInArrow(scored, schema), spark, "text-scores")
    scores = _tree_scores(rows.select("row", "block", "text"), counts.where("kind = 1").select("key", "n"))

    # words outside the list each hold a small share of the corpus, so none is a hot key
    others = rows.select("row", F.explode("rest").alias("key")).join(words, "key")
    others = others.groupBy("row").agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 0.5)).alias("more_logs"))
    known = F.col("known") + F.coalesce("more_known", F.lit(0))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + (F.col("n_tokens") - known) * float(np.log10(0.5))
    return rows.join(others, "row", "left").join(scores, "row").select(
        "doc_id",
        "n_tokens",
        known.cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"),
        "score",
    )
