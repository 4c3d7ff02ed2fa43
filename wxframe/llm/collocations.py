"""Collocations: word sequences that stand together more often than their parts apart.

Phrases are found in parts of the corpus first.  The corpus is dealt into
``PARTS`` parts, each of which is mined completely at its share of the support:
a phrase with ``min_count`` occurrences has at least ``min_count / PARTS`` in
some part.  What a part withholds is bounded too, so the counts of the parts
also tell which of these phrases can't reach the support.  The rest of them, the
candidates, are then counted exactly over the whole corpus.

Longer phrases are mined after shorter ones and only where all their shorter
parts are candidates.  Tasks recognise candidates by a bitmap of ``FILTER_BITS``
positions, whose size doesn't depend on the corpus; a phrase that shares the bit
of a candidate is counted in vain but never reported.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.llm.text_arrays import hashes_of, mix, pack, small_slices, text_bytes, unpack
from wxframe.session import materialize

PARTS = 15
FILTER_BITS = 1 << 27
# Hashes of phrases are counted by ranges, one for each value of their first bits.
RANGE_BITS = 11
MAX_WORDS = 4
TOP = 2000
# a phrase gives way to a longer one that makes up this share of its occurrences
CONTAINED_PCT = 80
SCORE_SCALE = 2_000_000

_SLICE = 8 << 20
_BREAK = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
_GAP = _BREAK | np.isin(np.arange(256), [9, 32])


class _Phrases:
    """The words of some texts and the phrases that they form within pieces of text."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, texts_at = text_bytes(batch["text"])
        solid = np.concatenate([[False], ~_GAP[self.data], [False]])
        cut = np.zeros(len(self.data) + 1, bool)
        cut[texts_at] = True  # a word also ends where its text ends
        self.starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
        self.ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
        self.text = np.searchsorted(texts_at, self.starts, "right") - 1
        langs = batch["lang"].fill_null("und").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = langs.indices.to_numpy()[self.text]
        breaks = np.searchsorted(np.flatnonzero(_BREAK[self.data]), self.starts)
        self.joined = (np.diff(breaks) == 0) & (np.diff(self.text) == 0)
        seeds = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in self.langs]
        self.words = mix(hashes_of(self.data, self.starts, self.ends) + np.array(seeds, np.uint64)[self.lang])

    def of_length(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every phrase of ``size`` words."""
        count = max(0, len(self.words) - size + 1)
        whole = np.ones(count, bool)
        total = np.full(count, size, np.uint64)
        for k in range(size):
            total = mix(total + self.words[k : k + count])
            if k:
                whole &= self.joined[k - 1 : k - 1 + count]
        at = np.flatnonzero(whole)
        return at, total[at]

    def text_of(self, word: int, size: int) -> str:
        """The phrase of ``size`` words from ``word`` on, A-Z lower-cased and joined by blanks."""
        words = [self.data[self.starts[i] : self.ends[i]].tobytes().lower() for i in range(word, word + size)]
        return b" ".join(words).decode()


def _listed(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _hopeful(phrases: _Phrases, size: int, bits: dict[int, Broadcast]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of ``size`` words all of whose parts of the longest size in ``bits`` below it are candidates."""
    at, hashes = phrases.of_length(size)
    part = max((s for s in bits if s < size), default=None)
    if part is None:
        return at, hashes
    good = np.zeros(len(phrases.words), bool)
    places, parts = phrases.of_length(part)
    good[places[_listed(bits[part].value, parts)]] = True
    keep = np.logical_and.reduce([good[at + k] for k in range(size - part + 1)])
    return at[keep], hashes[keep]


def _packed_counts(size: int, part: int, hashes: np.ndarray) -> pa.RecordBatch:
    """How often each hash occurs, in a row for each range of hashes: sorted, they are written as small differences."""
    found, counts = np.unique(hashes, return_counts=True)
    ranges, starts = np.unique(found >> np.uint32(32 - RANGE_BITS), return_index=True)
    steps = np.diff(found, prepend=np.uint32(0))
    steps[starts] = found[starts]
    cuts = [*starts.tolist(), len(found)]
    packed = [[pack(x[a:b]) for a, b in zip(cuts, cuts[1:])] for x in (steps, counts.astype(np.uint32))]
    columns = [np.full(len(ranges), size, np.int32), ranges.astype(np.int32), np.full(len(ranges), part, np.int32)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), *[pa.array(x, pa.binary()) for x in packed]], ["size", "range", "part", "steps", "counts"])


def _candidates(rows: pa.Table, min_count: int) -> pa.Table:
    """The phrases of one range of hashes that can reach the support, given what each part of the corpus has of them."""
    local = -(-min_count // PARTS)
    hashes = [np.cumsum(unpack(x, np.uint32), dtype=np.uint32) for x in rows["steps"].to_pylist()]
    counts = np.concatenate([unpack(x, np.uint32) for x in rows["counts"].to_pylist()])
    parts = np.repeat(rows["part"].to_numpy(), [len(x) for x in hashes]).astype(np.uint64)
    keys, place = np.unique(np.concatenate(hashes).astype(np.uint64) * np.uint64(PARTS) + parts, return_inverse=True)
    sums = np.bincount(place, counts)
    mined = sums >= local
    phrases, place, seen = np.unique(keys[mined] // np.uint64(PARTS), return_inverse=True, return_counts=True)
    most = np.bincount(place, sums[mined], len(phrases)) + (PARTS - seen) * (local - 1)
    hopeful = phrases[most >= min_count].astype(np.uint32).view(np.int32)
    return pa.table({"size": pa.array(np.full(len(hopeful), rows["size"][0].as_py(), np.int32)), "phrase": pa.array(hopeful)})


def _mine(docs: DataFrame, sizes: list[int], bits: dict[int, Broadcast], min_count: int) -> None:
    """Add to ``bits`` the candidates of the given numbers of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() % PARTS
        for batch in small_slices(batches, "text", _SLICE):
            phrases = _Phrases(batch)
            for size in sizes:
                # half of the hash is enough: phrases that share it are counted together, so none is missed
                yield _packed_counts(size, part, _hopeful(phrases, size, bits)[1].astype(np.uint32))

    counted = docs.mapInArrow(count, "size int, range int, part int, steps binary, counts binary")
    candidates = counted.groupBy("size", "range").applyInArrow(lambda rows: _candidates(rows, min_count), "size int, phrase int")
    # the same place as in the tasks; Spark counts the places of a bitmap from 1
    bit = F.col("phrase").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    maps = candidates.groupBy("size", F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    filters = {size: np.zeros(FILTER_BITS // 8, np.uint8) for size in sizes}
    for row in maps.collect():
        start = (row["bucket"] - 1) * len(row["bits"])
        filters[row["size"]][start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    for size in sizes:
        bits[size] = docs.sparkSession.sparkContext.broadcast(filters[size])


def frequent_phrases(docs: DataFrame, min_count: int = 30) -> DataFrame:
    """Every phrase of up to four words with at least ``min_count`` occurrences: lang, size, phrase, n.

    The row of size 0 holds the number of words of a language.
    """
    docs = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    bits: dict[int, Broadcast] = {}
    for sizes in ([1], [2], [3, 4]):
        _mine(docs, sizes, bits, min_count)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "text", _SLICE):
            phrases = _Phrases(batch)
            totals = np.bincount(phrases.lang, minlength=len(phrases.langs))
            yield _counted(phrases.langs, 0, [""] * len(totals), totals)
            for size in range(1, MAX_WORDS + 1):
                at, hashes = phrases.of_length(size)
                listed = _listed(bits[size].value, hashes)
                _, first, counts = np.unique(hashes[listed], return_index=True, return_counts=True)
                at = at[listed][first]
                yield _counted([phrases.langs[i] for i in phrases.lang[at]], size, [phrases.text_of(i, size) for i in at], counts)

    counts = docs.mapInArrow(count, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) | (F.col("size") == 0))


def _counted(langs: list[str], size: int, phrases: list[str], counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(langs, pa.string()), pa.array(np.full(len(langs), size, np.int32)), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "n"])


def collocations(docs: DataFrame, min_count: int = 30, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of two to four words with ``a`` occurrences is cut in two where that
    scores lowest; the parts occur ``l`` and ``r`` times and the score is
    2000000 * a / (l + r), rounded down.  Phrases that mostly occur within one
    longer phrase are left out.  ``n`` is the number of words of the language.
    Texts without language form the language ``und``; null and empty texts have
    no words; repeated documents count each time; other columns are not read.
    """
    counts = materialize(frequent_phrases(docs, min_count), docs.sparkSession, "phrase-counts")
    words = F.split("phrase", " ")

    def stretch(start: int, size) -> F.Column:
        return F.array_join(F.slice(words, start, size), " ")

    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    cuts = F.array(*[F.struct(F.lit(k).alias("cut"), stretch(1, k).alias("left"), stretch(k + 1, MAX_WORDS).alias("right")) for k in range(1, MAX_WORDS)])
    cut = phrases.select("lang", "phrase", "a", F.explode(F.filter(cuts, lambda c: c["cut"] < F.col("size"))).alias("c")).select("lang", "phrase", "a", "c.*")
    parts = counts.where("size > 0")
    cut = cut.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCORE_SCALE} div (l + r)")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = [(start, size) for size in range(2, MAX_WORDS) for start in range(1, MAX_WORDS - size + 2)]
    within = F.array(*[F.when(F.col("size") >= start + size - 1, F.when(F.col("size") > size, stretch(start, size))) for start, size in inner])
    longer = phrases.select("lang", F.explode(within).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longest").isNull() | (F.col("longest") * 100 < F.col("a") * CONTAINED_PCT))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "best.score")
