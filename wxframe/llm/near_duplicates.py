"""Near duplicates by a multi-index Hamming join over b-bit MinHash signatures.

A signature holds ``SYMBOLS`` minima of a text's five-word shingles, cut to 16
bits.  It is split into ``CHUNKS`` chunks.  If two signatures differ in at most
``2 * CHUNKS - 1`` symbols, some chunk differs in one symbol at
most, so they share a key made of that chunk without one of its symbols.  Keys
for every chunk and every left-out symbol therefore find all pairs within the
distance.  Two texts with similarity 0.75 differ by 12 of 48 symbols on
average; beyond 23 they still share a key in all but one of ten million cases.

Texts with equal shingle sets are handled as one.  A group of near copies would
share most keys, so texts are not paired with each other at once.  Each is first
compared with the one text that it shares most keys with, among the smallest
doc_id of each key.  Texts that share a key but are not connected yet are then
described by their differences from one of them, the pivot.  Two texts that are
similar, while one of them is not similar to the pivot, differ from it in many of
the same shingles; only texts for which that is possible are compared.  Every link
is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.llm.components import connected_components
from wxframe.llm.text_arrays import mix, shingle_set, small_slices, word_hashes
from wxframe.session import materialize

SYMBOLS = 48
CHUNKS = 12
MIN_SIMILARITY_PCT = 75
# doc_ids are thinned out by a broadcast list of this many numbers at most before texts are shuffled
ID_BUCKETS = 1 << 20

_SEEDS = np.random.default_rng(6).integers(1, 2**63, SYMBOLS, dtype=np.uint64) | np.uint64(1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest hash under each seed."""
    low = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        part = shingles[i : i + 4096, None] * _SEEDS
        low = np.minimum(low, (part ^ (part >> np.uint64(29))).min(axis=0))
    return (mix(low) & np.uint64(0xFFFF)).astype(np.int32)


def _sets(texts: pa.Array) -> list[np.ndarray]:
    words, first = word_hashes(texts)
    return [shingle_set(words[i:j]) for i, j in zip(first[:-1], first[1:])]


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in small_slices(batches, "text"):
        sets = _sets(part["text"])
        columns = [
            part["doc_id"],
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
            pa.array(np.array([np.bitwise_xor.reduce(mix(s)) if len(s) else 0 for s in sets], np.uint64).view(np.int64)),
            pa.array([_signature(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_sum", "set_xor", "signature"])


def _set_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[np.ndarray]]]:
    for part in small_slices(small_slices(batches, "text_a"), "text_b"):
        yield part, _sets(part["text_a"]), _sets(part["text_b"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, left, right in _set_pairs(batches):
        shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)], np.int64)
        union = np.array([len(x) + len(y) for x, y in zip(left, right)], np.int64) - shared
        yield part.select(["a", "b"]).filter(pa.array(100 * shared >= MIN_SIMILARITY_PCT * union))


_DIFFERENCES = "pivot long, doc_id long, component long, similar boolean, n long, differing long, shingle long, rest long, early boolean"


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles in which each text ``a`` differs from its pivot ``b``, as far as they may decide a link.

    Sets x and y of similarity 0.75 differ in at most (|x| + |y|) / 7 shingles, so
    their differences from a pivot have at least half of what is over that in common.
    In a fixed order of shingles, the first common one leaves at least so many in
    both lists: ``rest`` counts the shingles from this one on.  What the pivot lacks
    comes first, since that is rarely shared.  ``early`` shingles are those that can
    be the first in common with a text that is not similar to the pivot.
    """
    schema = pa.schema([(n, {"long": pa.int64(), "boolean": pa.bool_()}[k]) for n, k in (c.split() for c in _DIFFERENCES.split(", "))])
    for part, texts, pivots in _set_pairs(batches):
        for i, (x, pivot) in enumerate(zip(texts, pivots)):
            order = np.concatenate([np.setdiff1d(x, pivot, assume_unique=True), np.setdiff1d(pivot, x, assume_unique=True)])
            size = len(order)
            similar = 7 * size <= len(x) + len(pivot)
            rest = size - np.arange(size)
            early = rest > (7 * size + len(pivot) - len(x)) // 14
            useful = early if similar else rest >= -((len(x) + len(pivot) - 7 * size - 6) // 14)
            count = max(1, int(useful.sum()))  # a text without differences still has its row
            same = {"pivot": part["b"][i], "doc_id": part["a"][i], "component": part["component"][i], "similar": similar, "n": len(x), "differing": size}
            columns = {name: pa.repeat(pa.scalar(value, schema.field(name).type) if not isinstance(value, pa.Scalar) else value, count) for name, value in same.items()}
            columns["shingle"] = pa.array(order[useful].view(np.int64)) if size else pa.nulls(1, pa.int64())
            columns["rest"], columns["early"] = (pa.array(rest[useful]), pa.array(early[useful])) if size else (pa.array([0]), pa.array([False]))
            yield pa.RecordBatch.from_pydict(columns, schema)


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents whose doc_id is among ``ids``, and a few more."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS))
    needed = ids.select(bucket.alias("bucket")).distinct()
    return docs.select("doc_id", "text").withColumn("bucket", bucket).join(F.broadcast(needed), "bucket", "left_semi").drop("bucket")


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with their texts; they are read several times and should be a stored table."""
    texts = _texts_of(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), docs)
    return pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    return _with_texts(materialize(pairs, docs.sparkSession, "candidate-pairs"), docs).mapInArrow(_similar, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that links of at least 0.75 similarity
    lead to; that document is kept.  A text with fewer than five words is one
    shingle; a null or empty text has none and is linked with nothing, and so is a
    row without doc_id.  Rows that repeat a doc_id are kept or dropped together.
    """
    spark = docs.sparkSession
    schema = "doc_id long, n_shingles long, set_sum long, set_xor long, signature array<int>"
    marks = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_marks, schema), spark, "shingle-marks")

    sets = ["n_shingles", "set_sum", "set_xor"]
    usable = marks.where("n_shingles > 0 and doc_id is not null")
    firsts = materialize(usable.groupBy(*sets).agg(F.min("doc_id").alias("first")), spark, "first-copies")
    distinct = materialize(
        usable.join(firsts, [*sets]).where("doc_id = first").select("doc_id", "n_shingles", "signature").dropDuplicates(["doc_id"]), spark, "distinct-sets"
    )

    width = SYMBOLS // CHUNKS
    sign = F.col("signature")
    keys = [
        F.xxhash64(F.lit(left_out), *[sign[i] for i in range(left_out // width * width, left_out // width * width + width) if i != left_out])
        for left_out in range(SYMBOLS)
    ]
    keyed = distinct.select("doc_id", F.explode(F.array(*keys)).alias("key"))
    lowest = keyed.groupBy("key").agg(F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = materialize(keyed.join(lowest, "key"), spark, "shared-keys")

    votes = shared.where("doc_id > lowest").groupBy("doc_id", "lowest").agg(F.count(F.lit(1)).alias("votes"))
    nearest = votes.groupBy(F.col("doc_id").alias("a")).agg(F.max_by("lowest", F.struct("votes", "lowest")).alias("b"))
    links = materialize(_confirmed(nearest, docs), spark, "near-links")

    joined = connected_components(links)
    grouped = shared.join(joined, shared["doc_id"] == joined["node"], "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = grouped.groupBy("key").agg(F.min("component").alias("pivot"), F.max("component").alias("last")).where("pivot < last").select("key", "pivot")
    members = grouped.join(mixed, "key").where("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"), "component").distinct()
    members = materialize(members, spark, "open-texts")
    differences = materialize(_with_texts(members, docs).mapInArrow(_differences, _DIFFERENCES), spark, "differences")
    near_pivot = differences.where("similar").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    one = differences.where("early").alias("x")
    other = differences.where("not similar and shingle is not null").alias("y")
    in_common = F.least("x.rest", "y.rest") * 14 >= (F.col("x.differing") + F.col("y.differing")) * 7 - F.col("x.n") - F.col("y.n")
    # of two texts that are both far from the pivot, one order is enough
    once = F.col("x.similar") | (F.col("x.doc_id") < F.col("y.doc_id"))
    same_key = (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.shingle") == F.col("y.shingle"))
    rest = one.join(other, same_key & (F.col("x.component") != F.col("y.component")) & once & in_common)
    rest = rest.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    links = links.union(near_pivot).union(_confirmed(rest, docs))

    components = connected_components(links).withColumnRenamed("node", "first")
    component = F.coalesce("component", "first", "doc_id")
    return (
        marks.join(firsts.where("n_shingles > 0"), sets, "left")
        .join(components, "first", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
    )
