"""Exact duplicates by progressive refinement.

A first pass groups texts by length and, within a length, by a hash of their
first characters.  Only texts that still share a group are hashed in full in
the second pass; most texts never are.  The groups travel between the passes
as numbers below ``BUCKETS``, so the broadcast list stays under a few
megabytes however large the corpus is; a crowded list only means that more
texts are hashed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.session import materialize

PREFIX_CHARS = 64
BUCKETS = 1 << 20


def exact_duplicates(docs: DataFrame, **carry: Column) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the ``carry`` columns.

    Of documents with equal texts the one with the largest doc_id stays.  A
    null text counts as empty.  Rows that repeat a doc_id stay or go together;
    a null doc_id stays only if its whole group has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size, prefix = F.octet_length(text), F.xxhash64(F.substring(text, 1, PREFIX_CHARS))
    bucket = F.pmod(F.xxhash64("size", "prefix"), F.lit(BUCKETS))

    shared = (
        docs.select(size.alias("size"), prefix.alias("prefix"))
        .groupBy("size", "prefix")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(bucket.alias("bucket"))
        .distinct()
        .withColumn("open", F.lit(True))
    )
    names = [f"carried_{i}" for i in range(len(carry))]  # no name given by a caller can clash with those used here
    rows = docs.select(
        F.col("doc_id"), text.alias("text"), size.alias("size"), prefix.alias("prefix"), *[c.alias(n) for c, n in zip(carry.values(), names)]
    ).withColumn("bucket", bucket)
    # a text alone with its length and prefix needs no full hash: the two already name it
    keyed = rows.join(F.broadcast(shared), "bucket", "left").select(
        "doc_id", *names, F.when(F.col("open"), F.sha2("text", 256)).otherwise(F.concat_ws(":", "size", "prefix")).alias("key")
    )
    keyed = materialize(keyed, docs.sparkSession, "text-keys")

    # written first, so that the rows of a very large group can be split when they are joined
    groups = keyed.groupBy("key").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    groups = materialize(groups, docs.sparkSession, "text-groups")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return keyed.join(groups, "key", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        *[F.col(n).alias(name) for n, name in zip(names, carry)],
    )
