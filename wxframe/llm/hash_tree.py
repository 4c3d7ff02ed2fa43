"""Sharding by a hierarchical weighted hash tree.

A row descends from region to rack to shard.  At each level every child draws
an exponential number from a hash of the row's key and the child's name,
divided by the child's weight, and the smallest draw wins.  A child therefore
gets rows in proportion to its weight, and a changed weight moves rows only
into or out of the subtree that holds it: all other draws stay as they were.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# region -> rack -> shard number -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def balanced_tree(shards: int, per_rack: int = 2, racks: int = 2) -> Tree:
    """Equal shards 0..shards-1, filled rack by rack and region by region."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        region, rack = shard // (per_rack * racks), shard // per_rack
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own, which alone gains rows."""
    name = f"region{len(tree)}"
    return {**tree, name: {f"{name}-rack": {shard: weight}}}


def _winner(key: Column, children: Column) -> Column:
    def straw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["path"].alias("path"))

    return F.array_min(F.transform(children, straw))["path"]


def _children(nodes: Mapping[str, float]) -> Column:
    return F.array(*[F.struct(F.lit(path).alias("path"), F.lit(float(w)).alias("weight")) for path, w in sorted(nodes.items())])


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number a key falls to; shards of weight 0 get nothing."""
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    shards: dict[str, dict[str, float]] = {}
    for region, by_rack in tree.items():
        for rack, by_shard in by_rack.items():
            if weights := {f"{region}/{rack}/{s}": w for s, w in by_shard.items() if w > 0}:
                shards[f"{region}/{rack}"] = weights
                racks.setdefault(region, {})[f"{region}/{rack}"] = sum(weights.values())
        if region in racks:
            regions[region] = sum(racks[region].values())
    node = _winner(key, _children(regions))
    for level in (racks, shards):
        pairs = [x for path, nodes in sorted(level.items()) for x in (F.lit(path), _children(nodes))]
        node = _winner(key, F.create_map(*pairs)[node])
    return F.element_at(F.split(node, "/"), -1).cast("int")


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Place every document by its doc_id and number the documents of each shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (``key``: only the doc_id and the tree decide), shard, slot (0, 1, ...
    within the shard) and grown_shard, the place in the tree ``grown``.  A null
    text has size 1 and the checksum of an empty one; rows that repeat a doc_id
    share its shard and get slots of their own.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.col("doc_id")
    part = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(parts))
    # slots: number the rows of each small part of a shard, then add the sizes of the parts before it
    counts = docs.select(shard_of(key, tree).alias("shard"), part.alias("part")).groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, tree).alias("shard"),
        shard_of(key, grown).alias("grown_shard"),
        part.alias("part"),
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    # starts has one row per shard and part at most, a number that does not grow with the documents
    return (
        placed.withColumn("rank", F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "law", "shard", (F.col("start") + F.col("rank") - 1).cast("long").alias("slot"), "grown_shard")
    )
