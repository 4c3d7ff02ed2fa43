"""Global numbering of rows without funnelling them through one task.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single partition.  :func:`global_row_number` instead range-partitions the
rows by the order keys, sorts and stores them, and adds to a row's place in its
partition the number of rows of all earlier partitions.  Only one count per partition
travels to a small table that is broadcast back; its size is bounded by the
number of partitions, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.session import materialize


def global_row_number(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of the row in the total order ``order``.

    Rows equal in every order key get distinct, arbitrary positions; make the
    order total for a deterministic result.  The sorted rows are written once,
    each with its partition and its place there, because a second run of the
    same sort may cut the partitions elsewhere.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # the id holds the partition above this bit and the row within it below
    bits = 33
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).withColumn("_place", F.monotonically_increasing_id())
    stored = materialize(ranged, df.sparkSession, "sorted-rows").withColumn("_pid", F.shiftright("_place", bits))
    sizes = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_pid", F.coalesce(before, F.lit(0)).alias("_offset"))
    position = F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    return stored.join(F.broadcast(offsets), "_pid").withColumn(name, position.cast("long")).drop("_pid", "_place", "_offset")


def dense_codes(df: DataFrame, column: str, name: str, base: int = 0) -> DataFrame:
    """Dense codes of the distinct values of ``column`` in sorted (byte) order.

    Returns (column, name) with codes ``base``, ``base + 1``, ...; join it
    back to attach codes to rows.
    """
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    numbered = global_row_number(distinct, [column], "_pos")
    return numbered.select(column, (F.col("_pos") - 1 + F.lit(base)).alias(name))
