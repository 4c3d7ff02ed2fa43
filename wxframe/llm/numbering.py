"""Consecutive numbers for the rows of each group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.operators.ranking import global_row_number
from wxframe.session import materialize


def positions_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``: 0, 1, ... within each ``group`` by ``order``.

    A row's place among all sorted rows less the first place of its group is its
    number, so a large group is spread over several tasks.  ``group`` must not be
    null; make it and ``order`` a total order for the same numbers on every run.
    """
    placed = global_row_number(rows, [group, *order], name)
    firsts = placed.groupBy(group).agg(F.min(name).alias(f"{name}_first"))
    # written first, so that the rows of a very large group can be split when they are joined
    firsts = materialize(firsts, rows.sparkSession, "group-starts")
    return placed.join(firsts, group).withColumn(name, F.col(name) - F.col(f"{name}_first")).drop(f"{name}_first")
