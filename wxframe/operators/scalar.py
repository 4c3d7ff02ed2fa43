"""Attach the values of a one-row result to every row without a join.

A global aggregate (statistics, a maximum id) has exactly one row.  Turning
it into a scalar subquery lets Spark compute it once and use its values as
constants in the expressions of the large side: no join, no shuffle and no
broadcast of anything but a handful of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row(df: DataFrame) -> Column:
    """A struct column holding the single row of ``df`` (a global aggregate).

    Use ``one_row(stats)["name"]`` inside expressions over another DataFrame.
    """
    return df.select(F.struct(*df.columns).alias("row")).scalar()
