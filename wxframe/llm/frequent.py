"""A bounded list of the most frequent keys, found without sorting all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Steps per doubling of the count.
STEPS = 16


def most_frequent(counts: DataFrame, count: str, limit: int) -> DataFrame:
    """The rows of ``counts`` with the highest ``count``, at most ``limit`` of them.

    Counts are binned on a logarithmic scale; the rows of the highest bins that
    fit the limit together are returned, so rows with equal counts stay or go
    together.  Only the sizes of the bins, a few hundred numbers, reach the driver.
    ``counts`` is read twice and should be a stored table.
    """
    step = F.floor(F.log2(F.col(count)) * STEPS)
    lowest, total = None, 0
    for row in counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("step")).collect():
        total += row["n"]
        if total > limit:
            break
        lowest = row["step"]
    return counts.where(F.lit(False) if lowest is None else step >= lowest)
