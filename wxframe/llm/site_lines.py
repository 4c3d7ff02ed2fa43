"""Line dedup by how common a line is within its own site.

A navigation bar or licence line stands on a large share of one site's pages,
while a line that merely recurs across the web does not.  Lines are counted
per site as hashes, with map-side sums, so a site that holds a third of all
pages is no larger than its distinct lines.

The lines of a text that many pages copy are common too, but only on pages that
consist of such lines.  Boilerplate also stands beside text of a page's own, so
common lines are counted once more on the pages that have enough of that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.llm.text_arrays import SHINGLE_WORDS
from wxframe.session import materialize

MAX_RATIO = 0.01
# A line on two pages can be there by chance, whatever share of a small site they are.
MIN_PAGES = 3
# A page with more of its text in common lines may be a copy, so it doesn't tell what is boilerplate.
COPIED_SHARE = 0.25
# Pages that share fewer words have no shingle in common, so they are no near copies.
COPIED_WORDS = SHINGLE_WORDS


def _line_key(line: Column) -> Column:
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))


def _common_lines(keys: DataFrame, totals: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Per host, the ``lines`` that enough of its pages have; ``keys`` holds host and the page's distinct line hashes."""
    return (
        keys.select("host", F.explode("keys").alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_pages)
        .join(totals, "host")
        .where(F.col("n") > F.col("pages") * max_ratio)
        # fewer than (lines on a page / max_ratio) lines of a site can be this common
        .groupBy("host")
        .agg(F.collect_set("line").alias("lines"))
    )


def drop_site_boilerplate(pages: DataFrame, host: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The pages with boilerplate lines removed from ``text``, all other columns as they were.

    A line is common if more than ``max_ratio`` of its site's pages, and at least
    ``min_pages`` of them, contain it; repeats within a page count once and blanks
    around a line do not matter.  It is boilerplate, and goes from every page, if
    as many pages contain it that have at most ``COPIED_SHARE`` of their text, or
    fewer than ``COPIED_WORDS`` words, in common lines.  A site on which every page
    is mostly common lines keeps them, as its pages can't be told from copies.

    A page made up of boilerplate alone stays whole.  Pages without a host form one
    site; null and empty texts stay as they are, and an empty table stays empty.
    """
    spark = pages.sparkSession
    # the page travels as one struct, so its columns can have any name
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), F.coalesce(F.col(f"`{host}`"), F.lit("")).alias("host"), F.col("text")
    )
    lines = F.split("text", "\n", -1)
    keys = F.array_compact(F.array_distinct(F.transform(lines, _line_key))).alias("keys")
    totals = rows.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    # both lists are written first: one of known size is broadcast if it is small, and texts then need no shuffle
    common = materialize(_common_lines(rows.select("host", keys), totals, max_ratio, min_pages), spark, "site-common-lines")

    def listed(line: Column) -> Column:
        return F.coalesce(F.array_contains("here", _line_key(line)), F.lit(False))

    def with_listed(lists: DataFrame, how: str) -> DataFrame:
        """``rows`` with ``here``, the hashes of the page's lines that its site's list has."""
        found = rows.select("*", keys).join(lists, "host", how)
        return found.withColumn("here", F.array_intersect("keys", "lines")).drop("keys", "lines")

    shared = F.array_join(F.filter(lines, listed), " ")
    own_text = (F.length(shared) <= F.length("text") * COPIED_SHARE) | (F.size(F.split(F.trim(shared), r"\s+")) < COPIED_WORDS)
    beside_text = with_listed(common, "inner").where(own_text).select("host", F.col("here").alias("keys"))
    boilerplate = materialize(_common_lines(beside_text, totals, max_ratio, min_pages), spark, "site-boilerplate")

    cleaned = F.array_join(F.filter(lines, lambda line: ~listed(line)), "\n")
    text = F.when(F.coalesce(F.size("here"), F.lit(0)) <= 0, F.col("text")).when(F.trim(F.translate(cleaned, "\n", "")) == "", F.col("text")).otherwise(cleaned)
    out = with_listed(boilerplate, "left").select("page", text.alias("cleaned"))
    return out.select(*[F.col("cleaned").alias(c) if c == "text" else F.col("page")[c].alias(c) for c in pages.columns])
