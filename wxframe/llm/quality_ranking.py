"""Document quality by Bradley-Terry pairwise ranking.

Every labelled document is paired with some of the other class.  A logistic
regression on the differences of their feature vectors teaches a linear score,
so that the good document of a pair tends to score higher.  The score at the
quantile that bad documents fill among all labelled ones becomes the threshold.
Features and scores are column expressions; pairs are made and learned from by
Spark, and only the weights reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.session import materialize

# Documents of the other class that each labelled document is compared with, drawn from a pool of about this size.
PARTNERS = 4
POOL = 64
RIDGE = 1e-3
# The threshold's rank among the labelled documents is exact to one in this many.
RANKS = 100_000
# A document at the threshold gets this score.
THRESHOLD_SCORE = 0.7


def _measures(text: Column) -> dict[str, Column]:
    """Counts over the whole text; each reads it once."""
    words = F.split(F.trim(text), r"\s+")
    lines = F.split(text, "\n")

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    return {
        "chars": F.length(text),
        "no_symbols": without(r"[^\p{L}\p{N}\s.,;:'\"!?()-]+"),
        "no_capitals": without(r"\p{Lu}+"),
        "no_digits": without(r"[0-9]+"),
        "no_marks": without("[!?]+"),
        "words": F.size(words),
        "distinct_words": F.size(F.array_distinct(words)),
        "lines": F.size(lines),
        "distinct_lines": F.size(F.array_distinct(lines)),
    }


def _features() -> list[Column]:
    """Features over the columns of :func:`_measures`."""
    chars = F.greatest("chars", F.lit(1))
    symbols, capitals, digits, marks = ((F.col("chars") - F.col(c)) / chars for c in ("no_symbols", "no_capitals", "no_digits", "no_marks"))
    distinct = F.col("distinct_words") / F.col("words")
    return [
        symbols,
        F.sqrt(symbols),
        capitals,
        F.sqrt(capitals),
        digits,
        marks,
        distinct,
        # long texts repeat words anyway: this stays near a constant for ordinary prose of any length
        F.log(distinct) + F.lit(0.1) * F.log("words"),
        F.least(chars / F.col("words"), F.lit(40.0)),
        F.col("distinct_lines") / F.col("lines"),
        F.log(chars),
    ]


def _measured(docs: DataFrame) -> DataFrame:
    # a document travels as one struct, so its columns can have any name
    text = F.coalesce("text", F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return docs.select(row, *[m.alias(name) for name, m in _measures(text).items()])


def _weighted(weights: Sequence[float], features: Sequence[Column]) -> Column:
    return reduce(Column.__add__, [F.lit(float(w)) * f for w, f in zip(weights, features)])


@dataclass(frozen=True)
class RankingModel:
    """score = sigmoid(weights . features - shift), which is ``THRESHOLD_SCORE`` at the threshold."""

    weights: tuple[float, ...]
    shift: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Every document as a struct ``doc`` with its ``score`` between 0 and 1; a null text counts as empty."""
        total = _weighted(self.weights, _features()) - F.lit(self.shift)
        return _measured(docs).select("doc", (F.lit(1.0) / (F.lit(1.0) + F.exp(-total))).alias("score"))


def _differences(known: DataFrame, quality: int, others: int) -> DataFrame:
    """Each document of a class minus ``PARTNERS`` of the ``others`` documents of the other class."""
    pools = F.lit(others // POOL + 1)
    pool = known.where(F.col("quality") != quality).groupBy(F.pmod(F.xxhash64("doc_id"), pools).alias("pool"))
    pool = pool.agg(F.sort_array(F.collect_list("x")).alias("others"))
    own = known.where(F.col("quality") == quality).withColumn("pool", F.pmod(F.xxhash64("doc_id", F.lit(0)), pools))
    drawn = [F.get("others", F.pmod(F.xxhash64("doc_id", F.lit(i)), F.size("others")).cast("int")) for i in range(1, PARTNERS + 1)]
    pairs = own.join(pool, "pool").select("quality", "x", F.explode(F.array(*drawn)).alias("other"))
    return pairs.select(F.col("quality").cast("double").alias("label"), array_to_vector(F.zip_with("x", "other", lambda a, b: a - b)).alias("features"))


def fit_ranking(docs: DataFrame, labels: DataFrame) -> RankingModel:
    """Learn from all ``labels`` (doc_id, quality: 1 good, 0 bad) and the documents' texts.

    Other label values and labels without a document are ignored.  Without
    documents of both classes there is no preference to learn: every document
    then scores exactly the threshold.
    """
    # measured before the join, so that numbers are shuffled and not texts
    measured = _measured(docs.select("doc_id", "text")).select("doc.doc_id", F.array(*_features()).alias("x"))
    known = materialize(measured.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id"), docs.sparkSession, "quality-features")
    bad, good = known.agg(F.count_if(F.col("quality") == 0), F.count_if(F.col("quality") == 1)).first()
    if not bad or not good:
        return RankingModel((0.0,) * len(_features()), -math.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE)))
    pairs = _differences(known, 1, bad).union(_differences(known, 0, good))
    weights = LogisticRegression(fitIntercept=False, regParam=RIDGE).fit(pairs).coefficients.toArray().tolist()

    scores = known.select(_weighted(weights, [F.col("x")[i] for i in range(len(weights))]).alias("score"))
    last = scores.agg(F.percentile_approx("score", bad / (bad + good), RANKS)).first()[0]
    following = scores.where(F.col("score") > last).agg(F.min("score")).first()[0]
    threshold = last if following is None else (last + following) / 2
    return RankingModel(tuple(weights), threshold - math.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE)))
