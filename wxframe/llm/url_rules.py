"""URL filtering with curated host rules and mined token combinations.

A curated list gives verdicts by host and path prefix.  For all other URLs,
Spark's FP-growth finds combinations of URL tokens that go with documents
labelled as unwanted; rules are pruned by support and confidence, and an
inverted index from token to rules finds those a URL fulfils.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.session import materialize

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.6
# Where most pages are unwanted anyway, a combination must go with more of them than usual.
MIN_LIFT = 1.2
UNWANTED = "is:unwanted"

# Host and path prefix -> verdict; the longest rule that fits a URL wins.
HOST_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct parts of host and path; numbers, which name single pages, are left out."""
    parts = F.concat(F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t)), F.transform(F.split(path, r"[/._-]+"), lambda t: F.concat(F.lit("path:"), t)))
    return F.array_sort(F.array_distinct(F.filter(parts, lambda t: ~t.rlike(r"^\w+:[0-9]*$"))))


def host_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` that fits: its host or a domain above the URL's, and a prefix of its path."""
    by_host: dict[str, list[str]] = {}
    for rule in rules:
        by_host.setdefault(rule.partition("/")[0], []).append(rule)
    if not by_host:
        return F.lit(None).cast("string")
    index = F.create_map(*[x for h, found in by_host.items() for x in (F.lit(h), F.array(*map(F.lit, found)))])
    labels = F.split(host, r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = F.flatten(F.transform(domains, lambda d: F.coalesce(index[d], F.array().cast("array<string>"))))
    fits = F.filter(found, lambda r: F.startswith(path, F.substring(r, F.instr(r, "/"), F.length(r))))
    return F.array_max(F.transform(fits, lambda r: F.struct(F.length(r).alias("n"), r.alias("rule"))))["rule"]


def mine_rules(pages: DataFrame, labels: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE, min_lift: float = MIN_LIFT) -> DataFrame:
    """Token combinations (rule_id, tokens, confidence) that go with unwanted documents.

    Of the pages that have a combination, at least ``min_confidence`` are unwanted,
    and at least ``min_lift`` times the share among all labelled pages.

    The first number in a page's path is the doc_id that ``labels`` describes; a
    document is unwanted if its quality is 0 or it is toxic.  Of ``n`` labelled
    pages with up to ``m`` tokens each, a combination needs ``min_support * n``,
    so there are never more than ``2**m / min_support`` rules.
    """
    doc_id = F.regexp_extract("path", r"/([0-9]{1,18})(?![0-9])", 1).try_cast("long")
    unwanted = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    baskets = (
        pages.select("tokens", doc_id.alias("doc_id"))
        .join(labels.select("doc_id", "quality", "toxic"), "doc_id")
        .select(F.when(unwanted, F.array_append("tokens", F.lit(UNWANTED))).otherwise(F.col("tokens")).alias("items"))
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(materialize(baskets, pages.sparkSession, "url-baskets"))
    rules = model.associationRules.where((F.col("consequent")[0] == UNWANTED) & (F.col("lift") >= min_lift))
    return rules.select(F.xxhash64(F.array_sort("antecedent")).alias("rule_id"), F.col("antecedent").alias("tokens"), "confidence")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Mapping[str, str] = HOST_RULES, **mining: float) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict, confidence.

    ``rule`` is the curated rule that decided; without one it is null, and the URL
    is blocked if a mined rule fits it, with the highest ``confidence`` of those.
    Mined rules are learned from the URLs that no curated rule decides.
    A null URL or one without ``://`` has an empty host and path and is allowed.
    """
    spark = pages.sparkSession
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parsed = parsed.withColumns({"tokens": url_tokens(F.col("host"), F.col("path")), "rule": host_rule(F.col("host"), F.col("path"), rules)})
    mined = materialize(mine_rules(parsed.where("rule is null"), labels, **mining), spark, "url-rules")
    # URLs with the same tokens are matched once; a rule fits if all its tokens are found
    index = mined.select("rule_id", "confidence", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    fulfilled = (
        parsed.where("rule is null").select("tokens").distinct()
        .select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .groupBy("tokens", "rule_id", "needed", "confidence")
        .agg(F.count(F.lit(1)).alias("found"))
        .where("found = needed")
        .groupBy("tokens")
        .agg(F.max("confidence").alias("confidence"))
    )
    fulfilled = materialize(fulfilled, spark, "url-verdicts")  # a common set of tokens can then be split when it is joined
    curated = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    return (
        parsed.join(fulfilled, "tokens", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.when(F.col("rule").isNotNull(), curated[F.col("rule")]).when(F.col("confidence").isNotNull(), "block").otherwise("allow").alias("verdict"),
            F.when(F.col("rule").isNull(), F.col("confidence")).alias("confidence"),
        )
    )
