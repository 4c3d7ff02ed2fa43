"""The corpus operators applied to a folder of stored tables.

Every job takes the session and the folder and covers the whole table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm import exact_duplicates as exact
from wxframe.llm import benchmark_leaks, collocations, hash_tree, near_duplicates as near, quality_ranking, site_lines, suffix_tree, url_rules, web_archive, word_bpe
from wxframe.session import scratch_path
from wxframe.sources.tables import read_table

# Labelled documents whose checksum has this remainder are kept for testing the quality scores.
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
# Documents whose checksum has this remainder are scored without being learned from.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 1
SHARDS = 8


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, also with some words changed."""
    return benchmark_leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def site_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that are boilerplate of their source."""
    return site_lines.drop_site_boilerplate(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted (1 from a score of 0.7 on)."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_fold(QUALITY_FOLDS) != QUALITY_HELD_OUT)
    scored = quality_ranking.fit_ranking(docs, labels).score(docs)
    return scored.select("doc.doc_id", "score").select(
        "doc_id",
        (_fold(QUALITY_FOLDS) == QUALITY_HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= quality_ranking.THRESHOLD_SCORE).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every page's URL."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, and its place after one more shard is added."""
    tree = hash_tree.balanced_tree(SHARDS)
    return hash_tree.shard_documents(read_table(spark, tables_dir, "documents"), tree, hash_tree.with_new_region(tree, SHARDS))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, with the SHA-256 of each text."""
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    return exact.exact_duplicates(read_table(spark, tables_dir, "documents"), text_sha256=digest)


def word_vocabulary() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count, and SHA-256 of the packed ids and the decoded text."""
    docs = read_table(spark, tables_dir, "documents")
    encoder = word_bpe.WordEncoder(docs, word_vocabulary())
    return encoder.round_trip(docs, "doc_id").select(
        "doc_id",
        word_bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document by single tokens and by the suffix tree."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold(LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    scores = suffix_tree.score_texts(docs, docs.where(~F.coalesce(held_out, F.lit(False))))
    return scores.withColumn("held_out", held_out)


def top_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language among all documents."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as web archives into the session's shared folder, and what is read back from them."""
    path = scratch_path(spark, "web-archive")
    web_archive.write_pages(read_table(spark, tables_dir, "pages"), path, dt.datetime.now(dt.timezone.utc))
    return web_archive.page_index(web_archive.read_records(spark, path))
