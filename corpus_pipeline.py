"""From raw documents to token ids: the stages of a training corpus in order.

Every stage takes the session, the documents that the stage before kept and the
folder of tables, and returns documents; the last returns packed token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.llm import benchmark_leaks, near_duplicates, quality_ranking, site_lines, word_bpe
from wxframe.llm.jobs import word_vocabulary
from wxframe.session import materialize
from wxframe.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score at least the threshold of the quality ranking."""
    scored = quality_ranking.fit_ranking(docs, read_table(spark, sf_dir, "labels")).score(docs)
    return scored.where(F.col("score") >= quality_ranking.THRESHOLD_SCORE).select("doc.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that are common within their source."""
    return site_lines.drop_site_boilerplate(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(materialize(dropped, spark, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return benchmark_leaks.drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, number of tokens, packed token ids and what they decode to."""
    encoder = word_bpe.WordEncoder(docs, word_vocabulary())
    return encoder.round_trip(docs, "doc_id").select("doc_id", word_bpe.token_count(F.col("ids")).alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages one after the other over the table ``documents``; each result is written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
