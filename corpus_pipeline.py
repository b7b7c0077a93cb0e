"""Prepares the ``documents`` table for training: filter, deduplicate, decontaminate and pack.

Each stage is a function of (spark, docs, tables_dir); :func:`run` stores its result as Parquet
and hands the stored rows to the next. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from txnguard.llm.decontaminate import decontaminate
from txnguard.llm.near_dedup import near_duplicates
from txnguard.llm.packing import concat_and_cut
from txnguard.llm.queries import default_tokenizer
from txnguard.llm.substring_dedup import remove_repeated_passages
from txnguard.llm.toxicity import drawn_labels, fit_toxicity_chain
from txnguard.llm.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the classifier chain calls toxic; it is fitted on the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = fit_toxicity_chain(docs.select("doc_id", "text").join(drawn_labels(labels), "doc_id"), ["junk", "toxic"])
    return chain.score(docs).where("not is_toxic").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, once."""
    groups = near_duplicates(docs)
    dropped = groups.where("not kept").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    ids = docs.where("doc_id is not null").groupBy("doc_id").count()
    return left if ids.where("count > 1").isEmpty() else left.where("doc_id is not null").dropDuplicates(["doc_id"]).union(
        left.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document holds; drop documents of which nothing is left."""
    found = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return _with_text(docs, found, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages; drop documents that consist of them for the most part."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _with_text(docs, decontaminate(docs, benchmark).where("2 * n_hit <= n_words"), F.col("clean_text"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, cut into sequences of 2048."""
    return concat_and_cut(docs, default_tokenizer())


def _with_text(docs: DataFrame, found: DataFrame, text) -> DataFrame:
    changed = found.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, tables_dir), name)
    return docs
