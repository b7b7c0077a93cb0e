"""The corpus operators applied to whole stored tables.

Every function takes the session and the folder of the tables and returns a DataFrame; text
columns are reduced to digests where results are compared rather than used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from txnguard.llm.chat import rotate_perspectives
from txnguard.llm.decontaminate import decontaminate
from txnguard.llm.licenses import scan_licenses
from txnguard.llm.near_dedup import near_duplicates
from txnguard.llm.neighbours import nearest_neighbours
from txnguard.llm.packing import concat_and_cut
from txnguard.llm.source_divergence import source_divergence
from txnguard.llm.substring_dedup import remove_repeated_passages
from txnguard.llm.token_files import decode_token_files, write_token_files
from txnguard.llm.toxicity import ToxicityChain, drawn_labels, fit_toxicity_chain
from txnguard.llm.whitening import whiten
from txnguard.llm.word_bpe import decode_ids, encode_texts


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, words removed as repeated passages, and a digest of what stays."""
    found = remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once for each participant as the assistant."""
    return rotate_perspectives(_table(spark, tables_dir, "conversations"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document, with the known sentences that show them."""
    return scan_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark items, and which items."""
    found = decontaminate(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token files and list what is read back from them."""
    found = decode_token_files(write_token_files(_table(spark, tables_dir, "documents"), default_tokenizer(), end_id=2))
    return found.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def toxicity_chain(spark: SparkSession, tables_dir: str) -> ToxicityChain:
    """Low quality, then toxicity, fitted on a bounded sample of the labelled documents."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    texts = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return fit_toxicity_chain(texts.join(drawn_labels(labels), "doc_id"), ["junk", "toxic"])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of low quality and of toxicity for each document, and whether it is toxic."""
    scored = toxicity_chain(spark, tables_dir).score(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "p_junk", "p_toxic", "is_junk", "is_toxic")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one kept of it."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector id."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens."""
    return (concat_and_cut(_table(spark, tables_dir, "documents"), default_tokenizer())
            .withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 16 strongest components, scaled to equal variance."""
    return whiten(_table(spark, tables_dir, "embeddings"))


def word_bpe_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's word-level BPE ids and of the text that they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = decode_ids(encode_texts(_table(spark, tables_dir, "documents"), tokenizer), tokenizer)
    decimal = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(decimal, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence(_table(spark, tables_dir, "documents"))
