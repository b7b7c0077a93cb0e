"""Compressed files of token ids in document order.

A file is a Parquet table of chunks. A chunk holds whole documents as range-coded blocks,
each with its own checksum, and the tables of predictions that its blocks share. Chunks are
decoded on their own, and a damaged block is noticed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from txnguard.llm.arrowbatches import text_slices
from txnguard.llm.rangecoder import decode_ids, encode_ids
from txnguard.llm.tokens import read_tokenizer, shared_encoder
from txnguard.llm.workspace import Workspace

CHUNK_BYTES = 4 << 20  # text of a chunk; a longer document is a chunk of its own
_CHUNK = "part int, place long, doc_ids array<long>, counts array<long>, tables binary, blocks array<binary>"


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents in ascending ``doc_id`` order and return the stored chunks.

    Every document's ids are followed by ``end_id``; a null or empty text is that id alone. A
    null ``doc_id`` comes first, and repeated ids follow each other. The tokenizer must have
    at most 65,536 ids.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    if shared_encoder(tokenizer).width != 2:
        raise ValueError("the tokenizer has more than 65,536 ids")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(2, "little")
        for batch in text_slices(batches, "text", CHUNK_BYTES):
            found = [x + end for x in encoder.encode(batch.column("text").to_pylist())]
            ids = np.frombuffer(b"".join(found), "<u2")
            tables, blocks = encode_ids(ids)
            row = {"part": part, "place": place, "doc_ids": batch.column("doc_id").to_pylist(),
                   "counts": [len(x) // 2 for x in found], "tables": tables, "blocks": blocks}
            place += len(ids)
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("place", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("counts", pa.list_(pa.int64())), ("tables", pa.binary()), ("blocks", pa.list_(pa.binary()))]))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return Workspace(docs.sparkSession, "token-files").store(ordered.mapInArrow(encode, _CHUNK), "tokens")


def decode_token_files(chunks: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, token_ids`` of every document in files of :func:`write_token_files`.

    ``start`` counts the ids of all documents before it; ``token_ids`` are little-endian unsigned
    32-bit integers. A damaged block fails the job.
    """
    sizes = chunks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    base = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                counts = np.array(batch.column("counts")[row].as_py(), np.int64)
                coded = batch.column("tables")[row].as_py(), batch.column("blocks")[row].as_py()
                ids = decode_ids(*coded, int(counts.sum())).astype("<u4")
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(batch.column("first")[row].as_py() + ends - counts),
                     pa.array(counts), pa.array([ids[b - n:b].tobytes() for b, n in zip(ends, counts)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "token_ids"])

    # One row per partition that wrote: small enough to send to every task at any corpus size.
    return (chunks.join(F.broadcast(base), "part")
            .select((F.col("base") + F.col("place")).alias("first"), "doc_ids", "counts", "tables", "blocks")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, token_ids binary"))
