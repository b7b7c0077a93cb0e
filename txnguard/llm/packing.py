"""Packing tokenised documents into training sequences by concatenating and cutting.

The first pass stores every document's ids with the number of ids before it in its
partition. Prefix sums over the partitions' totals then give each partition its global
offset, so the second pass cuts all documents at multiples of the sequence length without
moving any ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from txnguard.llm.arrowbatches import text_slices
from txnguard.llm.tokens import read_tokenizer, shared_encoder
from txnguard.llm.workspace import Workspace

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")


def concat_and_cut(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. Every document's ids
    are followed by ``end_id``; a null or empty text is that id alone. Documents follow
    each other in the order they are read, so only the last sequence can be short.
    Pieces carry their place in the document (``start``) and in the sequence (``offset``),
    and ``token_ids`` as little-endian unsigned 32-bit integers. Repeated rows are packed
    as often as they occur; an empty table gives no pieces.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    work = Workspace(docs.sparkSession, "packing")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(encoder.width, "little")
        for batch in text_slices(batches, "text"):
            ids = [found + end for found in encoder.encode(batch.column("text").to_pylist())]
            counts = np.array([len(x) // encoder.width for x in ids], np.int64)
            places = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), pa.array(places), batch.column("doc_id"),
                 pa.array(counts), pa.array(ids, pa.binary())],
                names=["part", "place", "doc_id", "doc_tokens", "ids"])

    stored = work.store(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(encode, "part int, place long, doc_id long, doc_tokens long, ids binary"), "ids")
    totals = stored.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    base = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    width = shared_encoder(tokenizer).width

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            first = batch.column("first").to_numpy()
            counts = batch.column("doc_tokens").to_numpy()
            pieces = (first + counts - 1) // length - first // length + 1
            doc = np.repeat(np.arange(len(first)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[doc] // length + nth
            start = np.maximum(sequence * length, first[doc]) - first[doc]
            stop = np.minimum((sequence + 1) * length, first[doc] + counts[doc]) - first[doc]
            ids = [np.frombuffer(x, f"<u{width}").astype("<u4") for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(stop - start),
                 pa.array(counts[doc]), pa.array(sequence), pa.array((first[doc] + start) % length),
                 pa.array([ids[d][a:b].tobytes() for d, a, b in zip(doc, start, stop)], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])

    # One row per partition of the input: small enough to send to every task at any corpus size.
    return (stored.join(F.broadcast(base), "part")
            .select("doc_id", "doc_tokens", "ids", (F.col("base") + F.col("place")).alias("first"))
            .mapInArrow(cut, PIECES))
