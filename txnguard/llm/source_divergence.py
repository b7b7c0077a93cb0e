"""How far the sources of each language differ in the words they use.

The first pass counts the documents of every term and keeps the frequent ones. Minimal perfect
hashes of the kept terms then go to all tasks, and the second pass counts their occurrences in
dense slots of each (language, source) group.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from txnguard.llm.arrowbatches import text_slices
from txnguard.llm.perfect_hash import PerfectHash, digests
from txnguard.llm.workspace import Workspace

SHARD_TERMS = 1 << 15  # terms of one perfect hash, about
HELD_TERMS = 400_000  # distinct terms that a task of the first pass gathers before it passes them on
SLOT_BYTES = 64 << 20  # dense slots that a task of the second pass holds before it passes counts on
CELLS = 1 << 18  # counts of (source, term) that are compared together

#: Letters in small form, other bytes from 128 on as they are, and a space for all the rest.
_TERM_BYTES = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_SHARD = "lang string, shard int, shards int, seeds binary, keys array<binary>, bytes long"
_COUNT = "lang string, source string, shard int, slot int, term binary, n long"


def terms(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters of a UTF-8 text, with A-Z in small form."""
    return text.translate(_TERM_BYTES).split()


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """``lang, source, part, item, value, rank``: distances between sources, and what marks each source.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as an empty string in each, and
    further columns are ignored. The vocabulary of a language are the V terms that at least
    ``min_docs`` of its documents hold. With N occurrences of them, a group gives a term the
    share p = 1 + floor(10^9 * (count + 2) / (N + 2 * V)), and two shares differ by
    floor((p - q)^2 / (p + q)).

    Rows of part ``pair`` give the summed difference to every other source of the language (0
    without a vocabulary). Rows of part ``term`` give the ``top`` terms that a source uses more
    than its language does. Ranks start at 1 with the largest value, ties by item. Repeated rows
    count as often as they occur; an empty table gives no rows.

    Up to ``broadcast_bytes`` of vocabulary are sent to the tasks at once; a larger one takes
    further passes over the documents.
    """
    work = Workspace(docs.sparkSession, "source-divergence")
    rows = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")))
    frequent = work.store(_document_counts(rows).where(F.col("docs") >= min_docs).select("lang", "term"), "vocabulary")
    shards = work.store(_perfect_hashes(frequent), "hashes")
    counts = _recount(work, rows, shards, broadcast_bytes)

    sizes = frequent.groupBy("lang").agg(F.count("*").alias("v"))
    known = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = work.store(
        rows.select("lang", "source").distinct().join(known, ["lang", "source"], "left").join(sizes, "lang", "left")
        .select("lang", "source", (F.coalesce("n", F.lit(0)) + 2 * F.coalesce("v", F.lit(0))).alias("whole")), "groups")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("whole")))
    found = _pairs(shares, groups).unionByName(_terms(shares, known, sizes, top))
    return found.select("lang", "source", "part", "item", "value", "rank")


def _share(count: Column, whole: Column) -> Column:
    """1 + floor(10^9 * (count + 2) / whole), in whole numbers."""
    parts = (count + 2).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.call_function("div", parts, whole.cast("decimal(20,0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _document_counts(rows: DataFrame) -> DataFrame:
    """``lang, term, docs``: in how many documents of its language each term occurs."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)
        for batch in text_slices(batches, "text"):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                seen[lang].update(set(terms(text)))
            if sum(map(len, seen.values())) > HELD_TERMS:
                yield from passed_on(seen)
                seen.clear()
        yield from passed_on(seen)

    def passed_on(seen: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counter in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(counter)), pa.array(counter.keys(), pa.binary()), pa.array(counter.values(), pa.int64())],
                names=["lang", "term", "docs"])

    found = rows.select("lang", "text").mapInArrow(count, "lang string, term binary, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def _shard_of(hashes: np.ndarray, shards: int | np.ndarray) -> np.ndarray:
    return ((hashes[:, 0] >> np.uint64(40)) % np.asarray(shards, np.uint64)).astype(np.int32)


def _perfect_hashes(frequent: DataFrame) -> DataFrame:
    """The vocabulary of each language in shards of about ``SHARD_TERMS`` terms, each with its hash."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shard = _shard_of(digests(batch.column("term").to_pylist()), batch.column("shards").to_numpy())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)], names=["lang", "term", "shards", "shard"])

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                hashed = PerfectHash.of(one.column("terms")[0].as_py())
                seeds = hashed.seeds.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [one.column("lang"), one.column("shard"), one.column("shards"), pa.array([seeds], pa.binary()),
                     pa.ListArray.from_arrays([0, len(hashed.keys)], hashed.keys), pa.array([len(seeds) + hashed.keys.nbytes])],
                    names=["lang", "shard", "shards", "seeds", "keys", "bytes"])

    shards = frequent.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).cast("int").alias("shards"))
    dealt = frequent.join(shards, "lang").select("lang", "term", "shards").mapInArrow(
        deal, "lang string, term binary, shards int, shard int")
    return (dealt.groupBy("lang", "shard", "shards").agg(F.collect_list("term").alias("terms"))
            .mapInArrow(build, _SHARD))


def _recount(work: Workspace, rows: DataFrame, shards: DataFrame, broadcast_bytes: int) -> DataFrame:
    """``lang, source, shard, slot, term, n``: how often every group uses the terms of its language."""
    before = F.sum("bytes").over(Window.orderBy("lang", "shard")) - F.col("bytes")  # one row per shard
    passes = work.store(shards.select("lang", "shard", F.floor(before / broadcast_bytes).alias("turn")), "passes")
    last = passes.agg(F.max("turn")).first()[0]
    counts = rows.sparkSession.createDataFrame([], _COUNT)
    for turn in range(0 if last is None else last + 1):
        hashes: dict[str, tuple[int, dict[int, PerfectHash]]] = {}
        for batch in shards.join(passes.where(F.col("turn") == turn), ["lang", "shard"]).toArrow().to_batches():
            for row in range(batch.num_rows):
                lang, shard, total = (batch.column(name)[row].as_py() for name in ("lang", "shard", "shards"))
                hashed = PerfectHash(np.frombuffer(batch.column("seeds")[row].as_py(), np.int64),
                                     pa.concat_arrays([batch.column("keys")[row].values]))
                hashes.setdefault(lang, (total, {}))[1][shard] = hashed
        sent = rows.sparkSession.sparkContext.broadcast(hashes)
        found = rows.mapInArrow(_slot_counter(sent), _COUNT).groupBy("lang", "source", "shard", "slot").agg(
            F.first("term").alias("term"), F.sum("n").alias("n"))
        counts = counts.unionByName(work.store(found, f"counts-{turn}"))
        sent.unpersist()
    return counts


def _slot_counter(sent):
    """A task of the second pass, which counts terms in the slots of the hashes in broadcast ``sent``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[tuple, np.ndarray] = {}
        for batch in text_slices(batches, "text"):
            texts = defaultdict(list)
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
                                          batch.column("text").cast(pa.binary()).to_pylist()):
                if lang in sent.value:
                    texts[lang, source].append(text)
            for (lang, source), held in texts.items():
                counter = Counter(terms(b" ".join(held)))
                if not counter:
                    continue
                total, hashes = sent.value[lang]
                words, times = list(counter), np.fromiter(counter.values(), np.int64, len(counter))
                found, column = digests(words), pa.array(words, pa.binary())
                shard = _shard_of(found, total)
                for number, hashed in hashes.items():
                    here = np.flatnonzero(shard == number)
                    at = hashed.find(column.take(pa.array(here)), found[here])
                    if (lang, source, number) not in slots:
                        slots[lang, source, number] = np.zeros(len(hashed.keys), np.int64)
                    slots[lang, source, number][at[at >= 0]] += times[here[at >= 0]]
            if sum(dense.nbytes for dense in slots.values()) > SLOT_BYTES:
                yield from passed_on(slots)
                slots.clear()
        yield from passed_on(slots)

    def passed_on(slots: dict[tuple, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, source, number), dense in slots.items():
            at = np.flatnonzero(dense)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(at)), pa.repeat(source, len(at)), pa.array(np.full(len(at), number, np.int32)),
                 pa.array(at.astype(np.int32)), sent.value[lang][1][number].keys.take(pa.array(at)), pa.array(dense[at])],
                names=["lang", "source", "shard", "slot", "term", "n"])

    return count


def _terms(shares: DataFrame, known: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """The terms of which a source has a larger share than its language, and the ``top`` of them by difference."""
    whole = known.groupBy("lang").agg(F.sum("n").alias("total")).join(sizes, "lang")
    common = (shares.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("n")).join(whole, "lang")
              .select("lang", "shard", "slot", _share(F.col("n"), F.col("total") + 2 * F.col("v")).alias("q")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (shares.join(common, ["lang", "shard", "slot"]).where(F.col("p") > F.col("q"))
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                    _difference(F.col("p"), F.col("q")).alias("value"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of every two sources of a language.

    Terms are compared in blocks of at most about ``CELLS`` shares, dense in sources and terms.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    placed = groups.withColumn("place", place)
    # Without a vocabulary, nothing reads the share of unseen terms.
    unseen = F.when(F.col("whole") > 0, _share(F.lit(0), F.greatest("whole", F.lit(1)))).otherwise(0)
    sources = placed.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "source", unseen.alias("p")))).alias("sources"), F.count("*").alias("many"))
    width = F.greatest(F.lit(1), F.floor(CELLS / F.col("many")))
    cells = (shares.select("lang", "source", "shard", "slot", "p").join(placed.select("lang", "source", "place"), ["lang", "source"])
             .join(sources.select("lang", "many"), "lang")
             .groupBy("lang", "shard", F.floor(F.col("slot") / width).alias("block"))
             .agg(F.collect_list(F.struct("place", "slot", "p")).alias("cells")).select("lang", "cells"))
    none = sources.select("lang", F.array().cast("array<struct<place:int,slot:int,p:bigint>>").alias("cells"))
    summed = (cells.unionByName(none).join(sources.select("lang", "sources"), "lang")
              .mapInArrow(_compare, "lang string, source string, item string, value long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return summed.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(order))


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            sources, cells = batch.column("sources")[row].values, batch.column("cells")[row].values
            names, many = sources.field("source"), len(sources)
            slots, column = np.unique(cells.field("slot").to_numpy(), return_inverse=True)
            share = np.repeat(sources.field("p").to_numpy()[:, None], len(slots), 1)
            share[cells.field("place").to_numpy(), column] = cells.field("p").to_numpy()
            for one in range(many):
                value = ((share - share[one]) ** 2 // (share + share[one])).sum(1)
                others = pa.array(np.flatnonzero(np.arange(many) != one))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("lang")[row], many - 1), pa.repeat(names[one], many - 1), names.take(others),
                     pa.array(value).take(others)], names=["lang", "source", "item", "value"])
