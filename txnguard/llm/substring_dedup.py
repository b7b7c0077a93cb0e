"""Removing passages that an earlier document already holds, with suffix automata.

An automaton of a whole corpus fits no machine, and streaming every document past the
automaton of every shard grows with the square of the corpus. Both are avoided by dealing
passages instead of documents. Every window of ``threshold`` words has an anchor, the
five-word run in it with the least hash, so equal windows have equal anchors. A first pass
finds the anchors that several documents hold. The passages around these are dealt by anchor
to shards; a task feeds a shard's passages to suffix automata in document order and reads
the matching statistics of each passage against those of earlier documents. An anchor with
so many different passages that one task could not hold them is dealt once more, by whole
windows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnguard.llm.arrowbatches import run_bounds, text_slices, whole_runs
from txnguard.llm.automaton import SuffixAutomaton
from txnguard.llm.wordblocks import split_words, window_hashes
from txnguard.llm.workspace import Workspace

ANCHOR = 5  # words
SHARD_BYTES = 8 << 20  # text per shard, on average
HOT_BYTES = 1 << 20  # passages around one anchor beyond which its windows are dealt one by one
SALTS = 32  # tasks among which the holders of one window are spread

_SPANS = "array<struct<start:int,stop:int>>"


def remove_repeated_passages(docs: DataFrame, threshold: int = 13) -> DataFrame:
    """All columns of ``docs``, with ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` added.

    Words are runs of anything but ASCII white space and are compared as they stand. A word
    goes when a run of ``threshold`` words around it also occurs in a document with a smaller
    ``doc_id``, whatever is removed there. ``removed`` lists the maximal spans by word
    position (``start`` inclusive, ``stop`` exclusive); ``kept_text`` joins the other words by
    one space. Null texts are treated as empty. Rows without a ``doc_id`` are kept whole and
    take nothing from others. A row that is repeated exactly gets the same result each time;
    ``doc_id`` must not stand for different texts. Existing columns named like an added one
    are replaced. ``threshold`` is at least 5.
    """
    if threshold < ANCHOR:
        raise ValueError(f"threshold must be at least {ANCHOR} words")
    work = Workspace(docs.sparkSession, "substring-dedup")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = texts.where("doc_id is not null and text is not null")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1

    dealt = work.store(named.mapInArrow(_deal_anchors(threshold, shards), "shard long, anchors binary, ids binary, "
                                        "places binary, doc_id long, at array<int>"), "anchors")
    shared = (dealt.where("shard is not null").select("shard", "anchors", "ids", "places").repartition("shard")
              .sortWithinPartitions("shard").mapInArrow(_shared_anchors, "doc_id long, at array<int>"))
    known = dealt.where("shard is null").select("doc_id", "at")
    places = work.store(shared.union(known).groupBy("doc_id").agg(F.flatten(F.collect_list("at")).alias("at")), "places")

    passages = work.store(named.join(places, "doc_id").mapInArrow(
        _deal_passages(threshold, shards), f"shard long, anchors binary, ids binary, places binary, sizes binary, "
        f"passages binary, doc_id long, spans {_SPANS}"), "passages")
    known = passages.where("shard is null").select("doc_id", "spans")
    sent = passages.where("shard is not null").drop("doc_id", "spans")
    hot = (sent.select("anchors", "sizes").mapInArrow(_anchor_bytes, "anchor long, size long")
           .groupBy("anchor").agg(F.sum("size").alias("size")).where(F.col("size") > HOT_BYTES).select("anchor").toArrow())
    if len(hot):
        anchors = hot["anchor"].to_numpy().view(np.uint64)
        windows = work.store(sent.mapInArrow(_deal_windows(anchors, threshold), "window binary, doc_id long, start int"), "windows")
        known = known.union(_repeated_windows(windows, threshold))
        sent = sent.mapInArrow(_without(anchors), sent.schema)
    found = (sent.repartition("shard")
             .sortWithinPartitions("shard").mapInArrow(_match_shards(threshold), f"doc_id long, spans {_SPANS}"))
    spans = work.store(found.union(known).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")), "spans")
    return _cut_out(docs, spans)


def _windows(column: pa.Array, threshold: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text row, first word in it, number of windows, anchor; and the words."""
    words = split_words(column)
    grams = window_hashes(words.hash, ANCHOR)
    count = len(words.hash) - threshold + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), words
    least, place = grams[:count].copy(), np.arange(count)
    for step in range(1, threshold - ANCHOR + 1):
        ahead = grams[step:step + count]
        less = ahead < least
        least[less] = ahead[less]
        place[less] = np.flatnonzero(less) + step
    row = np.repeat(np.arange(len(column)), np.diff(words.first))
    inside = row[:count] == row[threshold - 1:]
    fresh = np.r_[True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]) | (row[1:count] != row[:count - 1])]
    starts = np.flatnonzero(fresh)
    sizes = np.diff(np.r_[starts, count])
    starts, sizes = starts[inside[starts]], sizes[inside[starts]]
    return row[starts], starts - words.first[row[starts]], sizes, least[starts], words


def _deal_anchors(threshold: int, shards: int):
    """Rows for shards, and rows with the places of anchors already seen in two documents here."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            row, place, _, anchor, _ = _windows(batch.column("text"), threshold)
            if not len(row):
                continue
            doc = batch.column("doc_id").to_numpy()[row]
            order = np.lexsort((doc, anchor))
            anchor, doc, place, row = anchor[order], doc[order], place[order], row[order]
            bounds = run_bounds(anchor)
            lead = np.repeat(bounds[:-1], np.diff(bounds))
            several = np.repeat(doc[bounds[1:] - 1] != doc[bounds[:-1]], np.diff(bounds))
            sent = ~several | (np.arange(len(doc)) == lead)  # one stands for all where several documents share it
            shard = anchor[sent] % np.uint64(shards)
            by = np.argsort(shard, kind="stable")
            cuts = run_bounds(shard[by])
            columns = [x[sent][by] for x in (anchor, doc, place.astype(np.int32))]
            yield _rows(shards=shard[by][cuts[:-1]].astype(np.int64), anchors=_pieces(columns[0], cuts),
                        ids=_pieces(columns[1], cuts), places=_pieces(columns[2], cuts))
            if several.any():
                row, place = row[several], place[several]
                by = np.argsort(row, kind="stable")
                cuts = run_bounds(row[by])
                at = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(place[by].astype(np.int32)))
                yield _rows(doc_id=doc[several][by][cuts[:-1]], at=at)

    def _rows(shards=None, anchors=None, ids=None, places=None, doc_id=None, at=None) -> pa.RecordBatch:
        size = len(shards if shards is not None else doc_id)
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays(
            [pa.nulls(size, kind) if x is None else pa.array(x, kind) if not isinstance(x, pa.Array) else x
             for x, kind in zip((shards, anchors, ids, places, doc_id, at), kinds)],
            names=["shard", "anchors", "ids", "places", "doc_id", "at"])
    return deal


def _pieces(values: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    return [values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


def _join(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for table in whole_runs(batches, "shard"):
        bounds = run_bounds(table["shard"].to_numpy())
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield table.slice(a, b - a)


def _shared_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the anchors that several documents sent to the shard."""
    for shard in _shards(batches):
        anchor, doc = _join(shard["anchors"], np.uint64), _join(shard["ids"], np.int64)
        order = np.lexsort((doc, anchor))
        bounds = run_bounds(anchor[order])
        several = np.repeat(doc[order[bounds[1:] - 1]] != doc[order[bounds[:-1]]], np.diff(bounds))
        doc, place = doc[order[several]], _join(shard["places"], np.int32)[order[several]]
        alone = pa.array(np.arange(len(doc) + 1, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.ListArray.from_arrays(alone, pa.array(place))], names=["doc_id", "at"])


def _deal_passages(threshold: int, shards: int, remembered: int = 300_000):
    """Passages around shared anchors for the shards; copies of one met before with a smaller document are settled here."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in text_slices(batches, "text"):
            row, place, windows, anchor, words = _windows(batch.column("text"), threshold)
            at = batch.column("at")
            wanted = np.repeat(np.arange(len(at)), at.value_lengths().to_numpy()) << 32 | at.flatten().to_numpy()
            chosen = np.flatnonzero(np.isin(row << 32 | place, wanted))
            row, place, windows, anchor = row[chosen], place[chosen], windows[chosen], anchor[chosen]
            first = words.first[row] + place
            ids, raw = batch.column("doc_id").to_numpy()[row], words.data.tobytes()
            stops = (place + windows + threshold - 1).tolist()
            sent, texts, spans = [], [], defaultdict(list)
            for k, (a, b, doc) in enumerate(zip(words.start[first].tolist(), words.end[first + windows + threshold - 2].tolist(),
                                                ids.tolist())):
                passage = raw[a:b]
                before = seen.get(passage, doc)
                if before < doc:
                    spans[doc].append({"start": int(place[k]), "stop": stops[k]})
                else:
                    seen[passage] = doc
                    sent.append(k)
                    texts.append(passage)
            if len(seen) > remembered:
                seen.clear()
            shard = anchor[sent] % np.uint64(shards)
            by = np.argsort(shard, kind="stable")
            cuts = run_bounds(shard[by])
            order, size = np.array(sent, np.int64)[by], len(cuts) - 1
            sizes = np.array([len(x) for x in texts], np.int32)[by]
            joined = [b"".join([texts[k] for k in by[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]
            names = ["shard", "anchors", "ids", "places", "sizes", "passages", "doc_id", "spans"]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[by][cuts[:-1]].astype(np.int64)),
                 *[pa.array(_pieces(x, cuts), pa.binary()) for x in (anchor[order], ids[order], place[order].astype(np.int32), sizes)],
                 pa.array(joined, pa.binary()), pa.nulls(size, pa.int64()), pa.nulls(size, kind)], names=names)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(spans), pa.int64()), *[pa.nulls(len(spans), pa.binary())] * 5,
                 pa.array(list(spans), pa.int64()), pa.array(list(spans.values()), kind)], names=names)
    return deal


def _anchor_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the passages around each anchor, summed within a batch."""
    for batch in batches:
        anchor, at = np.unique(_join(batch.column("anchors"), np.uint64), return_inverse=True)
        size = np.bincount(at, _join(batch.column("sizes"), np.int32), len(anchor)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(size)], names=["anchor", "size"])


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Anchors, documents, places, sizes and texts of the passages in a row for a shard."""
    anchor, doc, place, size = (np.frombuffer(row[name], kind) for name, kind in (
        ("anchors", np.uint64), ("ids", np.int64), ("places", np.int32), ("sizes", np.int32)))
    stops = np.cumsum(size, dtype=np.int64)
    return anchor, doc, place, size, [row["passages"][a:b] for a, b in zip((stops - size).tolist(), stops.tolist())]


def _without(hot: np.ndarray):
    """The rows for shards without the passages around ``hot`` anchors."""
    def leave_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                anchor, doc, place, size, texts = _unpacked(row)
                left = ~np.isin(anchor, hot)
                if not left.all():
                    row |= {"anchors": anchor[left].tobytes(), "ids": doc[left].tobytes(), "places": place[left].tobytes(),
                            "sizes": size[left].tobytes(), "passages": b"".join([texts[k] for k in np.flatnonzero(left)])}
            yield pa.RecordBatch.from_pylist([row for row in rows if row["anchors"]], batch.schema)
    return leave_out


def _deal_windows(hot: np.ndarray, threshold: int):
    """A digest of every window of the passages around ``hot`` anchors, with its document and place."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchor, doc, place, _, texts = _unpacked(row)
                found, docs, starts = [], [], []
                for k in np.flatnonzero(np.isin(anchor, hot)).tolist():
                    words = texts[k].split()
                    count = len(words) - threshold + 1
                    found += [hashlib.blake2b(b" ".join(words[a:a + threshold]), digest_size=16).digest() for a in range(count)]
                    docs += [doc[k]] * count
                    starts += range(place[k], place[k] + count)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(docs, pa.int64()), pa.array(starts, pa.int32())],
                                                     names=["window", "doc_id", "start"])
    return deal


def _repeated_windows(windows: DataFrame, threshold: int) -> DataFrame:
    """Spans of the windows that a document with a smaller id holds too; salted, as many may hold one window."""
    first = (windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").select("window", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    span = F.struct("start", (F.col("start") + threshold).alias("stop"))
    salted = windows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return salted.join(first, ["window", "salt"]).where("doc_id > first").select("doc_id", F.array(span).alias("spans"))


def _match_shards(threshold: int):
    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            anchor, doc = _join(shard["anchors"], np.uint64), _join(shard["ids"], np.int64)
            place, raw = _join(shard["places"], np.int32).tolist(), b"".join(shard["passages"].to_pylist())
            stops = np.cumsum(_join(shard["sizes"], np.int32), dtype=np.int64)
            starts = np.r_[0, stops[:-1]].tolist()
            stops, order = stops.tolist(), np.lexsort((doc, anchor))
            bounds, ids, found = run_bounds(anchor[order]).tolist(), doc.tolist(), []
            for a, b in zip(bounds[:-1], bounds[1:]):
                group = order[a:b].tolist()
                if ids[group[0]] == ids[group[-1]]:
                    continue
                passages = [(ids[k], place[k], raw[starts[k]:stops[k]]) for k in group]
                found += _match_passages(passages, threshold)
            docs, starts, stops = np.array(found, np.int64).reshape(-1, 3).T
            spans = pa.StructArray.from_arrays([pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32))], ["start", "stop"])
            alone = pa.array(np.arange(len(docs) + 1, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.ListArray.from_arrays(alone, spans)], names=["doc_id", "spans"])
    return match


def _match_passages(passages: list[tuple[int, int, bytes]], threshold: int) -> Iterator[tuple[int, int, int]]:
    """Spans of each passage that passages of earlier documents hold; ``passages`` are in document order."""
    automaton, held = SuffixAutomaton(), set()
    waiting: dict[bytes, list[bytes]] = {}  # of the document at hand
    now = passages[0][0]
    for doc, place, text in passages:
        if doc != now:
            for words in waiting.values():
                automaton.add(words)
            held.update(waiting)
            waiting, now = {}, doc
        words = text.split()
        if text in held:  # the automaton holds the whole passage
            yield doc, place, place + len(words)
            continue
        for start, stop in automaton.matched_spans(words, threshold) if held else ():
            yield doc, place + start, place + stop
        waiting[text] = words


def _cut_out(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Join the spans to their documents and drop the words they cover."""
    added = ("n_words", "n_removed", "removed", "kept_text")
    names = [x for x in docs.columns if x not in added]
    found = "spans"
    while found in names:
        found = f"_{found}"
    rows = (docs.select(F.struct(*names).alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
            .join(spans, "doc_id", "left").select("row.*", F.col("spans").alias(found)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            counts, gone, removed, kept = [], [], [], []
            for text, cuts in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column(found).to_pylist()):
                words, merged = (text or b"").split(), []
                for start, stop in sorted((x["start"], x["stop"]) for x in cuts or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(stop, merged[-1][1])
                    else:
                        merged.append([start, stop])
                counts.append(len(words))
                gone.append(sum(b - a for a, b in merged))
                removed.append([{"start": a, "stop": b} for a, b in merged])
                for a, b in reversed(merged):
                    del words[a:b]
                kept.append(b" ".join(words).decode())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(x) for x in names], pa.array(counts, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(removed, kind), pa.array(kept, pa.string())], names=[*names, *added])

    return rows.mapInArrow(cut, f"{schema}, n_words long, n_removed long, removed {_SPANS}, kept_text string")
