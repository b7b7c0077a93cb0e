"""Finding and removing benchmark passages in training documents by word n-grams.

The benchmark's word windows form a hash set that every task gets. Documents are scanned at
a stride: a window of ten words always holds a five-word seed that starts at every sixth
word of the document, so a sixth of the positions finds every window. Shorter windows have
seeds of their own length, so one short item brings no candidates for the others. Only the
documents with candidates are then confirmed word by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from txnguard.llm.workspace import Workspace

#: Estimated size up to which benchmark seeds, and the places to confirm, are sent to every task.
#: Beyond it they are joined by shuffling.
BROADCAST_BYTES = 64 << 20

_BREAKS = r"[\x00-\x2F:-@\[-`{-\x7F]"
_WORD = r"[^\x00-\x2F:-@\[-`{-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; null has none."""
    return _words(F.translate(text, _UPPER, _LOWER))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{_BREAKS}+"), "")


def _folded(text: Column) -> Column:
    """Lower case that doesn't depend on what follows a word, as that of a capital sigma otherwise does."""
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, although ``use`` names it in inner functions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _places(words: Column, size: Column | int, step: int = 1) -> Column:
    """Start positions of windows of ``size`` words, from 1, every ``step`` words."""
    last = F.size(words) - size + 1
    return F.when(last > 0, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _stride(n):
    """Words of a seed, and words between seeds of a document, for windows of ``n`` words."""
    width = F.floor((n + 1) / 2).cast("int") if isinstance(n, Column) else (n + 1) // 2
    return width, n - width + 1


def _seeds(words: Column, n: int) -> Column:
    """The seeds of a document by which its windows of ``n`` words are found."""
    width, step = _stride(n)
    return F.transform(_places(words, width, step), lambda at: F.struct(
        at.alias("place"), F.xxhash64(F.lit(n), F.slice(words, at, width)).alias("seed")))


def benchmark_grams(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``n, gram, item_ids``: each distinct window of the items with the items that hold it.

    An item of fewer than ``size`` words is one window of its own length.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normalised_words(F.col("text")).alias("words"))
    width = F.least(F.lit(size), F.size("words"))
    grams = (items.where(F.size("words") > 0)
             .select("item_id", "words", width.alias("n"), F.explode(_places(F.col("words"), width)).alias("at"))
             .select("item_id", "n", F.slice("words", F.col("at"), F.col("n")).alias("gram")))
    return grams.groupBy("n", "gram").agg(F.collect_set("item_id").alias("item_ids"))


def candidate_windows(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """``key, at, n, gram, item_ids``: places in ``docs`` (``key, text``) that may hold a window of ``grams``.

    No place that holds one is left out. A place is wrong only where half of a window fits.
    """
    size = F.length(F.array_join("gram", " ")) + F.length(F.array_join("item_ids", " ")) + 100
    lengths = grams.groupBy("n").agg(F.sum(size * _stride(F.col("n"))[1]).alias("bytes")).collect()  # a row per length
    width, step = _stride(F.col("n"))
    seeds = grams.select("*", F.explode(F.sequence(F.lit(0), step - 1)).alias("ahead")).select(
        F.xxhash64("n", F.transform(F.slice("gram", F.col("ahead") + 1, width), _folded)).alias("seed"), "*")
    if sum(row["bytes"] for row in lengths) <= BROADCAST_BYTES:
        seeds = F.broadcast(seeds)
    none = F.array().cast("array<struct<place:int,seed:bigint>>")
    # _folded() also folds letters beyond A-Z, which can only add candidates; it is much faster than translate().
    # An outer explode, as a plain one would split every text twice to leave out rows without seeds.
    scanned = docs.select("key", F.explode_outer(_once(_words(_folded(F.col("text"))), lambda words: F.concat(
        none, *[_seeds(words, row["n"]) for row in lengths]))).alias("s"))
    return (scanned.select("key", "s.*").join(seeds, "seed").withColumn("at", F.col("place") - F.col("ahead"))
            .where("at > 0").select("key", "at", "n", "gram", "item_ids"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """All columns of ``docs`` with ``n_words, n_hit, hit_items, contaminated`` and ``clean_text`` added.

    A document word is hit when it lies in a run of words that equals a window of a benchmark
    item (``item_id, text``). ``hit_items`` lists the items with such windows, as strings in
    string order; ``clean_text`` is the text without hit words and the characters before them.
    Null texts have no words and stay
    null; rows without a ``doc_id`` and repeated rows are treated like any other; items
    without an ``item_id`` hit words but are not listed. Existing columns named like an
    added one are replaced.
    """
    work = Workspace(docs.sparkSession, "decontaminate")
    grams = work.store(benchmark_grams(benchmark, size), "grams")
    # Rows are told apart by id and text, so that copies of an id or missing ids do no harm.
    key = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("text").alias("version")).alias("key")
    hits = work.store(candidate_windows(docs.select(key, "text"), grams).groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("at", "n", "gram", "item_ids"))).alias("hits")), "hits")

    added = ("n_words", "n_hit", "hit_items", "contaminated", "clean_text")
    names = [x for x in docs.columns if x not in added]
    # The few documents with candidates are looked up, so texts are shuffled only where those are too many to broadcast.
    if (hits.agg(F.sum(F.length(F.col("hits").cast("string")))).first()[0] or 0) <= BROADCAST_BYTES:
        hits = F.broadcast(hits)
    rows = docs.select(F.struct(*names).alias("row"), key).join(hits, "key", "left")
    sure = rows.withColumn("hits", F.when(F.col("hits").isNotNull(), _once(
        normalised_words(F.col("row.text")),
        lambda words: F.filter("hits", lambda h: F.slice(words, h["at"], h["n"]) == h["gram"]))))
    spans = F.aggregate("hits", F.array().cast("array<struct<start:int,stop:int>>"), _merge)
    sure = sure.withColumn("spans", F.when(F.size("hits") > 0, spans))
    hit = F.col("spans").isNotNull()
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["item_ids"]))))
    # Every word with the characters before it; what follows the last word is the remainder.
    pieces = F.regexp_extract_all("row.text", F.lit(f"{_BREAKS}*{_WORD}"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.exists("spans", lambda s: (i + 1 >= s["start"]) & (i + 1 < s["stop"])))
    clean = F.concat(F.array_join(kept, ""), F.regexp_extract("row.text", f"{_BREAKS}*$", 0))
    return sure.select("row", F.struct(
        F.size(_words(F.col("row.text"))).cast("long").alias("n_words"),
        F.when(hit, covered).otherwise(F.lit(0)).cast("long").alias("n_hit"),
        F.when(hit, items).otherwise(F.array().cast("array<string>")).alias("hit_items"),
        hit.alias("contaminated"), F.when(hit, clean).otherwise(F.col("row.text")).alias("clean_text")).alias("added")
    ).select("row.*", "added.*")


def _merge(spans: Column, hit: Column) -> Column:
    """Add a hit to merged spans, which come in order of their start."""
    last = F.element_at(spans, -1)
    stop = hit["at"] + hit["n"]
    joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], stop).alias("stop"))
    alone = F.array(F.struct(hit["at"].alias("start"), stop.alias("stop")))
    return F.when((F.size(spans) > 0) & (hit["at"] <= last["stop"]),
                  F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(joined))
                  ).otherwise(F.concat(spans, alone))
