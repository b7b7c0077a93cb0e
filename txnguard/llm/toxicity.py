"""Toxicity by a chain of linear classifiers over telling words.

Categories are predicted in order, and every model also sees the probabilities of the
categories before it. For training, these come from models that did not see the row (out of
fold), so later models meet the same kind of input as when they score new documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnguard.llm.arrowbatches import text_slices
from txnguard.llm.wordblocks import ASCII_LOWER, split_words
from txnguard.llm.workspace import Workspace

#: Bytes of words: ASCII letters and digits and all of other alphabets.
WORD_BYTES = np.array([chr(x).isalnum() or x > 127 for x in range(256)])


@dataclass
class ToxicityChain:
    """Fitted weights: ``words`` are sorted word hashes; a category's weights cover them and earlier categories."""

    words: np.ndarray
    weights: dict[str, np.ndarray]
    intercepts: dict[str, float]
    thresholds: dict[str, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """All columns of ``docs`` with ``p_<category>`` and ``is_<category>`` added for every category.

        Each row is scored by its own whole text; a null or empty text has no words. Existing
        columns named like an added one are replaced.
        """
        added = [f"p_{name}" for name in self.weights] + [f"is_{name}" for name in self.weights]
        names = [x for x in docs.columns if x not in added]
        rows = docs.select(*names)
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
        fields += [f"`{x}` {'double' if x.startswith('p_') else 'boolean'}" for x in added]

        def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text"):
                row, word = _known_words(batch.column("text"), self.words)
                scores: list[np.ndarray] = []
                for name, weights in self.weights.items():
                    total = np.bincount(row, weights[word], batch.num_rows) + self.intercepts[name]
                    for before, weight in zip(scores, weights[len(self.words):]):
                        total += weight * before
                    scores.append(_sigmoid(total))
                flags = [score >= limit for score, limit in zip(scores, self.thresholds.values())]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, scores), *map(pa.array, flags)],
                                                 names=[*names, *added])
        return rows.mapInArrow(apply, ", ".join(fields))


def _known_words(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text row and vocabulary index of every distinct known word of each text."""
    words = split_words(column, WORD_BYTES, ASCII_LOWER)
    at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == words.hash)
    row = np.searchsorted(words.first, known, "right") - 1
    return np.divmod(np.unique(row * len(vocabulary) + at[known]), len(vocabulary))


def fit_toxicity_chain(labelled: DataFrame, categories: list[str], max_rows: int = 20_000, folds: int = 3,
                       words: int = 100, penalty: float = 0.0005) -> ToxicityChain:
    """Fit one model per category of ``labelled`` (``doc_id``, ``text`` and a 0/1 column for each).

    At most ``max_rows`` rows are used, drawn by a hash of ``doc_id`` so that the choice
    doesn't depend on the input's order; all other documents only get scored. Rows without a
    text or with a null label are left out. The models see the ``words`` words per category
    whose frequency differs most between its classes, and the squared ``penalty`` keeps
    the weights of rare ones small. Each threshold gives the best F1 on out-of-fold probabilities. A category with one
    class only gets that class's certainty; without any usable row no document is called anything.
    """
    work = Workspace(labelled.sparkSession, "toxicity")
    drawn = work.store(labelled.where(F.col("text").isNotNull()).dropna(subset=categories)
                       .select("doc_id", "text", *[F.col(x).cast("double").alias(x) for x in categories])
                       .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).repartition(6), "drawn")
    vocabulary = _telling_words(drawn, categories, words)
    size = len(vocabulary)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            row, word = _known_words(batch.column("text"), vocabulary)
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            held = pa.ListArray.from_arrays(pa.array(cuts), pa.array(word.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("fold"), *[batch.column(x) for x in categories], held],
                                             names=["fold", *categories, "held"])

    labels = ", ".join(f"`{x}` double" for x in categories)
    fold = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(folds)).alias("fold")
    table = (drawn.select("*", fold).mapInArrow(features, f"fold long, {labels}, held array<int>")
             .toArrow())  # at most max_rows short lists of word numbers
    held = table["held"].combine_chunks()
    inputs = np.zeros((len(table), len(vocabulary)))
    inputs[np.repeat(np.arange(len(table)), held.value_lengths()), held.flatten()] = 1
    part = table["fold"].to_numpy()
    chain = ToxicityChain(vocabulary, {}, {}, {})
    for name in categories:
        truth, held_out = table[name].to_numpy(), np.zeros(len(table))
        for k in np.unique(part):
            weights = _fit(inputs[part != k], truth[part != k], penalty)
            held_out[part == k] = _sigmoid(inputs[part == k] @ weights[:-1] + weights[-1])
        weights = _fit(inputs, truth, penalty)
        chain.weights[name], chain.intercepts[name] = weights[:-1], float(weights[-1])
        chain.thresholds[name] = _best_threshold(held_out, truth)
        inputs = np.column_stack([inputs, held_out])
    return chain


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _fit(inputs: np.ndarray, truth: np.ndarray, penalty: float) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept."""
    if not len(truth):
        return np.r_[np.zeros(inputs.shape[1]), -30.0]  # as good as never
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    ridge = np.full(inputs.shape[1], penalty * max(len(inputs), 1))
    ridge[-1] = 1e-3
    weights = np.zeros(inputs.shape[1])
    for _ in range(12):
        chance = _sigmoid(inputs @ weights)
        slope = inputs.T @ (truth - chance) - ridge * weights
        bend = (inputs * (chance * (1 - chance) + 1e-6)[:, None]).T @ inputs + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _best_threshold(scores: np.ndarray, truth: np.ndarray) -> float:
    """The probability, in steps of 0.01, from which calling the category gives the best F1."""
    best = (0.0, 0.5)
    for limit in np.arange(1, 100) / 100:
        called = scores >= limit
        if called.any() and truth.any():
            best = max(best, (2 * truth[called].sum() / (called.sum() + truth.sum()), limit))
    return float(best[1])


def drawn_labels(labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """The ``max_rows`` labels that a fit would draw, to join with texts without moving the others."""
    return F.broadcast(labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))


def _telling_words(rows: DataFrame, categories: list[str], words: int) -> np.ndarray:
    """Sorted hashes of the words whose share of documents differs most between a category's classes."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = split_words(batch.column("text"), WORD_BYTES, ASCII_LOWER)
            distinct = [np.unique(found.hash[a:b]) for a, b in zip(found.first[:-1], found.first[1:])]
            row = np.repeat(np.arange(len(distinct)), [len(x) for x in distinct])
            word, at = np.unique(np.concatenate(distinct), return_inverse=True)
            sums = [np.bincount(at, batch.column(x).to_numpy()[row], len(word)) for x in categories]
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.bincount(at, minlength=len(word))),
                                              *map(pa.array, sums)], names=["word", "n", *categories])

    sizes = rows.agg(F.count("*").alias("n"), *[F.sum(x).alias(x) for x in categories]).first()
    if not sizes["n"]:
        return np.zeros(1, np.uint64)
    counts = (rows.mapInArrow(count, "word long, n long, " + ", ".join(f"`{x}` double" for x in categories))
              .groupBy("word").agg(F.sum("n").alias("n"), *[F.sum(x).alias(x) for x in categories]))
    chosen = {0}  # never empty
    for name in categories:
        ones, zeros = sizes[name], sizes["n"] - sizes[name]
        share = F.col("n") / sizes["n"]
        difference = F.abs(F.col(name) / max(ones, 1) - (F.col("n") - F.col(name)) / max(zeros, 1))
        best = counts.where("n >= 5").orderBy(F.desc(difference / F.sqrt(share * (1.01 - share))), "word").limit(words)
        chosen |= {row["word"] for row in best.select("word").collect()}
    return np.sort(np.array(list(chosen), np.int64).view(np.uint64))
