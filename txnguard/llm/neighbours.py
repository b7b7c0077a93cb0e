"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are split on a bounded sample, and every vector is then dealt to its leaf in each
tree. A query walks all trees through one priority queue, nearest margins first, until the
hyperplanes it would have to cross lie too far away for near neighbours. So it sees few leaves
where vectors form clusters and many where all lie equally far apart. Its candidates are
reranked by exact distance where their leaf lies.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from txnguard.llm.arrowbatches import run_bounds

PIECE_ROWS = 20_000  # a leaf of more rows is searched in several tasks
BLOCK_DISTANCES = 4_000_000  # distances estimated at once


class Tree:
    """Hyperplanes of one tree; a child below zero is a leaf, whose ``members`` are rows of the sample."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, random: np.random.Generator):
        self.normals: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.children: list[list[int]] = []
        self.members: list[np.ndarray] = []
        self._split(sample, np.arange(len(sample)), leaf_rows, random)

    def _split(self, sample: np.ndarray, at: np.ndarray, leaf_rows: int, random: np.random.Generator) -> int:
        if len(at) > leaf_rows:
            a, b = sample[random.choice(at, 2, replace=False)]
            normal = (a - b) / np.linalg.norm(a - b)
            along = sample[at] @ normal
            offset = float(np.median(along))
            below = along < offset
            if below.any():
                node = len(self.normals)
                self.normals.append(normal)
                self.offsets.append(offset)
                self.children.append([0, 0])
                self.children[node] = [self._split(sample, at[below], leaf_rows, random),
                                       self._split(sample, at[~below], leaf_rows, random)]
                return node
        self.members.append(at)
        return -len(self.members)

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector, from 0."""
        found, waiting = np.zeros(len(rows), np.int64), [(0 if self.normals else -1, np.arange(len(rows)))]
        while waiting:
            node, at = waiting.pop()
            if node < 0:
                found[at] = -node - 1
            elif len(at):
                above = rows[at] @ self.normals[node] >= self.offsets[node]
                low, high = self.children[node]
                waiting += [(low, at[~above]), (high, at[above])]
        return found


def nearest_leaves(forest: list[Tree], sample: np.ndarray, query: np.ndarray, k: int, reach: float) -> list[tuple[int, int]]:
    """Leaves ``(tree, leaf)`` that may hold the ``k`` nearest vectors, smallest margins first.

    The first leaves, one for each tree, give an upper estimate of the distance to the ``k``-th
    neighbour. Along a hyperplane's normal, such a neighbour lies about that distance over the
    root of the dimensions away; the walk ends at margins beyond ``reach`` times this.
    """
    queue = [(0.0, tree, 0 if forest[tree].normals else -1) for tree in range(len(forest))]
    found: list[tuple[int, int]] = []
    seen, furthest = np.zeros(0, np.int64), math.inf
    while queue:
        missed, tree, node = heapq.heappop(queue)
        if missed > furthest:
            break
        if node < 0:
            found.append((tree, -node - 1))
            if furthest == math.inf:
                seen = np.union1d(seen, forest[tree].members[-node - 1])
                if len(found) >= len(forest) and len(seen) > k:
                    distance = np.sort(np.linalg.norm(sample[seen] - query, axis=1))[k]  # the query may be in the sample
                    furthest = reach * float(distance) / math.sqrt(len(query))
            continue
        margin = float(forest[tree].normals[node] @ query) - forest[tree].offsets[node]
        low, high = forest[tree].children[node]
        near, far = (high, low) if margin >= 0 else (low, high)
        heapq.heappush(queue, (missed, tree, near))
        heapq.heappush(queue, (max(missed, abs(margin)), tree, far))
    return found


def closest(ids: np.ndarray, data: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``query_id, vec_id, distance`` of the ``k`` rows of ``data`` closest to each query, itself left out.

    A matrix product leaves out what is surely too far; the rest is measured exactly.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        lengths, own = (data ** 2).sum(1), (queries ** 2).sum(1)
        rough = lengths + own[:, None] - 2 * queries @ data.T
    if not np.isfinite(rough).all():  # squares of huge entries overflow: measure everything
        rough = np.zeros_like(rough)
    last = min(k, len(ids) - 1)  # one more than k, for the query itself
    limit = np.partition(rough, last, axis=1)[:, last] + 1e-9 * (lengths.max() + own)
    query, at = np.nonzero(~(rough > limit[:, None]))
    other = ids[at] != query_ids[query]
    query, at = query[other], at[other]
    distance = np.sqrt(((data[at] - queries[query]) ** 2).sum(1))
    order = np.lexsort((ids[at], distance, query))
    query, at, distance = query[order], at[order], distance[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query_ids[query[first]], ids[at[first]], distance[first]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, trees: int = 10, reach: float = 0.55,
                       sample_rows: int = 20_000, leaf_rows: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers); further columns may serve
    ``is_query``. ``score`` is the Euclidean distance in double precision; ties go to the
    smaller ``vec_id``, and a query is never its own neighbour. Null ids and vectors, zero
    vectors, those with null or non-finite components and those of another length than the
    most frequent one take no part. Of equal vectors only the ``k + 1`` smallest ids are
    indexed, since no other can be a result. The forest is split on ``sample_rows`` vectors
    drawn by a hash of the id; all vectors are indexed. Leaves grow with the table once it
    exceeds the sample, so raise ``sample_rows`` as far as one machine's memory allows. A larger
    ``reach`` finds more neighbours and visits more leaves. No usable vector gives no rows.
    """
    spark = vectors.sparkSession
    value = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("v"), is_query.alias("asked"))
            .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull()).where(sound))
    lengths = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = lengths["width"] if lengths else 0
    rows = rows.where(F.size("v") == width)
    sample = rows.select("vec_id", "v").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    result = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return spark.createDataFrame([], result)
    points, random = np.unique(np.array(sample["v"].to_pylist()), axis=0), np.random.default_rng(42)
    forest = [Tree(points, leaf_rows, random) for _ in range(trees)]
    pieces = math.ceil(rows.count() * leaf_rows / len(points) / PIECE_ROWS)
    first = np.cumsum([0, *[len(tree.members) for tree in forest]])

    def read(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("v").flatten().to_numpy().reshape(-1, width)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                data, ids = read(batch), batch.column("vec_id")
                for tree, start in zip(forest, first):
                    place = (start + tree.leaf(data)) * pieces + ids.to_numpy() % pieces
                    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.zeros(len(data), bool)), ids, batch.column("v")],
                                                     names=["place", "asks", "vec_id", "v"])

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, query in enumerate(read(batch)):
                leaves = np.array([first[tree] + leaf for tree, leaf in nearest_leaves(forest, points, query, k, reach)])
                place = (leaves[:, None] * pieces + np.arange(pieces)).ravel()
                same = pa.array(np.full(len(place), at))
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.ones(len(place), bool)), batch.column("vec_id").take(same),
                                                  batch.column("v").take(same)], names=["place", "asks", "vec_id", "v"])

    def rerank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vectors of a place come before its queries, which are answered batch by batch."""
        current, held_ids, held = None, [], []
        for batch in batches:
            places, asks, ids = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("place", "asks", "vec_id"))
            data, bounds = read(batch), run_bounds(2 * places + asks)
            for a, b in zip(bounds[:-1], bounds[1:]):
                if places[a] != current:
                    current, held_ids, held = places[a], [], []
                if not asks[a]:
                    held_ids.append(ids[a:b])
                    held.append(data[a:b])
                elif held:
                    held_ids, held = [np.concatenate(held_ids)], [np.concatenate(held)]
                    step = max(1, BLOCK_DISTANCES // len(held[0]))
                    for start in range(a, b, step):
                        part = slice(start, min(b, start + step))
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in closest(held_ids[0], held[0], ids[part], data[part], k)],
                                                         names=["query_id", "vec_id", "score"])

    schema = "place long, asks boolean, vec_id long, v array<double>"
    alike = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    indexed = (rows.select("vec_id", "v").withColumn("n", alike).where(F.col("n") <= k + 1).drop("n")
               .mapInArrow(index, schema))
    asked = rows.where("asked").select("vec_id", "v").mapInArrow(ask, schema)
    found = (indexed.union(asked).repartition("place").sortWithinPartitions("place", "asks")
             .mapInArrow(rerank, "query_id long, vec_id long, score double").distinct())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
