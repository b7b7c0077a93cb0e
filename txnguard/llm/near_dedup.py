"""Near-duplicate documents by a chosen-path set similarity join on word shingles.

Every distinct shingle set is sketched by minwise tokens. Independent trees branch the sets
by one chosen token at a time: sets that agree on it meet in a node. Small nodes are compared
exhaustively by sketch; in a large node every set is compared with a few pivots, sets very
close to a pivot leave, and the others branch on a further token. A pair of similar sets
shares a node of one tree with a probability of about its similarity, so a dozen trees miss
practically none.

Sketches only propose. Sets joined by proposals form a cloud, and each cloud is resolved on
full shingle sets: any two sets of a cloud are compared unless they are already connected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnguard.llm.arrowbatches import run_bounds, text_slices, whole_runs
from txnguard.llm.components import connected_components
from txnguard.llm.wordblocks import ASCII_LOWER, mix, split_words, window_hashes
from txnguard.llm.workspace import Workspace

TREES = 12  # a pair at similarity 0.75 shares no root token with a probability of 0.25 ** 12
TOKENS = 64  # minwise tokens of a sketch
NODE_ROWS = 128  # larger nodes branch
PIVOTS = 4
PROPOSE = 35  # equal tokens of 64 that propose a link: 3.7 deviations below similarity 0.75
PROPOSE_PIVOT = 24  # looser, as pivots also stand for the sets that leave with them
ABSORB = 48  # equal tokens with a pivot at which a set leaves the node
CLOUD_SHINGLES = 4_000_000  # a larger cloud is resolved by joins
SALTED_HOLDERS = 1000  # holders of a shingle that one task pairs with the others

_SEEDS = np.random.default_rng(20250106).integers(0, 1 << 32, (2, TOKENS), np.uint64).astype(np.uint32)
_SEEDS[1] |= np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within it, and where each text's begin."""
    words = split_words(column, fold=ASCII_LOWER)
    every = window_hashes(words.hash, size)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        found = every[a:b - size + 1] if b - a >= size else window_hashes(words.hash[a:b], b - a) if b > a else every[:0]
        found = np.sort(found)
        sets.append(found[np.r_[True, found[1:] != found[:-1]]] if len(found) > 1 else found)
    return (np.concatenate(sets) if sets else every[:0]), np.cumsum([0, *map(len, sets)])


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Texts are lower-cased (A-Z) and split at ASCII white space; a set holds the distinct
    ``size``-word shingles, or the whole sequence of a shorter text. Sets whose intersection
    is at least ``percent`` % of their union are linked, and ``component_id`` is the smallest
    document reachable over links. ``kept`` marks that document. Null, empty and blank
    texts have no shingles and no links. ``percent`` should be 60 or more, for which the
    proposal thresholds are set. A ``doc_id`` that occurs twice counts as two documents of one component
    and both rows are returned; rows without a ``doc_id`` stay alone with a null component
    and are kept. Further columns are ignored.
    """
    work = Workspace(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = work.store(texts.mapInArrow(_sketcher(size), "doc_id long, n_shingles long, content binary, tokens binary"),
                          "sketches")
    named = sketches.where("doc_id is not null and n_shingles > 0")
    copies = work.store(named.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"),
                                                     F.first("tokens").alias("tokens")), "copies")
    proposals = _proposals(copies, work)
    clouds = connected_components(proposals, work, "clouds")
    clouds = work.store(clouds.join(copies.select(F.col("first_id").alias("node"), "n"), "node"), "clouds")
    links = work.store(_resolve(texts, clouds, size, percent), "links")
    joined = connected_components(links, work, "joined")
    first = (copies.select("content", "first_id").join(joined.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("content", F.coalesce("component", "first_id").alias("component")))
    found = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("content")).alias("content"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (found.join(first, "content", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _sketcher(size: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            shingles, first = shingle_sets(batch.column("text"), size)
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            tokens = np.zeros((len(counts), TOKENS), np.uint32)
            content = np.zeros((len(counts), 2), np.uint64)
            if len(full):
                at, short = first[full], (shingles >> np.uint64(32)).astype(np.uint32)
                for k, (flip, factor) in enumerate(_SEEDS.T):
                    tokens[full, k] = np.minimum.reduceat((short ^ flip) * factor, at)
                content[full, 0] = np.add.reduceat(mix(shingles), at)
                content[full, 1] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts.astype(np.int64)), _binary(content), _binary(tokens)],
                names=["doc_id", "n_shingles", "content", "tokens"])
    return sketch


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a two-dimensional array."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The equally long binary values of a column as rows of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _proposals(copies: DataFrame, work: Workspace) -> DataFrame:
    """Pairs ``a, b`` of sets that the trees find similar by sketch."""
    def root(tree: int):
        return F.xxhash64(F.lit(tree), F.substring("tokens", 4 * tree + 1, 4))

    short = F.unhex(F.concat(*[F.hex(F.substring("tokens", 4 * k + 1, 1)) for k in range(TOKENS)]))
    level, found = 0, []
    nodes = work.store(copies.select(F.col("first_id").alias("id"), short.alias("sketch"),
                                     F.explode(F.array(*[root(k) for k in range(TREES)])).alias("node")), "nodes-0")
    while True:
        pivots = [F.min(F.struct(F.xxhash64("id", F.lit(k)).alias("order"), "id", "sketch")).alias(f"p{k}")
                  for k in range(PIVOTS)]
        large = work.store(nodes.groupBy("node").agg(F.count("*").alias("rows"), *pivots)
                           .where(F.col("rows") > NODE_ROWS), f"large-{level}")
        small = nodes.join(large.select("node"), "node", "left_anti")
        found.append(work.store(small.repartition("node").sortWithinPartitions("node")
                                .mapInArrow(_compare_nodes, "a long, b long").distinct(), f"proposed-{level}"))
        if large.isEmpty():
            break
        met = nodes.join(large.select("node", *[F.col(f"p{k}.{x}").alias(f"{x}{k}") for k in range(PIVOTS)
                                                for x in ("id", "sketch")]), "node")
        split = work.store(met.mapInArrow(_branch, "a long, b long, id long, sketch binary, node long"), f"split-{level}")
        found.append(split.where("a is not null").select("a", "b").distinct())
        work.drop(f"nodes-{level}")
        level += 1
        nodes = work.store(split.where("a is null").select("id", "sketch", "node"), f"nodes-{level}")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs


def _compare_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all sets of each node; pairs already connected within it are left out."""
    for table in whole_runs(batches, "node"):
        node, ids = table["node"].to_numpy(), table["id"].to_numpy()
        sketch, label, found = _matrix(table["sketch"], TOKENS), np.arange(len(node)), []
        for step in range(1, NODE_ROWS):
            low = np.flatnonzero(node[step:] == node[:-step])
            if not len(low):
                break
            low = low[label[low] != label[low + step]]
            low = low[(sketch[low] == sketch[low + step]).sum(1) >= PROPOSE]
            found.append((ids[low], ids[low + step]))
            label[low + step] = label[low]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])


def _branch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each set of a large node with its pivots, then pass it on to nodes of further tokens."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, sketch = batch.column("id").to_numpy(), _matrix(batch.column("sketch"), TOKENS)
        node = batch.column("node").to_numpy().view(np.uint64)
        absorbed, pairs, earlier = np.zeros(len(ids), bool), [], []
        for k in range(PIVOTS):
            own = _matrix(batch.column(f"sketch{k}"), TOKENS)
            equal = (sketch == own).sum(1)
            pivot = batch.column(f"id{k}").to_numpy()
            absorbed |= equal >= ABSORB
            near = (equal >= PROPOSE_PIVOT) & (ids != pivot)
            linked = near.copy()  # unless the pivot is itself linked to an earlier one that is near
            for before, close in earlier:
                linked &= ~(close & ((own == before).sum(1) >= PROPOSE_PIVOT))
            earlier.append((own, near))
            pairs.append((ids[linked], pivot[linked]))
        kept, children = np.flatnonzero(~absorbed), []
        for branch in (1, 2):  # the second branch is taken by a third of the nodes: 4/3 = 1/0.75 in the mean
            choice = mix(node[kept] + np.uint64(branch))
            rows = kept if branch == 1 else kept[choice % np.uint64(3) == 0]
            choice = choice if branch == 1 else choice[choice % np.uint64(3) == 0]
            token = (choice >> np.uint64(8)) % np.uint64(TOKENS)
            value = sketch[rows, token.astype(int)].astype(np.uint64)
            children.append((rows, mix(choice ^ (value + np.uint64(1))).view(np.int64)))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        rows, child = (np.concatenate(x) for x in zip(*children))
        none = pa.nulls(len(a), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), none, pa.nulls(len(a), pa.binary()), none],
                                         names=["a", "b", "id", "sketch", "node"])
        none = pa.nulls(len(rows), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.array(ids[rows]), _binary(sketch[rows]), pa.array(child)],
                                         names=["a", "b", "id", "sketch", "node"])


def _resolve(texts: DataFrame, clouds: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` on full shingle sets that connect each cloud as all its links would.

    A cloud of up to ``CLOUD_SHINGLES`` is compared in one task, a larger one by joins on rare shingles.
    """
    texts = texts.where("doc_id is not null").groupBy("doc_id").agg(F.min("text").alias("text"))
    large = clouds.groupBy("component").agg(F.sum("n").alias("total")).where(F.col("total") > CLOUD_SHINGLES).select("component")
    links = _compare_clouds(texts, clouds.join(large, "component", "left_anti"), size, percent)
    if large.isEmpty():
        return links
    work = Workspace(texts.sparkSession, "near-dedup-large")
    rows = texts.join(clouds.join(large, "component").withColumnRenamed("node", "doc_id"), "doc_id").select("doc_id", "component", "text")
    sets = work.store(rows.mapInArrow(_listed_sets(size), "node long, component long, shingles array<long>"), "sets")
    held = work.store(_rare_shingles(sets, percent), "held")
    first = work.store(_confirmed(_star_candidates(held, percent), sets, percent), "first")
    joined = connected_components(first, work, "first-joined")
    rooted = work.store(held.join(joined.withColumnRenamed("component", "root"), "node", "left")
                        .withColumn("root", F.coalesce("root", "node")), "rooted")
    return links.union(first).union(_confirmed(_candidates(rooted, percent), sets, percent))


def _listed_sets(size: int):
    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            shingles, first = shingle_sets(batch.column("text"), size)
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("component"), lists],
                                             names=["node", "component", "shingles"])
    return listed


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``component, shingle, holders, node, n, at, short``: the rarest shingles of each set that others hold too.

    With all sets in one order of shingles, rarest first, two sets of at least ``percent`` %
    share one among the first of the larger set and among the fewer first, marked ``short``, of the smaller.
    ``at`` is the place in that order.
    """
    every = sets.select("node", "component", F.explode("shingles").alias("shingle"))
    holders = every.groupBy("component", "shingle").agg(F.count("*").alias("holders"))
    n = F.col("n")
    ordered = (every.join(holders, ["component", "shingle"]).groupBy("component", "node")
               .agg(F.count("*").alias("n"), F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("order")))
    first = F.expr(f"slice(order, 1, cast(n - ceil({percent} * n / 100) + 1 as int))")
    return (ordered.select("component", "node", "n", F.posexplode(first).alias("at", "s")).where("s.holders > 1")
            .select("component", "s.shingle", "s.holders", "node", "n", "at",
                    ((100 + percent) * (n - F.col("at")) >= 2 * percent * n).alias("short")))


def _may_link(percent: int) -> str:
    """Whether sets x and y can reach ``percent`` % if the shingle at hand is the first they share."""
    return (f"x.node != y.node and 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) "
            f"and {100 + percent} * least(x.n - x.at, y.n - y.at) >= {percent} * (x.n + y.n)")


def _star_candidates(held: DataFrame, percent: int) -> DataFrame:
    """Each set with one holder of each of its rare shingles, which joins large groups of near copies in few pairs."""
    centre = held.where("short").groupBy("component", "shingle").agg(
        F.min(F.struct(F.xxhash64("node").alias("order"), "node", "n", "at")).alias("y"))
    return (held.join(centre, ["component", "shingle"]).withColumn("x", F.struct("node", "n", "at")).where(_may_link(percent))
            .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct())


def _candidates(held: DataFrame, percent: int) -> DataFrame:
    """All pairs with different ``root`` that share a rare shingle and can reach ``percent`` %.

    The holders of a shingle that have its most frequent root are not paired with each other,
    and those of a frequent shingle are spread over several tasks.
    """
    key = ["component", "shingle"]
    main = (held.groupBy(*key, "root").agg(F.count("*").alias("rows")).groupBy(*key)
            .agg(F.max_by("root", F.struct("rows", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1"))
    rows = held.join(main, key).withColumn("salts", F.ceil(F.col("holders") / SALTED_HOLDERS))
    value, other = F.struct("node", "n", "at", "root"), F.col("root") != F.col("main")
    x = rows.where("short").select(*key, F.when(other, 0).otherwise(1).alias("side"),
                                   F.pmod(F.xxhash64("node"), "salts").alias("salt"), value.alias("x"))
    y = (rows.withColumn("side", F.explode(F.when(other, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
         .select(*key, "side", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"), value.alias("y")))
    return (x.join(y, [*key, "side", "salt"]).where(f"x.root != y.root and {_may_link(percent)}")
            .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach ``percent`` %."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("p")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("q")), "b"))
    common = F.size(F.array_intersect("p", "q"))
    return both.where(100 * common >= percent * (F.size("p") + F.size("q") - common)).select("a", "b")


def _compare_clouds(texts: DataFrame, clouds: DataFrame, size: int, percent: int) -> DataFrame:
    def connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "place"):
            bounds, ids = run_bounds(table["place"].to_numpy()), table["doc_id"].to_numpy()
            for a, b in zip(bounds[:-1], bounds[1:]):
                pairs = _connect(*shingle_sets(table["text"].slice(a, b - a), size), percent) if b - a > 1 else []
                if pairs:
                    low, high = np.array(pairs).T + a
                    yield pa.RecordBatch.from_arrays([pa.array(ids[low]), pa.array(ids[high])], names=["a", "b"])

    rows = texts.join(clouds.withColumnRenamed("node", "doc_id"), "doc_id").select(F.col("component").alias("place"), "doc_id", "text")
    return rows.repartition("place").sortWithinPartitions("place", "doc_id").mapInArrow(connect, "a long, b long")


def _connect(shingles: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets as all pairs of at least ``percent`` % would.

    Sets are taken in breadth-first order, each compared with all sets not yet reached.
    """
    shingle = np.unique(shingles, return_inverse=True)[1]
    counts = np.diff(first)
    left, found, marked = np.arange(len(counts)), [], np.zeros(shingle.max(initial=0) + 1, bool)
    flat, at = shingle, first[:-1]
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        flat, at = flat[counts[queue[0]]:], at[1:] - counts[queue[0]]
        while queue and len(left):
            x = queue.pop()
            own = shingle[first[x]:first[x + 1]]
            marked[own] = True
            common = np.add.reduceat(marked[flat], at, dtype=np.int64)
            marked[own] = False
            near = 100 * common >= percent * (counts[left] + counts[x] - common)
            if near.any():
                found += [(x, y) for y in left[near]]
                queue += left[near].tolist()
                flat = flat[np.repeat(~near, counts[left])]
                left = left[~near]
                at = np.cumsum(counts[left]) - counts[left]
    return found
