"""Class balance, class weights, seeded splits and exact-size samples.

Seeded draws are hashes of the seed and the row's own content, so the result does not
depend on partitioning or input order. Splits and shuffles number exact copies first, so each
has its own draw; exact-size selections draw copies alike and count them.

Exact-size selection ("the k rows with the smallest draw") never sorts the table. The
draw's top bits give 65,536 ordered buckets; one aggregation counts rows per bucket,
a window over that small count table finds the single bucket where the k-th row falls,
and only the rows of that bucket are ranked. Everything else is decided by a broadcast
lookup of the bucket. The count table has at most groups × 65,536 rows, and the groups
used here are class labels, so what is broadcast has a fixed bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42
BUCKET_BITS = 16
_TIE_SALT = 7919
COPY_PIECE = 100_000


def row_draw(df: DataFrame, seed: int = DEFAULT_SEED, cols: list[str] | None = None) -> Column:
    """A 64-bit seeded hash of the row's content (all columns unless ``cols`` is given)."""
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in (cols or df.columns)])


def uniform_draw(df: DataFrame, seed: int = DEFAULT_SEED, cols: list[str] | None = None) -> Column:
    """A seeded draw uniform on [0, 1) from the row's content."""
    h = row_draw(df, seed, cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


# ---------------------------------------------------------------- class balance

def class_balance(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """One row: total, fraud, legit, their percentages and legit per fraud row."""
    counts = df.agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(F.col(label) == 1).alias("fraud"))
    total, fraud = F.col("total"), F.col("fraud")
    legit = total - fraud
    return counts.select(
        total, fraud, legit.alias("legit"),
        F.coalesce(F.try_divide(100.0 * fraud, total), F.lit(0.0)).alias("fraud_pct"),
        F.coalesce(F.try_divide(100.0 * legit, total), F.lit(0.0)).alias("legit_pct"),
        F.try_divide(legit.cast("double"), fraud).alias("legit_per_fraud"),
    )


def balanced_class_weights(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Per class: rows, weight N / (2·max(rows, 1)) and the class's total weight."""
    per_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy())
    weight = n.cast("double") / (2.0 * F.greatest(F.col("rows"), F.lit(1)))
    return (per_class.withColumn("weight", weight)
            .withColumn("total_weight", F.col("rows") * F.col("weight")))


def with_balanced_weight(df: DataFrame, label: str = "is_fraud", out: str = "weight") -> DataFrame:
    """Attach N / (2·class count) to each row; the two counts arrive as one broadcast row."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_pos"))
    joined = df.crossJoin(F.broadcast(counts))
    rows = F.when(F.col(label) == 1, F.col("_pos")).otherwise(F.col("_n") - F.col("_pos"))
    return (joined.withColumn(out, F.col("_n") / (2.0 * F.greatest(rows, F.lit(1))))
            .drop("_n", "_pos"))


def with_minority_weight(df: DataFrame, label: str = "isFraud", out: str = "classWeight") -> DataFrame:
    """Fraud rows weigh N / (2·fraud rows); legit rows weigh 1.0."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_pos"))
    joined = df.crossJoin(F.broadcast(counts))
    w = F.when(F.col(label) == 1, F.col("_n") / (2.0 * F.greatest(F.col("_pos"), F.lit(1)))).otherwise(1.0)
    return joined.withColumn(out, w).drop("_n", "_pos")


def positive_class_weight(df: DataFrame, label: str = "is_fraud", cap: float = 25.0) -> DataFrame:
    """n_legit, n_fraud, their ratio, and the ratio rounded to 2 places and capped."""
    counts = df.agg(F.count_if(F.col(label) == 0).alias("n_legit"),
                    F.count_if(F.col(label) == 1).alias("n_fraud"))
    ratio = F.try_divide(F.col("n_legit").cast("double"), F.col("n_fraud"))
    return counts.select("n_legit", "n_fraud", ratio.alias("scale_pos_weight"),
                         F.when(ratio.isNotNull(), F.least(F.round(ratio, 2), F.lit(float(cap)))).alias("capped_weight"))


# ---------------------------------------------------------------- splits and samples

def _repeat(rows: DataFrame, times: str, out: str) -> DataFrame:
    """Each row as often as its column ``times`` says, numbered from 0 in ``out``.

    Copies are made in pieces of ``COPY_PIECE``, so no array grows with the number of copies.
    """
    last_piece = F.expr(f"({times} - 1) div {COPY_PIECE}")
    pieces = rows.where(F.col(times) > 0).withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), last_piece)))
    first = F.col("_piece") * COPY_PIECE
    return (pieces.withColumn(out, F.explode(F.sequence(first, F.least(F.col(times), first + COPY_PIECE) - 1)))
            .drop("_piece", times))


def numbered_copies(df: DataFrame, out: str = "_copy") -> DataFrame:
    """All rows, exact copies numbered from 0 in ``out``, so that a draw can tell them apart.

    Copies collapse into a count before the shuffle, which keeps a row repeated across a
    third of the table as cheap as any other.
    """
    counted = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_times"))
    return _repeat(counted, "_times", out)


def random_split(df: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED,
                 out: str = "split") -> DataFrame:
    """Each row, copies included, independently goes to ``test`` with probability ``test_fraction``."""
    rows = numbered_copies(df)
    u = uniform_draw(rows, seed)
    return rows.withColumn(out, F.when(u < test_fraction, "test").otherwise("train")).drop("_copy")


def _with_keys(df: DataFrame, seed: int):
    h = row_draw(df, seed)
    tie = row_draw(df, seed + _TIE_SALT)
    return (df.withColumn("_h", h).withColumn("_t", tie)
            .withColumn("_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS)))


def _ranked_copies(rows: DataFrame, partition: list[str], columns: list[str]) -> DataFrame:
    """Distinct rows with their copy count ``_c`` and ``_before``: copies ranked ahead of them.

    Exact copies share a draw, so grouping by content first turns any number of copies
    into one row (partial aggregation collapses them before the shuffle); the window then
    ranks distinct rows only, which keeps even a row repeated across a third of the
    table out of a single task.
    """
    distinct = rows.groupBy(*partition, "_h", "_t", *columns).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*partition).orderBy("_h", "_t").rowsBetween(Window.unboundedPreceding, -1)
    return distinct.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))


def select_smallest(df: DataFrame, quota: DataFrame | int, group: str | None = None,
                    seed: int = DEFAULT_SEED, out: str = "selected") -> DataFrame:
    """Mark, within each group, the ``quota`` rows with the smallest seeded draw.

    ``quota`` is an int for every group, or a DataFrame of (group, ``_k``). Exact copies
    of a row share a draw and are picked as often as the quota reaches them. The output
    is the input plus a boolean ``out``; no row is dropped.
    """
    columns = df.columns
    keyed = _with_keys(df, seed)
    gcols = [group] if group else []
    counts = keyed.groupBy(*gcols, "_b").agg(F.count(F.lit(1)).alias("_c"))
    if isinstance(quota, int):
        counts = counts.withColumn("_k", F.lit(quota).cast("long"))
    else:
        counts = counts.join(F.broadcast(quota), on=gcols, how="left").fillna(0, ["_k"])
    w = Window.partitionBy(*gcols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    status = (counts.withColumn("_need", F.col("_k") - F.col("_before"))
              .withColumn("_all", F.col("_need") >= F.col("_c"))
              .select(*gcols, "_b", "_need", "_all"))
    tagged = keyed.join(F.broadcast(status), on=[*gcols, "_b"], how="inner")
    boundary = (F.col("_need") > 0) & ~F.col("_all")
    rest = tagged.filter(~boundary).select(*[F.col(f"`{c}`") for c in columns],
                                           (F.col("_all") & (F.col("_need") > 0)).alias(out))
    edge_cols = [c for c in columns if c not in gcols]
    ranked = _ranked_copies(tagged.filter(boundary), [*gcols, "_b", "_need"], edge_cols)
    take = F.least(F.col("_c"), F.greatest(F.col("_need") - F.col("_before"), F.lit(0)))
    parts = F.array(F.struct(F.lit(True).alias("flag"), take.alias("times")),
                    F.struct(F.lit(False).alias("flag"), (F.col("_c") - take).alias("times")))
    counted = ranked.withColumn("_part", F.explode(parts)).withColumn("_times", F.col("_part.times"))
    edge = _repeat(counted, "_times", "_copy").select(*[F.col(f"`{c}`") for c in columns], F.col("_part.flag").alias(out))
    return rest.unionByName(edge)


def stratified_split(df: DataFrame, label: str = "is_fraud", test_fraction: float = 0.2,
                     seed: int = DEFAULT_SEED, out: str = "split") -> DataFrame:
    """Within each label value of c rows, exactly round(c·test_fraction) rows go to test."""
    quota = (df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
             .select(label, F.round(F.col("_n") * test_fraction).cast("long").alias("_k")))
    marked = select_smallest(df, quota, group=label, seed=seed, out="_test")
    return marked.withColumn(out, F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def undersample_majority(df: DataFrame, cap: int = 120000, label: str = "is_fraud",
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """All fraud rows plus min(cap, legit rows) legit rows by a seeded draw over the table."""
    fraud = df.filter(F.col(label) == 1)
    legit = df.filter(F.col(label) == 0)
    picked = select_smallest(legit, int(cap), seed=seed, out="_pick")
    return fraud.unionByName(picked.filter("_pick").drop("_pick"))


def sample_rows(df: DataFrame, n: int = 50000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each row equally likely."""
    return select_smallest(df, int(n), seed=seed, out="_pick").filter("_pick").drop("_pick")


def shuffle_rows(df: DataFrame, seed: int = DEFAULT_SEED, out: str = "position") -> DataFrame:
    """Positions 1..n forming a seeded random permutation of the rows, copies included.

    Rows are ranked by draw within ordered buckets, and each bucket's offset comes from a
    broadcast cumulative count, so no single task sorts the whole table.
    """
    keyed = _with_keys(numbered_copies(df), seed)
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", "_t"))
    return (keyed.join(F.broadcast(offsets), "_b").withColumn(out, F.col("_off") + rank)
            .select(F.col(out).cast("long").alias(out), *df.columns))
