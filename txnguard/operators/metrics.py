"""Evaluation aggregates: confusion counts, rates, threshold grids and curve areas.

All of them take several models side by side (a dict of model name -> column), so one
pass over the scored rows serves every model, and they accept group columns for
break-downs. Only aggregates ever leave the executors.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard.functions.numbers import finite, safe_ratio

# Decision thresholds searched when tuning: 0.05, 0.10, ... 0.60.
THRESHOLD_GRID = [round(i / 100, 2) for i in range(5, 65, 5)]
# Threshold used when no grid value gives a positive F1.
FALLBACK_THRESHOLD = 0.5


def long_by_model(df: DataFrame, columns: dict[str, str], value: str,
                  keep: list[str]) -> DataFrame:
    """Unpivot one column per model into (keep..., model, value) rows."""
    parts = [F.struct(F.lit(m).alias("model"), F.col(c).alias(value)) for m, c in columns.items()]
    return (df.select(*keep, F.explode(F.array(*parts)).alias("_m"))
            .select(*keep, "_m.model", f"_m.{value}"))


def prediction_at(score: Column, threshold: float | Column) -> Column:
    """1 when score >= threshold, else 0; NaN and null scores give 0."""
    return F.when(~F.isnan(score) & (score >= threshold), 1).otherwise(0)


# ---------------------------------------------------------------- confusion counts

def confusion_counts(df: DataFrame, predictions: dict[str, str], label: str,
                     group: list[str] | None = None) -> DataFrame:
    """tp, fp, tn, fn per model (and group) from 0/1 prediction columns."""
    group = group or []
    long = long_by_model(df, predictions, "_pred", [*group, label])
    y, p = F.col(label), F.col("_pred")
    return long.groupBy(*group, "model").agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p != 1) & (y == 0)).alias("tn"),
        F.count_if((p != 1) & (y == 1)).alias("fn"),
    )


def rates(counts: DataFrame, digits: int | None = 4) -> DataFrame:
    """Add accuracy, precision, recall, f1, fpr, fnr, detection_rate and weighted_f1.

    A zero denominator gives 0. ``digits`` rounds half up; None keeps full precision.
    """
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = safe_ratio(2 * precision * recall, precision + recall)
    neg_precision = safe_ratio(tn, tn + fn)
    neg_recall = safe_ratio(tn, tn + fp)
    neg_f1 = safe_ratio(2 * neg_precision * neg_recall, neg_precision + neg_recall)
    weighted = safe_ratio(f1 * (tp + fn) + neg_f1 * (tn + fp), tp + fp + tn + fn)
    values = {
        "accuracy": safe_ratio(tp + tn, tp + fp + tn + fn),
        "precision": precision,
        "recall": recall,
        "f1": f1,
        "fpr": safe_ratio(fp, fp + tn),
        "fnr": safe_ratio(fn, fn + tp),
        "detection_rate": recall,
        "weighted_f1": weighted,
    }
    if digits is not None:
        values = {k: F.round(v, digits) for k, v in values.items()}
    return counts.withColumns(values)


# ---------------------------------------------------------------- threshold grids

def threshold_grid_counts(df: DataFrame, scores: dict[str, str], label: str,
                          grid: list[float] = THRESHOLD_GRID) -> DataFrame:
    """tp, fp, tn, fn per (model, threshold) for ``score >= threshold``; NaN is never fraud.

    Each row is reduced to how many grid values it passes, so the pass over the rows
    costs one small aggregate however long the grid is.
    """
    grid_arr = F.array(*[F.lit(float(t)) for t in grid])

    def passes(score):
        return F.when(score.isNotNull() & ~F.isnan(score), F.size(F.filter(grid_arr, lambda t: score >= t))).otherwise(0)

    passed = {m: passes(F.col(c)) for m, c in scores.items()}
    wide = df.select(F.col(label).alias("_y"), *[v.alias(f"_k_{m}") for m, v in passed.items()])
    long = long_by_model(wide, {m: f"_k_{m}" for m in scores}, "_k", ["_y"])
    per_k = long.groupBy("model", "_k").agg(F.count_if(F.col("_y") == 1).alias("_pos"),
                                            F.count_if(F.col("_y") == 0).alias("_neg"))
    grid_df = F.posexplode(grid_arr)
    expanded = per_k.select("*", grid_df.alias("_j", "threshold"))
    hit = F.col("_k") > F.col("_j")
    counts = expanded.groupBy("model", "threshold").agg(
        F.sum(F.when(hit, F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~hit, F.col("_neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(~hit, F.col("_pos")).otherwise(0)).alias("fn"),
    )
    return counts.select("model", "threshold", *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")])


def sweep_rates(counts: DataFrame) -> DataFrame:
    """precision, recall and f1 = 2tp/(2tp+fp+fn) of grid counts, unrounded."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumns({
        "precision": safe_ratio(tp, tp + fp),
        "recall": safe_ratio(tp, tp + fn),
        "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
    })


def best_thresholds(sweep: DataFrame) -> DataFrame:
    """Per model the threshold of highest F1 (lowest on ties); 0.5 when every F1 is 0."""
    w = Window.partitionBy("model").orderBy(F.col("f1").desc(), F.col("threshold").asc())
    top = sweep.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    positive = F.col("f1") > 0
    return top.select(
        "model",
        F.when(positive, F.col("threshold")).otherwise(FALLBACK_THRESHOLD).alias("best_threshold"),
        F.when(positive, F.col("f1")).otherwise(0.0).alias("best_f1"),
    )


# ---------------------------------------------------------------- curve areas

def _score_cuts(df: DataFrame, scores: dict[str, str], points: int) -> dict[str, list[float]]:
    """Approximate quantile cut points of each model's finite scores (bounded: ``points``).

    Rank error about 1/(2·points) is enough for ranges of about equal size.
    """
    fractions = [i / points for i in range(points)]
    aggs = [F.percentile_approx(F.when(finite(F.col(c)), F.col(c)), fractions, 2 * points).alias(m)
            for m, c in scores.items()]
    row = df.agg(*aggs).first()
    return {m: sorted(set(row[m] or [])) for m in scores}


def _splits(values: list[float]) -> list[float]:
    inner = [v for v in sorted(set(values)) if v not in (float("-inf"), float("inf"))]
    return [float("-inf"), *(inner or [0.0]), float("inf")]


def _bucketize(df: DataFrame, scores: dict[str, str], cuts: dict[str, list[float]]) -> DataFrame:
    bucketizer = Bucketizer(
        splitsArray=[_splits(cuts[m]) for m in scores],
        inputCols=list(scores.values()), outputCols=[f"_bin_{m}" for m in scores],
        handleInvalid="keep")
    return bucketizer.transform(df)


def _curve_from_points(points: DataFrame) -> DataFrame:
    """Areas from per-point counts (model, _key ordered descending, _pos, _neg).

    Cumulative counts come from ordered buckets: a window within each bucket and
    broadcast offsets from the small per-bucket totals.
    """
    totals = points.groupBy("model", "_bin").agg(F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn"))
    above = Window.partitionBy("model").orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "model", "_bin",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
    )
    class_totals = totals.groupBy("model").agg(F.sum("_bp").alias("P"), F.sum("_bn").alias("N"))
    within = (Window.partitionBy("model", "_bin").orderBy(F.col("_key").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (points.withColumn("_cp", F.sum("_pos").over(within))
           .withColumn("_cn", F.sum("_neg").over(within))
           .join(F.broadcast(offsets), ["model", "_bin"])
           .join(F.broadcast(class_totals), "model"))
    tp = (F.col("_op") + F.col("_cp")).cast("double")
    fp = (F.col("_on") + F.col("_cn")).cast("double")
    tp0 = tp - F.col("_pos")
    fp0 = fp - F.col("_neg")
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    recall, recall0 = F.try_divide(tp, P), F.try_divide(tp0, P)
    precision = F.try_divide(tp, tp + fp)
    precision0 = F.when(tp0 + fp0 > 0, F.try_divide(tp0, tp0 + fp0)).otherwise(precision)
    roc = F.try_divide(fp - fp0, N) * F.try_divide(tp + tp0, 2.0 * P)
    pr = (recall - recall0) * (precision + precision0) / 2.0
    ap = (recall - recall0) * precision
    parts = cum.select("model", "P", "N", roc.alias("_roc"), pr.alias("_pr"), ap.alias("_ap"))
    sums = parts.groupBy("model").agg(
        F.max("P").alias("positives"), F.max("N").alias("negatives"),
        F.sum("_roc").alias("_roc"), F.sum("_pr").alias("_pr"), F.sum("_ap").alias("_ap"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    # Summing many small parts can end a little above 1.
    return sums.select(
        "model", "positives", "negatives",
        F.when(both, F.least(F.col("_roc"), F.lit(1.0))).otherwise(0.0).alias("roc_auc"),
        F.when(both, F.least(F.col("_pr"), F.lit(1.0))).otherwise(0.0).alias("pr_auc"),
        F.when(both, F.least(F.col("_ap"), F.lit(1.0))).otherwise(0.0).alias("average_precision"),
    )


def _with_all_models(result: DataFrame, models: list[str], spark) -> DataFrame:
    names = spark.createDataFrame([(m,) for m in models], "model string")
    filled = names.join(result, "model", "left")
    return filled.fillna({"positives": 0, "negatives": 0, "roc_auc": 0.0, "pr_auc": 0.0,
                          "average_precision": 0.0})


ROWS_PER_RANGE = 50000
MIN_RANGES = 8


def _range_count(rows: DataFrame, most: int) -> int:
    """Score ranges for the cumulative sums: about one per 50,000 rows, 8 to ``most``."""
    n = rows.count()
    return max(MIN_RANGES, min(most, n // ROWS_PER_RANGE))


def curve_areas(df: DataFrame, scores: dict[str, str], label: str, buckets: int = 4096) -> DataFrame:
    """Exact ROC area, trapezoid PR area and average precision per model.

    Rows need a label and a finite score. Distinct scores s_1 > ... > s_m give the curve
    points; tied scores count half in the ROC trapezoid and the PR curve starts at
    (0, precision_1). When a class is missing the three areas are 0.0.
    """
    rows = df.filter(F.col(label).isNotNull())
    cuts = _score_cuts(rows, scores, _range_count(rows, buckets))
    binned = _bucketize(rows, scores, cuts)
    parts = [F.struct(F.lit(m).alias("model"), F.col(c).alias("_key"), F.col(f"_bin_{m}").alias("_bin"))
             for m, c in scores.items()]
    long = (binned.select(F.col(label).alias("_y"), F.explode(F.array(*parts)).alias("_m"))
            .select("_y", "_m.*").filter(finite(F.col("_key"))))
    points = long.groupBy("model", "_bin", "_key").agg(
        F.count_if(F.col("_y") == 1).alias("_pos"), F.count_if(F.col("_y") == 0).alias("_neg"))
    return _with_all_models(_curve_from_points(points), list(scores), df.sparkSession)


def binned_curve_areas(df: DataFrame, scores: dict[str, str], label: str, bins: int = 1000) -> DataFrame:
    """ROC and PR areas from at most ``bins`` score bins of about equal row count.

    Runs of adjacent distinct scores merge into one bin, and the areas are computed over
    the bin boundaries. With at most ``bins`` distinct scores every score is its own bin
    and the areas are exact.
    """
    rows = df.filter(F.col(label).isNotNull())
    finite_scores = {m: F.when(finite(F.col(c)), F.col(c)) for m, c in scores.items()}
    sizes = rows.agg(*[F.approx_count_distinct(v, 0.01).alias(m) for m, v in finite_scores.items()]).first()
    cuts = _score_cuts(rows, scores, bins)
    small = [m for m in scores if sizes[m] <= 2 * bins]
    if small:
        sets = rows.agg(*[F.collect_set(finite_scores[m]).alias(m) for m in small]).first()
        for m in small:
            if len(sets[m]) <= bins:
                cuts[m] = sorted(sets[m])
    binned = _bucketize(rows, scores, cuts)
    parts = [F.struct(F.lit(m).alias("model"), F.col(c).alias("_score"), F.col(f"_bin_{m}").alias("_key"))
             for m, c in scores.items()]
    long = (binned.select(F.col(label).alias("_y"), F.explode(F.array(*parts)).alias("_m"))
            .select("_y", "_m.*").filter(finite(F.col("_score"))))
    points = (long.groupBy("model", "_key").agg(
        F.count_if(F.col("_y") == 1).alias("_pos"), F.count_if(F.col("_y") == 0).alias("_neg"))
        .withColumn("_bin", F.lit(0)))
    result = _with_all_models(_curve_from_points(points), list(scores), df.sparkSession)
    return result.select("model", "roc_auc", "pr_auc")


# Share used in place of an empty bin in the stability index, so the log stays finite.
PSI_FLOOR = 1e-4


def score_drift(df: DataFrame, scores: dict[str, str], recent: str, bins: int = 10) -> DataFrame:
    """Population stability of each model's scores: recent rows against the baseline rows.

    Bins are the baseline's score deciles (``bins`` quantile ranges, cut points from one
    aggregate). Per (model, bin): baseline and recent row shares, and the bin's part
    (r − b)·ln(r / b) of the index, with empty shares floored at 1e-4; ``psi`` is the sum
    over the model's bins. Non-finite scores are left out.
    """
    base = df.filter(~F.col(recent))
    fractions = [i / bins for i in range(1, bins)]
    row = base.agg(*[F.percentile_approx(F.when(finite(F.col(c)), F.col(c)), fractions, 100 * bins).alias(m)
                     for m, c in scores.items()]).first()
    cuts = {m: sorted(set(row[m] or [])) for m in scores}
    binned = _bucketize(df, scores, cuts)
    parts = [F.struct(F.lit(m).alias("model"), F.col(c).alias("_s"), F.col(f"_bin_{m}").cast("int").alias("bin"))
             for m, c in scores.items()]
    long = (binned.select(F.col(recent).alias("_r"), F.explode(F.array(*parts)).alias("_m"))
            .select("_r", "_m.*").filter(finite(F.col("_s"))))
    counts = long.groupBy("model", "bin").agg(F.count_if(~F.col("_r")).alias("baseline_rows"),
                                              F.count_if(F.col("_r")).alias("recent_rows"))
    per_model = Window.partitionBy("model")
    b = F.try_divide(F.col("baseline_rows"), F.sum("baseline_rows").over(per_model))
    r = F.try_divide(F.col("recent_rows"), F.sum("recent_rows").over(per_model))
    shares = counts.withColumns({"baseline_share": b, "recent_share": r})
    fb = F.greatest(F.col("baseline_share"), F.lit(PSI_FLOOR))
    fr = F.greatest(F.col("recent_share"), F.lit(PSI_FLOOR))
    part = (fr - fb) * F.log(fr / fb)
    return (shares.withColumn("psi_part", part)
            .withColumn("psi", F.sum("psi_part").over(per_model))
            .select("model", "bin", "baseline_rows", "recent_rows", "baseline_share", "recent_share",
                    "psi_part", "psi"))
