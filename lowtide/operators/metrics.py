"""Binary classification metrics, computed for any number of groups (e.g. runs and folds) at once.

Inputs must have ``probability_positive`` and ``target``. Rows are pre-aggregated by distinct score,
so ties add no cost. The ROC curve is an ordered scan over those counts, so it scales to groups of
any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide.functions.arrays import constant_array
from lowtide.functions.numeric import exact_product, divide_or_zero
from lowtide.operators.scans import add_running_aggregates
from lowtide.sources.scratch import stage

SCORE_COLUMN = "probability_positive"

# Quantile sketches have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000

# Number of quantiles that represent each class in the approximate AUC. The error is at most
# 1 / _AUC_QUANTILES + 2 / _SKETCH_ACCURACY.
_AUC_QUANTILES = 1000


def filter_valid_scores(scores: DataFrame, *folds: str) -> DataFrame:
    """Return rows in the given folds that have a non-null target and a score between 0 and 1."""
    return scores.where(
        F.col("target").isNotNull()
        & F.col(SCORE_COLUMN).between(0, 1)
        & F.col("fold").isin(*folds)
    )


def compute_roc_points(
    scores: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Return one ROC point per group and distinct score (``threshold``).

    Each point has the class counts at the threshold, the counts at or above it, and the totals.
    """
    counts = scores.groupBy(*keys, F.col(SCORE_COLUMN).alias("threshold")).agg(
        F.count_if("target").alias("positives_at"),
        F.count_if(~F.col("target")).alias("negatives_at"),
    )
    positives = F.col("positives_at")
    negatives = F.col("negatives_at")
    roc_points = add_running_aggregates(
        counts.withColumn("descending", -F.col("threshold")),
        keys,
        ["descending"],
        sums={"tp": positives, "fp": negatives},
        totals={"positives": positives, "negatives": negatives},
        n_rows=scores.count() if n_rows is None else n_rows,
    )
    return roc_points.drop("descending").withColumns(
        {"tpr": F.try_divide("tp", "positives"), "fpr": F.try_divide("fp", "negatives")}
    )


def compute_youden_cutoffs(roc_points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest threshold that maximises ``tpr - fpr``, or nulls if none beats chance."""
    # Scaling Youden's J by both class sizes makes it an integer, so ties compare exactly.
    scaled_j = exact_product(F.col("tp"), F.col("negatives")) - exact_product(
        F.col("fp"), F.col("positives")
    )
    best = F.max(F.when(scaled_j > 0, F.struct(scaled_j, "threshold", "tpr", "fpr")))
    return roc_points.groupBy(*keys).agg(
        best["threshold"].alias("cutoff"),
        best["tpr"].alias("tpr"),
        best["fpr"].alias("fpr"),
        (best["tpr"] - best["fpr"]).alias("youden_j"),
    )


def roc_auc(roc_points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact AUC: the share of concordant (positive, negative) pairs, ties as half."""
    doubled_negatives_below = 2 * (F.col("negatives") - F.col("fp")) + F.col(
        "negatives_at"
    )
    doubled_concordant = F.sum(
        exact_product(F.col("positives_at"), doubled_negatives_below)
    )
    doubled_pairs = F.max(exact_product(F.col("positives"), 2 * F.col("negatives")))
    return roc_points.groupBy(*keys).agg(
        F.try_divide(
            doubled_concordant.cast("double"), doubled_pairs.cast("double")
        ).alias("roc_auc")
    )


def confusion_aggregates(cutoff: Column, inclusive: bool = False) -> list[Column]:
    """Return the ``tp, fp, tn, fn`` aggregates. A null cut-off predicts every row as negative."""
    is_above_cutoff = (
        F.col(SCORE_COLUMN) >= cutoff if inclusive else F.col(SCORE_COLUMN) > cutoff
    )
    predicted = F.coalesce(is_above_cutoff, F.lit(False))
    actual = F.col("target")
    return [
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & ~actual).alias("tn"),
        F.count_if(~predicted & actual).alias("fn"),
    ]


def compute_confusion_matrix(
    scores: DataFrame, cutoffs: DataFrame, keys: Sequence[str], inclusive: bool = False
) -> DataFrame:
    """Compute each group's confusion matrix at its own cut-off.

    If ``inclusive`` is true, a score equal to the cut-off is predicted positive.
    """
    # Staging gives the cut-offs a known size, so Spark can broadcast them if they are small.
    staged_cutoffs = stage(cutoffs.select(*keys, "cutoff"))
    return (
        scores.join(staged_cutoffs, list(keys), "left")
        .groupBy(*keys, "cutoff")
        .agg(*confusion_aggregates(F.col("cutoff"), inclusive))
    )


def _f_score(tp: Column, fp: Column, fn: Column, beta: float) -> Column:
    weighted_tp = (1 + beta**2) * tp
    return divide_or_zero(weighted_tp, weighted_tp + beta**2 * fn + fp)


def evaluate(
    train: DataFrame, test: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Compute confusion counts, AUC, precision, recall and F-scores on ``test``.

    The cut-off is learned on ``train``.
    """
    cutoffs = compute_youden_cutoffs(compute_roc_points(train, keys, n_rows), keys)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (
        compute_confusion_matrix(test, cutoffs, keys)
        .join(roc_auc(compute_roc_points(test, keys, n_rows), keys), list(keys))
        .withColumns(
            {
                "precision_score": divide_or_zero(tp, tp + fp),
                "recall_score": divide_or_zero(tp, tp + fn),
                "f1": _f_score(tp, fp, fn, 1.0),
                "f05": _f_score(tp, fp, fn, 0.5),
                "f2": _f_score(tp, fp, fn, 2.0),
            }
        )
    )


def build_classification_report(
    scores: DataFrame, keys: Sequence[str], cutoff: float = 0.5
) -> DataFrame:
    """Report precision, recall and F1 per class, with their macro and weighted averages."""
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))
    positives = tp + fn
    negatives = tn + fp
    total = tp + fp + tn + fn
    positive_metrics = [
        divide_or_zero(tp, tp + fp),
        divide_or_zero(tp, positives),
        _f_score(tp, fp, fn, 1.0),
    ]
    negative_metrics = [
        divide_or_zero(tn, tn + fn),
        divide_or_zero(tn, negatives),
        _f_score(tn, fn, fp, 1.0),
    ]
    metric_pairs = list(zip(negative_metrics, positive_metrics))
    report_rows = [
        ("false", negative_metrics, negatives),
        ("true", positive_metrics, positives),
        ("macro avg", [(neg + pos) / 2 for neg, pos in metric_pairs], total),
        (
            "weighted avg",
            [(neg * negatives + pos * positives) / total for neg, pos in metric_pairs],
            total,
        ),
    ]
    cells = [
        cell
        for name, values, support in report_rows
        for cell in (F.lit(name), *values, support)
    ]
    columns = ("report_line", "precision_score", "recall_score", "f1", "support")
    counts = scores.groupBy(*keys).agg(*confusion_aggregates(F.lit(cutoff)))
    return counts.select(
        *keys,
        F.stack(F.lit(len(report_rows)), *cells).alias(*columns),
        ((tp + tn) / total).alias("accuracy"),
    )


def compute_quantile_edges(
    roc_points: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Compute each group's exact quantiles from 0 to 1 using linear interpolation.

    The distinct values are returned as the sorted array ``edges``.
    """
    n = F.col("positives") + F.col("negatives")
    first_rank = n - F.col("tp") - F.col("fp")
    last_rank = first_rank + F.col("positives_at") + F.col("negatives_at") - 1
    # Scale ranks by n_buckets to keep them integers, so an edge on a score equals it exactly.
    scaled_rank = F.col("edge_no") * (n - 1)
    neighbours = roc_points.withColumn(
        "edge_no", F.explode(F.sequence(F.lit(0), F.lit(n_buckets)))
    ).where(
        (scaled_rank > (first_rank - 1) * n_buckets)
        & (scaled_rank < (last_rank + 1) * n_buckets)
    )
    lower = F.min("threshold")
    upper = F.max("threshold")
    return (
        neighbours.groupBy(*keys, "edge_no")
        .agg(
            (
                lower + (upper - lower) * (F.max(scaled_rank % n_buckets) / n_buckets)
            ).alias("edge")
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("edge")).alias("edges"))
    )


def build_risk_buckets(
    scores: DataFrame, cutoffs: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Build right-closed quantile buckets of the scores.

    A bucket is ``high_risk`` if its right edge exceeds the cut-off.
    """
    edges = stage(
        compute_quantile_edges(compute_roc_points(scores, keys), keys, n_buckets)
    )
    n_edges_below = F.size(F.filter("edges", lambda edge: edge < F.col(SCORE_COLUMN)))
    counts = (
        scores.join(edges, list(keys))
        .groupBy(*keys, F.greatest(n_edges_below, F.lit(1)).alias("bucket_no"))
        .agg(F.count("*").alias("n_rows"), F.count_if("target").alias("n_positive"))
    )
    bucket_numbers = F.sequence(F.lit(1), F.greatest(F.size("edges") - 1, F.lit(1)))
    left_edge = F.get("edges", F.col("bucket_no") - 1)
    right_edge = F.coalesce(F.get("edges", F.col("bucket_no")), left_edge)
    return (
        edges.withColumn("bucket_no", F.explode(bucket_numbers))
        .select(
            *keys,
            "bucket_no",
            left_edge.alias("left_edge"),
            right_edge.alias("right_edge"),
        )
        .join(counts, [*keys, "bucket_no"], "left")
        .fillna(0, ["n_rows", "n_positive"])
        .join(cutoffs.select(*keys, "cutoff"), list(keys), "left")
        .withColumn(
            "high_risk", F.coalesce(F.col("right_edge") > F.col("cutoff"), F.lit(False))
        )
        .drop("cutoff")
    )


def assign_risk_buckets(
    scores: DataFrame, buckets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each score's ``bucket_no`` and ``high_risk`` flag from :func:`build_risk_buckets`."""
    is_above_left = (F.col(SCORE_COLUMN) > F.col("left_edge")) | (
        F.col("bucket_no") == 1
    )
    return (
        scores.join(buckets, list(keys))
        .where(is_above_left & (F.col(SCORE_COLUMN) <= F.col("right_edge")))
        .select(*scores.columns, "bucket_no", "high_risk")
    )


def approximate_quantile_edges(
    scores: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Estimate the inner quantile edges with a mergeable sketch, in one pass without sorting."""
    quantiles = constant_array(
        [edge_no / n_buckets for edge_no in range(1, n_buckets)], "double"
    )
    return (
        scores.groupBy(*keys)
        .agg(
            F.count("*").alias("n_scores"),
            F.percentile_approx(SCORE_COLUMN, quantiles, _SKETCH_ACCURACY).alias(
                "edges"
            ),
        )
        .select(*keys, "n_scores", F.posexplode("edges").alias("position", "edge"))
        .select(*keys, (F.col("position") + 1).alias("edge_no"), "n_scores", "edge")
    )


def approximate_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the AUC from evenly spaced class quantiles, in one pass without sorting the input.

    Unlike fixed bins, quantiles adapt to the distribution even when scores are tightly clustered.
    """
    midpoints = [(i + 0.5) / _AUC_QUANTILES for i in range(_AUC_QUANTILES)]
    sketch = F.percentile_approx(
        SCORE_COLUMN, constant_array(midpoints, "double"), _SKETCH_ACCURACY
    )
    class_quantiles = (
        scores.groupBy(*keys, "target")
        .agg(F.count("*").alias("n_rows"), sketch.alias("quantiles"))
        .select(*keys, "target", "n_rows", F.explode("quantiles").alias(SCORE_COLUMN))
    )
    # Each group has at most 2 * _AUC_QUANTILES rows, so a regular window function is safe.
    score_window = Window.partitionBy(*keys).orderBy(SCORE_COLUMN)
    mid_rank = (F.rank().over(score_window) + F.count("*").over(score_window)) / 2
    is_positive = F.col("target")
    u_statistic = (
        F.sum(F.when(is_positive, F.col("mid_rank")))
        - _AUC_QUANTILES * (_AUC_QUANTILES + 1) / 2
    )
    return (
        class_quantiles.withColumn("mid_rank", mid_rank)
        .groupBy(*keys)
        .agg(
            F.max(F.when(is_positive, F.col("n_rows")).otherwise(0)).alias(
                "n_positive"
            ),
            F.max(F.when(~is_positive, F.col("n_rows")).otherwise(0)).alias(
                "n_negative"
            ),
            F.when(~F.bool_and(is_positive), u_statistic / _AUC_QUANTILES**2).alias(
                "roc_auc"
            ),
        )
    )
