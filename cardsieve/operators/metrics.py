"""Classification metrics against the label ``is_fraud``. Fraud is the positive class.

Unlabelled rows are ignored, and a ratio with a zero denominator evaluates to 0.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    rint,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cardsieve.functions.columns import ColumnOrName, as_column
from cardsieve.functions.decisions import flagged
from cardsieve.functions.numbers import safe_divide
from cardsieve.operators.frames import melt, with_slot_names
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.ranking import add_running_totals
from cardsieve.workspace import checkpoint

# The (prediction, label) pair for each cell of the confusion matrix.
CONFUSION = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
CLASS_MEASURES = ("precision", "recall", "f1")


def decision_statistics() -> list[Column]:
    """Return aggregates summarizing a batch's ``flagged`` and ``fraud_prob``; needs no labels."""
    return [
        count("flagged").alias("total"),
        count_if(col("flagged") == 1).alias("fraud"),
        count_if(col("flagged") == 0).alias("clean"),
        avg("fraud_prob").alias("mean_prob"),
        F.max("fraud_prob").alias("max_prob"),
    ]


def label_counts() -> list[Column]:
    """Return aggregates that count all events, labelled events and frauds."""
    return [
        count("*").alias("event_count"),
        count("is_fraud").alias("labelled"),
        count_if(col("is_fraud") == 1).alias("frauds"),
    ]


def confusion_counts(prediction: ColumnOrName) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for a 0/1 prediction."""
    prediction, is_fraud = as_column(prediction), col("is_fraud")
    return [
        count_if((prediction == predicted) & (is_fraud == label)).alias(name)
        for name, (predicted, label) in CONFUSION.items()
    ]


def with_measures(confusion: DataFrame, *names: str) -> DataFrame:
    """Add the named metrics: any of ``CLASS_MEASURES``, ``false_alarm_rate`` and ``auc_hard``."""
    tp, fp, fn, tn = map(col, CONFUSION)
    metrics = _class_measures(tp, fp, fn) | {
        "false_alarm_rate": safe_divide(fp, fp + tn),
        "auc_hard": (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2,
    }
    return confusion.withColumns({name: metrics[name] for name in names})


def compare_decisions(
    scored: DataFrame, probabilities: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for each model in a single pass."""
    predictions = melt(scored, map(flagged, probabilities.values()), keep=["is_fraud"])
    per_slot = predictions.groupBy("slot").agg(*confusion_counts("value"))
    confusion = (
        with_slot_names(per_slot, list(probabilities), "model_name")
        .drop("slot")
        .fillna(0)
    )
    return with_measures(confusion, *CLASS_MEASURES)


def class_report(confusion: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Report per-class metrics, accuracy, and macro and weighted averages per confusion matrix."""
    tp, fp, fn, tn = map(col, CONFUSION)
    neg = _class_measures(tn, fn, fp)
    pos = _class_measures(tp, fp, fn)
    num_neg, num_pos = tn + fp, tp + fn
    total = num_neg + num_pos
    rows = {
        "0": (neg, num_neg),
        "1": (pos, num_pos),
        "accuracy": ({"f1": safe_divide(tp + tn, total)}, total),
        "macro avg": ({m: (neg[m] + pos[m]) / 2 for m in pos}, total),
        "weighted avg": (
            {m: safe_divide(neg[m] * num_neg + pos[m] * num_pos, total) for m in pos},
            total,
        ),
    }
    null_metric = lit(None).cast("double")
    report = [
        struct(
            lit(row_name).alias("report_row"),
            *(metrics.get(name, null_metric).alias(name) for name in CLASS_MEASURES),
            support.alias("support"),
        )
        for row_name, (metrics, support) in rows.items()
    ]
    return confusion.select(*keep, inline(array(*report)))


def format_report(report: Sequence[tuple]) -> str:
    """Format the rows of ``class_report`` as a text table with four decimal places."""
    lines = [f"{'':>12}{'precision':>11}{'recall':>11}{'f1':>11}{'support':>14}"]
    for name, *metrics, support in report:
        cells = "".join(
            " " * 11 if value is None else f"{value:11.4f}" for value in metrics
        )
        lines.append(f"{name:>12}{cells}{support:>14}")
    return "\n".join(lines)


def sweep_thresholds(scored: DataFrame, score: str = "fraud_prob") -> DataFrame:
    """Compute confusion counts and metrics at each threshold from 0% to 100%.

    Each row is counted once, at the highest threshold it reaches, so later steps process only 101
    rows. ``is_best`` marks the highest F1, with ties broken by the highest threshold.
    """
    nearest_pct = rint(_clip_probability(score, 0.0) * 100).cast("int")
    highest_pct = when(col(score) >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    binned = scored.select(highest_pct.alias("threshold_pct"), "is_fraud")
    all_thresholds = scored.sparkSession.range(101, numPartitions=1).selectExpr(
        "int(id)", "NULL"
    )
    histogram = (
        binned.union(all_thresholds).groupBy("threshold_pct").agg(*_class_sizes())
    )

    threshold_window = Window.orderBy("threshold_pct")
    at_or_above = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    below = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    confusion = histogram.select(
        "threshold_pct",
        F.sum("frauds").over(at_or_above).alias("tp"),
        F.sum("non_frauds").over(at_or_above).alias("fp"),
        coalesce(F.sum("frauds").over(below), lit(0)).alias("fn"),
        coalesce(F.sum("non_frauds").over(below), lit(0)).alias("tn"),
    ).filter("threshold_pct >= 0")
    rank_window = Window.orderBy(desc("f1"), desc("threshold_pct"))
    metrics_df = with_measures(
        confusion, "precision", "recall", "false_alarm_rate", "f1"
    )
    return metrics_df.withColumn("is_best", row_number().over(rank_window) == 1)


def exact_auc(scored: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``frauds``, ``non_frauds`` and ``auc`` (null if a class is absent) per group.

    ROC AUC is the fraction of (fraud, non-fraud) pairs in which the fraud scores higher, with ties
    counting half. A running count of non-frauds over distinct scores avoids materializing pairs.
    """
    per_score = scored.groupBy(*by, score).agg(*_class_sizes())
    return (
        add_running_totals(per_score, by, score, ["non_frauds"])
        .groupBy(*by)
        .agg(*_auc_aggregates())
    )


def histogram_auc(counted: DataFrame, score: str, by: Sequence[str]) -> DataFrame:
    """Compute ``exact_auc`` from partial counts of ``frauds`` and ``non_frauds`` per score.

    The score must have a bounded number of distinct values.
    """
    histogram = counted.groupBy(*by, score).agg(
        F.sum("frauds").alias("frauds"), F.sum("non_frauds").alias("non_frauds")
    )
    return _auc_from_histogram(histogram, score, by)


def binned_auc(
    scored: DataFrame,
    probability: str,
    by: str,
    tolerance: float = 0.005,
    resolution: int = 1024,
) -> DataFrame:
    """Approximate ``exact_auc`` to within ``tolerance``, using a histogram instead of a sort.

    Bins are ``1 / resolution`` wide in log-odds, giving at most about 70,000 per group. Only pairs
    within one bin can be misranked, which bounds the error; a group over the tolerance falls back
    to the exact computation. ``by`` must not be null.
    """
    clipped_prob = _clip_probability(probability, 1e-15)
    bin_no = floor(ln(clipped_prob / (1 - clipped_prob)) * resolution).alias("bin_no")
    is_mixed = (F.min(probability) < F.max(probability)).alias("is_mixed")
    histogram = scored.groupBy(by, bin_no).agg(*_class_sizes(), is_mixed)

    error_bound = expr("sum(IF(is_mixed, frauds * (non_frauds / 2), 0))")
    is_close = (error_bound <= tolerance * _pair_count()).alias("is_close")
    estimates = checkpoint(_auc_from_histogram(histogram, "bin_no", [by], is_close))
    valid_estimates = estimates.filter("is_close").drop("is_close")
    fallback_groups = estimates.filter("NOT is_close").select(by)
    if fallback_groups.isEmpty():
        return valid_estimates
    fallback_rows = lookup_join(scored, fallback_groups, by, probability, how="semi")
    return valid_estimates.union(exact_auc(fallback_rows, probability, [by]))


def _class_measures(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def _class_sizes() -> list[Column]:
    return [
        count_if(col("is_fraud") == 1).alias("frauds"),
        count_if(col("is_fraud") == 0).alias("non_frauds"),
    ]


def _clip_probability(probability: str, epsilon: float) -> Column:
    return least(greatest(probability, lit(epsilon)), lit(1 - epsilon))


def _auc_from_histogram(
    histogram: DataFrame, order_by: str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    running_total = F.sum("non_frauds").over(Window.partitionBy(*by).orderBy(order_by))
    return (
        histogram.withColumn("non_frauds_running", running_total)
        .groupBy(*by)
        .agg(*_auc_aggregates(), *extra_aggs)
    )


def _auc_aggregates() -> list[Column]:
    u_statistic = expr("sum(frauds * (non_frauds_running - non_frauds / 2))")
    return [
        zeroifnull(F.sum("frauds")).alias("frauds"),
        zeroifnull(F.sum("non_frauds")).alias("non_frauds"),
        try_divide(u_statistic, _pair_count()).alias("auc"),
    ]


def _pair_count() -> Column:
    return F.sum("frauds").cast("double") * F.sum("non_frauds")
