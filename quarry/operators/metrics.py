"""Classifier evaluation from one small table of counts.

Everything follows from the confusion counts (label, predicted, count), which
one grouped aggregation produces however large the scored table is. For class
c: n_c rows have label c, p_c have prediction c, tp_c have both; N is the
total. A zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _div(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(scored: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """(label, predicted, count) for each pair that occurs."""
    return scored.groupBy(
        F.col(label).cast("string").alias("label"), F.col(predicted).cast("string").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("count"))


def class_counts(confusion: DataFrame) -> DataFrame:
    """(class, n_true, n_pred, tp, n_all) from confusion counts."""
    parts = F.explode(
        F.array(
            F.struct(
                F.col("label").alias("class"),
                F.col("count").alias("n_true"),
                F.lit(0).cast("bigint").alias("n_pred"),
                F.when(F.col("label") == F.col("predicted"), F.col("count")).otherwise(F.lit(0)).cast("bigint").alias("tp"),
            ),
            F.struct(
                F.col("predicted").alias("class"),
                F.lit(0).cast("bigint").alias("n_true"),
                F.col("count").alias("n_pred"),
                F.lit(0).cast("bigint").alias("tp"),
            ),
        )
    ).alias("p")
    per_class = (
        confusion.select(parts)
        .select("p.*")
        .groupBy("class")
        .agg(
            F.sum("n_true").cast("bigint").alias("n_true"),
            F.sum("n_pred").cast("bigint").alias("n_pred"),
            F.sum("tp").cast("bigint").alias("tp"),
        )
    )
    # One row per class: the window runs over a table of at most a few hundred rows.
    return per_class.withColumn("n_all", F.sum("n_true").over(Window.partitionBy()))


def per_class_metrics(confusion: DataFrame) -> DataFrame:
    """(class, n_true, n_pred, tp, precision, recall, f1, fpr) per class seen as label or prediction."""
    c = class_counts(confusion)
    precision = _div(F.col("tp"), F.col("n_pred"))
    recall = _div(F.col("tp"), F.col("n_true"))
    return (
        c.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", _div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
        .withColumn("fpr", _div(F.col("n_pred") - F.col("tp"), F.col("n_all") - F.col("n_true")))
        .select("class", "n_true", "n_pred", "tp", "precision", "recall", "f1", "fpr")
    )


def summary_metrics(confusion: DataFrame) -> DataFrame:
    """One row: accuracy, weighted_precision, weighted_recall, weighted_f1, weighted_fpr.

    Weights are each class's share of true labels, n_c / N. Zero when there are no rows.
    """
    m = per_class_metrics(confusion).join(
        class_counts(confusion).select("class", "n_all"), "class"
    )
    weight = _div(F.col("n_true"), F.col("n_all"))
    agg = m.agg(
        _div(F.sum("tp"), F.first("n_all")).alias("accuracy"),
        F.sum(weight * F.col("precision")).alias("weighted_precision"),
        F.sum(weight * F.col("recall")).alias("weighted_recall"),
        F.sum(weight * F.col("f1")).alias("weighted_f1"),
        F.sum(weight * F.col("fpr")).alias("weighted_fpr"),
    )
    return agg.select(*[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in agg.columns])


def accuracy(confusion: DataFrame) -> DataFrame:
    return summary_metrics(confusion).select("accuracy")


def weighted_recall(confusion: DataFrame) -> DataFrame:
    """Recall weighted by class share ("coverage"); equals accuracy."""
    return summary_metrics(confusion).select("weighted_recall")


def weighted_precision(confusion: DataFrame) -> DataFrame:
    return summary_metrics(confusion).select("weighted_precision")


def weighted_f1(confusion: DataFrame) -> DataFrame:
    return summary_metrics(confusion).select("weighted_f1")


def weighted_fpr(confusion: DataFrame) -> DataFrame:
    return summary_metrics(confusion).select("weighted_fpr")


def metric_for_class(scored: DataFrame, value: str, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Keep rows whose true label is ``value``, then evaluate them.

    With r the kept rows' recall this gives accuracy r, weighted precision 1
    (0 when r is 0), weighted recall r and weighted F1 2r / (1 + r).
    """
    kept = scored.filter(F.col(label).cast("string") == F.lit(value))
    return summary_metrics(confusion_matrix(kept, label, predicted)).select(
        "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"
    )
