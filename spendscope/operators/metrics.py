"""Classification metrics for any table of actual and predicted labels, optionally grouped by ``group_by``.

A group's label set is the union of its actual and predicted values, without normalization.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numbers import ratio_or_zero
from spendscope.functions.text import strip
from spendscope.plans.joins import join_lookup
from spendscope.plans.ordered import with_rank
from spendscope.plans.storage import checkpoint
from spendscope.schemas import RATIO

# Placeholder label for null predictions.
NO_LABEL = "(none)"


def label_pairs(
    df: DataFrame, actual: str, predicted: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-zero confusion matrix cells with their ``count``, excluding rows with a null actual label."""
    labels = [
        F.col(actual).alias("actual"),
        F.coalesce(predicted, F.lit(NO_LABEL)).alias("predicted"),
    ]
    return df.filter(F.col(actual).isNotNull()).groupBy(*group_by, *labels).count()


def label_counts(pairs: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``label_pairs`` into per-label ``support``, ``predictions`` and true positives (``hits``)."""
    count = F.col("count")
    zero = F.lit(0).cast("long")
    true_positives = F.when(F.col("actual") == F.col("predicted"), count).otherwise(
        zero
    )
    unpivoted = F.stack(
        F.lit(2), "actual", count, zero, true_positives, "predicted", zero, count, zero
    )
    count_columns = ["support", "predictions", "hits"]
    return (
        pairs.select(*group_by, unpivoted.alias("label", *count_columns))
        .groupBy(*group_by, "label")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )


def confusion_matrix(pairs: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Expand ``label_pairs`` into a dense confusion matrix, including zeros: k labels produce k x k rows.

    No other metric needs this dense form.
    """
    pairs = checkpoint(pairs)
    labels = label_counts(pairs, group_by).select(
        *group_by, "label", F.lit(0).alias("_matrix")
    )
    # Matrix rows stay partitioned by label while each is joined to all labels in its group.
    cells = join_lookup(
        labels.withColumnRenamed("label", "actual"),
        labels.withColumnRenamed("label", "predicted"),
        [*group_by] or ["_matrix"],
        match_nulls=True,
    )
    zeros = cells.select(*group_by, "actual", "predicted", F.lit(0).alias("count"))
    return (
        pairs.unionByName(zeros)
        .groupBy(*group_by, "actual", "predicted")
        .agg(F.sum("count").alias("count"))
    )


def per_class_metrics(pairs: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per label from ``label_pairs``. A zero denominator yields 0."""
    precision, recall, f1 = (ratio_or_zero(*ratio) for ratio in _metric_fractions())
    return label_counts(pairs, group_by).select(
        *group_by,
        "label",
        precision.alias("class_precision"),
        recall.alias("class_recall"),
        f1.alias("f1"),
        "support",
    )


def macro_metrics(pairs: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Macro-average the unrounded per-class metrics. A label found only in predictions contributes zero to each."""

    def macro_average(numerator: Column, denominator: Column) -> Column:
        # Round to 12 decimal places first so floating-point error does not affect how exact halves round.
        return (
            F.avg(F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0)))
            .cast("decimal(13,12)")
            .cast(RATIO)
        )

    precision, recall, f1 = (macro_average(*ratio) for ratio in _metric_fractions())
    return (
        label_counts(pairs, group_by)
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("label_count"),
            precision.alias("macro_precision"),
            recall.alias("macro_recall"),
            f1.alias("macro_f1"),
        )
    )


def class_leaderboard(
    class_metrics: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Rank the ``per_class_metrics`` labels with non-zero support by descending F1."""
    ranked = with_rank(
        class_metrics.filter(F.col("support") > 0),
        group_by,
        [F.desc("f1"), "label"],
        "f1_rank",
    )
    return ranked.select(
        *group_by,
        "f1_rank",
        strip(F.col("label")).alias("label"),
        (F.col("class_precision") * 100).cast("decimal(4,1)").alias("precision_pct"),
        (F.col("class_recall") * 100).cast("decimal(4,1)").alias("recall_pct"),
        "f1",
        "support",
    )


def _metric_fractions() -> list[tuple[Column, Column]]:
    """Return (numerator, denominator) pairs for precision, recall and F1."""
    true_positives = F.col("hits")
    predictions = F.col("predictions")
    support = F.col("support")
    return [
        (true_positives, predictions),
        (true_positives, support),
        (true_positives * 2, predictions + support),
    ]
