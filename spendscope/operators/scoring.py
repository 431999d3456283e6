"""Score models against labelled examples. A prediction is correct if both its category and its code match.

Parameters named ``scored`` expect the output of ``score_replies`` or ``score_predictions``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numbers import percent
from spendscope.functions.text import null_as_false
from spendscope.operators import metrics
from spendscope.operators.examples import LABELS, parse_targets
from spendscope.operators.keywords import (
    BASELINE_RULES,
    DOMAIN_RULES,
    KeywordRule,
    classify,
)
from spendscope.operators.predictions import parse_predictions
from spendscope.plans.joins import Lookup
from spendscope.plans.ordered import last_per_key
from spendscope.plans.storage import checkpoint
from spendscope.schemas import PERCENT

# The grouping keys for class metrics, and the label column compared for each target.
PER_MODEL_AND_TARGET = ("model_name", "target")
LABEL_COLUMN_BY_TARGET = {"category": "category", "risk": "risk_assessment"}

_OUTCOME_COLUMNS = ("model_name", *LABELS, "actual", "right", "code_right")


class Evaluation(NamedTuple):
    """Per-model metrics, class metrics by model, target and label, and the non-zero confusion matrix cells."""

    models: DataFrame
    classes: DataFrame
    confusion: DataFrame


def build_ground_truth(examples: DataFrame) -> Lookup:
    """Build a reusable lookup of the usable examples' ``actual`` labels, keyed by ``example_id``."""
    usable = parse_targets(examples).filter("usable")
    return Lookup(
        usable.select("example_id", F.struct(*LABELS).alias("actual")), ["example_id"]
    )


def score_predictions(predictions: DataFrame, ground_truth: Lookup) -> DataFrame:
    """Keep the parsed predictions for usable examples and add ``actual``, ``code_right`` and ``right``."""
    return _with_correctness_flags(ground_truth.join_to(predictions))


def score_replies(replies: DataFrame, ground_truth: Lookup) -> DataFrame:
    """Parse raw replies and score them as in ``score_predictions``. Multiple replies to one example all count."""
    return _with_correctness_flags(parse_predictions(ground_truth.join_to(replies)))


def exact_match_accuracy() -> Column:
    """Return an aggregate expression for the percentage of predictions with the correct category and code."""
    return _percent_where("right").alias("exact_match_accuracy")


def code_accuracy() -> Column:
    """Return an aggregate expression for the percentage of predictions with the correct code."""
    return _percent_where("code_right").alias("code_accuracy")


def parse_error_rate() -> Column:
    """Return an aggregate expression for the percentage of replies that could not be parsed."""
    return _percent_where("parse_error").alias("parse_error_rate")


def mean_latency() -> Column:
    """Return an aggregate expression for the mean latency in milliseconds, ignoring non-finite values."""
    latency = F.col("latency_ms")
    return F.round(F.avg(F.when(F.abs(latency) < float("inf"), latency)), 2).alias(
        "avg_latency_ms"
    )


def model_accuracy(scored: DataFrame) -> DataFrame:
    """Compute each model's accuracy, parse error rate and mean latency."""
    return scored.groupBy("model_name").agg(
        _dataset_size(),
        exact_match_accuracy(),
        code_accuracy(),
        parse_error_rate(),
        mean_latency(),
    )


def compare_models(scored: DataFrame) -> DataFrame:
    """Compare each pair of models on the examples that both answered, using each model's latest reply.

    To avoid a self-join on replies, examples are counted per outcome pattern (which models were correct or
    incorrect), and only those patterns are exploded into model pairs.
    """
    order_by = ["replied_at", "reply_id"]
    keys = ["example_id", "model_name"]
    latest = last_per_key(scored.select(*keys, *order_by, "right"), keys, order_by)
    outcomes = F.sort_array(F.collect_list(F.struct("model_name", "right"))).alias(
        "outcomes"
    )
    pattern_counts = (
        latest.groupBy("example_id").agg(outcomes).groupBy("outcomes").count()
    )
    pairs = pattern_counts.select(
        "*", F.posexplode("outcomes").alias("index", "base")
    ).select(
        "count",
        "base",
        F.explode(F.slice("outcomes", F.col("index") + 2, F.size("outcomes"))).alias(
            "candidate"
        ),
    )

    def count_examples(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    base_correct = F.col("base.right")
    candidate_correct = F.col("candidate.right")
    shared_count = F.sum("count")
    accuracies = {
        side: percent(count_examples(F.col(side)["right"]), shared_count)
        for side in ("base", "candidate")
    }
    return pairs.groupBy(
        *[F.col(f"{side}.model_name").alias(f"{side}_model") for side in accuracies]
    ).agg(
        shared_count.alias("shared_count"),
        *_accuracies_and_gain(accuracies),
        count_examples(base_correct & ~candidate_correct).alias("only_base_right"),
        count_examples(candidate_correct & ~base_correct).alias("only_candidate_right"),
    )


def keyword_benchmark(
    examples: DataFrame,
    baseline_rules: Sequence[KeywordRule] = BASELINE_RULES,
    domain_rules: Sequence[KeywordRule] = DOMAIN_RULES,
) -> DataFrame:
    """Compute both keyword classifiers' accuracy on usable examples and the percentage-point gain, in one scan."""
    df = parse_targets(examples)
    is_usable = F.col("usable")
    accuracies = {}
    for name, rules in {"baseline": baseline_rules, "domain": domain_rules}.items():
        df = classify(df, "input_text", rules, name)
        is_correct = (F.col(name)["category"] == F.col("category")) & (
            F.col(name)["unspsc_code"] == F.col("unspsc_code")
        )
        accuracies[name] = percent(F.count_if(is_correct), F.count_if(is_usable))
    return df.agg(
        F.count_if(is_usable).alias("dataset_size"),
        F.count_if(~is_usable).alias("skipped"),
        *_accuracies_and_gain(accuracies),
    )


def classifier_comparison(scored: DataFrame) -> DataFrame:
    """Return one row per model with its accuracies and its macro F1 for category and for risk."""
    outcomes = checkpoint(scored.select(*_OUTCOME_COLUMNS))
    macro_metrics = metrics.macro_metrics(
        model_label_pairs(outcomes), PER_MODEL_AND_TARGET
    )
    f1 = macro_metrics.groupBy("model_name").agg(
        *_pivot_by_target(F.col("macro_f1"), "macro_f1")
    )
    accuracies = outcomes.groupBy("model_name").agg(
        _dataset_size(), exact_match_accuracy(), code_accuracy()
    )
    return accuracies.join(f1, "model_name")


def model_label_pairs(scored: DataFrame) -> DataFrame:
    """Compute ``metrics.label_pairs`` per model for the ``category`` and ``risk`` targets."""
    comparisons = [
        F.struct(
            F.lit(target).alias("target"),
            F.col("actual")[label].alias("truth"),
            F.col(label).alias("guess"),
        )
        for target, label in LABEL_COLUMN_BY_TARGET.items()
    ]
    unpivoted = scored.select("model_name", F.inline(F.array(*comparisons)))
    return metrics.label_pairs(unpivoted, "truth", "guess", PER_MODEL_AND_TARGET)


def evaluation_report(scored: DataFrame, base_model: str | None = None) -> Evaluation:
    """Compute all evaluation metrics for each model from one pass over its replies.

    ``accuracy_gain`` is in percentage points over ``base_model``, by default the first by name. Models can invent
    labels, so label cardinality is unbounded and per-label results are kept in separate rows.
    """
    scored = checkpoint(scored.select(*_OUTCOME_COLUMNS, "parse_error", "latency_ms"))
    pairs = checkpoint(model_label_pairs(scored))
    group_keys = PER_MODEL_AND_TARGET
    metrics_struct = F.struct(
        "label_count", "macro_precision", "macro_recall", "macro_f1"
    )
    macro_metrics = (
        metrics.macro_metrics(pairs, group_keys)
        .groupBy("model_name")
        .agg(*_pivot_by_target(metrics_struct, "metrics"))
    )

    accuracies = checkpoint(model_accuracy(scored))
    base_candidates = (
        accuracies
        if base_model is None
        else accuracies.filter(F.col("model_name") == base_model)
    )
    base_accuracy = base_candidates.agg(
        F.min_by("exact_match_accuracy", "model_name")
    ).first()[0]
    if base_accuracy is None and base_model is not None:
        raise ValueError(f"The base model {base_model!r} has no scored reply")
    gain = (F.col("exact_match_accuracy") - F.lit(base_accuracy).cast(PERCENT)).cast(
        PERCENT
    )
    models = accuracies.withColumn("accuracy_gain", gain).join(
        macro_metrics, "model_name"
    )
    return Evaluation(
        models,
        metrics.per_class_metrics(pairs, group_keys),
        pairs.withColumnRenamed("count", "reply_count"),
    )


def _with_correctness_flags(df: DataFrame) -> DataFrame:
    category_correct, code_correct = (
        null_as_false(F.col(name) == F.col("actual")[name])
        for name in ("category", "unspsc_code")
    )
    return df.withColumns(
        {"code_right": code_correct, "right": category_correct & code_correct}
    )


def _dataset_size() -> Column:
    return F.count("*").alias("dataset_size")


def _pivot_by_target(value: Column, suffix: str) -> list[Column]:
    """Return aggregate expressions that pivot a model's per-target rows into one column per target."""
    return [
        F.max(F.when(F.col("target") == target, value)).alias(f"{target}_{suffix}")
        for target in LABEL_COLUMN_BY_TARGET
    ]


def _percent_where(condition: str) -> Column:
    return percent(F.count_if(condition), F.count("*"))


def _accuracies_and_gain(accuracies: dict[str, Column]) -> list[Column]:
    """Return both ``<side>_accuracy`` columns and the second's gain over the first, in percentage points."""
    first, second = accuracies.values()
    accuracy_cols = [
        accuracy.alias(f"{side}_accuracy") for side, accuracy in accuracies.items()
    ]
    return [*accuracy_cols, (second - first).cast(PERCENT).alias("accuracy_gain")]
