"""Spend classification and classifier evaluation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.jobs import models as jobs
from spendscope.operators import keywords, learning, metrics, predictions, scoring
from spendscope.operators.examples import LABELS
from spendscope.operators.scoring import PER_MODEL_AND_TARGET
from spendscope.operators.text_models import ModelLoader, make_keyword_stub_loader
from spendscope.plans.joins import GroupLookup
from spendscope.plans.storage import create_scratch_folder
from spendscope.queries.datasets import ledger_paths
from spendscope.queries.detection import CURRENT_LOAD_START, payments
from spendscope.schemas import EVAL
from spendscope.sources import files
from spendscope.sources.replies import read_replies
from spendscope.sources.tables import load, repartition_if_small, get_table_path

# Context length, in characters, of the stub model that ``predict_batch`` uses to simulate failed calls.
REHEARSAL_CONTEXT = 2000


def classify_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each example's category and UNSPSC code with the baseline keyword rules."""
    classified = keywords.classify_baseline(_load_examples(spark, data_dir))
    return classified.select("example_id", "verdict.*").drop(
        "risk_assessment", "matched"
    )


def classify_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each example's category, UNSPSC code and risk with the domain keyword rules."""
    return (
        keywords.classify_domain(_load_examples(spark, data_dir))
        .select("example_id", "verdict.*")
        .drop("matched")
    )


def keyword_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the benchmark report for both keyword classifiers."""
    examples_path = get_table_path(data_dir, "spend_examples")
    return jobs.run_keyword_benchmark(
        spark, examples_path, create_scratch_folder(spark, "benchmark")
    ).drop("method")


def recategorize_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments whose description suggests a different category."""
    return keywords.recategorize_spend(payments(spark, data_dir))


def train_spend_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a classifier, and return its predictions for the held-out examples."""
    eval_examples = _load_examples(spark, data_dir).filter(F.col("source_set") == EVAL)
    return jobs.classify_examples(
        eval_examples, _train_and_save_classifier(spark, data_dir)
    )


def classify_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every payment with the labels a saved classifier predicts from its description alone."""
    model_path = _train_and_save_classifier(spark, data_dir)
    table_path = get_table_path(data_dir, "spend_transactions")
    classified = jobs.classify_table(
        spark,
        model_path,
        table_path,
        "description",
        create_scratch_folder(spark, "classified"),
    )
    prediction_columns = [
        "predicted_category",
        "unspsc_code",
        "risk_assessment",
        "confidence",
    ]
    return classified.select(
        "transaction_id", "description", "category", *prediction_columns
    )


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a trained classifier with the keyword rules on the held-out examples."""
    examples_path = get_table_path(data_dir, "spend_examples")
    model_path = _train_and_save_classifier(spark, data_dir)
    return jobs.compare_classifiers(
        spark, examples_path, model_path, create_scratch_folder(spark, "comparison")
    )


def learn_ledger_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ledger lines, with a predicted category for those whose purpose was held out of training."""
    output_dir = create_scratch_folder(spark, "ledger-classifier")
    model_path = files.join(output_dir, "model")
    report_path = files.join(output_dir, "report")
    return jobs.learn_ledger_category(
        spark, *ledger_paths(data_dir), model_path, report_path
    )


def learn_uncategorized_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on categorized history and predict a category for every uncategorized or current-load payment."""
    return learning.learn_uncategorized_spend(
        payments(spark, data_dir), CURRENT_LOAD_START
    )


def predict_batch(
    spark: SparkSession, data_dir: str, load_model: ModelLoader | None = None
) -> DataFrame:
    """Return each example's reply, labels and latency from the given model, which defaults to a keyword stub."""
    examples = repartition_if_small(_load_examples(spark, data_dir), "example_id")
    predicted = predictions.predict_batch(
        examples,
        load_model or make_keyword_stub_loader(context_length=REHEARSAL_CONTEXT),
    )
    return predicted.select(
        "example_id", "raw_output", *LABELS, "parse_error", "latency_ms"
    )


def generate_model_replies(
    spark: SparkSession,
    data_dir: str,
    load_model: ModelLoader | None = None,
    model_name: str = "text_model",
) -> DataFrame:
    """Write and return a model's replies to the held-out examples. Train a classifier if no model is given."""
    examples_path = get_table_path(data_dir, "spend_examples")
    replies_path = create_scratch_folder(spark, "replies")
    if load_model is None:
        return jobs.generate_classifier_replies(
            spark,
            examples_path,
            replies_path,
            _train_and_save_classifier(spark, data_dir),
        )
    return jobs.generate_model_replies(
        spark, examples_path, replies_path, load_model, model_name
    )


def evaluate_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both keyword models (the baseline twice) into one table and return each reply with its model's accuracy."""
    examples_path = get_table_path(data_dir, "spend_examples")
    replies_path = create_scratch_folder(spark, "replies")
    rules = {"baseline": keywords.BASELINE_RULES, "domain": keywords.DOMAIN_RULES}
    for name in ("baseline", "domain", "baseline"):
        jobs.generate_model_replies(
            spark,
            examples_path,
            replies_path,
            make_keyword_stub_loader(rules[name]),
            name,
            jobs.KEYWORD_METHOD,
        )
    report = jobs.evaluate_models(
        spark, replies_path, examples_path, create_scratch_folder(spark, "evaluation")
    )
    accuracy_lookup = GroupLookup(
        report.models.select("model_name", "exact_match_accuracy"), "model_name"
    )
    return accuracy_lookup.add_to(
        predictions.parse_predictions(read_replies(spark, replies_path))
    ).select(
        "model_name",
        "example_id",
        "reply_id",
        "run_no",
        "prompt_text",
        *LABELS,
        "latency_ms",
        "exact_match_accuracy"
    )


def parse_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the labels from each stored reply, keeping the raw output only when parsing fails."""
    parsed = predictions.parse_predictions(load(spark, data_dir, "model_replies"))
    unparsed_output = F.when(F.col("parse_error"), F.col("raw_output")).alias(
        "raw_output"
    )
    return parsed.select("reply_id", *LABELS, "parse_error", unparsed_output)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy, parse error rate and mean latency."""
    return scoring.model_accuracy(_load_scored_replies(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the examples that both answered."""
    return scoring.compare_models(_load_scored_replies(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full confusion matrices for category and risk."""
    cells = metrics.confusion_matrix(
        _label_pairs(spark, data_dir), PER_MODEL_AND_TARGET
    )
    return cells.withColumnRenamed("count", "reply_count")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision, recall, F1 and support per category and risk label."""
    return metrics.per_class_metrics(
        _label_pairs(spark, data_dir), PER_MODEL_AND_TARGET
    )


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's macro-averaged precision, recall and F1 for category and risk."""
    return metrics.macro_metrics(_label_pairs(spark, data_dir), PER_MODEL_AND_TARGET)


def class_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ground-truth categories by descending F1 for each model."""
    category_metrics = per_class_metrics(spark, data_dir).filter(
        F.col("target") == "category"
    )
    return metrics.class_leaderboard(
        category_metrics, ["model_name"]
    ).withColumnRenamed("label", "category")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full evaluation report and return each model's accuracies, latency and macro metrics."""
    replies_path = get_table_path(data_dir, "model_replies")
    examples_path = get_table_path(data_dir, "spend_examples")
    return jobs.evaluate_models(
        spark, replies_path, examples_path, create_scratch_folder(spark, "evaluation")
    ).models


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "spend_examples")


def _train_and_save_classifier(spark: SparkSession, data_dir: str) -> str:
    model_path = create_scratch_folder(spark, "classifier")
    jobs.train_spend_classifier(
        spark, get_table_path(data_dir, "spend_examples"), model_path
    )
    return model_path


def _load_scored_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_replies(
        load(spark, data_dir, "model_replies"),
        scoring.build_ground_truth(_load_examples(spark, data_dir)),
    )


def _label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.model_label_pairs(_load_scored_replies(spark, data_dir))
