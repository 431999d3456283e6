"""Training, inference and evaluation jobs for spend classifiers.

Examples with no ``source_set`` are assigned to the job's ``unnamed_set``. If that is not set, they are split by a hash
of their text. Every job uses the same hash, so no example leaks between the train and eval splits.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.draws import DEFAULT_SEED, RowRandomGenerator
from spendscope.functions.numbers import percent
from spendscope.operators import keywords, ledger, predictions, sampling, scoring
from spendscope.operators.classifier import (
    TextClassifier,
    purchase_terms,
    text_terms,
    train_classifier,
)
from spendscope.operators.examples import LABELS, parse_targets
from spendscope.operators.text_models import BATCH_SIZE, ModelLoader
from spendscope.plans.storage import materialize
from spendscope.schemas import EVAL, TEXT, TRAIN
from spendscope.sources import files
from spendscope.sources.examples import load_examples
from spendscope.sources.ledger import load_ledger
from spendscope.sources.replies import read_replies, write_model_replies
from spendscope.sources.reports import write_report
from spendscope.sources.tables import repartition_if_small, read_table, write_table

KEYWORD_METHOD = "Keyword rules were scored, not a trained model."
CLASSIFIER_METHOD = "The saved naive Bayes classifier was scored, not a language model."


def run_keyword_benchmark(
    spark: SparkSession,
    examples_path: str,
    report_path: str,
    examples_format: str = "parquet",
) -> DataFrame:
    """Score the baseline and the domain keyword rules on all labelled examples and write a JSON report."""
    scores = scoring.keyword_benchmark(
        load_examples(spark, examples_path, examples_format)
    )
    return write_report(scores.withColumn("method", F.lit(KEYWORD_METHOD)), report_path)


def train_spend_classifier(
    spark: SparkSession,
    examples_path: str,
    model_path: str,
    examples_format: str = "parquet",
    unnamed_set: str | None = None,
) -> None:
    """Train and save a text classifier for category, UNSPSC code and risk on the usable ``train`` examples."""
    train_df = parse_targets(
        _load_example_set(spark, examples_path, examples_format, TRAIN, unnamed_set)
    ).filter("usable")
    train_classifier(train_df, text_terms(F.col("input_text")), LABELS).save(model_path)


def classify_examples(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict each example's three labels with a saved spend classifier."""
    classifier = TextClassifier.load(examples.sparkSession, model_path)
    predicted = classifier.predict(examples, text_terms(F.col("input_text")), LABELS)
    return predicted.select(
        "example_id", *[F.col(f"predicted_{label}").alias(label) for label in LABELS]
    )


def classify_table(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    text_column: str,
    output_path: str,
) -> DataFrame:
    """Classify a text column of a Parquet table with a saved spend classifier and write the labelled rows.

    Adds predicted_category, unspsc_code, risk_assessment and the category's confidence. Null text is treated as empty.
    """
    classifier = TextClassifier.load(spark, model_path)
    files.require_path(spark, input_path, "table to classify")
    input_df = spark.read.parquet(input_path)
    if text_column not in input_df.columns:
        raise ValueError(
            f"{input_path} has no column {text_column!r}; its columns are {', '.join(input_df.columns)}"
        )
    # Pack the input columns into a struct to avoid name collisions with the classifier's columns.
    text = F.col("row")[text_column].cast(TEXT)
    predicted = classifier.predict(
        input_df.select(F.struct("*").alias("row")), text_terms(text), LABELS
    )
    labels = {
        "predicted_category": F.col("predicted_category"),
        "unspsc_code": F.col("predicted_unspsc_code"),
        "risk_assessment": F.col("predicted_risk_assessment"),
        "confidence": F.when(
            F.col("predicted_category").isNotNull(), F.col("category_confidence")
        ),
    }
    columns = {
        name: F.col("row")[name]
        for name in input_df.columns
        if name.lower() not in labels
    } | labels
    return write_table(
        predicted.select(*[column.alias(name) for name, column in columns.items()]),
        output_path,
    )


def compare_classifiers(
    spark: SparkSession,
    examples_path: str,
    model_path: str,
    report_path: str,
    examples_format: str = "parquet",
    unnamed_set: str | None = None,
) -> DataFrame:
    """Score a saved classifier and both keyword classifiers on the ``eval`` examples, and write a JSON report."""
    eval_df = _load_example_set(
        spark, examples_path, examples_format, EVAL, unnamed_set
    )
    predictions_by_model = {
        "learned": classify_examples(eval_df, model_path),
        "baseline_keywords": keywords.classify_baseline(eval_df).select(
            "example_id", "verdict.*"
        ),
        "domain_keywords": keywords.classify_domain(eval_df).select(
            "example_id", "verdict.*"
        ),
    }
    prediction_dfs = [
        df.select(F.lit(name).alias("model_name"), "example_id", *LABELS)
        for name, df in predictions_by_model.items()
    ]
    scored = scoring.score_predictions(
        reduce(DataFrame.unionByName, prediction_dfs),
        scoring.build_ground_truth(eval_df),
    )
    return write_report(scoring.classifier_comparison(scored), report_path)


def learn_ledger_category(
    spark: SparkSession,
    ledger_path: str,
    crosswalk_path: str,
    model_path: str,
    report_path: str,
    ledger_format: str = "parquet",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save a category classifier on a raw ledger, and report its accuracy on held-out ``purpose`` values.

    Returns all cleaned lines with their ``split``. ``predicted_category`` is populated only for the eval split.
    """
    crosswalk = read_table(spark, crosswalk_path, "category_crosswalk")
    cleaned = ledger.clean_ledger(
        load_ledger(spark, ledger_path, ledger_format), crosswalk
    )
    lines = sampling.split_by_group(cleaned, "purpose", seed=seed)
    train_df, eval_df = (
        lines.filter(F.col("split") == split) for split in (TRAIN, EVAL)
    )

    terms = purchase_terms("purpose", "payee", "amount")
    columns = ["ledger_id", "purpose", "category", "split"]
    classifier = train_classifier(train_df, terms, ["category"])
    classifier.save(model_path)
    predicted = materialize(
        classifier.predict(eval_df, terms, ["category"]).select(
            *columns, "predicted_category"
        )
    )
    accuracy = percent(
        F.count_if(F.col("predicted_category") == F.col("category")), F.count("*")
    )
    write_report(
        predicted.agg(F.count("*").alias("eval_lines"), accuracy.alias("accuracy")),
        report_path,
    )
    return train_df.select(columns).unionByName(predicted, allowMissingColumns=True)


def generate_model_replies(
    spark: SparkSession,
    examples_path: str,
    replies_path: str,
    load_model: ModelLoader,
    model_name: str,
    method: str | None = None,
    batch_size: int = BATCH_SIZE,
    examples_format: str = "parquet",
    unnamed_set: str | None = None,
) -> DataFrame:
    """Classify every ``eval`` example with a text model and write its raw replies alongside those of other models.

    The job adds the instruction, so examples only need a description. ``method`` is a note for the evaluation report.
    """
    inference_examples = predictions.build_inference_examples(
        _load_example_set(spark, examples_path, examples_format, EVAL, unnamed_set)
    )
    return write_model_replies(
        predictions.generate_replies(inference_examples, load_model, batch_size),
        replies_path,
        model_name,
        method,
    )


def generate_classifier_replies(
    spark: SparkSession,
    examples_path: str,
    replies_path: str,
    model_path: str,
    model_name: str = "spend_classifier",
    examples_format: str = "parquet",
    unnamed_set: str | None = None,
) -> DataFrame:
    """Write a saved classifier's ``eval`` predictions as JSON replies, so it can be evaluated like a text model."""
    eval_df = _load_example_set(
        spark, examples_path, examples_format, EVAL, unnamed_set
    )
    classifier = TextClassifier.load(spark, model_path)
    predicted = classifier.predict(
        eval_df, text_terms(F.col("input_text")), LABELS, latency="latency_ms"
    )
    reply = F.to_json(
        F.struct(*[F.col(f"predicted_{label}").alias(label) for label in LABELS])
    )
    return write_model_replies(
        predicted.withColumn("raw_output", reply),
        replies_path,
        model_name,
        CLASSIFIER_METHOD,
    )


def evaluate_models(
    spark: SparkSession,
    replies_path: str,
    examples_path: str,
    report_dir: str,
    examples_format: str = "parquet",
    base_model: str | None = None,
) -> scoring.Evaluation:
    """Score all stored replies and write the ``models``, ``classes`` and ``confusion`` JSON reports.

    Each model's record includes its accuracy metrics, latency, gain over ``base_model`` and reply generation method.
    """
    replies = read_replies(spark, replies_path)
    ground_truth = scoring.build_ground_truth(
        load_examples(spark, examples_path, examples_format)
    )
    report = scoring.evaluation_report(
        scoring.score_replies(replies, ground_truth), base_model
    )
    methods = replies.groupBy("model_name").agg(F.max("method").alias("method"))
    report_dfs = report._replace(
        models=report.models.join(methods, "model_name")
    )._asdict()
    return scoring.Evaluation(
        *[
            write_report(df, files.join(report_dir, name))
            for name, df in report_dfs.items()
        ]
    )


def _load_example_set(
    spark: SparkSession,
    path: str,
    file_format: str,
    split: str,
    unnamed_set: str | None,
) -> DataFrame:
    if unnamed_set not in (None, TRAIN, EVAL):
        raise ValueError(f"unnamed_set must be {TRAIN} or {EVAL}, not {unnamed_set!r}")
    hash_split = F.when(
        RowRandomGenerator(DEFAULT_SEED, "input_text").chance(
            "set", sampling.TRAIN_FRACTION
        ),
        TRAIN,
    ).otherwise(EVAL)
    examples = repartition_if_small(
        load_examples(spark, path, file_format), "example_id"
    )
    return examples.filter(
        F.coalesce("source_set", F.lit(unnamed_set), hash_split) == split
    )
