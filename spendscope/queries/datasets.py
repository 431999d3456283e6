"""Queries that clean the ledger and build instruction-tuning datasets from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.numbers import floor_fraction
from spendscope.jobs import datasets as jobs
from spendscope.operators import chat, examples, ledger, sampling, training_set
from spendscope.operators.training_set import TrainingSetSpec
from spendscope.plans.storage import create_scratch_folder
from spendscope.sources.quarantine import filter_accepted
from spendscope.sources.tables import load, get_table_path

SAMPLE_SIZE = 1700


def ledger_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the ledger and category crosswalk tables."""
    return get_table_path(data_dir, "ledger_lines"), get_table_path(
        data_dir, "category_crosswalk"
    )


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the ledger; return its procurement lines with taxonomy and base risk."""
    results = jobs.clean_ledger(
        spark, *ledger_paths(data_dir), create_scratch_folder(spark, "ledger")
    )
    return filter_accepted(results).select(*ledger.CLEAN_COLUMNS)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lines kept and dropped during cleaning, by source category."""
    return ledger.ledger_reconciliation(*_load_ledger_and_crosswalk(spark, data_dir))


def ledger_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned ledger lines by base risk level."""
    return ledger.risk_distribution(_load_clean_ledger(spark, data_dir))


def ledger_commodity_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate procurement spend by office and commodity code."""
    return ledger.commodity_spend(_load_clean_ledger(spark, data_dir))


def ledger_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each cleaned ledger line as an instruction example."""
    return examples.build_examples(_load_clean_ledger(spark, data_dir)).select(
        "ledger_id", *examples.TEXT_COLUMNS
    )


def split_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned ledger lines so that no purpose appears in both train and eval."""
    return sampling.split_by_group(
        _load_clean_ledger(spark, data_dir), "purpose"
    ).select("ledger_id", "purpose", "split")


def stratified_ledger_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of the cleaned ledger lines with an equal quota per source category."""
    sample = sampling.stratified_sample(
        _load_clean_ledger(spark, data_dir), "source_category", SAMPLE_SIZE, "ledger_id"
    )
    return sample.select("ledger_id", "source_category", "purpose", "amount", "picked")


def high_risk_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic high-risk examples from the default fraction of the cleaned ledger lines."""
    lines = _load_clean_ledger(spark, data_dir)
    line_count = lines.count()
    target_count = floor_fraction(line_count, TrainingSetSpec.high_risk_share)
    synthetic = training_set.inject_high_risk(
        lines, target_count, line_count=line_count
    )
    vendor = F.col("payee").alias("vendor")
    return synthetic.select(
        "example_no", "ledger_id", "kind", vendor, "amount", "input_text", "output_text"
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return the train and eval sets from the ledger."""
    return jobs.build_training_set(
        spark, *ledger_paths(data_dir), create_scratch_folder(spark, "training-set")
    )


def build_template_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return a template-based dataset of the same size as the labelled dataset."""
    profiles_path = get_table_path(data_dir, "category_profiles")
    size = _load_examples(spark, data_dir).count()
    return jobs.build_template_dataset(
        spark, profiles_path, create_scratch_folder(spark, "templates"), size
    )


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, write and return all labelled examples."""
    return jobs.split_examples(
        spark,
        get_table_path(data_dir, "spend_examples"),
        create_scratch_folder(spark, "split"),
    )


def export_trainer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each split's valid examples with the field names the trainer expects."""
    return jobs.export_trainer_files(
        spark,
        get_table_path(data_dir, "spend_examples"),
        create_scratch_folder(spark, "trainer"),
    )


def shuffle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's position in a deterministic shuffle of its source set."""
    shuffled = sampling.shuffle_rows(
        _load_examples(spark, data_dir), "example_id", by=["source_set"]
    )
    return shuffled.select("example_id", "source_set", "position")


def parse_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each example's labels and flag whether it is usable."""
    return examples.parse_targets(_load_examples(spark, data_dir)).select(
        "example_id", *examples.LABELS, "usable"
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category coverage in the train and eval sets."""
    return examples.label_coverage(
        examples.parse_targets(_load_examples(spark, data_dir))
    )


def format_chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each example as an inference prompt and as training text."""
    texts = (
        _load_examples(spark, data_dir)
        .transform(chat.format_inference_prompt)
        .transform(chat.format_training_text)
    )
    return texts.select("example_id", "prompt_text", "training_text")


def render_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with the chat template."""
    return chat.render_chat(load(spark, data_dir, "conversations"))


def _load_ledger_and_crosswalk(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "ledger_lines"), load(
        spark, data_dir, "category_crosswalk"
    )


def _load_clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.clean_ledger(*_load_ledger_and_crosswalk(spark, data_dir))


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "spend_examples")
