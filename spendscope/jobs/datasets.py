"""Jobs that build training and evaluation datasets for classifiers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.draws import DEFAULT_SEED
from spendscope.operators import ledger, sampling, synthetic, training_set
from spendscope.operators.examples import (
    TEXT_COLUMNS,
    label_coverage,
    parse_targets,
    validate_for_training,
)
from spendscope.operators.training_set import TrainingSetSpec
from spendscope.plans.storage import checkpoint, materialize
from spendscope.schemas import EVAL, OK, TRAIN
from spendscope.sources import files
from spendscope.sources.examples import (
    load_examples,
    write_example_splits,
    write_examples,
    write_trainer_files,
)
from spendscope.sources.ledger import load_ledger
from spendscope.sources.quarantine import QUARANTINE, write_validated
from spendscope.sources.reports import write_report
from spendscope.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)

_MAX_NAMED_CATEGORIES = 20


def clean_ledger(
    spark: SparkSession,
    ledger_path: str,
    crosswalk_path: str,
    output_path: str,
    ledger_format: str = "parquet",
) -> DataFrame:
    """Clean and write a ledger's procurement lines, quarantining those with an unparseable amount."""
    crosswalk = read_table(spark, crosswalk_path, "category_crosswalk")
    lines = load_ledger(spark, ledger_path, ledger_format)
    return write_validated(ledger.validate_ledger(lines, crosswalk), output_path)


def build_training_set(
    spark: SparkSession,
    ledger_path: str,
    crosswalk_path: str,
    output_dir: str,
    ledger_format: str = "parquet",
    train_size: int = TrainingSetSpec.train_size,
    eval_size: int = TrainingSetSpec.eval_size,
    high_risk_share: float = TrainingSetSpec.high_risk_share,
    with_remarks: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the ``train`` and ``eval`` JSON splits from a raw ledger, along with summary reports."""
    spec = TrainingSetSpec(
        train_size, eval_size, high_risk_share, with_remarks=with_remarks, seed=seed
    )
    crosswalk = read_table(spark, crosswalk_path, "category_crosswalk")
    cleaned = ledger.clean_ledger(
        load_ledger(spark, ledger_path, ledger_format), crosswalk
    )
    lines = materialize(cleaned.select(*ledger.CLEAN_COLUMNS))
    # Trainers read files sequentially, so the output files must preserve the random order.
    ordered_examples = checkpoint(
        training_set.build_training_set(lines, spec).orderBy("position")
    )
    examples = write_example_splits(ordered_examples, output_dir)

    labelled = parse_targets(examples)
    report_dir = files.join(output_dir, "report")
    write_report(
        ledger.risk_distribution(lines), files.join(report_dir, "ledger_risks")
    )
    write_report(
        training_set.training_set_report(labelled), files.join(report_dir, "sides")
    )
    coverage = write_report(
        label_coverage(labelled, "split"), files.join(report_dir, "categories")
    )
    eval_only = coverage.filter("only_in_eval")
    if names := [
        row.category
        for row in eval_only.orderBy("category").take(_MAX_NAMED_CATEGORIES)
    ]:
        logger.warning(
            "Categories only in eval, %d in all and listed under %s: %s",
            eval_only.count(),
            report_dir,
            names,
        )
    return examples


def build_template_dataset(
    spark: SparkSession,
    profiles_path: str,
    output_dir: str,
    size: int = 500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Expand the profiles' labelled templates into the ``full``, ``train`` and ``eval`` JSON datasets."""
    examples = synthetic.expand_templates(
        read_table(spark, profiles_path, "category_profiles"), size, seed
    )
    examples = sampling.split_rows(examples, "example_no", seed=seed).select(
        "example_no", "split", *TEXT_COLUMNS
    )
    write_examples(examples, files.join(output_dir, "full"))
    return write_example_splits(examples, output_dir)


def split_examples(
    spark: SparkSession,
    examples_path: str,
    output_dir: str,
    examples_format: str = "parquet",
    fraction: float = sampling.TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split stored examples into ``train`` and ``eval`` JSON datasets of exact size."""
    examples = sampling.split_rows(
        load_examples(spark, examples_path, examples_format),
        "example_id",
        fraction,
        seed,
    )
    return write_example_splits(
        examples.select("example_id", "split", *TEXT_COLUMNS), output_dir
    )


def export_trainer_files(
    spark: SparkSession,
    examples_path: str,
    output_dir: str,
    examples_format: str = "parquet",
) -> DataFrame:
    """Export the ``train`` and ``eval`` splits as JSON with the instruction, input and output keys trainers expect.

    Invalid examples go to the ``quarantine`` table with a reason. Returns both splits, read back from the output.
    """
    validated = materialize(
        validate_for_training(load_examples(spark, examples_path, examples_format))
    )
    write_table(
        validated.filter(validated.status != OK), files.join(output_dir, QUARANTINE)
    )

    def export_split(split: str) -> DataFrame:
        valid_examples = validated.filter(
            (validated.status == OK) & (validated.source_set == split)
        )
        return write_trainer_files(
            valid_examples, files.join(output_dir, split)
        ).select(F.lit(split).alias("source_set"), "*")

    return export_split(TRAIN).union(export_split(EVAL))
