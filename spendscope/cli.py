"""Command-line interface with one subcommand per job. Options are derived from each job function's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from spendscope.jobs import (
    audit,
    datasets,
    detection,
    flags,
    live,
    models,
    payments,
    refresh,
)
from spendscope.operators.text_models import ModelLoader
from spendscope.session import build_session
from spendscope.sources.tables import write_table


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> None:
    """Run a predefined query, such as spend.top_vendors, and print the result or write it to Parquet."""
    result = resolve_name(f"spendscope.queries.{name}")(spark, data_dir)
    if output_path:
        write_table(result, output_path)
    else:
        result.show(truncate=60)


JOB_COMMANDS: dict[str, Callable] = {
    "refresh": refresh.refresh_all,
    "detect": detection.run_detection,
    "refresh-flags": flags.apply_load,
    "audit": audit.run_invoice_audit,
    "summarise-risks": audit.summarise_risks,
    "ingest-csv": payments.ingest_payment_lines,
    "create-payment-table": payments.create_payment_table,
    "merge-corrections": payments.merge_corrections,
    "consolidate-vendors": payments.consolidate_vendors,
    "generate-payments": payments.generate_payments,
    "plant-anomalies": payments.plant_anomalies,
    "clean-ledger": datasets.clean_ledger,
    "build-training-set": datasets.build_training_set,
    "build-template-dataset": datasets.build_template_dataset,
    "split-examples": datasets.split_examples,
    "export-trainer-files": datasets.export_trainer_files,
    "benchmark-keywords": models.run_keyword_benchmark,
    "train-classifier": models.train_spend_classifier,
    "classify": models.classify_table,
    "compare-classifiers": models.compare_classifiers,
    "learn-ledger-category": models.learn_ledger_category,
    "generate-replies": models.generate_model_replies,
    "generate-classifier-replies": models.generate_classifier_replies,
    "evaluate": models.evaluate_models,
    "watch-invoices": live.watch_invoices,
    "watch-payments": live.watch_payments,
    "query": run_query,
}

# argparse settings by parameter annotation. Any other type is parsed as a string.
_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    **dict.fromkeys(
        [ModelLoader, ModelLoader | None],
        {"type": resolve_name, "metavar": "MODULE:FUNCTION"},
    ),
}


def build_parser(
    jobs: Mapping[str, Callable], program_name: str, program_description: str
) -> argparse.ArgumentParser:
    """Build a parser whose parsed namespace contains the selected ``job`` and its arguments."""
    parser = argparse.ArgumentParser(prog=program_name, description=program_description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            option_kwargs = dict(
                _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {})
            )
            if parameter.default is parameter.empty:
                option_kwargs["required"] = True
            else:
                option_kwargs.update(
                    default=parameter.default, help="default: %(default)s"
                )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **option_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the spendscope job specified on the command line."""
    run(
        build_parser(
            JOB_COMMANDS, "spendscope", "Procurement spend analytics on Apache Spark."
        ),
        argv,
    )


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse the arguments, start a Spark session and run the selected job."""
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spendscope").setLevel(logging.INFO)
    job = args.pop("job")
    job(build_session(), **args)
