"""Entry point for refreshing all dashboard inputs: source tables, detection results and the benchmark."""

import logging
from typing import NamedTuple

from pyspark.sql import SparkSession

from spendscope.jobs.detection import run_detection
from spendscope.jobs.models import run_keyword_benchmark
from spendscope.schemas import LONG, make_schema
from spendscope.sources import files
from spendscope.sources.reports import read_report
from spendscope.sources.tables import load, get_table_path, write_table
from spendscope.sources.transactions import read_flagged

logger = logging.getLogger(__name__)

STAGES = ("store", "detect", "benchmark")

_STORED_TABLES = ("spend_transactions", "spend_examples")


class StageResult(NamedTuple):
    """Whether a stage ``ran`` or was ``skipped``, and how many rows its output covers."""

    stage: str
    action: str
    row_count: int


def refresh_all(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    policy_path: str | None = None,
    force: bool = False,
    last_stage: str = STAGES[-1],
) -> list[StageResult]:
    """Run the stages in order through ``last_stage``, skipping completed stages unless ``force`` is set."""
    if last_stage not in STAGES:
        raise ValueError(f"last_stage must be one of {', '.join(STAGES)}")
    payments_path, examples_path = (
        get_table_path(output_dir, name) for name in _STORED_TABLES
    )
    flagged_path, summary_path, benchmark_path = (
        files.join(output_dir, name) for name in ("flagged", "summary", "benchmark")
    )

    def store_tables() -> None:
        for name in _STORED_TABLES:
            write_table(load(spark, source_dir, name), get_table_path(output_dir, name))

    # Each stage is (output paths in write order, run function, row count function).
    stages = [
        (
            [payments_path, examples_path],
            store_tables,
            lambda: load(spark, output_dir, "spend_transactions").count(),
        ),
        (
            [flagged_path, summary_path],
            lambda: run_detection(
                spark,
                summary_path,
                flagged_path,
                payments_path,
                policy_path=policy_path,
            ),
            lambda: read_flagged(spark, flagged_path).count(),
        ),
        (
            [benchmark_path],
            lambda: run_keyword_benchmark(spark, examples_path, benchmark_path),
            lambda: read_report(spark, benchmark_path, make_schema(dataset_size=LONG))
            .first()
            .dataset_size,
        ),
    ]
    results = []
    for name, (output_paths, run_stage, count_rows) in zip(
        STAGES[: STAGES.index(last_stage) + 1], stages
    ):
        should_run = force or not _outputs_complete(spark, output_paths)
        if should_run:
            run_stage()
        results.append(
            StageResult(name, "ran" if should_run else "skipped", count_rows())
        )
        logger.info("Stage %s %s: %d rows", *results[-1])
    return results


def _outputs_complete(spark: SparkSession, output_paths: list[str]) -> bool:
    """Return whether all outputs completed in write order. Out-of-order timestamps indicate an interrupted run."""
    completion_times = [
        files.get_completion_time_ms(spark, path) for path in output_paths
    ]
    return None not in completion_times and completion_times == sorted(completion_times)
