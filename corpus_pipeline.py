"""Prepare a training corpus: quality filtering, line deduplication, near-duplicate removal, decontamination, packing.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spendscope.llm import stages
from spendscope.plans.storage import create_scratch_folder
from spendscope.session import build_session

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("line_dedup", stages.drop_shared_lines),
    ("jaccard_join", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Output persists after the session only with ``output_dir`` set."""
    return stages.run_stages(
        spark, STAGES, sf_dir, output_dir or create_scratch_folder(spark, "corpus")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one new Parquet folder per stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
