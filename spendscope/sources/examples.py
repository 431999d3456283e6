"""Read and write instruction examples as JSON."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.plans.storage import materialize
from spendscope.schemas import EVAL, EXAMPLE_SCHEMA, TEXT, TRAIN, extend_schema
from spendscope.sources import files
from spendscope.sources.layouts import read_json
from spendscope.sources.tables import read_table

# Alternative JSON keys for these columns, used by common instruction datasets and by this library's own splits.
_KEY_ALIASES = {"input_text": "input", "output_text": "output", "source_set": "split"}


def load_examples(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read examples that are stored as a ``parquet`` table or as ``json``.

    If any JSON example lacks an ID, all examples get new IDs and are materialized so that the IDs stay stable.
    """
    if file_format not in ("parquet", "json"):
        raise ValueError(f"Examples are stored as parquet or json, not {file_format!r}")
    if file_format == "parquet":
        return read_table(spark, path, "spend_examples")
    examples = read_examples(spark, path)
    if examples.filter(F.col("example_id").isNull()).isEmpty():
        return examples
    return materialize(
        examples.withColumn("example_id", F.monotonically_increasing_id())
    )


def read_examples(spark: SparkSession, *paths: str) -> DataFrame:
    """Read files or directories of examples into one DataFrame.

    Each file holds either JSON Lines or a single array of objects, and a directory may mix the two.
    A malformed record fails the job rather than producing a row of nulls.
    """
    return reduce(DataFrame.unionByName, [_read_path(spark, path) for path in paths])


def write_examples(examples: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the examples and return them as read back.

    The format is JSON Lines, because a single JSON array cannot be written or read in parallel.
    """
    files.get_overwrite_writer(examples, path).json(path)
    return examples.sparkSession.read.schema(examples.schema).json(
        path, mode="FAILFAST"
    )


def write_example_splits(examples: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``train`` and ``eval`` in ``output_dir`` based on the ``split`` column; return both as read back."""
    train_examples, eval_examples = (
        write_examples(
            examples.filter(F.col("split") == split), files.join(output_dir, split)
        )
        for split in (TRAIN, EVAL)
    )
    return train_examples.unionByName(eval_examples)


def write_trainer_files(examples: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with only the keys that trainers read: ``instruction``, ``input`` and ``output``."""
    trainer_examples = examples.select("instruction", "input_text", "output_text")
    return write_examples(trainer_examples.withColumnsRenamed(_KEY_ALIASES), path)


def _read_path(spark: SparkSession, path: str) -> DataFrame:
    files.require_path(spark, path, "examples")
    examples = read_json(
        spark,
        path,
        extend_schema(EXAMPLE_SCHEMA, **dict.fromkeys(_KEY_ALIASES.values(), TEXT)),
    )
    coalesced_columns = {
        name: F.coalesce(name, alias) for name, alias in _KEY_ALIASES.items()
    }
    return examples.withColumns(coalesced_columns).select(EXAMPLE_SCHEMA.names)
