"""Read and write text model replies. The table is partitioned by model, so a run overwrites only its own partition."""

import hashlib
import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.times import timestamp_literal
from spendscope.schemas import INT, MODEL_REPLY_SCHEMA, TEXT, extend_schema
from spendscope.sources import files
from spendscope.sources.tables import write_table

# ``method`` is a note for reports that describes how the replies were generated.
STORED_REPLY_SCHEMA = extend_schema(
    MODEL_REPLY_SCHEMA, model_error=TEXT, run_no=INT, prompt_text=TEXT, method=TEXT
)


def read_replies(spark: SparkSession, path: str) -> DataFrame:
    """Read the replies of all models. Columns missing from a table written by another tool are read as null."""
    files.require_path(spark, path, "model_replies table")
    return (
        spark.read.schema(STORED_REPLY_SCHEMA)
        .parquet(path)
        .select(STORED_REPLY_SCHEMA.names)
    )


def write_model_replies(
    new_replies: DataFrame, path: str, model_name: str, method: str | None = None
) -> DataFrame:
    """Overwrite one model's replies and read them back. ``new_replies`` must have one row per example.

    ``run_no`` is the table's maximum plus one, and ``replied_at`` is the run's start time in UTC. ``reply_id`` is a
    64-bit hash of model name and example ID, so it differs between models and is stable across reruns.
    """
    spark = new_replies.sparkSession
    last_run_no = (
        read_replies(spark, path).agg(F.max("run_no")).first()[0]
        if files.exists(spark, path)
        else None
    )
    run_columns = {
        "reply_id": F.xxhash64(F.lit(model_name), "example_id"),
        "model_name": F.lit(model_name),
        "replied_at": timestamp_literal(datetime.now(UTC).replace(tzinfo=None)),
        "run_no": F.lit((last_run_no or 0) + 1),
        "method": F.lit(method),
    }
    missing_columns = {
        name: F.lit(None)
        for name in STORED_REPLY_SCHEMA.names
        if name not in new_replies.columns
    }
    replies = new_replies.withColumns(missing_columns | run_columns).select(
        *[F.col(f.name).cast(f.dataType) for f in STORED_REPLY_SCHEMA]
    )
    model_slug = re.sub("[^a-z0-9]+", "_", model_name.lower())
    model_hash = hashlib.sha256(model_name.encode()).hexdigest()
    return write_table(
        replies, files.join(path, f"model={model_slug[:40]}-{model_hash[:16]}")
    )
