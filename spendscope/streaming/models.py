"""Streaming accuracy metrics for the text models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from spendscope.functions.numbers import percent
from spendscope.operators.scoring import build_ground_truth, score_replies
from spendscope.schemas import LONG, PERCENT, TEXT, make_schema
from spendscope.sources import files
from spendscope.sources.keyed_table import KeyedTable
from spendscope.streaming.runtime import start_foreach_batch

_KEY_COLUMNS = ("model_name", "reply_date")
_COUNT_COLUMNS = ("reply_count", "exact_count", "parse_error_count")


def get_daily_accuracy_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of reply, exact match and parse error counts per model and day."""
    count_fields = dict.fromkeys(_COUNT_COLUMNS, LONG)
    schema = make_schema(
        model_name=TEXT,
        reply_date=DateType(),
        **count_fields,
        exact_match_accuracy=PERCENT
    )
    return KeyedTable(spark, files.join(output_dir, "days"), schema, _KEY_COLUMNS)


def start_daily_accuracy(
    replies: DataFrame,
    examples: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream updates to the daily accuracy table, scoring against the examples as of query start.

    Each micro-batch is scored as a static DataFrame, which lets the join salt skewed example keys. Its counts
    are added to the totals from before that batch, so a replayed batch is not double-counted.
    """
    ground_truth = build_ground_truth(examples)
    table = get_daily_accuracy_table(replies.sparkSession, output_dir)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        daily_groups = score_replies(batch, ground_truth).groupBy(
            "model_name", F.col("replied_at").cast("date")
        )
        batch_counts = daily_groups.agg(
            F.count("*"), F.count_if("right"), F.count_if("parse_error")
        ).toDF(*_KEY_COLUMNS, *_COUNT_COLUMNS)
        totals = (
            batch_counts.withColumn("changed", F.lit(True))
            .unionByName(table.read(before=batch_id), allowMissingColumns=True)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
                F.bool_or("changed").alias("changed")
            )
        )
        accuracy = percent(F.col("exact_count"), F.col("reply_count"))
        table.upsert(
            totals.filter("changed").withColumn("exact_match_accuracy", accuracy),
            batch_id,
        )

    return start_foreach_batch(replies, "append", upsert_batch, output_dir, interval)
