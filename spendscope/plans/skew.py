"""Detect and handle hot keys, whose groups are too large for a single task.

Keys are hashed into a fixed number of buckets, and one column-pruned scan counts the rows per bucket. Partial
aggregation keeps the shuffle minimal, and the result size is bounded regardless of key cardinality.
Classifying a key as hot affects only the execution strategy, never the result.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

# Groups up to this size are not worth splitting, regardless of their share of the rows.
MIN_HOT_ROWS_SETTING = "spark.spendscope.hotGroup.minRows"
DEFAULT_MIN_HOT_ROWS = 200_000

TASK_COLUMN = "_task"

_CELLS_PER_PARTITION = 16
_MAX_PARTITIONS = 2**14


@dataclass(frozen=True)
class HotKeys:
    """Hot hash buckets (cells) and the number of salt values (pieces) for each. Falsy if there are none."""

    cell: Column
    pieces_by_cell: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_cell)

    @property
    def contains(self) -> Column:
        """Whether a row's key hashes to a hot bucket."""
        return self.cell.isin(list(self.pieces_by_cell))

    @property
    def pieces(self) -> Column:
        """The number of salt values for a row's key, or 1 if the key is not hot."""
        salt_counts = F.create_map(
            *[F.lit(item) for pair in self.pieces_by_cell.items() for item in pair]
        )
        return F.when(self.contains, salt_counts[self.cell]).otherwise(1)

    @property
    def salt(self) -> Column:
        """A row's salt, based on its input partition ID so it spreads exact duplicates and is stable across retries."""
        return F.pmod(F.spark_partition_id(), self.pieces)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped so that tables with a few rows per partition stay small."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_PARTITIONS)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    weight: Column | int = 1,
    row_count: int | None = None,
) -> HotKeys:
    """Find keys whose hash bucket has more rows than an average shuffle partition. Runs one counting job.

    For pre-aggregated input, pass the count column as ``weight``. The job is skipped if ``row_count``
    is provided and is too small for any key to be hot.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    bucket = F.pmod(
        F.xxhash64(F.lit(0), *keys), F.lit(num_partitions * _CELLS_PER_PARTITION)
    ).cast("int")
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    if row_count is not None and row_count <= min_rows:
        return HotKeys(bucket, {})
    bucket_counts = dict(df.groupBy(bucket).agg(F.sum(F.lit(weight))).collect())
    avg_partition_rows = sum(bucket_counts.values()) / num_partitions
    hot_buckets = {
        index: count
        for index, count in sorted(bucket_counts.items())
        if count > max(avg_partition_rows, min_rows)
    }
    return HotKeys(
        bucket,
        {
            index: math.ceil(4 * count / avg_partition_rows)
            for index, count in hot_buckets.items()
        },
    )


def aggregate_repeated_keys(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of aggregations grouped by ``keys``, where single-row groups can be ignored.

    Non-hot groups are shuffled once. A cheap window count then drops the many single-row groups, and every
    aggregation reuses the partitioning. Hot groups are not repartitioned by ``keys``: each step shuffles
    them by its own finer-grained keys after partial aggregation.
    """
    hot_keys = find_hot_keys(df, keys)
    non_hot_df = (df.filter(~hot_keys.contains) if hot_keys else df).repartition(*keys)
    repeated_df = non_hot_df.withColumn(
        "_rows", F.count("*").over(hashed_window(keys))
    ).filter(F.col("_rows") > 1)
    result = aggregate(repeated_df.drop("_rows"))
    return (
        result.unionByName(aggregate(df.filter(hot_keys.contains)))
        if hot_keys
        else result
    )


def hashed_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``, with a leading hash to sort groups without string comparisons."""
    return Window.partitionBy(F.xxhash64(F.lit(0), *keys), *keys)


def repartition_by_task(df: DataFrame, task_id: Column) -> DataFrame:
    """Shuffle each row to partition ``task_id`` modulo the partition count, storing that ID in ``TASK_COLUMN``.

    Windows whose partition keys include ``TASK_COLUMN`` then need no further shuffle. Hash partitioning would let
    large splits collide, and adaptive query execution would coalesce them again because duplicates compress well.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(
        TASK_COLUMN, F.pmod(task_id, F.lit(num_partitions)).cast("int")
    ).repartitionById(num_partitions, F.col(TASK_COLUMN))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late redelivered records arrive.

    Streaming ``dropDuplicates`` has no partial aggregation, so a burst of duplicates would all go to one task.
    To limit this skew, each Arrow batch is deduplicated first.
    """

    # Nested functions are serialized by value, so executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
