"""Skew-resistant window functions for groups of any size.

A standard window sorts each group in a single task. Here, hot groups are range-partitioned and the window is
evaluated within each partition. State from preceding partitions is carried forward through a table with at
most one row per partition. Other groups use a standard window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendscope.plans.joins import join_on
from spendscope.plans.skew import (
    TASK_COLUMN,
    HotKeys,
    find_hot_keys,
    hashed_window,
    repartition_by_task,
    get_shuffle_partitions,
)
from spendscope.plans.storage import checkpoint, materialize

_CARRY_COLUMN = "_carry"


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a struct of the previous row's ``order`` columns, or null for the first row in each group."""
    sort_key = F.struct(*order)
    group_lag = F.lag(sort_key).over(hashed_window(keys).orderBy(*order))
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return df.withColumn(output_column, group_lag)

    partitioned_df = _range_partition(df.filter(hot_keys.contains), keys, order)
    partition_ends = partitioned_df.groupBy(*keys, TASK_COLUMN).agg(
        F.max(sort_key).alias(_CARRY_COLUMN)
    )
    partition_lag = F.lag(sort_key).over(
        hashed_window([TASK_COLUMN, *keys]).orderBy(*order)
    )
    hot_df = _with_carry(
        partitioned_df,
        {output_column: partition_lag},
        partition_ends,
        keys,
        F.max(_CARRY_COLUMN).over(_preceding_partitions_window(keys)),
    )
    hot_df = hot_df.withColumn(
        output_column, F.coalesce(output_column, _CARRY_COLUMN)
    ).drop(_CARRY_COLUMN)
    return (
        df.filter(~hot_keys.contains)
        .withColumn(output_column, group_lag)
        .unionByName(hot_df)
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    expressions: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each named non-null expression.

    Pass ``hot_keys``, if known, to skip the scan that detects them.
    """

    def build_running_sums(*partition_keys: str) -> dict[str, Column]:
        window = (
            hashed_window(partition_keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: F.sum(expr).over(window) for name, expr in expressions.items()}

    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.withColumns(build_running_sums(*keys))

    non_hot_df = df.filter(~hot_keys.contains).withColumns(build_running_sums(*keys))
    partitioned_df = _range_partition(df.filter(hot_keys.contains), keys, order)
    partition_totals = partitioned_df.groupBy(*keys, TASK_COLUMN).agg(
        *[F.sum(expr).alias(name) for name, expr in expressions.items()]
    )
    offsets = F.struct(
        *[
            F.sum(name).over(_preceding_partitions_window(keys)).alias(name)
            for name in expressions
        ]
    )
    hot_df = _with_carry(
        partitioned_df,
        build_running_sums(TASK_COLUMN, *keys),
        partition_totals,
        keys,
        offsets,
    )
    for name in expressions:
        running_sum = F.col(name) + F.coalesce(F.col(_CARRY_COLUMN)[name], F.lit(0))
        hot_df = hot_df.withColumn(
            name, running_sum.cast(non_hot_df.schema[name].dataType)
        )
    return non_hot_df.unionByName(hot_df.drop(_CARRY_COLUMN))


def with_rank(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number within each group of an aggregate, which is checkpointed to avoid recomputation."""
    ranked_df = with_running_sums(
        checkpoint(aggregated_df), keys, order, {output_column: F.lit(1)}
    )
    return ranked_df.withColumn(output_column, F.col(output_column).cast("int"))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number."""
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_rank(df, keys, order, output_column).filter(
            F.col(output_column) <= k
        )
    # Up to this threshold, Spark limits each task's output to k rows per group before the shuffle.
    return df.withColumn(
        output_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(F.col(output_column) <= k)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key in ascending ``order``, with any ``extra_aggs`` computed over its group.

    Uses an aggregation instead of a window, so each task shuffles one row per key and streaming input is supported.
    """
    values = F.struct(*[name for name in df.columns if name not in keys])
    aggregated_df = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order)).alias("_last"), *extra_aggs
    )
    columns = [
        name if name in keys else F.col("_last")[name].alias(name)
        for name in df.columns
    ]
    return aggregated_df.select(*columns, *aggregated_df.columns[len(keys) + 1 :])


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order``, storing the partition ID in ``TASK_COLUMN``.

    The input partition ID is the final sort key, so runs of exact duplicates are split too. Range boundaries
    are sampled, so the result is materialized to give every consumer the same partition assignments.
    """
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order, "_origin"
    )
    return materialize(
        partitioned_df.withColumn(TASK_COLUMN, F.spark_partition_id()).drop("_origin")
    )


def _preceding_partitions_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(TASK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_carry(
    partitioned_df: DataFrame,
    window_columns: dict[str, Column],
    summaries: DataFrame,
    keys: Sequence[str],
    carry: Column,
) -> DataFrame:
    """Add per-partition ``window_columns`` and ``carry``, a window over summaries of a group's preceding partitions."""
    windowed_df = repartition_by_task(partitioned_df, F.col(TASK_COLUMN)).withColumns(
        window_columns
    )
    has_preceding = F.count("*").over(_preceding_partitions_window(keys)) > 0
    carry_df = summaries.select(
        *keys, TASK_COLUMN, F.when(has_preceding, carry).alias(_CARRY_COLUMN)
    ).dropna(subset=[_CARRY_COLUMN])
    # Only a partition's first group can start in an earlier one, so carry_df has at most one row per partition.
    return join_on(
        windowed_df,
        F.broadcast(carry_df),
        [*keys, TASK_COLUMN],
        "left",
        match_nulls=True,
    ).drop(TASK_COLUMN)
