"""Strategies for joining a large DataFrame to a computed lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, StringType, StructField

from spendscope.functions.evaluation import evaluate_once
from spendscope.plans.parameters import collect_if_small
from spendscope.plans.skew import find_hot_keys
from spendscope.plans.storage import checkpoint

MAX_BROADCAST_BYTES_SETTING = "spark.spendscope.broadcast.maxBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20

MAX_INLINE_GROUPS = 48

_BYTES_PER_FIELD = 16
_SALT = "_salt"

_WORDS_PER_CELL = 4
_BYTES_PER_CELL = 64


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the configured broadcast size limit in bytes."""
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a table of the given measured size is within the broadcast limit."""
    return size_in_bytes <= max_broadcast_bytes(spark)


class BloomFilter:
    """A blocked Bloom filter over a table's join keys, used to filter out non-matching rows without a shuffle.

    Each key sets one bit in each word of one block, and the block count is capped by the broadcast limit. Too many
    keys increase false positives but never cause false negatives. Null is treated as a regular key value.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        key_hash = F.xxhash64(
            *[F.col(key).try_cast(table.schema[key].dataType) for key in keys]
        )
        one = F.lit(1).cast("long")
        num_blocks = max(1, max_broadcast_bytes(table.sparkSession) // _BYTES_PER_CELL)
        # Each word uses six hash bits to select one of its 64 positions. The remaining bits select the block.
        bit_offsets = [
            F.shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
            for word in range(_WORDS_PER_CELL)
        ]
        masks = {
            f"_sieve_{word}": F.call_function("shiftleft", one, offset)
            for word, offset in enumerate(bit_offsets)
        }
        block_id = F.shiftrightunsigned(key_hash, 6 * _WORDS_PER_CELL) % num_blocks
        words = [F.bit_or(mask).alias(word) for word, mask in masks.items()]
        self.cells = table.groupBy(block_id.alias("_sieve_cell")).agg(*words)
        self.is_hit = [
            block_id == F.col("_sieve_cell"),
            *[mask.bitwiseAND(F.col(word)) != 0 for word, mask in masks.items()],
        ]

    def hits(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus false positives. Rows with equal keys get the same outcome."""
        return df.join(F.broadcast(self.cells), self.is_hit, "left_semi")

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``hits``: rows whose key is definitely not in the filter."""
        return df.join(F.broadcast(self.cells), self.is_hit, "left_anti")


class Lookup:
    """A lookup table with one or a few rows per key, checkpointed and measured for joins to large DataFrames.

    Catalyst overestimates the size of aggregates, so it shuffles the large side on a join key that may have
    low cardinality. This class broadcasts the table if its measured size is small. Otherwise it uses a shuffle
    join with hot keys salted, and prefilters semi-joins with a ``BloomFilter`` to reduce the shuffle.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], match_nulls: bool = False
    ):
        self.table = checkpoint(table)
        self.keys = keys
        self.match_nulls = match_nulls
        size_in_bytes = (
            self.table.agg(F.sum(sum(map(_field_bytes, table.schema.fields)))).first()[
                0
            ]
            or 0
        )
        self.is_small = fits_broadcast(table.sparkSession, size_in_bytes)

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table with ``inner``, ``left``, ``left_semi`` or ``left_anti``. Key types must match."""
        if self.is_small:
            return join_on(
                df, F.broadcast(self.table), self.keys, how, self.match_nulls
            )
        if how == "left_semi":
            df = BloomFilter(self.table, self.keys).hits(df)
        return salted_join(df, self.table, self.keys, how, self.match_nulls)


class GroupLookup:
    """A lookup table with one row per value of a typically low-cardinality key, such as a category.

    A small table is collected into ``rows`` in one job and inlined as literals in the query plan. Otherwise
    ``rows`` is None and the table is joined as a ``Lookup``.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = table
        self.key = key
        self.rows = collect_if_small(table, MAX_INLINE_GROUPS)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the table's non-key columns to ``df``, with nulls for unmatched rows. Key matching is null-safe."""
        if not self.rows:
            return join_lookup(df, self.table, [self.key], "left", match_nulls=True)
        groups = sorted(
            self.rows, key=lambda group: (group[self.key] is not None, group[self.key])
        )
        literal_arrays = {
            field.name: F.lit([group[field.name] for group in groups]).cast(
                ArrayType(field.dataType)
            )
            for field in self.table.schema
        }
        keys = literal_arrays.pop(self.key)
        key = F.col(self.key)
        index = (
            F.when(key.isNull() & keys[0].isNull(), 0)
            .otherwise(F.array_position(keys, key) - 1)
            .cast("int")
        )
        values = {
            name: F.get(column, "_group") for name, column in literal_arrays.items()
        }
        return (
            df.withColumn("_group", evaluate_once(index))
            .withColumns(values)
            .drop("_group")
        )


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``table`` through a single-use ``Lookup``."""
    return Lookup(table, keys, match_nulls).join_to(df, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Shuffle-join ``df`` to a table with few rows per key, first scanning ``df`` to find and salt its hot keys."""
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return join_on(df, table, keys, how, match_nulls)
    salted_df = df.withColumn(_SALT, hot_keys.salt)
    replicated_table = table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), hot_keys.pieces - 1))
    )
    return join_on(salted_df, replicated_table, [*keys, _SALT], how, match_nulls).drop(
        _SALT
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left side's keys and column order. Null-safe if ``match_nulls`` is set."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _field_bytes(field: StructField) -> Column:
    fixed_bytes = F.lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType
    ):
        return fixed_bytes
    return fixed_bytes + F.coalesce(
        F.octet_length(F.col(field.name).cast("string")), F.lit(0)
    )
