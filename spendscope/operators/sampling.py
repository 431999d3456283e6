"""Exact-size random splits and samples, and random row ordering.

Random order is defined by a hash of the seed and each row's key, so the results are deterministic
for any input order, partitioning or cluster. The hashes are uniform, so their leading bits
divide the rows into evenly sized buckets, and per-bucket counts replace a global sort.
"""

import math
from collections import Counter
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.draws import DEFAULT_SEED, RowRandomGenerator
from spendscope.functions.numbers import floor_fraction
from spendscope.plans.joins import GroupLookup, join_lookup
from spendscope.plans.skew import (
    DEFAULT_MIN_HOT_ROWS,
    hashed_window,
    get_shuffle_partitions,
)
from spendscope.plans.storage import checkpoint
from spendscope.schemas import EVAL, TRAIN

TRAIN_FRACTION = 0.85

# The cutoff search resolves this many bits per pass, until few enough hashes remain to sort.
_BITS_PER_PASS = 10
_MAX_SORTED_HASHES = 20_000

_BUCKETS_PER_PARTITION = 16


def split_rows(
    df: DataFrame, key: str, fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``: ``train`` for exactly ``floor(fraction * n)`` random rows, else ``eval``.

    ``key`` must be unique. The rows are not shuffled: each row's hash is compared with a cutoff.
    """
    key_hash = _hash_128(key, seed)
    return _with_split(df, key_hash, df.select(key_hash.alias("ticket")), fraction)


def split_by_group(
    df: DataFrame, key: str, fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split`` such that ``floor(fraction * n)`` of the n distinct values of ``key`` are ``train``.

    Rows with the same key share a hash, so they get the same split without a join, regardless of group size.
    """
    key_hash = _hash_128(key, seed)
    return _with_split(
        df,
        key_hash,
        checkpoint(df.select(key_hash.alias("ticket")).distinct()),
        fraction,
    )


def shuffle_rows(
    df: DataFrame, key: str, seed: int = DEFAULT_SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` in random order within each ``by`` group. ``key`` must be unique."""
    return _with_bucketed_position(
        df, RowRandomGenerator(seed, key).uniform("order"), key, by
    )


def random_sample(
    df: DataFrame,
    size: int,
    population: Column | int,
    rng: RowRandomGenerator,
    salt: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sample ``size`` rows from each ``by`` group, or all if it has fewer, and add a 1-based ``position``.

    ``population`` is a lower bound on the group's row count. It sets the hash threshold for candidate rows,
    so all other rows are filtered out in the scan. A safety margin keeps the probability of too few candidates
    below e^-100. See Meng, "Scalable simple random sampling and stratified sampling", ICML 2013.
    """
    sort_key = _sample_sort_key(size, population, rng, salt)
    candidates = df.filter(sort_key < 1)
    if size > DEFAULT_MIN_HOT_ROWS:
        ranked = _with_bucketed_position(candidates, sort_key, rng.key, by)
    else:
        window = Window.partitionBy(*by).orderBy(sort_key, rng.key)
        ranked = candidates.withColumn("position", F.row_number().over(window))
    return ranked.filter(F.col("position") <= size).withColumn(
        "position", F.col("position").cast("long")
    )


def is_sample_candidate(
    size: int, population: Column | int, rng: RowRandomGenerator, salt: str
) -> Column:
    """Return whether ``random_sample`` could select a row, given at most this size and at least this population."""
    return _sample_sort_key(size, population, rng, salt) < 1


class Strata:
    """Row counts per distinct value of a column, computed once and optionally limited to values with a prefix."""

    def __init__(self, sizes: GroupLookup, prefix: str = ""):
        self.sizes = sizes
        if sizes.rows is None:
            table = (
                sizes.table.filter(F.col(sizes.key).startswith(prefix))
                if prefix
                else sizes.table
            )
            # Safe to collect even with many strata: n rows yield fewer than sqrt(2n) distinct sizes.
            self.count_by_size = dict(table.groupBy("stratum_size").count().collect())
        else:
            self.count_by_size = Counter(
                size
                for value, size in sizes.rows
                if not prefix or value.startswith(prefix)
            )

    @classmethod
    def of(cls, df: DataFrame, by: str) -> Self:
        """Eagerly count the rows for each value of ``by``."""
        return cls(
            GroupLookup(df.groupBy(by).agg(F.count("*").alias("stratum_size")), by)
        )

    def quota(self, n: int) -> int:
        """Return each stratum's equal share of a sample of ``n`` rows, with a minimum of one."""
        return max(1, n // max(sum(self.count_by_size.values()), 1))

    def may_be_sampled(self, n: int, rng: RowRandomGenerator) -> Column:
        """Return whether ``stratified_sample`` could select a row. Requires the ``stratum_size`` column."""
        is_quota_candidate = is_sample_candidate(
            self.quota(n), F.col("stratum_size"), rng, "quota"
        )
        return is_quota_candidate | is_sample_candidate(
            n, self.rows() - n, rng, "top-up"
        )

    def rows(self, max_per_stratum: float = math.inf) -> int:
        """Return the total row count, capping each stratum at ``max_per_stratum``."""
        return sum(
            min(size, max_per_stratum) * count
            for size, count in self.count_by_size.items()
        )


def stratified_sample(
    df: DataFrame,
    by: str,
    n: int,
    key: str,
    seed: int = DEFAULT_SEED,
    strata: Strata | None = None,
) -> DataFrame:
    """Sample ``n`` rows with an equal quota per value of ``by``, topped up from the remaining rows.

    ``picked`` records how a row was selected: ``quota``, ``top_up``, or ``all`` if there are at most ``n``
    rows. Every stratum contributes at least one row, so the sample is larger if there are more than ``n`` strata.
    """
    strata = strata or Strata.of(df, by)
    rng = RowRandomGenerator(seed, key)
    if strata.rows() <= n:
        return df.withColumn("picked", F.lit("all"))

    quota = strata.quota(n)
    sample = random_sample(
        strata.sizes.add_to(df), quota, F.col("stratum_size"), rng, "quota", [by]
    )
    sample = sample.drop("stratum_size").withColumn("picked", F.lit("quota"))
    num_sampled = strata.rows(quota)
    if num_sampled < n:
        top_up = random_sample(
            df.join(sample, key, "left_anti"),
            n - num_sampled,
            strata.rows() - num_sampled,
            rng,
            "top-up",
        )
        sample = sample.unionByName(top_up.withColumn("picked", F.lit("top_up")))
    return sample.drop("position")


def _sample_sort_key(
    size: int, population: Column | int, rng: RowRandomGenerator, salt: str
) -> Column:
    oversample_size = size + 20 * math.sqrt(size) + 200
    return rng.uniform(salt) * F.greatest(
        F.lit(population) / oversample_size, F.lit(1.0)
    )


def _with_bucketed_position(
    df: DataFrame, sort_key: Column, key: str, by: Sequence[str]
) -> DataFrame:
    """Add ``position`` ordered by ``sort_key`` (uniform from 0 to 1) without moving a whole group to one partition."""
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn("_bucket", F.floor(sort_key * num_buckets))
    bucket_keys = [*by, "_bucket"]
    rows_before = F.sum("count").over(
        Window.partitionBy(*by).orderBy("_bucket")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, rows_before.alias("_offset"))
    )
    position = F.col("_offset") + F.row_number().over(
        hashed_window(bucket_keys).orderBy(sort_key, key)
    )
    with_offsets = join_lookup(bucketed, offsets, bucket_keys, match_nulls=True)
    return with_offsets.withColumn("position", position).drop("_bucket", "_offset")


def _hash_128(key: str, seed: int) -> Column:
    """Return a 128-bit hash of ``key``, since 64-bit hashes are likely to collide across billions of keys."""
    rng = RowRandomGenerator(seed, key)
    return F.struct(
        rng.ticket("split").alias("high"), rng.ticket("split tie").alias("low")
    )


def _with_split(
    df: DataFrame, key_hash: Column, hashes: DataFrame, fraction: float
) -> DataFrame:
    """Assign rows whose hash is in the lowest ``fraction`` of ``hashes`` to ``train``, and the rest to ``eval``."""
    rank = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        bucket = F.shiftright("ticket.high", shift)
        histogram = sorted(hashes.groupBy(bucket).count().collect())
        if rank is None:
            rank = floor_fraction(sum(count for _, count in histogram), fraction)
            if rank == 0:
                return df.withColumn("split", F.lit(EVAL))
        for bucket_id, count in histogram:
            if rank <= count:
                break
            rank -= count
        hashes = hashes.filter(bucket == bucket_id)
        if count <= _MAX_SORTED_HASHES:
            break
    max_train_hash = (
        hashes.orderBy("ticket").limit(rank).agg(F.max("ticket")).first()[0]
    )
    cutoff = F.struct(*[F.lit(half).cast("long") for half in max_train_hash])
    return df.withColumn("split", F.when(key_hash <= cutoff, TRAIN).otherwise(EVAL))
