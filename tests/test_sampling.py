from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendscope.functions.draws import RowRandomGenerator
from spendscope.operators import sampling
from spendscope.schemas import LONG, TEXT, make_schema
from tests.support import assert_binomial_count, collect_column_by_key, make_df


def make_strata_df(spark, sizes, partitions=3):
    strata = [stratum for stratum, size in sizes.items() for _ in range(size)]
    return make_df(
        spark, list(enumerate(strata)), make_schema(id=LONG, stratum=TEXT), partitions
    )


@pytest.mark.parametrize(
    ("rows", "fraction", "train"),
    [
        (500, 0.85, 425),
        (180, 0.35, 63),
        (1, 0.85, 0),
        (0, 0.85, 0),
        (9, 1, 9),
        (9, 0, 0),
    ],
)
def test_split_sizes_are_exact(spark, rows, fraction, train):
    split_counts = Counter(
        row.split
        for row in sampling.split_rows(spark.range(rows), "id", fraction).collect()
    )
    assert (split_counts["train"], split_counts["eval"]) == (train, rows - train)


def test_split_is_exact_when_cutoff_search_takes_multiple_passes(spark):
    assert (
        sampling.split_rows(spark.range(30_000_001), "id")
        .filter("split = 'train'")
        .count()
        == 25_500_000
    )


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_train_ids(df, seed):
        return {
            row.id
            for row in sampling.split_rows(df, "id", seed=seed)
            .filter("split = 'train'")
            .collect()
        }

    train_ids = collect_train_ids(spark.range(2000), 42)
    assert train_ids == collect_train_ids(spark.range(1999, -1, -1).repartition(5), 42)
    assert train_ids != collect_train_ids(spark.range(2000), 43)
    assert_binomial_count(sum(row_id < 1000 for row_id in train_ids), 1000, 0.85)


def test_split_by_group_assigns_each_group_to_one_split(spark):
    df = make_strata_df(
        spark, {None: 300, "": 2, **{f"phrase {i}": i % 3 + 1 for i in range(98)}}
    )
    assignments = (
        sampling.split_by_group(df, "stratum")
        .select("stratum", "split")
        .distinct()
        .collect()
    )
    assert Counter(split for _, split in assignments) == {"train": 85, "eval": 15}


def test_positions_are_a_random_permutation_per_group(spark, either_plan):
    sizes = {"large": 2000, "small": 3, None: 10}
    shuffled_df = sampling.shuffle_rows(
        make_strata_df(spark, sizes), "id", by=["stratum"]
    )
    rows = shuffled_df.collect()
    for stratum, size in sizes.items():
        assert sorted(row.position for row in rows if row.stratum == stratum) == list(
            range(1, size + 1)
        )
    assert (
        abs(
            shuffled_df.filter("stratum = 'large'")
            .agg(F.corr("id", "position"))
            .first()[0]
        )
        < 0.15
    )

    positions = {row.id: row.position for row in rows}
    repartitioned_df = make_strata_df(spark, sizes, 7)
    assert positions == collect_column_by_key(
        sampling.shuffle_rows(repartitioned_df, "id", by=["stratum"]), "id", "position"
    )
    assert positions != collect_column_by_key(
        sampling.shuffle_rows(make_strata_df(spark, sizes), "id", 1, ["stratum"]),
        "id",
        "position",
    )
    sample_df = sampling.random_sample(
        make_strata_df(spark, sizes),
        100,
        0,
        RowRandomGenerator(42, "id"),
        "order",
        ["stratum"],
    )
    assert collect_column_by_key(sample_df, "id", "position") == {
        row_id: position for row_id, position in positions.items() if position <= 100
    }


@pytest.mark.parametrize("size", [0, 1, 5000, 250_000])
def test_random_sample_is_prefix_of_full_permutation(spark, size):
    df = spark.range(400_000)
    sample_df = sampling.random_sample(
        df, size, 400_000, RowRandomGenerator(42, "id"), "order"
    )
    checksum_aggs = F.count("*"), F.bit_xor(F.xxhash64("id", "position"))
    expected = (
        sampling.shuffle_rows(df, "id")
        .filter(F.col("position") <= size)
        .agg(*checksum_aggs)
        .first()
    )
    assert sample_df.agg(*checksum_aggs).first() == expected and expected[0] == size


@pytest.mark.parametrize(
    ("sizes", "n", "quotas", "top_up"),
    [
        ({"a": 100, "b": 100, None: 2}, 30, {"a": 10, "b": 10, None: 2}, 8),
        ({"a": 50, "b": 50}, 20, {"a": 10, "b": 10}, 0),
        (dict.fromkeys("abcde", 2), 3, dict.fromkeys("abcde", 1), 0),
        (
            dict.fromkeys(map(str, range(300)), 2),
            310,
            dict.fromkeys(map(str, range(300)), 1),
            10,
        ),
        ({"a": 5000, "b": 1}, 4000, {"a": 2000, "b": 1}, 1999),
    ],
)
def test_stratified_sample_uses_equal_quotas_and_fills_shortfall(
    spark, sizes, n, quotas, top_up
):
    sample = sampling.stratified_sample(
        make_strata_df(spark, sizes), "stratum", n, "id"
    ).collect()
    assert Counter(row.stratum for row in sample if row.picked == "quota") == quotas
    assert sum(row.picked == "top_up" for row in sample) == top_up
    assert len({row.id for row in sample}) == len(sample)
    assert set(sample) == set(
        sampling.stratified_sample(
            make_strata_df(spark, sizes, 7), "stratum", n, "id"
        ).collect()
    )


def test_stratified_sample_returns_all_rows_when_input_fits_sample_size(spark):
    sample_df = sampling.stratified_sample(
        make_strata_df(spark, {"a": 9, "b": 1}), "stratum", 10, "id"
    )
    assert [row.picked for row in sample_df.collect()] == ["all"] * 10
