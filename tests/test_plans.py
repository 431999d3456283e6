import random
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spendscope.plans import ordered
from spendscope.plans.components import connected_components
from spendscope.plans.joins import (
    MAX_BROADCAST_BYTES_SETTING,
    MAX_INLINE_GROUPS,
    Lookup,
    GroupLookup,
    BloomFilter,
    join_lookup,
)
from spendscope.plans.parameters import collect_parameters
from spendscope.plans.skew import MIN_HOT_ROWS_SETTING, find_hot_keys
from spendscope.plans.storage import (
    checkpoint,
    materialize,
    create_scratch_folder,
    get_shared_folder,
    short_lived_tables,
)
from spendscope.schemas import LONG, TEXT, make_schema
from spendscope.sources import files
from tests.support import collect_column_by_key, make_df, settings

EVENT_SCHEMA = make_schema(key=TEXT, time=LONG, value=LONG)


@pytest.fixture
def events():
    """Return skewed rows with two hot keys: null and a key with many exact duplicates."""
    rng = random.Random(5)
    times = rng.sample(range(1000), 300)
    distinct_rows = [
        (rng.choice([None, f"k{rng.randrange(30)}"]), time, rng.randint(-9, 9))
        for time in times
    ]
    return distinct_rows + [("k1", 1000, 2)] * 150


def group_and_sort_events(events):
    return {
        key: sorted(event[1:] for event in events if event[0] == key)
        for key in {event[0] for event in events}
    }


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def test_hot_keys_must_exceed_relative_and_absolute_thresholds(spark, events):
    events_df = make_df(spark, events, EVENT_SCHEMA)
    assert not find_hot_keys(events_df, ["key"])
    with settings(spark, {MIN_HOT_ROWS_SETTING: "10"}):
        hot_keys = find_hot_keys(events_df, ["key"])
    splits_by_key = collect_column_by_key(events_df, "key", hot_keys.pieces)
    assert splits_by_key[None] > 1 and splits_by_key["k1"] > 1
    assert len(hot_keys.pieces_by_cell) == 2


def test_previous_row_is_found_across_range_partitions(spark, either_plan, events):
    result_df = ordered.with_previous_row(
        make_df(spark, events, EVENT_SCHEMA, 7), ["key"], ["time"], "previous"
    )
    expected = Counter(
        (key, time, group[index - 1][0] if index else None)
        for key, group in group_and_sort_events(events).items()
        for index, (time, _) in enumerate(group)
    )
    assert (
        collect_row_counts(result_df.select("key", "time", "previous.time")) == expected
    )


def test_running_sums_continue_across_range_partitions(spark, either_plan, events):
    result_df = ordered.with_running_sums(
        make_df(spark, events, EVENT_SCHEMA, 7),
        ["key"],
        ["time"],
        {"total": F.col("value")},
    )
    expected = Counter(
        (key, time, total)
        for key, group in group_and_sort_events(events).items()
        for (time, _), total in zip(group, accumulate(value for _, value in group))
    )
    assert collect_row_counts(result_df.select("key", "time", "total")) == expected


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group_with_small_and_large_k(spark, either_plan, k):
    top_df = ordered.top_k_per_group(spark.range(2000), [], [F.desc("id")], k, "rank")
    assert collect_column_by_key(top_df, "rank", "id") == {
        rank: 2000 - rank for rank in range(1, k + 1)
    }


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, either_plan, events, how, match_nulls):
    events_df = make_df(spark, events, EVENT_SCHEMA, 7)
    lookup_df = make_df(
        spark,
        [(None, 0), ("k1", 1), ("k2", 2), ("absent", 3)],
        make_schema(key=TEXT, label=LONG),
    )
    join_condition = (
        events_df.key.eqNullSafe(lookup_df.key)
        if match_nulls
        else events_df.key == lookup_df.key
    )
    expected_df = events_df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert collect_row_counts(
        join_lookup(events_df, lookup_df, ["key"], how, match_nulls)
    ) == collect_row_counts(expected_df)


@pytest.mark.parametrize(
    "named",
    [{}, {"k1": 1, "k2": None}, {None: 0, "k1": 1}],
    ids=["none", "plain", "null key"],
)
@pytest.mark.parametrize("unused", [0, MAX_INLINE_GROUPS + 1])
def test_group_lookup_returns_same_values_inlined_or_joined(
    spark, events, named, unused
):
    labels = {**named, **{f"unused {i}": i for i in range(unused)}}
    lookup = GroupLookup(
        make_df(spark, list(labels.items()), make_schema(key=TEXT, label=LONG)), "key"
    )
    assert (lookup.rows is None) == bool(unused)
    assert collect_row_counts(
        lookup.add_to(make_df(spark, events, EVENT_SCHEMA))
    ) == Counter((*row, labels.get(row[0])) for row in events)


def test_lookup_broadcast_threshold_uses_bytes_not_rows(spark):
    with settings(spark, {MAX_BROADCAST_BYTES_SETTING: "1000"}):
        assert Lookup(spark.range(10), ["id"]).is_small
        assert not Lookup(
            spark.range(1).withColumn("text", F.lit("x" * 2000)), ["id"]
        ).is_small


def test_collect_parameters_rejects_table_exceeding_max_rows(spark):
    with pytest.raises(ValueError, match="at most 5 things"):
        collect_parameters(spark.range(6), "things", max_rows=5)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(200)] + [
        (1500, leaf) for leaf in range(1000, 2000)
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ] + [(9, 8), (5000, 5000)]
    expected = []
    for endpoints in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in expected if component & endpoints]
        expected = [
            component for component in expected if not component & endpoints
        ] + [endpoints.union(*overlapping)]

    result_df = connected_components(make_df(spark, edges, make_schema(a=LONG, b=LONG)))
    components = result_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("max_bytes", ["64", "65536"], ids=["overfull", "roomy"])
def test_bloom_filter_splits_rows_without_false_negatives(spark, max_bytes):
    events = [(key, time, 0) for key in (None, "", "a") for time in (None, *range(200))]
    events_df = make_df(spark, events, EVENT_SCHEMA)
    members = events[::3]
    with settings(spark, {MAX_BROADCAST_BYTES_SETTING: max_bytes}):
        bloom_filter = BloomFilter(
            make_df(spark, members, EVENT_SCHEMA).withColumn(
                "time", F.col("time").cast("int")
            ),
            ["key", "time"],
        )
    hits = bloom_filter.hits(events_df).collect()
    misses = bloom_filter.misses(events_df).collect()
    assert set(members) <= set(hits) and Counter(hits + misses) == Counter(events)
    assert bloom_filter.cells.count() <= int(max_bytes) // 64


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")
    assert first_path != second_path
    assert Path(first_path).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_short_lived_tables_removes_only_tables_created_in_scope(spark, tmp_path):
    outer_df = materialize(spark.range(3))
    with short_lived_tables(spark):
        scoped_df = materialize(outer_df)
        result_df = checkpoint(scoped_df)
        path = scoped_df.inputFiles()[0]
    assert not files.exists(spark, path) and result_df.count() == outer_df.count() == 3
    files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
