"""Check the physical plans of the main queries for scans, shuffles, Python UDFs and skew."""

import re

import pytest
from pyspark.sql import functions as F

from spendscope.jobs.payments import create_payment_table, merge_corrections
from spendscope.operators import anomalies, audit, budgets, duplicates, invoices
from spendscope.operators.payments import deduplicate_payments
from spendscope.plans.joins import MAX_BROADCAST_BYTES_SETTING, join_lookup
from spendscope.plans.skew import MIN_HOT_ROWS_SETTING
from spendscope.queries import audit as audit_queries
from spendscope.queries import datasets, detection, models, spend
from spendscope.sources.tables import load
from tests.support import make_payment, make_payments_df, settings, write_parquet

# The size limit is too low to broadcast 400 ids.
SMALL_BROADCAST_SETTINGS = {
    MAX_BROADCAST_BYTES_SETTING: "4096",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def largest_shuffle(plan):
    def get_max_shuffle_rows(executed_df):
        row_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan(executed_df)
        )
        return max(map(float, row_counts))

    return get_max_shuffle_rows


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


def test_anomaly_detection_shuffles_once_and_prunes_columns(spark, data_dir, plan):
    plan_text = plan(detection.detect_anomalies(spark, data_dir))
    assert (
        count_plan_nodes(plan_text, "Exchange"),
        count_plan_nodes(plan_text, "Scan parquet"),
    ) == (1, 1)
    assert "Join" not in plan_text and "description" not in plan_text


def test_columns_are_still_pruned_when_hot_keys_are_split(spark, awkward_dir, plan):
    with settings(spark, {MIN_HOT_ROWS_SETTING: "1"}):
        plan_text = plan(detection.detect_anomalies(spark, awkward_dir))
    assert count_plan_nodes(plan_text, "Union") == 1 and "description" not in plan_text


def test_audit_avoids_shuffle_and_parses_payloads_in_one_step(spark, data_dir, plan):
    parsed_df = invoices.parse_invoices(load(spark, data_dir, "invoice_payloads"))
    plan_text = plan(
        audit.audit_invoices(parsed_df.where("status = 'ok'")).where(
            "risk_level = 'HIGH'"
        )
    )
    assert count_plan_nodes(plan_text, "Exchange") == 0
    assert sum("from_json" in line for line in plan_text.splitlines()) == 1


def test_filters_are_pushed_down_to_scan(spark, data_dir, plan):
    assert "EqualTo(payment_method" in plan(
        audit_queries.employee_expense_review(spark, data_dir)
    )
    assert "GreaterThan(amount,5000" in plan(
        audit_queries.detector_audit_crosscheck(spark, data_dir)
    )


def test_split_by_purpose_avoids_shuffle(spark, data_dir, plan):
    assert (
        count_plan_nodes(plan(datasets.split_by_purpose(spark, data_dir)), "Exchange")
        == 0
    )


def test_large_upsert_does_not_shuffle_unchanged_payments(
    spark, tmp_path, largest_shuffle
):
    payments_path = write_parquet(
        tmp_path / "stored",
        [make_payment(str(i)) for i in range(5000)],
        "spend_transactions",
    )
    corrections = [(i, "a.csv", f"{i},,,,,,,1,,,,") for i in range(4700, 5100)]
    corrections_path = write_parquet(tmp_path / "lines", corrections, "spend_csv_lines")
    table_path = str(tmp_path / "table")
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        create_payment_table(spark, payments_path, table_path)
        merged_df = merge_corrections(
            spark, corrections_path, table_path, str(tmp_path / "validated")
        )
        rows = sorted(
            (int(row.transaction_id), (row.amount, row.outcome))
            for row in merged_df.collect()
        )
    assert rows == list(
        enumerate(
            [(10, "unchanged")] * 4700
            + [(1, "updated")] * 300
            + [(1, "inserted")] * 100
        )
    )
    assert largest_shuffle(merged_df) < 1000


def test_semi_join_with_large_lookup_does_not_shuffle_unmatched_rows(
    spark, largest_shuffle
):
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        matched_df = join_lookup(
            spark.range(5000), spark.range(4700, 5100), ["id"], "left_semi"
        )
        assert sorted(row.id for row in matched_df.collect()) == list(range(4700, 5000))
    assert largest_shuffle(matched_df) < 1000


def test_deduplicating_many_ids_does_not_shuffle_unique_payments(
    spark, tmp_path, largest_shuffle
):
    rows = [make_payment(str(i % 5000)) for i in range(5400)]
    with settings(spark, SMALL_BROADCAST_SETTINGS):
        deduplicated_df = deduplicate_payments(
            spark.read.parquet(
                write_parquet(tmp_path / "in", rows, "spend_transactions")
            )
        )
        assert sorted(
            int(row.transaction_id) for row in deduplicated_df.collect()
        ) == list(range(5000))
    assert largest_shuffle(deduplicated_df) < 1000


def test_top_k_queries_apply_per_partition_limits(spark, data_dir, plan):
    assert "TakeOrderedAndProject" in plan(spend.top_vendors(spark, data_dir))
    assert (
        count_plan_nodes(
            plan(spend.top_vendors_per_department(spark, data_dir)), "WindowGroupLimit"
        )
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        audit_queries.vendor_risk_scorecard,
        audit_queries.policy_what_if,
        audit_queries.invoice_payment_match,
        datasets.ledger_examples,
        models.compare_models,
        models.confusion_matrix,
        spend.anomaly_breakdown,
    ],
)
def test_plan_avoids_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, awkward_dir, plan, query
):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan(query(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "copies", [False, True], ids=["one vendor and time", "one payment"]
)
@pytest.mark.parametrize("operator", ["detect", "pair", "budget"])
def test_single_hot_key_is_spread_across_partitions(
    spark, awkward_dir, tmp_path, operator, copies
):
    rows = [
        make_payment("T" if copies else str(i), vendor_name="Acme") for i in range(4000)
    ]
    make_payments_df(spark, rows, partitions=8).write.parquet(str(tmp_path / "t"))
    operators = {
        "detect": anomalies.detect_anomalies,
        "pair": duplicates.duplicate_payments,
        "budget": lambda df: budgets.running_budget(
            df, load(spark, awkward_dir, "department_budgets")
        ),
    }
    with settings(
        spark, {MIN_HOT_ROWS_SETTING: "100", "spark.sql.files.minPartitionNum": "8"}
    ):
        result_df = operators[operator](spark.read.parquet(str(tmp_path / "t")))
        partition_ids = [
            row.task
            for row in result_df.withColumn("task", F.spark_partition_id()).collect()
        ]
    assert max(map(partition_ids.count, set(partition_ids))) <= 4000 / 3
