"""Check that each deterministic query returns the same rows as its DuckDB reference SQL."""

import pytest

from spendscope.queries import (
    audit,
    audit_sql,
    datasets,
    datasets_sql,
    detection,
    detection_sql,
    live,
    live_sql,
    models,
    models_sql,
    spend,
    spend_sql,
    storage,
    storage_sql,
)
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, settings

MODULES = {
    audit: audit_sql,
    datasets: datasets_sql,
    detection: detection_sql,
    live: live_sql,
    models: models_sql,
    spend: spend_sql,
    storage: storage_sql,
}

QUERIES = [
    pytest.param(getattr(query_module, name.lower()), statement, id=name.lower())
    for query_module, sql_module in MODULES.items()
    for name, statement in vars(sql_module).items()
    if name.isupper()
    and hasattr(query_module, name.lower())
    and statement.split()[0] in ("WITH", "SELECT")
]

# Together, these queries cover every use of hot-key splitting and size-based join selection.
SIZE_DEPENDENT_QUERIES = {
    "class_leaderboard",
    "confusion_matrix",
    "consolidate_vendors",
    "department_spend",
    "detect_anomalies",
    "duplicate_case_groups",
    "duplicate_chains",
    "duplicate_payments",
    "incremental_anomaly_refresh",
    "iterative_outliers",
    "merge_spend_corrections",
    "near_restricted_vendors",
    "repeated_invoice_numbers",
    "running_budget",
    "spend_anomaly_job",
    "stream_duplicate_payments",
    "stream_explained_audits",
    "stream_model_accuracy",
    "transaction_quality_report",
    "vendor_risk_scorecard",
}


@pytest.mark.parametrize(("query", "statement"), QUERIES)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), folder, statement)


@pytest.mark.parametrize(
    ("query", "statement"),
    [case for case in QUERIES if case.id in SIZE_DEPENDENT_QUERIES],
)
def test_large_data_plan_matches_reference_sql(spark, awkward_dir, query, statement):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)
