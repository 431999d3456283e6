"""Test that streaming results match batch results despite out-of-order input and restarts."""

import json
import os
import time
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from spendscope.operators import duplicates
from spendscope.queries import live_sql
from spendscope.sources.quarantine import filter_accepted, filter_quarantined
from spendscope.sources.tables import load, get_table_path
from spendscope.streaming import invoices, models, payments
from spendscope.streaming.runtime import replay_table, read_parquet_stream
from tests.support import (
    START_TIME,
    assert_same_rows,
    make_timestamp,
    collect_column_by_key,
    make_payment,
    collect_dicts,
    run_sql,
    write_parquet,
)

RESTRICTED_VENDOR_INPUTS = {"restricted": "restricted_vendors"}

# Stream name -> (start function, streaming tables, static tables, result reader, SQL for the expected result).
STREAMS = {
    "audit": (
        invoices.start_audit,
        ["invoice_payloads"],
        RESTRICTED_VENDOR_INPUTS,
        lambda *args: filter_accepted(invoices.read_audit_log(*args)),
        live_sql.AUDIT_INVOICE_STREAM,
    ),
    "hourly": (
        invoices.start_hourly_outcomes,
        ["invoice_payloads"],
        RESTRICTED_VENDOR_INPUTS,
        lambda *args: invoices.get_hourly_outcomes_table(*args).read(),
        live_sql.STREAM_AUDIT_HOURLY,
    ),
    "status": (
        invoices.start_invoice_status,
        ["invoice_payloads"],
        RESTRICTED_VENDOR_INPUTS,
        lambda *args: invoices.get_invoice_status_table(*args).read(),
        live_sql.STREAM_INVOICE_STATUS,
    ),
    "explained": (
        invoices.start_explained_audits,
        ["invoice_payloads", "audit_replies"],
        RESTRICTED_VENDOR_INPUTS,
        lambda *args: invoices.get_explained_audits_table(*args).read(),
        live_sql.STREAM_EXPLAINED_AUDITS,
    ),
    "duplicates": (
        payments.start_duplicate_alerts,
        ["spend_transactions"],
        {},
        lambda *args: payments.get_duplicate_alerts_table(*args).read(),
        live_sql.STREAM_DUPLICATE_PAYMENTS,
    ),
    "budgets": (
        payments.start_budget_status,
        ["spend_transactions"],
        {"budgets": "department_budgets"},
        lambda *args: payments.get_budget_status_table(*args).read(),
        live_sql.STREAM_DEPARTMENT_BUDGET,
    ),
    "accuracy": (
        models.start_daily_accuracy,
        ["model_replies"],
        {"examples": "spend_examples"},
        lambda *args: models.get_daily_accuracy_table(*args).read(),
        live_sql.STREAM_MODEL_ACCURACY,
    ),
}


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_despite_restarts_old_files_and_replay(
    spark, awkward_dir, tmp_path, name
):
    start_query, streaming_tables, static_tables, read_result, expected_sql = STREAMS[
        name
    ]
    output_dir, num_batches = tmp_path / "output", 3
    static_inputs = {
        parameter: load(spark, awkward_dir, table)
        for parameter, table in static_tables.items()
    }
    for batch_index in range(num_batches):
        for table in streaming_tables:
            rows = pq.read_table(get_table_path(awkward_dir, table))
            (tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(
                rows[batch_index::num_batches],
                tmp_path / table / f"{batch_index}.parquet",
            )
            # Backdate each file's modification time to 30 days before that of the previous file.
            os.utime(
                tmp_path / table / f"{batch_index}.parquet",
                (time.time() - batch_index * 30 * 86_400,) * 2,
            )
        stream_dfs = [
            read_parquet_stream(spark, str(tmp_path / table), table)
            for table in streaming_tables
        ]
        start_query(
            *stream_dfs, output_dir=str(output_dir), **static_inputs
        ).awaitTermination()
        if batch_index == 1:
            delete_last_commit(output_dir)

    expected = run_sql(awkward_dir, expected_sql)
    assert_same_rows(
        collect_dicts(
            read_result(spark, str(output_dir)).select(expected.column_names)
        ),
        expected.to_pylist(),
    )


def test_late_payment_triggers_alert_for_previously_ingested_payment_once(
    spark, tmp_path
):
    def make_payment_at(hours):
        return make_payment(
            f"hour {hours}", vendor_name="Acme", txn_time=make_timestamp(hours=hours)
        )

    for batch_index, (rows, expected_alert_ids) in enumerate(
        [
            ([make_payment_at(96), make_payment_at(0)], []),
            ([make_payment_at(48)], ["hour 48", "hour 96"]),
            ([make_payment_at(96), make_payment_at(145), make_payment_at(-49)], []),
        ]
    ):
        write_parquet(
            tmp_path / "in" / f"{batch_index}.parquet", rows, "spend_transactions"
        )
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "in"), "spend_transactions"
        )
        payments.start_duplicate_alerts(stream_df, str(tmp_path)).awaitTermination()
        assert (
            sorted(
                pq.read_table(max(tmp_path.glob("alerts/*")))[
                    "transaction_id"
                ].to_pylist()
            )
            == expected_alert_ids
        )


def test_groups_only_duplicate_candidates_but_stores_all_payments(
    spark, tmp_path, monkeypatch
):
    grouped_ids = []
    original_payment_spans = duplicates.payment_spans

    def payment_spans_spy(df):
        grouped_ids.append(sorted(row.transaction_id for row in df.collect()))
        return original_payment_spans(df)

    def make_payment_at(txn_id, vendor, hours):
        return make_payment(
            txn_id, vendor_name=vendor, txn_time=make_timestamp(hours=hours)
        )

    monkeypatch.setattr(duplicates, "payment_spans", payment_spans_spy)
    first_batch = [
        *[make_payment(str(i)) for i in range(200)],
        make_payment_at("a", None, 0),
        make_payment_at("b", None, 48),
    ]
    second_batch = [
        make_payment_at("after", "Vendor 1", 48),
        make_payment_at("before", "Vendor 2", -48),
        make_payment_at("beyond", "Vendor 3", 49),
    ]
    for batch_index, rows in enumerate(
        [first_batch, [*second_batch, make_payment_at("far", "Vendor 4", 96)]]
    ):
        write_parquet(
            tmp_path / "in" / f"{batch_index}.parquet", rows, "spend_transactions"
        )
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "in"), "spend_transactions"
        )
        payments.start_duplicate_alerts(stream_df, str(tmp_path)).awaitTermination()
    assert grouped_ids == [["a", "b"], ["after", "before", "beyond"]]
    alerts_df = payments.get_duplicate_alerts_table(spark, str(tmp_path)).read()
    assert sorted(row.transaction_id for row in alerts_df.collect()) == [
        "2",
        "after",
        "b",
    ]
    assert payments.get_span_history_table(spark, str(tmp_path)).read().count() == 206


def test_compacted_span_history_prunes_partitions_by_period(spark, tmp_path):
    rows = [
        make_payment(str(day), txn_time=make_timestamp(days=day))
        for day in range(0, 100, 10)
    ]
    write_parquet(tmp_path / "in" / "0.parquet", rows, "spend_transactions")
    stream_df = read_parquet_stream(spark, str(tmp_path / "in"), "spend_transactions")
    payments.start_duplicate_alerts(stream_df, str(tmp_path)).awaitTermination()
    history = replace(
        payments.get_span_history_table(spark, str(tmp_path)), compact_after=1
    )
    history.upsert(history.read().limit(0))

    pruned_df = history.read(
        partitions=history.partitions_of(
            history.read().filter("first.transaction_id = '50'")
        )
    )
    assert all("snapshot" in path for path in history.read().inputFiles())
    assert (
        len(history.read().inputFiles()),
        len(pruned_df.inputFiles()),
        pruned_df.count(),
    ) == (10, 1, 1)


def test_explained_audits_use_one_state_operator_and_buffer_only_early_replies(
    spark, tmp_path
):
    # Synthetic test data: messages arrive ten seconds before a weekly partition boundary, and replies after it.
    received_at = datetime(2025, 3, 5, 23, 59, 50)

    def make_reply(call_id, message_id, delay_seconds):
        return (
            call_id,
            message_id,
            received_at + timedelta(seconds=delay_seconds),
            None,
            f"reply {call_id}",
        )

    batches = [
        ([1], [make_reply(20, 2, 30)]),
        ([2, 3], [make_reply(10, 1, 20)]),
        ([], [make_reply(11, 1, 15), make_reply(30, 3, 31)]),
    ]
    for batch_index, (message_ids, replies) in enumerate(batches):
        tables = {
            "invoice_payloads": [
                (message_id, received_at, "{}") for message_id in message_ids
            ],
            "audit_replies": replies,
        }
        for name, rows in tables.items():
            write_parquet(tmp_path / name / f"{batch_index}.parquet", rows, name)
        stream_dfs = [
            read_parquet_stream(spark, str(tmp_path / name), name) for name in tables
        ]
        query = invoices.start_explained_audits(*stream_dfs, str(tmp_path))
        query.awaitTermination()
    assert [
        operator.operatorName for operator in query.lastProgress.stateOperators
    ] == ["dedupe"]
    explained_df = invoices.get_explained_audits_table(spark, str(tmp_path)).read()
    assert collect_column_by_key(explained_df, "message_id", "call_id") == {
        1: 11,
        2: 20,
        3: None,
    }
    assert pq.read_table(tmp_path / "early")["call_id"].to_pylist() == [20]


def test_running_stream_quarantines_malformed_payloads(spark, tmp_path):
    # Synthetic test data: a truncated message, delivered twice.
    write_parquet(
        tmp_path / "in" / "0.parquet",
        [(1, START_TIME, '{"amo')] * 2,
        "invoice_payloads",
    )
    stream_df = read_parquet_stream(spark, str(tmp_path / "in"), "invoice_payloads")
    query = invoices.start_audit(stream_df, str(tmp_path), interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    quarantined_df = filter_quarantined(
        invoices.read_audit_log(spark, str(tmp_path))
    ).select("message_id", "status", "rejected_payload")
    assert quarantined_df.collect() == [(1, "malformed", '{"amo')]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_supports_large_restricted_vendor_list(spark, tmp_path):
    expected_scores = {
        "The BANNED 19999 CO.": 50,
        "Banned 7 Co": 50,
        "Banned 20000 Co": 0,
        "": 0,
    }
    messages = [
        (message_id, START_TIME, json.dumps({"vendor_name": vendor}))
        for message_id, vendor in enumerate(expected_scores)
    ]
    write_parquet(
        tmp_path / "in" / "0.parquet",
        [*messages, (9, START_TIME, "{}")],
        "invoice_payloads",
    )
    restricted_df = spark.range(20_000).selectExpr(
        "concat('Banned ', id, ' Co') AS restricted_name"
    )
    stream_df = read_parquet_stream(spark, str(tmp_path / "in"), "invoice_payloads")
    invoices.start_audit(
        stream_df, str(tmp_path), restricted=restricted_df
    ).awaitTermination()
    scores = collect_column_by_key(
        invoices.read_audit_log(spark, str(tmp_path)), "vendor_name", "risk_score"
    )
    assert scores == {**expected_scores, "Unknown Vendor": 0}


def test_replay_table_emits_all_rows_across_micro_batches(spark, awkward_dir, tmp_path):
    batch_sizes = []
    path = get_table_path(awkward_dir, "model_replies")
    writer = replay_table(spark, path, "model_replies").writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == pq.read_metadata(path).num_rows
