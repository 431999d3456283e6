"""Tests for job idempotency, recovery from interrupted runs and the CLI."""

import json
import os

import pytest

from spendscope import cli
from spendscope.jobs import payments
from spendscope.jobs.flags import flag_table
from spendscope.jobs.refresh import refresh_all
from spendscope.operators.examples import INSTRUCTION
from spendscope.sources.quarantine import filter_accepted, filter_quarantined
from spendscope.sources.tables import get_table_path
from spendscope.streaming.invoices import get_invoice_status_table
from spendscope.streaming.payments import (
    get_budget_status_table,
    get_duplicate_alerts_table,
)
from tests.support import START_TIME, make_payment, write_parquet


def make_csv_line(transaction_id, amount):
    return f"{transaction_id},,,,,,,{amount},,,,"


def test_ingestion_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    # Synthetic test data: the second line is truncated.
    rows = [(1, "a.csv", make_csv_line("T", "1.005")), (2, "b.csv", 'U,"cut')]
    lines_path = write_parquet(tmp_path / "in", rows, "spend_csv_lines")
    for _ in range(2):
        stored_df = payments.ingest_payment_lines(
            spark, lines_path, str(tmp_path / "out")
        )
    assert [
        (row.transaction_id, str(row.amount))
        for row in filter_accepted(stored_df).collect()
    ] == [("T", "1.01")]
    quarantined_df = filter_quarantined(stored_df).select(
        "file_name", "rejected_line", "status"
    )
    assert quarantined_df.collect() == [("b.csv", 'U,"cut', "malformed")]


def test_merge_handles_interruption_rerun_and_stale_file(spark, tmp_path):
    table_path = str(tmp_path / "table")
    initial_path = write_parquet(
        tmp_path / "start", [make_payment("T"), make_payment("U")], "spend_transactions"
    )
    payments.create_payment_table(spark, initial_path, table_path)

    def merge(name, rows):
        lines_path = write_parquet(tmp_path / name, rows, "spend_csv_lines")
        merged_df = payments.merge_corrections(
            spark, lines_path, table_path, str(tmp_path / "lines")
        )
        return sorted(merged_df.select("transaction_id", "amount", "outcome").collect())

    corrections = [
        (5, "b.csv", make_csv_line("T", 11)),
        (6, "b.csv", make_csv_line("T", 12)),
        (7, "b.csv", make_csv_line("V", 1)),
    ]
    expected = [("T", 12, "updated"), ("U", 10, "unchanged"), ("V", 1, "inserted")]
    merge("stopped", corrections)
    next(tmp_path.glob("table/*-changes/_SUCCESS")).unlink()
    assert merge("resumed", corrections) == merge("again", corrections) == expected
    assert merge("older", [(1, "a.csv", make_csv_line("T", 99))]) == expected


def test_refresh_reruns_only_incomplete_steps(spark, awkward_dir, tmp_path):
    def run_refresh():
        return [
            result.action for result in refresh_all(spark, awkward_dir, str(tmp_path))
        ]

    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.glob("*.parquet/*")}

    assert run_refresh() == ["ran", "ran", "ran"]
    initial_mtimes = get_file_mtimes()
    assert run_refresh() == ["skipped", "skipped", "skipped"]
    (tmp_path / "benchmark" / "_SUCCESS").unlink()
    assert run_refresh() == ["skipped", "skipped", "ran"]
    # Simulate a forced run interrupted between writing the export and the summary.
    os.utime(tmp_path / "flagged" / "_SUCCESS")
    assert run_refresh() == ["skipped", "ran", "skipped"]
    assert get_file_mtimes() == initial_mtimes


def run_job(command, **options):
    cli.main(
        [
            command,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


@pytest.mark.parametrize("command", cli.JOB_COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert f"spendscope {command}" in capsys.readouterr().out


def test_cli_runs_end_to_end_from_payment_generation_to_summary(
    spark, data_dir, tmp_path
):
    profiles_path, budgets_path = (
        get_table_path(data_dir, name)
        for name in ("category_profiles", "department_budgets")
    )
    input_paths = {"profiles_path": profiles_path, "budgets_path": budgets_path}
    clean_path = tmp_path / "clean"
    anomalous_path = tmp_path / "planted"
    csv_path = tmp_path / "csv"
    run_job(
        "generate-payments",
        **input_paths,
        parquet_path=clean_path,
        csv_path=csv_path,
        size=300,
        start="2024-05-01",
    )
    run_job(
        "plant-anomalies",
        payments_path=clean_path,
        parquet_path=anomalous_path,
        csv_path=csv_path,
        rate=1,
        kinds="DUPLICATE_INVOICE",
    )
    output_paths = {
        "summary_path": tmp_path / "summary",
        "flagged_path": tmp_path / "flagged",
    }
    run_job(
        "detect", parquet_path=tmp_path / "absent", csv_path=csv_path, **output_paths
    )
    summary = json.loads(next(tmp_path.glob("summary/*.json")).read_text())
    assert (
        summary["total_transactions"],
        summary["anomalies"]["DUPLICATE_INVOICE"],
    ) == (600, 300)

    for batch_path in (clean_path, anomalous_path):
        run_job(
            "refresh-flags", payments_path=batch_path, table_path=tmp_path / "flags"
        )
    assert (
        flag_table(spark, str(tmp_path / "flags")).read().filter("is_duplicate").count()
        == 300
    )


def test_trainer_export_writes_expected_keys_and_quarantines_invalid_examples(
    spark, tmp_path
):
    output_text = '{"category": "A", "unspsc_code": "1"}'
    rows = [(1, "train", None, ' "é"\n', output_text), (2, "eval", "", "", output_text)]
    rows += [
        (3, "Train", "Do.", "x", output_text),
        (4, "eval", "Do.", None, output_text),
        (5, "train", "Do.", "x", "{}"),
    ]
    examples_path = write_parquet(tmp_path / "examples", rows, "spend_examples")
    for _ in range(2):
        run_job(
            "export-trainer-files", examples_path=examples_path, output_dir=tmp_path
        )

    def read_output(name):
        return [
            json.loads(line)
            for path in tmp_path.glob(f"{name}/*.json")
            for line in path.read_text().splitlines()
        ]

    assert read_output("train") == [
        {"instruction": INSTRUCTION, "input": ' "é"\n', "output": output_text}
    ]
    assert read_output("eval") == [
        {"instruction": "", "input": "", "output": output_text}
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "example_id", "status"
    )
    assert dict(quarantined_df.collect()) == {
        3: "unknown_set",
        4: "no_input",
        5: "unusable_output",
    }


def test_watch_commands_process_available_data_and_exit(spark, tmp_path):
    payment_rows = [make_payment(txn_id, vendor_name="Acme") for txn_id in "AB"]
    write_parquet(tmp_path / "paid" / "0.parquet", payment_rows, "spend_transactions")
    write_parquet(
        tmp_path / "sent" / "0.parquet",
        [(1, START_TIME, '{"invoice_number": "I1"}')],
        "invoice_payloads",
    )
    (tmp_path / "policy.json").write_text(
        '{"department_monthly_budget_limits": {"Sales": 15}}'
    )
    run_job(
        "watch-payments",
        payments_dir=tmp_path / "paid",
        output_dir=tmp_path,
        policy_path=tmp_path / "policy.json",
    )
    run_job("watch-invoices", messages_dir=tmp_path / "sent", output_dir=tmp_path)
    assert (
        get_duplicate_alerts_table(spark, str(tmp_path / "duplicates"))
        .read()
        .first()
        .transaction_id
        == "B"
    )
    assert (
        get_budget_status_table(spark, str(tmp_path / "budgets"))
        .read()
        .first()
        .over_budget
    )
    assert (
        get_invoice_status_table(spark, str(tmp_path / "status"))
        .read()
        .first()
        .recommended_action
        == "APPROVE"
    )
