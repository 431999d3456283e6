import gzip
import json
import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendscope.policy import DEFAULT_POLICY, OffHours, load_policy
from spendscope.schemas import LONG, TEXT, TRANSACTION_SCHEMA, make_schema
from spendscope.sources.examples import load_examples, read_examples
from spendscope.sources.keyed_table import KeyedTable
from spendscope.sources.ledger import read_ledger_csv
from spendscope.sources.transactions import read_transactions, write_transactions
from tests.support import (
    assert_same_rows,
    collect_column_by_key,
    make_df,
    make_payment,
    make_payments_df,
    collect_dicts,
    settings,
)

HEADER = "transaction_id,timestamp,vendor_name,category,amount,po_number,payment_method,receipt_attached"


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    texts = [None, "", " ", "None", "\\N", "\ufeffa", "😀", "x" * 100_000]
    texts += [
        "".join(rng.choices("a\", \\\n\r\t\x00#'", k=rng.randint(1, 5)))
        for _ in range(2000)
    ]
    posted_at = datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [
        make_payment(
            text or "id",
            vendor_name=text,
            description=rng.choice(texts),
            posted_at=posted_at,
        )
        for text in texts
    ]
    path = str(tmp_path / "with space")
    write_transactions(make_payments_df(spark, rows), path, "csv")
    assert_same_rows(collect_dicts(read_transactions(spark, None, path)), rows)


def test_read_transactions_prefers_parquet_and_falls_back_to_csv(spark, tmp_path):
    parquet_path = str(tmp_path / "parquet")
    csv_path = str(tmp_path / "csv")
    with pytest.raises(FileNotFoundError, match="No payments found"):
        read_transactions(spark, parquet_path, csv_path)
    write_transactions(
        make_payments_df(spark, [make_payment("from csv")]), csv_path, "csv"
    )
    assert (
        read_transactions(spark, parquet_path, csv_path).first().transaction_id
        == "from csv"
    )
    write_transactions(
        make_payments_df(spark, [make_payment("from parquet")]), parquet_path
    )
    assert (
        read_transactions(spark, parquet_path, csv_path).first().transaction_id
        == "from parquet"
    )


def test_conforms_parquet_with_float_amounts_and_missing_columns_to_schema(
    spark, tmp_path
):
    values = [
        "T1",
        "2025-01-01 10:00:00",
        "Acme",
        "Travel",
        0.1 + 0.2,
        "PO-1",
        "Corporate Card",
        True,
    ]
    pq.write_table(
        pa.Table.from_pylist([dict(zip(HEADER.split(","), values))]),
        tmp_path / "spend.parquet",
    )
    payments_df = read_transactions(spark, str(tmp_path / "spend.parquet"))
    assert payments_df.schema.simpleString() == TRANSACTION_SCHEMA.simpleString()
    assert payments_df.select("txn_time", "amount", "posted_at").first() == (
        "2025-01-01 10:00:00",
        Decimal("0.30"),
        None,
    )


@pytest.mark.parametrize(
    ("name", "pack"), [("spend.csv", bytes), ("spend.csv.gz", gzip.compress)]
)
def test_reads_csv_with_crlf_line_endings(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(
        pack(f"{HEADER}\r\nT1,,Acme,Travel,24.0,,Cash,False\r\n".encode())
    )
    row = read_transactions(spark, None, str(tmp_path / name)).first()
    assert (row.amount, row.po_number, row.receipt_attached) == (
        Decimal(24),
        None,
        False,
    )


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_transactions_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="other than an earlier output"):
        write_transactions(make_payments_df(spark, []), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_transactions_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "spend.csv").write_text(HEADER.replace("amount", "total") + "\n")
    with pytest.raises(ValueError, match="lack the columns amount"):
        read_transactions(spark, None, str(tmp_path / "spend.csv"))


def test_read_ledger_ignores_header_case_order_and_extra_columns(spark, tmp_path):
    line = 'TRAVEL,x," 1,200.5","CAFÉ ""A""\nB\\",NULL\r\n'
    (tmp_path / "ledger.csv").write_bytes(
        f"CATEGORY,NOTE,AMOUNT,PURPOSE,PAYEE\r\n{line}{line}".encode("latin-1")
    )
    first, second = read_ledger_csv(spark, str(tmp_path / "ledger.csv")).collect()
    assert (
        first[1:] == second[1:] == (None, "NULL", 'CAFÉ "A"\nB\\', " 1,200.5", "TRAVEL")
    )
    assert first.ledger_id != second.ledger_id


def test_read_ledger_raises_on_missing_required_columns(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text("PAYEE,AMOUNT\na,1\n")
    with pytest.raises(ValueError, match="lacks the columns purpose, category"):
        read_ledger_csv(spark, str(tmp_path / "ledger.csv"))


def test_load_examples_accepts_short_keys_and_generates_missing_ids(spark, tmp_path):
    (tmp_path / "set.json").write_text(
        json.dumps([{"instruction": "do", "input": "", "output": "{"}] * 2, indent=2)
    )
    first, second = load_examples(spark, str(tmp_path / "set.json"), "json").collect()
    assert first[2:] == second[2:] == ("do", "", "{")
    assert first.example_id != second.example_id


@pytest.mark.parametrize("array_files", [1, 3])
def test_reads_json_arrays_and_json_lines_from_same_directory(
    spark, tmp_path, array_files
):
    for file_index in range(array_files):
        examples = [
            {"example_id": 1000 + 10 * file_index + row_index}
            for row_index in range(10)
        ]
        (tmp_path / f"a {file_index}.json").write_text(
            "\n" * 5000 + json.dumps(examples, indent=2)
        )
    for file_index in range(2):
        lines = [
            json.dumps({"example_id": 50 * file_index + row_index, "input": "["})
            for row_index in range(50)
        ]
        (tmp_path / f"b{file_index}.json").write_text("\n".join(lines))
    actual_ids = sorted(
        row.example_id for row in read_examples(spark, str(tmp_path)).collect()
    )
    assert actual_ids == [*range(100), *range(1000, 1000 + 10 * array_files)]


def test_reads_csv_files_with_different_line_endings(spark, tmp_path):
    cases = [
        ("\n", "plain"),
        ("\r\n", "plain too"),
        ("\n", "a\rb\nc"),
        ("\r\n", "two\nlines"),
        ("\r", "old"),
    ]
    for dir_name in ("ledger", "payments"):
        (tmp_path / dir_name).mkdir()
    for file_index, (line_ending, text) in enumerate(cases):
        ledger_lines = ["PAYEE,PURPOSE,AMOUNT,CATEGORY", f'É,"{text}",1,TRAVEL', ""]
        (tmp_path / "ledger" / f"{file_index}.csv").write_bytes(
            line_ending.join(ledger_lines).encode("latin-1")
        )
        payment_lines = [HEADER, f'T,,"{text}",Travel,1,,Cash,False', ""]
        (tmp_path / "payments" / f"{file_index}.csv").write_bytes(
            line_ending.join(payment_lines).encode()
        )
    ledger_df = read_ledger_csv(spark, str(tmp_path / "ledger")).select(
        "payee", "purpose", "category"
    )
    assert sorted(ledger_df.collect()) == sorted(
        ("É", text, "TRAVEL") for _, text in cases
    )
    payments_df = read_transactions(spark, None, str(tmp_path / "payments")).select(
        "vendor_name", "receipt_attached"
    )
    assert sorted(payments_df.collect()) == sorted((text, False) for _, text in cases)


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    lines = [
        f'{ledger_id},É,"a 5"" disk, boxed",1,TRAVEL\r\n' for ledger_id in range(5000)
    ]
    content = "".join(["LEDGER_ID,PAYEE,PURPOSE,AMOUNT,CATEGORY\r\n", *lines])
    (tmp_path / "ledger.csv").write_bytes(content.encode("latin-1"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        rows = (
            read_ledger_csv(spark, str(tmp_path / "ledger.csv"))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.ledger_id for row in rows) == list(range(5000))
    assert {(row.payee, row.purpose) for row in rows} == {("É", 'a 5" disk, boxed')}
    assert len({row.task for row in rows}) > 4


def test_read_examples_raises_on_missing_or_malformed_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No examples"):
        read_examples(spark, str(tmp_path / "absent.json"))
    # Synthetic test data: a truncated JSON file.
    (tmp_path / "cut.json").write_text('[{"example_id": 1}, {"exam')
    with pytest.raises(Exception, match="cut.json"):
        read_examples(spark, str(tmp_path / "cut.json")).collect()


def test_load_policy_uses_defaults_for_missing_file_or_key(spark, tmp_path):
    path = tmp_path / "policy.json"
    assert load_policy(spark, str(path)) == DEFAULT_POLICY
    config = {
        "mandatory_po_threshold": 2500.10,
        "restricted_vendors": ["Shady", " ", None],
        "department_monthly_budget_limits": {"HR": 300, "Legal": None},
        "off_hours_restriction_window": {"end_hour": 6},
    }
    path.write_text(json.dumps(config))
    policy = load_policy(spark, str(path))
    assert (policy.mandatory_po_threshold, policy.max_receiptless_amount) == (
        Decimal("2500.10"),
        50,
    )
    assert (policy.restricted_vendors, policy.department_monthly_budget_limits) == (
        ("Shady",),
        {"HR": 300},
    )
    assert policy.off_hours == OffHours(1, 6, Decimal(1000))


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "[]",
        '{"mandatory_po_threshold": "lots"}',
        '{"restricted_vendors": "Shady"}',
    ],
)
def test_load_policy_raises_on_invalid_policy(spark, tmp_path, text):
    (tmp_path / "policy.json").write_text(text)
    with pytest.raises(ValueError, match="not a valid policy"):
        load_policy(spark, str(tmp_path / "policy.json"))


class TestKeyedTable:
    SCHEMA = make_schema(key=TEXT, value=LONG)

    @pytest.fixture
    def rows(self, spark):
        return lambda values: make_df(spark, list(values.items()), self.SCHEMA)

    def table(self, spark, table_dir, **options):
        return KeyedTable(spark, str(table_dir), self.SCHEMA, ["key"], **options)

    def test_read_returns_latest_record_per_key(self, spark, tmp_path, rows):
        table = self.table(spark, tmp_path / "new")
        assert table.read().count() == 0
        table.replace(rows({"a": 1, "b": 1, None: 1}))
        table.upsert(rows({"b": 3, None: 2}))
        table.upsert(rows({"b": 2, "c": 2}))
        assert sorted(table.read().collect(), key=str) == [
            ("a", 1),
            ("b", 2),
            ("c", 2),
            (None, 2),
        ]
        assert collect_column_by_key(table.read(before=2), "key", "value") == {
            "a": 1,
            "b": 3,
            None: 2,
        }
        assert table.read(only=lambda df: df.filter(F.col("key") == "b")).collect() == [
            ("b", 2)
        ]

    def test_uncommitted_version_is_ignored_and_can_be_rewritten(
        self, spark, tmp_path, rows
    ):
        table = self.table(spark, tmp_path)
        table.upsert(rows({"a": 1}))
        table.upsert(rows({"a": 2, "lost": 2}))
        max(tmp_path.glob("*/_SUCCESS")).unlink()
        assert table.read().collect() == [("a", 1)]
        table.upsert(rows({"a": 3}))
        assert table.read().collect() == [("a", 3)]

    def test_precedence_overrides_write_order_across_compaction(
        self, spark, tmp_path, rows
    ):
        table = self.table(spark, tmp_path, precedence=["value"], compact_after=2)
        for version, value in enumerate([1, 9, 2, 3, 4, 5]):
            table.upsert(rows({"a": value, f"only {version}": value}), version)
        assert list(tmp_path.glob("*-snapshot"))
        assert table.read().count() == 7
        assert collect_column_by_key(table.read(), "key", "value")["a"] == 9

    def test_prunes_partitions_and_compacts_only_changed_partitions(
        self, spark, tmp_path, rows
    ):
        table = self.table(spark, tmp_path, compact_after=2, partition=F.length("key"))
        table.replace(rows({"a": 0, "bb": 0, "ccc": 0}))
        for value in (1, 2, 3):
            table.upsert(rows({"bb": value}))

        def get_input_dirs(partition):
            paths = table.read(partitions=[partition]).inputFiles()
            return {
                "/".join(path.split("/")[-3:-1]).removeprefix("0" * 9) for path in paths
            }

        assert get_input_dirs(1) == {"0-snapshot/part=1"}
        assert get_input_dirs(2) == {"2-snapshot/part=2", "3-changes/part=2"}
        assert collect_column_by_key(table.read(), "key", "value") == {
            "a": 0,
            "bb": 3,
            "ccc": 0,
        }

    def test_upsert_raises_on_skipped_version(self, spark, tmp_path, rows):
        with pytest.raises(ValueError, match="lacks version 0"):
            self.table(spark, tmp_path).upsert(rows({"a": 1}), version=1)
