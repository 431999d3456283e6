import json
import re
from collections import Counter
from decimal import Decimal

from spendscope.jobs import datasets as jobs
from spendscope.operators import ledger, training_set
from spendscope.queries import datasets, datasets_sql
from spendscope.sources.examples import read_examples
from spendscope.sources.quarantine import filter_accepted, filter_quarantined
from spendscope.sources.tables import get_table_path
from tests.support import (
    assert_binomial_count,
    assert_same_rows,
    make_df,
    collect_dicts,
    run_sql,
    write_parquet,
)

CROSSWALK = [("TRAVEL", "Voyages d'été", "90"), ("MAIL", "Post", "78")]
INSTRUCTION_PATTERN = re.compile(
    r"Categorize procurement spend item from Vendor '(.*)' \(Amount: \$(.*?)\): '(.*)'",
    re.DOTALL,
)
REMARKS = {
    "MISSING_VENDOR": "(no vendor on file, no supporting documentation)",
    "EXTREME_AMOUNT": "(amount significantly exceeds typical range for this category)",
    "DUPLICATE_INVOICE": "(duplicate submission — same invoice already paid this period)",
}


def query_rows_by_key(folder, statement, key="ledger_id"):
    return {row[key]: row for row in run_sql(folder, statement).to_pylist()}


def assert_corrupted_example(example, line):
    vendor, amount, purpose = INSTRUCTION_PATTERN.fullmatch(
        example["input_text"]
    ).groups()
    amount = Decimal(amount.replace(",", ""))
    kind = example["kind"]
    assert vendor == (
        "Unknown/Unlisted Vendor"
        if kind == "MISSING_VENDOR"
        else line["payee"] or "Unknown Vendor"
    )
    base = line["amount"] if line["amount"] > 0 else 500
    assert (
        8 * base <= amount <= 20 * base
        if kind == "EXTREME_AMOUNT"
        else amount == abs(line["amount"])
    )
    assert purpose == f"{line['purpose']} {REMARKS[kind]}"
    assert list(json.loads(example["output_text"]).values()) == [
        line["category"],
        line["unspsc_code"],
        "HIGH",
    ]


def test_split_by_purpose_preserves_all_lines_without_leakage(spark, folder):
    lines = query_rows_by_key(folder, datasets_sql.CLEAN_LEDGER)
    split_rows = datasets.split_by_purpose(spark, folder).collect()
    assert sorted(row[:2] for row in split_rows) == sorted(
        (key, line["purpose"]) for key, line in lines.items()
    )
    train_purposes, eval_purposes = (
        {row.purpose for row in split_rows if row.split == split}
        for split in ("train", "eval")
    )
    assert not train_purposes & eval_purposes
    assert len(train_purposes) == len(train_purposes | eval_purposes) * 85 // 100


def test_ledger_sample_has_exact_size_and_matches_source_lines(spark, folder):
    lines = query_rows_by_key(folder, datasets_sql.CLEAN_LEDGER)
    sample = collect_dicts(datasets.stratified_ledger_sample(spark, folder))
    assert (
        len(sample)
        == len({row["ledger_id"] for row in sample})
        == min(1700, len(lines))
    )
    for column in ("source_category", "purpose", "amount"):
        assert all(row[column] == lines[row["ledger_id"]][column] for row in sample)


def test_high_risk_examples_corrupt_distinct_source_lines(spark, folder):
    lines = query_rows_by_key(folder, datasets_sql.CLEAN_LEDGER)
    synthetic_rows = collect_dicts(datasets.high_risk_examples(spark, folder))
    assert sorted(row["example_no"] for row in synthetic_rows) == list(
        range(1, len(lines) * 15 // 100 + 1)
    )
    assert len({row["ledger_id"] for row in synthetic_rows}) == len(synthetic_rows)
    for row in synthetic_rows:
        assert_corrupted_example(row, lines[row["ledger_id"]])
        assert f"'{row['vendor']}' (Amount: ${row['amount']:,})" in row["input_text"]
    for kind in REMARKS:
        assert_binomial_count(
            sum(row["kind"] == kind for row in synthetic_rows),
            len(synthetic_rows),
            1 / 3,
        )


def test_inject_high_risk_cycles_small_pool_and_can_omit_remarks(spark):
    raw_df = make_df(
        spark,
        [(ledger_id, None, "Acme", "FARE", "-5", "TRAVEL") for ledger_id in range(3)],
        "ledger_lines",
    )
    ledger_df = ledger.clean_ledger(
        raw_df, make_df(spark, CROSSWALK, "category_crosswalk")
    )
    synthetic_rows = (
        training_set.inject_high_risk(ledger_df, 8, with_remarks=False)
        .orderBy("example_no")
        .collect()
    )
    source_ids = [row.ledger_id for row in synthetic_rows]
    assert (
        sorted(source_ids[:3]) == [0, 1, 2] and source_ids == (source_ids[:3] * 3)[:8]
    )
    assert all(row.input_text.endswith(": 'FARE'") for row in synthetic_rows)
    expected_output = {
        "category": "Voyages d'été",
        "unspsc_code": "90",
        "risk_assessment": "HIGH",
    }
    assert synthetic_rows[0].output_text == json.dumps(expected_output)


def test_training_set_has_expected_split_sizes_and_no_purpose_leakage(spark, folder):
    lines = query_rows_by_key(folder, datasets_sql.CLEAN_LEDGER)
    ledger_examples = query_rows_by_key(folder, datasets_sql.LEDGER_EXAMPLES)
    split_by_id = {
        row.ledger_id: row.split
        for row in datasets.split_by_purpose(spark, folder).collect()
    }
    examples = collect_dicts(datasets.build_training_set(spark, folder))
    for split, real_count, synthetic_count in [("train", 1700, 300), ("eval", 255, 45)]:
        available_count = Counter(split_by_id.values())[split]
        rows = [row for row in examples if row["split"] == split]
        assert sum(row["kind"] == "REAL" for row in rows) == min(
            real_count, available_count
        )
        assert sum(row["kind"] != "REAL" for row in rows) == (
            synthetic_count if available_count else 0
        )
        assert sorted(row["position"] for row in rows) == list(range(1, len(rows) + 1))
    for row in examples:
        assert split_by_id[row["ledger_id"]] == row["split"]
        if row["kind"] == "REAL":
            assert ledger_examples[row["ledger_id"]].items() <= row.items()
        else:
            assert_corrupted_example(row, lines[row["ledger_id"]])


def test_training_set_from_csv_writes_report_and_warns_of_unseen_categories(
    spark, tmp_path, caplog
):
    csv_text = "PAYEE,PURPOSE,AMOUNT,CATEGORY\nA,CAFÉ,-5,TRAVEL\nB,STAMPS,-5,MAIL\n"
    (tmp_path / "ledger.csv").write_text(csv_text, "latin-1")
    crosswalk_path = write_parquet(
        tmp_path / "crosswalk.parquet", CROSSWALK, "category_crosswalk"
    )
    sizes = {"train_size": 40, "eval_size": 4, "high_risk_share": 0.5}
    jobs.build_training_set(
        spark,
        str(tmp_path / "ledger.csv"),
        crosswalk_path,
        str(tmp_path / "out"),
        "csv",
        **sizes,
    )

    def read_output(name):
        parts = sorted((tmp_path / "out" / name).glob("*.json"))
        return [
            json.loads(line) for part in parts for line in part.read_text().splitlines()
        ]

    assert [row["position"] for row in read_output("train")] == list(range(1, 22))
    assert sorted(read_output("report/sides"), key=str) == [
        {
            "split": "eval",
            "real_count": 1,
            "made_up_count": 2,
            "risk_counts": {"HIGH": 2, "MEDIUM": 1},
        },
        {
            "split": "train",
            "real_count": 1,
            "made_up_count": 20,
            "risk_counts": {"HIGH": 20, "MEDIUM": 1},
        },
    ]
    assert "only in eval" in caplog.text


def test_procurement_lines_with_unparseable_amounts_are_quarantined(spark, tmp_path):
    entries = [
        ("FARE", "1,200", "TRAVEL"),
        ("FARE", "VOID", "TRAVEL"),
        ("PAY", "VOID", "WAGES"),
    ]
    rows = [
        (ledger_id, None, "", *entry)
        for ledger_id, entry in enumerate(entries, start=1)
    ]
    tables = {"ledger_lines": rows, "category_crosswalk": CROSSWALK}
    paths = [
        write_parquet(tmp_path / name, table_rows, name)
        for name, table_rows in tables.items()
    ]
    stored_df = jobs.clean_ledger(spark, *paths, str(tmp_path / "out"))
    assert filter_accepted(stored_df).select("ledger_id", "amount").collect() == [
        (1, 1200)
    ]
    assert filter_quarantined(stored_df).select(
        "ledger_id", "status", "rejected_amount"
    ).collect() == [(2, "bad_amount", "VOID")]


def test_template_dataset_samples_complete_templates_uniformly(spark, folder):
    profiles = run_sql(folder, "FROM category_profiles").to_pylist()
    templates = {
        (
            template["description"],
            profile["category"],
            template["unspsc_code"],
            template["risk"],
        ): profile
        for profile in profiles
        for template in profile["templates"]
        if template and None not in template.values()
    }
    size = len(run_sql(folder, "FROM spend_examples"))
    examples = collect_dicts(datasets.build_template_dataset(spark, folder))
    assert sorted(row["example_no"] for row in examples) == list(range(1, size + 1))
    assert sum(row["split"] == "train" for row in examples) == size * 85 // 100
    template_counts = Counter()
    for row in examples:
        vendor, amount, purpose = INSTRUCTION_PATTERN.fullmatch(
            row["input_text"]
        ).groups()
        template = (purpose, *json.loads(row["output_text"]).values())
        assert vendor in (templates[template]["vendor_names"] or ["Generic Vendor Inc"])
        assert 100 <= Decimal(amount.replace(",", "")) <= 50_000
        template_counts[template] += 1
    for template in templates:
        assert_binomial_count(template_counts[template], size, 1 / len(templates))


def test_split_examples_preserves_rows(spark, folder):
    split_df = datasets.split_examples(spark, folder)
    expected = run_sql(
        folder, "SELECT * EXCLUDE source_set FROM spend_examples"
    ).to_pylist()
    assert_same_rows(collect_dicts(split_df.drop("split")), expected)
    assert split_df.filter("split = 'train'").count() == len(expected) * 85 // 100


def test_rerun_overwrites_both_splits_and_each_is_independently_readable(
    spark, awkward_dir, tmp_path
):
    for fraction in (0.85, 0.5):
        jobs.split_examples(
            spark,
            get_table_path(awkward_dir, "spend_examples"),
            str(tmp_path),
            fraction=fraction,
        )
    for split in ("train", "eval"):
        assert read_examples(spark, str(tmp_path / split)).groupBy(
            "source_set"
        ).count().collect() == [(split, 100)]


def test_shuffle_examples_assigns_contiguous_positions_per_split(spark, folder):
    sizes = Counter(run_sql(folder, "FROM spend_examples")["source_set"].to_pylist())
    positions = sorted(
        row[1:] for row in datasets.shuffle_examples(spark, folder).collect()
    )
    assert positions == sorted(
        (split, position) for split in sizes for position in range(1, sizes[split] + 1)
    )
