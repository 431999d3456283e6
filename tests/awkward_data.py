"""Generate a synthetic dataset of edge cases that conform to the table schemas.

Each column is sampled from a few values at and around the rule boundaries, so ties, nulls and duplicates
are common. Large tables are skewed, with about a third of their rows on one key. The malformed JSON
and CSV, model replies and chat turns are all synthetic.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from spendscope.schemas import PAYMENT_SCHEMA, PAYMENT_METHODS
from tests.support import START_TIME, make_timestamp, make_payment, write_parquet

VENDORS = [
    "Acme",
    "acme",
    "Acme ",
    None,
    "",
    " ",
    'Quote "Q", Inc\\',
    "Émile & Söhne",
    "E\u0301mile",
    "東京商事",
    "😀 Ltd",
    "Shady Deals",
    "SHADY DEALS Öl",
    "Shady Deal",
    "Shadi Dealz",
    "Öl",
    "O'Neil",
    "Unknown Vendor",
    "a.c (x)",
    "abc (x)",
]
AMOUNTS = [
    None,
    "0",
    "-0.01",
    "-1234.50",
    "24.00",
    "50.00",
    "50.01",
    "1000.00",
    "1000.01",
    "5000.00",
    "5000.01",
    "10000.00",
    "10000.01",
    "18500.10",
    "98765432109876.54",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "pending",
    "2025-02-30 02:00:00",
    "2025-03-04 24:00:00",
    "2025-3-4 2:5:9",
    "2025-03-04T02:00:00",
    "2025-03-04",
    " 2025-03-04 02:00:00",
    "2025-03-04 02:00:00\n",
    "2025-03-09 02:30:00",
    "2025-03-11 02:30:00",
    "2025-11-02 01:30:00",
    "2025-03-31 23:59:59",
    "2025-04-01 00:59:59",
    "2025-04-01 01:00:00",
    "2025-04-01 04:59:59",
]
CATEGORIES = [
    "Travel",
    "Office",
    "Uncategorized",
    "uncategorized",
    "Uncategorized ",
    "",
    None,
]
PO_NUMBERS = ["PO-1", None, None, "", " ", "\u00a0\t", "None", "NONE", " none ", "n/a"]
METHODS = [*PAYMENT_METHODS, PAYMENT_METHODS[-1], "Cash", None]
DESCRIPTIONS = [
    "Taxi to the HOTEL",
    "cloud desks",
    "office  chairs",
    "Office Chairs",
    "two\nlines",
    "ends\r\n",
    'said "hi", left',
    "laptops " * 2000,
    "",
    " ",
    None,
    "None",
    "\\N",
]
ANSWERS = [
    *(
        json.dumps({"category": category, "unspsc_code": code, "risk_assessment": risk})
        for category, code in [
            ("Travel & Lodging", "90121500"),
            ("Travel & Lodging ", "90121500"),
            ("Büro", "44"),
        ]
        for risk in ["LOW", "HIGH", None]
    ),
    '{"category": "Travel & Lodging", "unspsc_code": "90120000"}',
    '{"category": "Uncategorized", "unspsc_code": "99999900", "why": {"category": "a } b"}}',
    '{"category": null, "unspsc_code": 44, "risk_assessment": ["LOW"]}',
    '{"Category": "x", "unspsc_code": "44",}',
    "{'category': 'Büro'}",
    '{"category": "Büro"} {"category": "Büro"}',
    '{"category": "Bü',
    "{}",
    "[]",
    "",
    None,
]


def build(output_dir, seed=1):
    """Write all tables to ``output_dir`` as Parquet."""
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    tables = {
        "spend_transactions": transactions,
        "spend_csv_lines": _generate_csv_lines(rng, transactions),
        "invoice_payloads": _generate_messages(rng),
        "audit_replies": _generate_calls(rng),
        "ledger_lines": _generate_ledger(rng),
        "spend_examples": _generate_examples(rng),
        "model_replies": _generate_replies(rng),
        "conversations": _generate_turns(rng),
        **_CONFIG_TABLES,
    }
    for name, rows in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rng.sample(rows, len(rows)), name)


def _generate_skewed_id(rng, num_ids):
    """Return a random ID below ``num_ids``, skewed so that about a third of the results are 0."""
    return 0 if rng.random() < 1 / 3 else rng.randrange(num_ids)


def _generate_time(rng):
    return (
        rng.choice(EDGE_CASE_TIMES)
        if rng.random() < 0.3
        else make_timestamp(hours=16 * rng.randrange(150), seconds=rng.randrange(2))
    )


def _generate_payment(rng, index):
    is_fee = rng.random() < 1 / 3
    lognormal_amount = f"{rng.lognormvariate(4, 2):.2f}"
    return make_payment(
        f"T{index}",
        "24.00" if is_fee else rng.choice([lognormal_amount, rng.choice(AMOUNTS)]),
        vendor_name="Acme" if is_fee else rng.choice(VENDORS),
        invoice_number=rng.choice(
            [None, "", "INV-UNKNOWN", *[f"I{rng.randrange(60 if is_fee else 6)}"] * 2]
        ),
        txn_time=_generate_time(rng),
        employee_id=rng.choice(["E1", "E2", "", None]),
        department=rng.choice(["Sales", "Sales", "sales", "HR", "Études", None]),
        category=rng.choice(CATEGORIES),
        po_number=rng.choice(PO_NUMBERS),
        receipt_attached=rng.choice([True, False, None]),
        payment_method=rng.choice(METHODS),
        description=rng.choice(DESCRIPTIONS),
        anomaly_flag=rng.choice(
            [None, "NORMAL", "NORMAL", "DUPLICATE_INVOICE", "other"]
        ),
        posted_at=rng.choice(
            [
                datetime(2025, 3, 9, 2, 30, 0, 1),
                datetime(2025, 6, 1),
                START_TIME + timedelta(hours=48),
            ]
        ),
    )


def _generate_transactions(rng):
    rows = [_generate_payment(rng, i) for i in range(500)]
    rows += [
        make_payment(f"F{i}", "0.10", category="Fees", department="Fees")
        for i in range(7)
    ]
    rows += [
        make_payment("N1", None, category="No amounts", department="No amounts"),
        make_payment("S1", category="Single"),
    ]
    rows += [
        make_payment("Z1", "5.00", department="Zero"),
        make_payment("Z2", "-5.00", department="Zero"),
    ]
    return (
        rows
        + rng.choices(rows, k=40)
        + [
            make_payment(
                "T9999", "24.00", vendor_name="Acme", txn_time=make_timestamp(days=-9)
            )
        ]
        * 250
    )


def _generate_csv_lines(rng, transactions):
    def to_csv_line(row):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(map(row.get, PAYMENT_SCHEMA.names))
        return buffer.getvalue().removesuffix("\r\n")

    edge_cases = [
        {"amount": text}
        for text in [
            "1.005",
            "-2.675",
            "1,000",
            "1.",
            ".5",
            "+1",
            "1e3",
            "1" * 15,
            " 1",
        ]
    ]
    edge_cases += [
        {"receipt_attached": "yes"},
        {"receipt_attached": "TRUE"},
        {"transaction_id": ""},
    ]
    lines = [
        to_csv_line(_generate_payment(rng, 450 + _generate_skewed_id(rng, 100)))
        for _ in range(150)
    ]
    lines += [to_csv_line(row) for row in transactions[500:507]]
    lines += [
        to_csv_line({**make_payment(f"X{i}"), **overrides})
        for i, overrides in enumerate(edge_cases)
    ]
    base_line = ",".join("abcdefg1i") + ",true,k,l"
    lines += [
        ",".join(PAYMENT_SCHEMA.names),
        "",
        "," * 11,
        base_line,
        base_line + ",",
        base_line[:-2],
        base_line + '"',
        '"' + base_line,
    ]
    lines += [
        base_line.replace(",", ";"),
        base_line.replace("b", '"b"x'),
        base_line.replace("b", 'x"b"'),
        base_line + "\n",
    ]
    return [(i, "late.csv", line) for i, line in enumerate(lines)]


def _generate_messages(rng):
    def generate_payload():
        edge_case_amounts = [
            "1.005",
            "-2.675",
            "12.5",
            "1e4",
            '"75.5"',
            '"1,000"',
            "null",
            "true",
            "1e30",
        ]
        amount = rng.choice([*AMOUNTS[1:-1], *edge_case_amounts])
        fields = {
            "invoice_number": rng.choice(
                [f"I{_generate_skewed_id(rng, 6)}"] * 8 + ["", None, 7]
            ),
            "vendor_name": rng.choice(["Acme", rng.choice(VENDORS)]),
            "amount": "AMOUNT",
            "po_number": rng.choice(PO_NUMBERS),
            "receipt_attached": rng.choice([True, False, None]),
            "category": rng.choice(CATEGORIES),
            "payment_method": rng.choice(METHODS),
            "timestamp": _generate_time(rng),
            "meta": {"amount": 1, "vendor_name": "Shady Deals"},
        }
        sampled_fields = {
            key: value for key, value in fields.items() if rng.random() < 0.85
        }
        text = json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5).replace(
            '"AMOUNT"', amount
        )
        malformed_payloads = [
            None,
            "",
            text[:-1],
            f"[{text}]",
            text + text,
            f"{text},{text}",
            text.replace('"', "'"),
            "null",
        ]
        return (
            rng.choice(malformed_payloads)
            if rng.random() < 0.1
            else rng.choice([text, f"\n {text}\n"])
        )

    rows = [
        (message_id, _get_received_at(message_id), generate_payload())
        for message_id in range(1, 400)
    ]
    return (
        rows
        + rng.choices(rows, k=20)
        + [(0, _get_received_at(0), '{"invoice_number": "I0", "amount": 60}')] * 200
    )


def _get_received_at(message_id):
    return datetime(2025, 3, 9, 1, 59, 45) + timedelta(minutes=10 * (message_id % 20))


def _generate_calls(rng):
    def generate_call(call_id):
        message_id = _generate_skewed_id(rng, 420)
        delay = timedelta(
            seconds=rng.choice([-0.000001, 0, 0.5, 16, 30, 30.000001, 900])
        )
        text = rng.choice([None, "", " ", f"Comment {call_id}", f"Comment {call_id}"])
        return (
            call_id,
            message_id,
            _get_received_at(message_id) + delay,
            rng.choice([None, None, None, "timeout", ""]),
            text,
        )

    return [generate_call(call_id) for call_id in range(900)]


def _generate_ledger(rng):
    amounts = [
        "1,234.50",
        "-35.2",
        " 120 ",
        "\u00a0+7\t",
        "-1000",
        "-1,000.01",
        "-0.004",
        "2.675",
        "-0",
        "9" * 14,
    ]
    amounts += [None, "", "VOID", "(45.00)", "$12.00", "1e3", "1.", "9" * 15]
    purposes = [
        None,
        "",
        " ",
        "FEE",
        "FEE",
        " FEE\u00a0",
        "fee",
        'A "B"\nC',
        "D\r\nE\r",
        "ÉTÉ 😀",
        "X" * 5000,
    ]
    headings = ["TRAVEL", "TRAVEL", "MAIL", "FREIGHT", "travel", "PAYROLL", None]
    return [
        (
            line_id,
            *map(
                rng.choice,
                (
                    ["North", "north", None],
                    VENDORS,
                    [*purposes, f"P{line_id}"],
                    amounts,
                    headings,
                ),
            ),
        )
        for line_id in range(600)
    ]


def _generate_examples(rng):
    splits = ["train", "train", "eval", "Eval"]
    instructions = ["Classify.", "", None]
    return [
        (example_id, *map(rng.choice, (splits, instructions, DESCRIPTIONS, ANSWERS)))
        for example_id in range(1, 200)
    ] + [(0, "eval", "Classify.", "hotel", ANSWERS[0])]


def _generate_replies(rng):
    def generate_reply(reply_id):
        answer = rng.choice(ANSWERS)
        text = answer and rng.choice(
            ["{}", "Sure: {} Done.", "```json\n{}\n```", "}} {}"]
        ).format(answer)
        replied_at = datetime(2025, 6, 1, 23, 59, 59) + timedelta(
            seconds=rng.randrange(3)
        )
        latency = rng.choice([None, float("nan"), float("inf"), rng.uniform(1, 900)])
        return (
            reply_id,
            _generate_skewed_id(rng, 210),
            rng.choice(["base", "Base", "tuned", "é"]),
            replied_at,
            text,
            latency,
        )

    return [generate_reply(reply_id) for reply_id in range(900)]


def _generate_turns(rng):
    roles = ["system", "user", "assistant", "User", "tool", None]
    texts = ["Hello", "é", "z", "", "two\nlines", None]
    return [
        (
            _generate_skewed_id(rng, 40),
            *map(rng.choice, ([0, 1, 2, 10, None], roles, texts)),
        )
        for _ in range(200)
    ]


_CONFIG_TABLES = {
    "restricted_vendors": [
        ("Shady Deals",),
        ("SHADY DEALS",),
        ("öl",),
        (" ",),
        ("",),
        ("unknown",),
        ("a.c (x)",),
    ],
    "department_budgets": [
        ("Sales", Decimal(6000)),
        ("HR", None),
        ("Études", Decimal(0)),
        ("Fees", Decimal("0.70")),
    ],
    "policy_variants": [
        ("same", None, None, None, None, None),
        ("no list", Decimal(0), None, None, [], (None, None, None)),
        (
            "own list",
            None,
            Decimal(24),
            Decimal(50),
            ["ACME", " ", None],
            (0, 23, Decimal(0)),
        ),
        ("backwards", None, None, None, None, (22, 4, None)),
    ],
    "category_crosswalk": [
        ("TRAVEL", "Travel", "90"),
        ("MAIL", 'Post "A"', "78"),
        ("FREIGHT", 'Post "A"', "78"),
    ],
    "category_profiles": [
        (
            "Travel",
            3,
            Decimal(10),
            Decimal(9000),
            ["Acme", None],
            [("a trip", "90", "LOW"), (None, "90", "LOW"), None],
        ),
        (
            "Office",
            1,
            Decimal("0.01"),
            Decimal("0.03"),
            [],
            [("paper", "44", "LOW"), ("ink", "44", "HIGH")],
        ),
        ("Unused", 0, Decimal(1), Decimal(1), [None], []),
    ],
}
