"""Table schemas and constants for categorical column values."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
PERCENT = DecimalType(5, 2)
RATIO = DecimalType(5, 4)

# Payment methods and the label for uncategorized spend, exactly as they appear in the booking system.
CORPORATE_CARD = "Corporate Card"
DIRECT_INVOICE = "Direct Invoice"
REIMBURSEMENT = "Employee Expense Reimbursement"
PAYMENT_METHODS = (CORPORATE_CARD, DIRECT_INVOICE, REIMBURSEMENT)
UNCATEGORIZED = "Uncategorized"

# The anomaly detector's risk flags, highest priority first.
DUPLICATE_INVOICE = "DUPLICATE_INVOICE"
POLICY_LIMIT_NO_PO = "POLICY_LIMIT_NO_PO"
UNCATEGORIZED_HIGH_VALUE = "UNCATEGORIZED_HIGH_VALUE"
OFF_HOURS_HIGH_SPEND = "OFF_HOURS_HIGH_SPEND"
STATISTICAL_OUTLIER = "STATISTICAL_OUTLIER"
NORMAL = "NORMAL"

# The status of an input record that passed validation.
OK = "ok"

# Dataset split names.
TRAIN = "train"
EVAL = "eval"


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable fields appended."""
    return StructType(schema.fields + make_schema(**fields).fields)


PAYMENT_SCHEMA = make_schema(
    transaction_id=TEXT,
    invoice_number=TEXT,
    txn_time=TEXT,
    vendor_name=TEXT,
    employee_id=TEXT,
    department=TEXT,
    category=TEXT,
    amount=MONEY,
    po_number=TEXT,
    receipt_attached=FLAG,
    payment_method=TEXT,
    description=TEXT,
)

# A posted payment. Rows that share a transaction_id are duplicates caused by redelivery.
TRANSACTION_SCHEMA = extend_schema(PAYMENT_SCHEMA, anomaly_flag=TEXT, posted_at=TIME)

FLAGGED_PAYMENT_SCHEMA = make_schema(
    transaction_id=TEXT,
    invoice_number=TEXT,
    txn_time=TEXT,
    vendor_name=TEXT,
    department=TEXT,
    category=TEXT,
    amount=MONEY,
    po_number=TEXT,
    payment_method=TEXT,
    z_score=DOUBLE,
    spark_risk_flag=TEXT,
)

# Rows that share a message_id are duplicates caused by redelivery.
INVOICE_MESSAGE_SCHEMA = make_schema(message_id=LONG, received_at=TIME, payload=TEXT)

LEDGER_LINE_SCHEMA = make_schema(
    ledger_id=LONG, office=TEXT, payee=TEXT, purpose=TEXT, amount=TEXT, category=TEXT
)

EXAMPLE_SCHEMA = make_schema(
    example_id=LONG,
    source_set=TEXT,
    instruction=TEXT,
    input_text=TEXT,
    output_text=TEXT,
)

MODEL_REPLY_SCHEMA = make_schema(
    reply_id=LONG,
    example_id=LONG,
    model_name=TEXT,
    replied_at=TIME,
    raw_output=TEXT,
    latency_ms=DOUBLE,
)

TABLE_SCHEMAS = {
    "spend_transactions": TRANSACTION_SCHEMA,
    "spend_csv_lines": make_schema(line_id=LONG, file_name=TEXT, line_text=TEXT),
    "invoice_payloads": INVOICE_MESSAGE_SCHEMA,
    "audit_replies": make_schema(
        call_id=LONG, message_id=LONG, replied_at=TIME, error_code=TEXT, reply_text=TEXT
    ),
    "ledger_lines": LEDGER_LINE_SCHEMA,
    "spend_examples": EXAMPLE_SCHEMA,
    "model_replies": MODEL_REPLY_SCHEMA,
    "conversations": make_schema(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT),
    "restricted_vendors": make_schema(restricted_name=TEXT),
    "department_budgets": make_schema(department=TEXT, monthly_limit=MONEY),
    "policy_variants": make_schema(
        policy_name=TEXT,
        max_receiptless_amount=MONEY,
        mandatory_po_threshold=MONEY,
        high_risk_uncategorized_threshold=MONEY,
        restricted_names=ArrayType(TEXT),
        off_hours=make_schema(start_hour=INT, end_hour=INT, max_expense_amount=MONEY),
    ),
    "category_crosswalk": make_schema(
        source_category=TEXT, category=TEXT, unspsc_code=TEXT
    ),
    "category_profiles": make_schema(
        category=TEXT,
        weight=INT,
        min_amount=MONEY,
        max_amount=MONEY,
        vendor_names=ArrayType(TEXT),
        templates=ArrayType(make_schema(description=TEXT, unspsc_code=TEXT, risk=TEXT)),
    ),
}
