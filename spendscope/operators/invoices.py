"""Parse and normalize invoices to the audit input schema.

Missing fields get a default value; explicit nulls do not. ``stated_vendor`` preserves the vendor as
supplied, so that a restricted name can never match the unknown-vendor placeholder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.evaluation import evaluate_once, let
from spendscope.functions.strict_json import (
    variant_as_string,
    extract_json_values,
    default_if_absent,
)
from spendscope.functions.text import null_as_false
from spendscope.functions.times import parse_time
from spendscope.plans.skew import deduplicate_stream
from spendscope.schemas import (
    DIRECT_INVOICE,
    DOUBLE,
    FLAG,
    MONEY,
    OK,
    TEXT,
    UNCATEGORIZED,
    make_schema,
)

MALFORMED = "malformed"
INVALID = "invalid"
NO_HOUR = -1

# Each invoice field's data type and the default used when the field is missing.
FIELDS = {
    "invoice_number": (TEXT, "INV-UNKNOWN"),
    "vendor_name": (TEXT, "Unknown Vendor"),
    "amount": (MONEY, 0),
    "po_number": (TEXT, None),
    "receipt_attached": (FLAG, True),
    "category": (TEXT, UNCATEGORIZED),
    "payment_method": (TEXT, DIRECT_INVOICE),
    "timestamp": (TEXT, None),
}
INVOICE_COLUMNS = (*[name for name in FIELDS if name != "timestamp"], "invoice_hour")

# Matches a JSON-encoded amount: a number, or a string containing a plain decimal.
_JSON_AMOUNT_PATTERN = r'\A(-?\d|"[+-]?\d+(\.\d+)?"\z)'


def normalize_invoices(
    invoices: DataFrame, time_column: str = "timestamp"
) -> DataFrame:
    """Cast invoice columns to their expected types and add defaults for missing ones. Other columns pass through.

    A null or unparseable amount yields null, which violates no rule, and sets ``invalid_amount``.
    """
    input_columns = set(invoices.columns)

    def cast_field(name: str, column: str) -> Column:
        data_type, default = FIELDS[name]
        return (F.col(column) if column in input_columns else F.lit(default)).try_cast(
            data_type
        )

    values = {name: cast_field(name, name) for name in FIELDS if name != "timestamp"}
    return invoices.withColumns(
        {
            **values,
            **{
                name: F.coalesce(values[name], F.lit(FIELDS[name][1]))
                for name in ("invoice_number", "vendor_name")
            },
            "receipt_attached": null_as_false(values["receipt_attached"]),
            "invoice_hour": _parse_hour(cast_field("timestamp", time_column)),
            "stated_vendor": (
                values["vendor_name"]
                if "vendor_name" in input_columns
                else F.lit(None).cast(TEXT)
            ),
            "invalid_amount": values["amount"].isNull(),
        }
    )


def parse_invoices(messages: DataFrame) -> DataFrame:
    """Replace the JSON ``payload`` with typed invoice columns and a ``status``.

    The status is ``malformed`` unless the payload is a single strict JSON object, and ``invalid`` if its
    invoice number, vendor or amount fails validation. Rejected rows have null invoice columns and keep the
    raw payload in ``rejected_payload``.
    """
    parsed = messages.withColumn(
        "_invoice", evaluate_once(_extract_invoice_values(F.col("payload")))
    )
    raw = {name: F.get("_invoice", index) for index, name in enumerate(FIELDS)}
    converted = {
        name: raw[name].try_cast(data_type) for name, (data_type, _) in FIELDS.items()
    }
    converted.update(
        invoice_number=variant_as_string(raw["invoice_number"]),
        vendor_name=variant_as_string(raw["vendor_name"]),
        amount=F.when(
            F.to_json(raw["amount"]).rlike(_JSON_AMOUNT_PATTERN), converted["amount"]
        ),
        receipt_attached=null_as_false(converted["receipt_attached"]),
    )
    typed = parsed.withColumns(
        {
            name: default_if_absent(raw[name], converted[name], default).cast(data_type)
            for name, (data_type, default) in FIELDS.items()
        }
    )
    is_invalid = (
        F.col("invoice_number").isNull()
        | F.col("vendor_name").isNull()
        | F.col("amount").isNull()
    )
    status = (
        F.when(F.col("_invoice").isNull(), MALFORMED)
        .when(is_invalid, INVALID)
        .otherwise(OK)
    )
    is_ok = F.col("status") == OK
    validated = typed.withColumn(
        "invoice_hour", _parse_hour(F.col("timestamp"))
    ).withColumn("status", evaluate_once(status))
    return validated.select(
        *[name for name in messages.columns if name != "payload"],
        "status",
        *[F.when(is_ok, F.col(name)).alias(name) for name in INVOICE_COLUMNS],
        F.when(is_ok & raw["vendor_name"].isNotNull(), F.col("vendor_name")).alias(
            "stated_vendor"
        ),
        F.when(~is_ok, F.col("payload")).alias("rejected_payload"),
    )


def parse_distinct_invoices(messages: DataFrame) -> DataFrame:
    """Parse invoices and deduplicate to one row per ``message_id``. Streaming deduplication state never expires.

    Parsing runs first so that the typed columns are shuffled instead of the raw payloads.
    """
    parsed = parse_invoices(messages)
    return (
        deduplicate_stream(parsed, "message_id")
        if messages.isStreaming
        else parsed.distinct()
    )


def has_invoice_number() -> Column:
    """Return whether the invoice number is neither empty nor the default placeholder."""
    return ~F.col("invoice_number").isin("", FIELDS["invoice_number"][1])


def _extract_invoice_values(payload: Column) -> Column:
    """Extract the invoice fields with ``extract_json_values``, avoiding floating-point rounding errors in the amount.

    The parser stores numbers with an exponent or over 38 digits as doubles, so those amounts are re-parsed as decimals.
    Extreme exponents are skipped: they are slow to expand, and the double rounds to the same cents anyway.
    """
    amount_index = list(FIELDS).index("amount")
    decimal_amount = F.from_json(payload, make_schema(amount=MONEY))["amount"].cast(
        "variant"
    )

    def restore_precision(values: Column) -> Column:
        amount = values[amount_index]
        is_inexact = (F.schema_of_variant(amount) == "DOUBLE") & F.abs(
            amount.try_cast(DOUBLE)
        ).between(1e-3, 1e17)
        exact = F.transform(
            values,
            lambda value, index: F.coalesce(
                F.when(index == amount_index, decimal_amount), value
            ),
        )
        return F.when(is_inexact, exact).otherwise(values)

    return let(extract_json_values(payload, list(FIELDS)), restore_precision)


def _parse_hour(timestamp: Column) -> Column:
    return F.coalesce(
        F.hour(parse_time(timestamp, zeros_optional=True)), F.lit(NO_HOUR)
    )
