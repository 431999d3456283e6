"""Parse and validate raw CSV lines as payment records.

Spark's CSV parser silently accepts unclosed and stray quotes. Truncated records must be rejected,
so this module parses lines with a strict grammar instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.evaluation import evaluate_once
from spendscope.schemas import OK, PAYMENT_SCHEMA

# Matches one field and its trailing comma. Possessive quantifiers prevent a stack overflow on long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_AMOUNT_PATTERN = r"\A-?\d{1,14}(\.\d+)?\z"


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text``, a twelve-field CSV record, with typed payment columns and a ``status``.

    The status is the first of ``malformed``, ``header``, ``no_id``, ``bad_amount`` and ``bad_receipt``
    that applies, or ``ok`` otherwise. Rejected rows have null payment columns and keep their raw text in
    ``rejected_line``. Empty fields become null, and whitespace is not trimmed.
    """
    fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    tokenized = lines.withColumn("_fields", evaluate_once(fields))
    parsed = tokenized.withColumns(
        {
            name: _unquote(F.get("_fields", index))
            for index, name in enumerate(PAYMENT_SCHEMA.names)
        }
    )

    is_well_formed = (F.size("_fields") == len(PAYMENT_SCHEMA)) & (
        F.array_join("_fields", ",") == F.col("line_text")
    )
    status = (
        F.when(F.col("line_text").isNull() | ~is_well_formed, "malformed")
        .when(F.col("transaction_id") == "transaction_id", "header")
        .when(F.col("transaction_id").isNull(), "no_id")
        .when(~F.col("amount").rlike(_AMOUNT_PATTERN), "bad_amount")
        .when(~F.lower("receipt_attached").isin("true", "false"), "bad_receipt")
        .otherwise(OK)
    )
    is_valid = F.col("status") == OK
    return parsed.withColumn("status", status).select(
        *[name for name in lines.columns if name != "line_text"],
        "status",
        *[
            F.when(is_valid, F.col(field.name).try_cast(field.dataType)).alias(
                field.name
            )
            for field in PAYMENT_SCHEMA
        ],
        F.when(~is_valid, F.col("line_text")).alias("rejected_line"),
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
