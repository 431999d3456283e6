"""Instruction-tuning examples: a purchase description as input and its labels as a JSON target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.evaluation import evaluate_once
from spendscope.functions.numbers import format_money
from spendscope.functions.strict_json import json_quote, extract_json_strings
from spendscope.functions.text import format_template, null_as_false, strip
from spendscope.schemas import EVAL, OK, TRAIN

LABELS = ("category", "unspsc_code", "risk_assessment")
TEXT_COLUMNS = ("instruction", "input_text", "output_text")

# Prompt and target templates. Models fine-tuned on them expect this exact wording.
INSTRUCTION = (
    "You are a Business Spend Management AI assistant. "
    "Categorize the procurement transaction into UNSPSC standard code, category, and risk level."
)
INPUT_TEMPLATE = "Categorize procurement spend item from Vendor '{vendor}' (Amount: ${amount}): '{purpose}'"
OUTPUT_TEMPLATE = '{{"category": {category}, "unspsc_code": {unspsc_code}, "risk_assessment": {risk}}}'
UNLISTED_VENDOR = "Unknown/Unlisted Vendor"


def build_examples(lines: DataFrame, instruction: str = INSTRUCTION) -> DataFrame:
    """Add ``instruction``, ``input_text`` and ``output_text`` to rows with the cleaned ledger schema."""
    vendor = F.coalesce("payee", F.lit(UNLISTED_VENDOR))
    target_fields = {
        name: json_quote(F.col(name)) for name in ("category", "unspsc_code", "risk")
    }
    return lines.withColumns(
        {
            "instruction": F.lit(instruction),
            "input_text": format_template(
                INPUT_TEMPLATE,
                vendor=vendor,
                amount=format_money("amount"),
                purpose=F.col("purpose"),
            ),
            "output_text": format_template(OUTPUT_TEMPLATE, **target_fields),
        }
    )


def parse_targets(examples: DataFrame) -> DataFrame:
    """Parse ``output_text`` into the three labels. An example is ``usable`` if it has a category and a code.

    A label is null unless the text is a single strict JSON object with a string value for that key.
    """
    parsed_labels = extract_json_strings(F.col("_answer"), dict.fromkeys(LABELS))
    return (
        examples.withColumn("_answer", strip(F.col("output_text")))
        .withColumn("_answer", evaluate_once(parsed_labels))
        .withColumns(
            {label: F.get("_answer", index) for index, label in enumerate(LABELS)}
        )
        .withColumn(
            "usable", F.col("category").isNotNull() & F.col("unspsc_code").isNotNull()
        )
        .drop("_answer")
    )


def validate_for_training(
    examples: DataFrame, instruction: str = INSTRUCTION
) -> DataFrame:
    """Fill null instructions and add ``status``: ok, or the reason the example cannot be used for training."""
    status = (
        F.when(~null_as_false(F.col("source_set").isin(TRAIN, EVAL)), "unknown_set")
        .when(F.col("input_text").isNull(), "no_input")
        .when(~F.col("usable"), "unusable_output")
        .otherwise(OK)
    )
    updated_columns = {
        "instruction": F.coalesce("instruction", F.lit(instruction)),
        "status": status,
    }
    return (
        parse_targets(examples)
        .withColumns(updated_columns)
        .select(*examples.columns, "status")
    )


def label_coverage(examples: DataFrame, split_column: str = "source_set") -> DataFrame:
    """Count examples per category in each split. A model cannot learn a category that is ``only_in_eval``."""
    return (
        examples.filter(
            F.col(split_column).isin(TRAIN, EVAL) & F.col("category").isNotNull()
        )
        .groupBy("category")
        .agg(
            *[
                F.count_if(F.col(split_column) == split).alias(f"{split}_count")
                for split in (TRAIN, EVAL)
            ]
        )
        .withColumn("only_in_eval", F.col("train_count") == 0)
    )
