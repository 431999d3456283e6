"""Run text model inference and parse the free-form replies into labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.evaluation import evaluate_once
from spendscope.functions.strict_json import extract_json_strings
from spendscope.operators.chat import format_inference_prompt
from spendscope.operators.examples import INSTRUCTION
from spendscope.operators.text_models import BATCH_SIZE, ModelLoader, call_model

# Fallback values for labels that are missing from a reply.
DEFAULT_LABELS = {
    "category": "Uncategorized",
    "unspsc_code": "99999900",
    "risk_assessment": "HIGH",
}

# Captures from the first opening brace to the last closing one. The anchor avoids quadratic time on degenerate output.
_JSON_OBJECT_PATTERN = r"(?s)\A[^{]*+(\{.*\})"


def parse_predictions(replies: DataFrame, raw_col: str = "raw_output") -> DataFrame:
    """Parse the JSON object in ``raw_col`` and add the three label columns and ``parse_error``.

    The object may be wrapped in prose. Unless there is exactly one valid object, all labels take their defaults and
    ``parse_error`` is true. A missing key also takes its default, but a non-string value yields null.
    """
    parse_failed = F.col("_answer").isNull()
    labels = {
        name: F.when(parse_failed, default).otherwise(F.get("_answer", index))
        for index, (name, default) in enumerate(DEFAULT_LABELS.items())
    }
    return (
        replies.withColumn(
            "_answer", F.regexp_extract(raw_col, _JSON_OBJECT_PATTERN, 1)
        )
        .withColumn(
            "_answer",
            evaluate_once(extract_json_strings(F.col("_answer"), DEFAULT_LABELS)),
        )
        .withColumns({**labels, "parse_error": parse_failed})
        .drop("_answer")
    )


def generate_replies(
    examples: DataFrame, load_model: ModelLoader, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Prompt a model with each example; add ``prompt_text``, ``raw_output``, ``latency_ms`` and any ``model_error``."""
    call_result = F.col("_call")
    return (
        format_inference_prompt(examples)
        .withColumn("_call", call_model(F.col("prompt_text"), load_model, batch_size))
        .withColumns(
            {
                "raw_output": call_result["reply"],
                "latency_ms": call_result["latency_ms"],
                "model_error": call_result["error"],
            }
        )
        .drop("_call")
    )


def build_inference_examples(
    df: DataFrame, text_col: str = "input_text", instruction: str = INSTRUCTION
) -> DataFrame:
    """Add the instruction to raw descriptions. Null text becomes an empty string, so every row reaches the model."""
    return df.withColumns(
        {
            "instruction": F.lit(instruction),
            "input_text": F.coalesce(text_col, F.lit("")),
        }
    )


def predict_batch(
    examples: DataFrame, load_model: ModelLoader, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Classify each example with a text model, keeping the raw reply, its labels and its latency."""
    return parse_predictions(
        generate_replies(examples, load_model, batch_size).drop("prompt_text")
    )
