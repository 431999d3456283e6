"""Chat template formatting for language model training and inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.text import format_template

# Chat template: supported roles, turn format, and the suffixes for inference and training.
ROLES = ("system", "user", "assistant")
TURN_TEMPLATE = "<|{role}|>\n{text}<|end|>\n"
GENERATION_PROMPT = "<|assistant|>\n"
END_OF_TEXT = "<|endoftext|>"

# Templates for rendering an instruction example in the chat format.
QUESTION_TEMPLATE = "{instruction}\nContext: {input_text}"
ANSWER_TEMPLATE = "{output_text}<|end|>"


def format_inference_prompt(examples: DataFrame) -> DataFrame:
    """Add ``prompt_text``, which ends with the generation prompt and is null if any required field is null."""
    return examples.withColumn("prompt_text", _build_prompt())


def format_training_text(examples: DataFrame) -> DataFrame:
    """Add ``training_text``, the prompt followed by the target response."""
    return examples.withColumn(
        "training_text",
        F.concat(
            _build_prompt(),
            format_template(ANSWER_TEMPLATE, output_text=F.col("output_text")),
        ),
    )


def render_chat(turns: DataFrame) -> DataFrame:
    """Render each conversation both as ``training_text`` and as ``prompt_text`` for the next reply.

    Turns with an unsupported role or null text are dropped. Each conversation is collected into a single value,
    so it must fit in one row. Duplicate turns are counted before the shuffle and expanded only when rendered.
    """
    text = F.when(F.col("role").isin(*ROLES), F.col("text"))
    turn_counts = turns.groupBy("conv_id", "turn", "role", text.alias("text")).count()
    is_valid = F.col("text").isNotNull()
    sortable_turn = F.struct(
        F.col("turn").isNull().alias("is_last"), "turn", "role", "text", "count"
    )
    conversations = turn_counts.groupBy("conv_id").agg(
        F.sum(F.when(is_valid, F.col("count")).otherwise(0)).alias("turn_count"),
        F.sort_array(F.collect_list(F.when(is_valid, sortable_turn))).alias("turns"),
    )

    def render_turn(turn: Column) -> Column:
        return F.repeat(
            format_template(TURN_TEMPLATE, role=turn["role"], text=turn["text"]),
            turn["count"].cast("int"),
        )

    return conversations.withColumn(
        "body", F.array_join(F.transform("turns", render_turn), "")
    ).select(
        "conv_id",
        "turn_count",
        F.concat("body", F.lit(END_OF_TEXT)).alias("training_text"),
        F.concat("body", F.lit(GENERATION_PROMPT)).alias("prompt_text"),
    )


def _build_prompt() -> Column:
    question = format_template(
        QUESTION_TEMPLATE,
        instruction=F.col("instruction"),
        input_text=F.col("input_text"),
    )
    return F.concat(
        format_template(TURN_TEMPLATE, role="user", text=question),
        F.lit(GENERATION_PROMPT),
    )
