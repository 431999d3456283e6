"""Batch inference over a DataFrame with a user-supplied text model.

A model is a function that maps a list of prompts to a list of replies. It is supplied through a zero-argument
loader, so weights and connections are initialized inside each task instead of being serialized from the driver.
The functions Spark serializes from this module are closures over plain values, so executors do not need this
package installed.
"""

import json
import time
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.operators.examples import LABELS
from spendscope.operators.keywords import DOMAIN_RULES, KeywordRule
from spendscope.schemas import DOUBLE, TEXT, make_schema

TextModel = Callable[[list[str]], Sequence[str | None]]
ModelLoader = Callable[[], TextModel]

BATCH_SIZE = 32

MODEL_CALL_SCHEMA = make_schema(reply=TEXT, error=TEXT, latency_ms=DOUBLE)


def call_model(
    prompt: Column, load_model: ModelLoader, batch_size: int = BATCH_SIZE
) -> Column:
    """Run the model and return a struct of ``reply``, ``error`` (on failure) and ``latency_ms`` averaged per prompt.

    Non-null prompts are sent in batches of up to ``batch_size``. A failed batch is retried one row at a time,
    so a bad prompt affects only its own row. A failure to load the model fails the job.
    """
    columns = MODEL_CALL_SCHEMA.names

    def predict_partition(chunks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model()

        def predict_batch(prompts: Sequence[str]) -> list[tuple]:
            start_time = time.perf_counter()
            try:
                replies, error = list(model(list(prompts))), None
                if len(replies) != len(prompts):
                    raise ValueError(
                        f"{len(replies)} replies to {len(prompts)} prompts"
                    )
                # Validate replies here, since invalid text would fail the whole task during serialization.
                "".join(reply for reply in replies if reply is not None).encode()
            except Exception as exc:
                if len(prompts) > 1:
                    return [
                        result for text in prompts for result in predict_batch([text])
                    ]
                replies, error = [None], ascii(exc)
            latency_ms = (time.perf_counter() - start_time) * 1000 / len(prompts)
            return [(reply, error, latency_ms) for reply in replies]

        for chunk in chunks:
            results = (
                result
                for prompts in batched(chunk.dropna(), batch_size)
                for result in predict_batch(prompts)
            )
            yield pd.DataFrame(
                [
                    (None, None, None) if text is None else next(results)
                    for text in chunk
                ],
                columns=columns,
            )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each struct field accessed.
    return F.pandas_udf(predict_partition, MODEL_CALL_SCHEMA).asNondeterministic()(
        prompt
    )


def make_keyword_stub_loader(
    rules: Sequence[KeywordRule] = DOMAIN_RULES, context_length: int | None = None
) -> ModelLoader:
    """Return a loader for a stub model based on keyword rules, for dry runs without a GPU.

    If ``context_length`` is set, the stub raises on longer prompts, as a real model would.
    """
    keyword_replies = [
        (
            [keyword.lower() for keyword in rule.keywords],
            json.dumps(
                {
                    label: getattr(rule, label)
                    for label in LABELS
                    if getattr(rule, label) is not None
                }
            ),
        )
        for rule in rules
    ]

    def generate_reply(prompt: str) -> str:
        if context_length is not None and len(prompt) > context_length:
            raise ValueError(f"the prompt is longer than {context_length} characters")
        prompt_lower = prompt.lower()
        matches = (
            reply
            for keywords, reply in keyword_replies
            if any(keyword in prompt_lower for keyword in keywords)
        )
        return f"Answer: {next(matches, keyword_replies[-1][1])}"

    return lambda: lambda prompts: [generate_reply(prompt) for prompt in prompts]
