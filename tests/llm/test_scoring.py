import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spendscope.llm import queries
from spendscope.llm.ppm import PPMModel
from spendscope.llm.scoring import score_texts
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    make_documents_df,
    preserves_clashing_columns,
    split_words,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_SETTINGS, make_df, settings


class ReferencePPM:
    """Reference implementation of byte-level PPM using escape method C with exclusions."""

    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for text in texts:
            for context, byte in self.events(text):
                for backoff in range(order + 1):
                    self.seen[context[backoff:]][byte] += 1

    def events(self, text):
        data = b"\xfe" * self.order + ascii_lower(text).encode() + b"\xff"
        return [
            (data[index - self.order : index], data[index])
            for index in range(self.order, len(data))
        ]

    def probability(self, context, byte):
        escape_probability, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            counts = {
                symbol: n
                for symbol, n in self.seen[context[backoff:]].items()
                if symbol not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if byte in counts:
                return escape_probability * counts[byte] / total
            escape_probability *= len(counts) / total if counts else 1
            excluded |= set(counts)
        return escape_probability / (256 - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.probability(*event))
            for event, n in Counter(self.events(text)).items()
        )


@pytest.mark.parametrize(
    ("order", "training_size", "broadcast_events", "plans"),
    [
        (4, 60, 10**6, {}),
        (3, 60, 30, {}),
        (2, 60, 0, LARGE_DATA_SETTINGS),
        (4, 0, 10, {}),
    ],
    ids=[
        "all broadcast",
        "some broadcast",
        "all joined and salted",
        "no training text",
    ],
)
def test_ppm_scores_match_reference_for_any_plan(
    spark, order, training_size, broadcast_events, plans
):
    rng = random.Random(order)
    training_texts = [
        None,
        *["".join(rng.choices("aaBc é", k=rng.randint(0, 40))) for _ in range(59)],
    ][:training_size]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices("abCd é", k=rng.randint(0, 40))) for _ in range(40)],
    ]
    docs_df = with_clashing_columns(
        make_df(
            spark,
            [*enumerate(texts), (None, "abc"), (None, "abc"), (1, "")],
            DOCUMENT_SCHEMA,
        )
    )
    with settings(spark, plans):
        model = PPMModel.train(make_documents_df(spark, training_texts), order)
        scored = collect_sorted_by_id(
            score_texts(docs_df, {"ppm": model}, broadcast_events)
        )
    expected = map(
        ReferencePPM(training_texts, order).score,
        ["abc", "abc", *texts[:2], *texts[1:]],
    )
    assert [row["ppm"]["log10_probability"] for row in scored] == pytest.approx(
        list(expected)
    )
    assert preserves_clashing_columns(scored)


def test_probabilities_sum_to_one_for_each_context(spark):
    model = PPMModel.train(make_documents_df(spark, ["abracadabra", "cadmium bra"]))
    contexts = F.lit(
        [int.from_bytes(context) for context in (b"abra", b"xbra", b"zzza", b"????")]
    )
    ngrams_df = spark.range(256).select("id", F.explode(contexts).alias("context"))
    scored_df = model.price(
        ngrams_df.withColumn("key", F.col("context").cast("long") * 256 + F.col("id"))
    )
    totals = (
        scored_df.groupBy("context")
        .agg(F.sum(F.pow(10, "log10_probability")))
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx([1] * 4)


def test_corpus_scores_match_reference_models(spark, corpus):
    docs = collect_sorted_by_id(queries.load(spark, corpus))
    scores = collect_sorted_by_id(queries.language_model_scores(spark, corpus))
    held_out = [zlib.crc32(b"%d" % doc["doc_id"]) % 10 == 0 for doc in docs]
    tokenized_docs = [[*split_words(ascii_lower(doc["text"])), None] for doc in docs]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    for row, tokens, is_held_out in zip(scores, tokenized_docs, held_out, strict=True):
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (
            is_held_out,
            len(tokens),
            total,
        )
        assert row["n_known"] == sum(token in counts for token in tokens)
        probabilities = [
            (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
            for token in tokens
        ]
        assert row["base_score"] == pytest.approx(sum(map(math.log10, probabilities)))
    reference_model = ReferencePPM(
        [doc["text"] for doc, is_held_out in zip(docs, held_out) if not is_held_out],
        order=4,
    )
    assert [row["score"] for row in scores[:100]] == pytest.approx(
        [reference_model.score(doc["text"]) for doc in docs[:100]]
    )
