"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F

from spendscope.schemas import LONG, TEXT, make_schema
from tests.support import make_df

DOCUMENT_SCHEMA = make_schema(doc_id=LONG, text=TEXT)
DOCUMENT_ROW_SCHEMA = make_schema(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
BENCHMARK_SCHEMA = make_schema(item_id=LONG, text=TEXT)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ÀÉ àé İ 😀\xa0x\u2003y",
    "a\x00b \x1c c",
    "x" * 70_000,
]

# Column names that the operators use internally, plus a dotted name that requires quoting.
CLASHING_COLUMNS = "words lines spans hash key group row cut hits point cell partial first origin _salt carried_0 a.b".split()


def make_documents_df(spark, texts, num_partitions=3):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA, num_partitions)


def with_clashing_columns(docs_df):
    return docs_df.select("*", *[F.lit(name).alias(name) for name in CLASHING_COLUMNS])


def preserves_clashing_columns(rows):
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def generate_words(
    seed,
    count,
    syllables=(
        "ta",
        "ren",
        "mi",
        "so",
        "lun",
        "e",
        "kor",
        "pa",
        "di",
        "vo",
        "us",
        "the",
    ),
):
    """Generate a list of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def format_paragraphs(words, words_per_line=25):
    return "\n".join(
        " ".join(words[i : i + words_per_line]) + "."
        for i in range(0, len(words), words_per_line)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def get_ngrams(tokens, width):
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def expand_spans(spans):
    return [
        position for span in spans for position in range(span["start"], span["end"])
    ]


def collect_sorted_by_id(df):
    """Collect rows as dicts, sorted by ``doc_id`` with nulls first."""
    return df.orderBy("doc_id").toArrow().to_pylist()
