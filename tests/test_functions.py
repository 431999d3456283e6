import json
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from spendscope.functions.numbers import divide_and_round, floor_fraction
from spendscope.functions.strict_json import json_quote, extract_json_strings
from spendscope.functions.text import contains_any, strip
from spendscope.functions.times import (
    epoch_seconds,
    from_epoch_seconds,
    truncate_to_hour,
    parse_time,
)
from spendscope.schemas import LONG, MONEY, TEXT, make_schema
from tests.support import collect_column_by_key, make_df


def evaluate_expression(spark, texts, expression):
    df = make_df(spark, [(text,) for text in texts], make_schema(text=TEXT))
    return collect_column_by_key(df, "text", expression(F.col("text")))


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2025-1-5 3:15:00",
        "2025-01-05",
        None,
    ]
    invalid += [
        "2025-01-05 03:15:00Z",
        "2025-01-05 03:15:00.5",
        "２０２５-01-05 03:15:00",
    ]
    parsed = evaluate_expression(spark, ["2024-02-29 23:59:59", *invalid], parse_time)
    assert parsed == {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(invalid),
    }


def test_parse_time_supports_optional_leading_zeros(spark):
    parsed = evaluate_expression(
        spark, ["2025-1-5 3:5:0"], lambda text: parse_time(text, zeros_optional=True)
    )
    assert parsed == {"2025-1-5 3:5:0": datetime(2025, 1, 5, 3, 5)}


@pytest.mark.parametrize(
    "text", ["2025-03-09 02:30:07", "2025-11-02 01:30:07", "0001-01-01 00:30:07"]
)
def test_epoch_round_trip_is_unaffected_by_daylight_saving(spark, text):
    def round_trip(column):
        timestamp = from_epoch_seconds(epoch_seconds(parse_time(column)))
        return F.array(timestamp, truncate_to_hour(timestamp)).cast("array<string>")

    assert evaluate_expression(spark, [text], round_trip)[text] == [
        text,
        text[:14] + "00:00",
    ]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    assert list(
        evaluate_expression(spark, ["\u00a0\t a  b\u3000\r\n"], strip).values()
    ) == ["a  b"]


@pytest.mark.parametrize("filler", [0, 100])
def test_contains_any_matches_literally_regardless_of_substring_count(spark, filler):
    substrings = ["A.C", "100%", *[f"unused {index}" for index in range(filler)]]
    actual = evaluate_expression(
        spark,
        ["xa.cx", "abc", "100% x", "100", None],
        lambda text: contains_any(text, substrings),
    )
    assert actual == {
        "xa.cx": True,
        "abc": False,
        "100% x": True,
        "100": False,
        None: False,
    }


def test_divide_and_round_avoids_double_rounding(spark):
    cases = [
        ("0.01", 2),
        ("-0.01", 2),
        ("49999.99", 10**7),
        ("-49999.99", 10**7),
        ("9999999999999999.99", 1),
        ("1", 3),
    ]
    df = make_df(
        spark,
        [(Decimal(total), count) for total, count in cases],
        make_schema(total=MONEY, count=LONG),
    )
    means_df = df.withColumn(
        "mean", divide_and_round(F.col("total"), F.col("count"), MONEY)
    )
    for total, count, mean in means_df.collect():
        assert mean == (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_floor_fraction_avoids_floating_point_error():
    assert [
        floor_fraction(180, 0.35),
        floor_fraction(500, 0.85),
        floor_fraction(1, 0.85),
    ] == [63, 425, 0]
    with pytest.raises(ValueError, match="between 0 and 1"):
        floor_fraction(10, 1.5)


def test_json_quote_matches_standard_library(spark):
    texts = [
        "plain & simple/",
        "",
        'a "b" \\',
        "\n\t\r\b\f\x00\x1f\x7f",
        "Büro €",
        "😀",
        "$1",
    ]
    assert evaluate_expression(spark, texts, json_quote) == {
        text: json.dumps(text) for text in texts
    }


def test_strict_json_matches_standard_library_on_fuzzed_documents(spark):
    # Synthetic test data: seed documents, plus variants with a few characters inserted, replaced or deleted.
    rng = random.Random(3)
    texts = {
        '{"a": "x", "b": "y\\n\\u00e9"}',
        '{"a": "first", "b": [1, {"a": "inner"}], "a": "last"}',
        '{"c": {"d": 1, "d": 2}, "a": 1.5e3, "b": null}',
        '{"a": {"d": 1, "d": 2}, "b": "y"}',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x"}]',
        '{"a": NaN}',
    }
    for text in sorted(texts) * 500:
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *"{}[]\",:\\' \t0x"])
                + text[offset + rng.randrange(2) :]
            )
        texts.add(text)

    def parse_with_stdlib(text):
        try:
            document = json.loads(text, parse_constant=int)
        except ValueError:
            return None
        if isinstance(document, dict):
            return [
                value if isinstance(value := document.get(key), str) else None
                for key in "ab"
            ]
        return None

    actual = evaluate_expression(
        spark, texts, lambda text: extract_json_strings(text, {"a": None, "b": None})
    )
    assert {
        text: actual[text] for text in texts if actual[text] != parse_with_stdlib(text)
    } == {}
