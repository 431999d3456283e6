"""Strict JSON parsing and encoding in the JVM.

Spark's JSON functions are lenient: they accept single quotes, ignore content after the first value
and coerce numbers to strings. Invoices and model replies need stricter validation.
"""

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from spendscope.functions.evaluation import let
from spendscope.functions.text import format_template
from spendscope.schemas import FLAG, make_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Random, so that input cannot spoof the sentinel that ends the wrapper array.
_END_SENTINEL = f"end_{uuid.uuid4().hex[:12]}"

# JSON's two-character escape sequences, and the ASCII characters that need no escaping.
_SHORT_ESCAPES = {
    '"': '\\"',
    "\\": "\\\\",
    "\b": "\\b",
    "\f": "\\f",
    "\n": "\\n",
    "\r": "\\r",
    "\t": "\\t",
}
_PLAIN_ASCII_PATTERN = r"\A[ !#-\[\]-~]*\z"

_JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_UNESCAPED_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'


def extract_json_values(text: Column, keys: Sequence[str]) -> Column:
    """Return the values of top-level ``keys`` as a variant array, or null unless the text is exactly one JSON object.

    A missing key yields SQL null and a JSON null yields a variant null. For duplicate keys, the last value is used.
    """
    # The text is a single complete value if and only if the sentinel is parsed immediately after it.
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))

    def build_schema(field_names: Sequence[str]) -> ArrayType:
        return ArrayType(
            make_schema(
                **dict.fromkeys(field_names, VariantType()), **{_END_SENTINEL: FLAG}
            )
        )

    def extract_values(parsed: Column) -> Column:
        document = F.get(parsed, 0)
        return F.when(
            document.isNotNull() & F.get(parsed, 1)[_END_SENTINEL],
            F.array(*[document[key] for key in keys]),
        )

    # try_parse_json is faster but rejects duplicate keys. The from_json fallback accepts them but drops
    # values it cannot parse, so it first needs a validation pass that extracts no values.
    fast_parsed = F.try_parse_json(wrapped).try_cast(build_schema(keys))
    is_well_formed = F.from_json(
        wrapped, build_schema([]), _STRICT_JSON_OPTIONS
    ).isNotNull()
    return let(
        F.coalesce(
            fast_parsed,
            F.when(
                is_well_formed,
                F.from_json(wrapped, build_schema(keys), _STRICT_JSON_OPTIONS),
            ),
        ),
        extract_values,
    )


def extract_json_strings(text: Column, defaults: Mapping[str, str | None]) -> Column:
    """Like ``extract_json_values``, but return strings. Missing keys yield their default and non-strings yield null."""

    def to_strings(values: Column) -> Column:
        fields = [
            (values[index], default) for index, default in enumerate(defaults.values())
        ]
        return F.when(
            values.isNotNull(),
            F.array(
                *[
                    default_if_absent(v, variant_as_string(v), default)
                    for v, default in fields
                ]
            ),
        )

    # Fast path: nearly all inputs have exactly these keys, in this order and without escapes, so skip the parser.
    fields_pattern = ",".join(
        rf'{_JSON_WHITESPACE_PATTERN}"{re.escape(key)}":{_JSON_WHITESPACE_PATTERN}{_UNESCAPED_STRING_PATTERN}'
        for key in defaults
    )
    fast_path_values = [
        F.substring_index(F.substring_index(text, '"', 4 * n + 4), '"', -1)
        for n in range(len(defaults))
    ]
    use_fast_path = text.rlike(rf"\A\{{{fields_pattern}\}}\z")
    return F.when(use_fast_path, F.array(*fast_path_values)).otherwise(
        let(extract_json_values(text, list(defaults)), to_strings)
    )


def variant_as_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def default_if_absent(value: Column, converted: Column, default: object) -> Column:
    """Return ``default`` if the key is absent, otherwise ``converted``. A JSON null counts as present."""
    return F.when(value.isNull(), F.lit(default)).otherwise(converted)


def json_quote(text: Column) -> Column:
    """Encode the text as an ASCII JSON string, using lowercase ``\\u`` escapes for non-ASCII characters."""
    short_escapes = F.create_map(
        *[F.lit(item) for pair in _SHORT_ESCAPES.items() for item in pair]
    )

    def escape(character: Column) -> Column:
        code_units = F.lower(F.hex(F.encode(character, "UTF-16BE")))
        return F.when(character.rlike(_PLAIN_ASCII_PATTERN), character).otherwise(
            F.coalesce(
                short_escapes[character],
                F.regexp_replace(code_units, "(.{4})", r"\\u$1"),
            )
        )

    escaped = F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("(?s)."), 0), escape), ""
    )
    return format_template(
        '"{body}"',
        body=F.when(text.rlike(_PLAIN_ASCII_PATTERN), text).otherwise(escaped),
    )
