"""String predicates and formatting helpers."""

import operator
from collections.abc import Sequence
from functools import reduce
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A chain of ORs compiles to the fastest code, but a long one makes the plan too deep.
_MAX_CHAINED_PREDICATES = 32


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including the tabs and non-breaking spaces that ``trim`` leaves."""
    # Trimming by a set of characters scans the whole string, so check the first and last bytes beforehand.
    first_is_visible, last_is_visible = (
        F.substring(text.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return F.when(first_is_visible & last_is_visible, text).otherwise(
        F.btrim(text, F.lit(WHITESPACE))
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace. Returns null for null input."""
    return F.ltrim(text, F.lit(WHITESPACE)) == ""


def contains_any(lowercase_text: Column, substrings: Sequence[str]) -> Column:
    """Check whether lowercase text contains any of the literal substrings, ignoring their case. Never returns null."""
    lowercase_substrings = [substring.lower() for substring in substrings]
    if len(lowercase_substrings) > _MAX_CHAINED_PREDICATES:
        return null_as_false(
            F.exists(
                string_array_literal(lowercase_substrings),
                lambda substring: lowercase_text.contains(substring),
            )
        )
    return null_as_false(
        reduce(
            operator.or_,
            map(lowercase_text.contains, lowercase_substrings),
            F.lit(False),
        )
    )


def string_array_literal(values: Sequence[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type even when empty."""
    return F.lit(list(values)).cast("array<string>")


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return F.coalesce(condition, F.lit(False))


def format_template(template: str, **values: Column | str) -> Column:
    """Fill a template's ``{name}`` placeholders from columns or literals. A null value makes the result null."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field_name is not None:
            parts.append(F.lit(values[field_name]))
    return F.concat(*parts)
