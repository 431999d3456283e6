"""Fingerprints that distinguish different texts sharing a ``doc_id``.

Such texts are ordered by hash. The position of a word or line is its index in its text plus that text's fingerprint
(the ``origin`` column), so a single integer both orders it within the document and identifies its source text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.schemas import LONG

# Exceeds the maximum byte length of a Spark string, so positions never overflow into the next fingerprint.
_POSITIONS_PER_TEXT = 2**31


def find_duplicate_ids(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that appears in more than one row, without reading the text."""
    return (
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )


def with_text_fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``origin``, the top 33 bits of the ``text`` hash. If all IDs are unique, use 0 to minimize shuffle cost."""
    fingerprint = (
        F.lit(0).cast(LONG)
        if find_duplicate_ids(docs).isEmpty()
        else fingerprint_from_position(F.xxhash64("text"))
    )
    return docs.withColumn("origin", fingerprint)


def fingerprint_from_position(position: Column) -> Column:
    """Return the fingerprint of the text that contains ``position``."""
    return position.bitwiseAND(-_POSITIONS_PER_TEXT)
