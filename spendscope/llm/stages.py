"""Pipeline stages that turn raw documents into packed training pieces.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve their
input columns, updating ``n_chars`` where the text changed. The first stage disables Parquet vectored reads for the
session, unless they are explicitly configured.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.decontamination import decontaminate
from spendscope.llm.frames import PassthroughColumns
from spendscope.llm.jaccard import JaccardJoin
from spendscope.llm.line_dedup import remove_shared_lines
from spendscope.llm.packing import pack_pieces
from spendscope.llm.quality import evaluate_quality, with_text_stats
from spendscope.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
    load,
)
from spendscope.llm.tokenizing import tokenize_into_pieces, tokenizer_path
from spendscope.llm.words import WHITESPACE
from spendscope.plans.joins import join_lookup
from spendscope.plans.storage import materialize, short_lived_tables
from spendscope.sources import files
from spendscope.sources.tables import repartition_if_small

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_VECTORED_READS_KEY = "parquet.hadoop.vectored.io.enabled"


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or outliers for their language and source."""
    _disable_vectored_reads(spark)
    passthrough = PassthroughColumns(docs, "text", "lang", "source")
    hashed = _with_digest(passthrough.rows, "text", "lang", "source")
    with short_lived_tables(spark):
        stats = with_text_stats(hashed.select("digest", "text", "lang", "source")).drop(
            "text"
        )
        return passthrough.restore(
            _exclude_rejected(
                hashed, evaluate_quality(stats).filter(~F.col("kept")), "digest"
            )
        )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate lines found in ten or more documents, keeping the first occurrence so that one copy remains.

    A document is dropped only if this removes all its words. Null or empty texts and rows with a null id are kept.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    with short_lived_tables(spark):
        cleaned = remove_shared_lines(
            passthrough.rows, min_documents=10, keep_first=True
        )
    result = cleaned.filter(
        (cleaned.n_dropped == 0) | (F.btrim("text", F.lit(WHITESPACE)) != "")
    )
    if "n_chars" in result.columns:
        result = result.withColumn(
            "n_chars",
            F.when(result.n_dropped > 0, F.length("text")).otherwise(result.n_chars),
        )
    return passthrough.restore(result)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the smallest id in each cluster.

    Texts with no words and rows with a null id are always kept. Rows that share an id are kept or dropped together.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    with short_lived_tables(spark):
        components = JaccardJoin(
            passthrough.rows, shingle_words=5, threshold=0.8
        ).components()
        duplicates = components.filter(components.doc_id != components.component_id)
        return passthrough.restore(
            _exclude_rejected(passthrough.rows, duplicates, "doc_id")
        )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop whole documents that overlap the benchmark in ``data_dir``, as the remaining text may leak the answer."""
    passthrough = PassthroughColumns(docs, "text")
    hashed = _with_digest(passthrough.rows, "text")
    with short_lived_tables(spark):
        checked = decontaminate(
            hashed.select("digest", "text"), load(spark, data_dir, "benchmark")
        )
        return passthrough.restore(
            _exclude_rejected(hashed, checked.filter("contaminated"), "digest")
        )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a training sequence."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids"))


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the stages in order, writing each output to a new directory named after the stage and reading it back."""
    docs = load(spark, data_dir)
    for name, stage in stages:
        path = files.join(output_dir, name)
        stage(spark, repartition_if_small(docs, "doc_id"), data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _disable_vectored_reads(spark: SparkSession) -> None:
    """Disable Parquet vectored reads unless they are explicitly configured.

    They offer little benefit on a single large column, and each reader thread keeps an off-heap copy of it.
    """
    if spark.conf.get(_VECTORED_READS_KEY, None) is None:
        spark.conf.set(_VECTORED_READS_KEY, "false")


def _with_digest(df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``digest`` of the columns a filter depends on, as a join key that works even when ids are missing."""
    return df.withColumn("digest", F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)))


def _exclude_rejected(df: DataFrame, rejected: DataFrame, join_key: str) -> DataFrame:
    return join_lookup(
        df, materialize(rejected.select(join_key).distinct()), [join_key], "left_anti"
    )
