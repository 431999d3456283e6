"""Corpus preparation jobs that read stored documents and write the results, and the CLI that runs them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spendscope import cli
from spendscope.llm import (
    arc,
    decontamination,
    language_id,
    licenses,
    line_dedup,
    packing,
    quality,
    substring_dedup,
)
from spendscope.llm.jaccard import JaccardJoin
from spendscope.llm.ppm import MAX_ORDER, PPMModel
from spendscope.llm.scoring import score_texts
from spendscope.llm.tokenizing import tokenize_into_pieces
from spendscope.sources import files


def scan_licenses(
    spark: SparkSession, docs_path: str, output_path: str, min_containment: float = 0.8
) -> None:
    """Annotate each document with the licenses it declares."""
    licenses.scan_licenses(
        _read_parquet(spark, docs_path), min_containment=min_containment
    ).write.parquet(output_path)


def remove_repeats(
    spark: SparkSession, docs_path: str, output_path: str, min_words: int = 20
) -> None:
    """Remove long word spans that duplicate earlier text in the corpus."""
    substring_dedup.remove_repeated_spans(
        _read_parquet(spark, docs_path), min_words
    ).write.parquet(output_path)


def remove_lines(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    min_documents: int = 10,
    keep_first: bool = False,
) -> None:
    """Remove lines that are duplicated across many documents."""
    deduped_df = line_dedup.remove_shared_lines(
        _read_parquet(spark, docs_path), min_documents, keep_first=keep_first
    )
    deduped_df.write.parquet(output_path)


def pack(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
) -> None:
    """Tokenize documents and pack them into training sequences padded with the end-of-document token."""
    pieces_df = tokenize_into_pieces(
        _read_parquet(spark, docs_path), tokenizer_file, end_id, capacity
    )
    packing.assemble_sequences(
        packing.pack_pieces(pieces_df, capacity), end_id, capacity
    ).write.parquet(output_path)


def identify_languages(
    spark: SparkSession, docs_path: str, output_path: str, labelled_path: str
) -> None:
    """Train a language identifier on a table with text and lang columns, then predict each document's languages."""
    model = language_id.train_language_model(_read_parquet(spark, labelled_path))
    language_id.identify_languages(
        _read_parquet(spark, docs_path), model
    ).write.parquet(output_path)


def decontaminate(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    benchmark_path: str,
    window_words: int = 10,
) -> None:
    """Remove benchmark passages from the documents."""
    docs_df = _read_parquet(spark, docs_path)
    benchmark_df = _read_parquet(spark, benchmark_path)
    decontamination.decontaminate(docs_df, benchmark_df, window_words).write.parquet(
        output_path
    )


def judge_quality(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    by: Sequence[str] = ("lang", "source"),
) -> None:
    """Add text statistics and flag whether to keep each document, based on how typical it is of its group."""
    quality.evaluate_quality(
        quality.with_text_stats(_read_parquet(spark, docs_path)), by
    ).write.parquet(output_path)


def group_near_duplicates(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Map each document ID to the smallest ID in its near-duplicate cluster."""
    JaccardJoin(
        _read_parquet(spark, docs_path), shingle_words, threshold
    ).components().write.parquet(output_path)


def join_similar(
    spark: SparkSession,
    docs_path: str,
    output_dir: str,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Write similarity links between document equivalence classes, plus each document's class and link count."""
    jaccard_join = JaccardJoin(
        _read_parquet(spark, docs_path), shingle_words, threshold
    )
    jaccard_join.links().write.parquet(files.join(output_dir, "links"))
    jaccard_join.link_counts().write.parquet(files.join(output_dir, "documents"))


def convert_arc(
    spark: SparkSession, arc_path: str, warc_dir: str, damage_path: str | None = None
) -> None:
    """Convert legacy ARC files to WARC, deduplicating payloads."""
    arc.convert_arc(spark, arc_path, warc_dir, damage_path=damage_path)


def train_ppm(
    spark: SparkSession, docs_path: str, model_path: str, order: int = MAX_ORDER
) -> None:
    """Train a byte-level PPM model and store its counts."""
    PPMModel.train(_read_parquet(spark, docs_path), order).counts.write.parquet(
        files.join(model_path, f"order={order}")
    )


def score(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    model_path: str,
    order: int = MAX_ORDER,
) -> None:
    """Replace each document's text with its log probability under a stored PPM model."""
    model = PPMModel(
        _read_parquet(spark, files.join(model_path, f"order={order}")), order
    )
    score_texts(_read_parquet(spark, docs_path), {"ppm": model}).write.parquet(
        output_path
    )


JOBS: Sequence[Callable] = (
    scan_licenses,
    remove_repeats,
    remove_lines,
    pack,
    identify_languages,
    decontaminate,
    judge_quality,
    group_near_duplicates,
    join_similar,
    convert_arc,
    train_ppm,
    score,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job specified on the command line."""
    commands = {job.__name__.replace("_", "-"): job for job in JOBS}
    cli.run(
        cli.build_parser(
            commands,
            "spendscope.llm",
            "Preparation of training corpora on Apache Spark.",
        ),
        argv,
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    files.require_path(spark, path, "table")
    return spark.read.parquet(path)
