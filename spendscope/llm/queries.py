"""Queries that run each corpus operator on the tables in a data directory, replacing long texts with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import quality
from spendscope.llm.decontamination import decontaminate
from spendscope.llm.jaccard import JaccardJoin
from spendscope.llm.language_id import identify_languages, train_language_model
from spendscope.llm.licenses import scan_licenses
from spendscope.llm.line_dedup import remove_shared_lines
from spendscope.llm.packing import pack_pieces
from spendscope.llm.ppm import PPMModel
from spendscope.llm.scoring import UnigramModel, score_texts
from spendscope.llm.substring_dedup import remove_repeated_spans
from spendscope.llm.tokenizing import tokenize_into_pieces, tokenizer_path
from spendscope.sources.tables import repartition_if_small, get_table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, comma-separated, and the containment score of its best match."""
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_max("matches.containment").alias("containment"),
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, keeping the first; return per-document word counts and a digest of the kept words."""
    single_spaced = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    kept_digest = _digest(F.trim(single_spaced)).alias("kept_sha256")
    return remove_repeated_spans(_load_documents(spark, data_dir), 20).select(
        "doc_id", "n_words", "n_removed", kept_digest
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a digest of the kept lines."""
    cleaned_df = remove_shared_lines(
        _load_documents(spark, data_dir), min_documents=10, min_chars=1
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", _digest(cleaned_df.text).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token IDs."""
    docs = _load_documents(spark, data_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    checksummed_df = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksummed_df, SEQUENCE_TOKENS)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share of the text, holding out 25% of documents from training."""
    docs = _load_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(2, folds=4)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~docs.held_out))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, robust distance within its language and source, and quality flags."""
    stats_df = quality.with_text_stats(
        _load_documents(spark, data_dir, "lang", "source")
    ).drop("text")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.evaluate_quality(stats_df).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose three-word shingles have at least 90% Jaccard similarity."""
    return JaccardJoin(
        _load_documents(spark, data_dir), shingle_words=3, threshold=0.9
    ).components()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and add a digest of the matched item IDs."""
    return decontaminate(
        _load_documents(spark, data_dir),
        load(spark, data_dir, "benchmark"),
        window_words=10,
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and PPM log10 probabilities, holding out 10% of documents from training."""
    docs = _load_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(0, folds=10)
    )
    train_df = docs.filter(~docs.held_out)
    unigram_model = UnigramModel.train(train_df)
    return score_texts(
        docs, {"words": unigram_model, "bytes": PPMModel.train(train_df)}
    ).select(
        "doc_id",
        "held_out",
        F.col("words.n_events").alias("n_tokens"),
        "words.n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        F.col("words.log10_probability").alias("base_score"),
        F.col("bytes.log10_probability").alias("score"),
        (
            -F.log2(F.lit(10))
            * F.col("bytes.log10_probability")
            / F.col("bytes.n_events")
        ).alias("bits_per_byte"),
    )


def _load_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_if_small(
        load(spark, data_dir).select("doc_id", "text", *extra_cols), "doc_id"
    )


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold
