"""License detection with built-in Spark functions: MinHash LSH finds candidates and exact containment verifies them.

Each text is split into windows of ``WINDOW`` shingles with 50% overlap, so any run of ``STRIDE`` shingles falls
entirely within one window. Every such run in a template is indexed. A window containing a run has a Jaccard similarity
of at least ``run_length / WINDOW`` to it, and bands are sized to reach the requested collision probability at that bound.

Shingles that appear in no template are excluded from the signatures. They cannot cause a true collision, so excluding
them only raises that probability and avoids MinHash and shuffle costs for windows of ordinary prose.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.functions.evaluation import evaluate_once
from spendscope.llm.frames import PassthroughColumns
from spendscope.llm.license_templates import GAP, TEMPLATES
from spendscope.plans.joins import join_lookup
from spendscope.plans.storage import checkpoint, materialize

SHINGLE_WORDS = 5
STRIDE = 4
WINDOW = 2 * STRIDE
NUM_HASHES = 64


def collision_probability(similarity: float, band_size: int) -> float:
    """Return the probability that two sets with this Jaccard similarity share a band of ``band_size`` hashes."""
    return 1 - (1 - similarity**band_size) ** (NUM_HASHES // band_size)


def rows_per_band(similarity: float, probability: float) -> int:
    """Return the largest (most selective) band size that reaches the collision probability at this similarity."""
    valid_sizes = [
        size
        for size in range(1, NUM_HASHES + 1)
        if collision_probability(similarity, size) >= probability
    ]
    if not valid_sizes:
        raise ValueError(
            f"{NUM_HASHES} hashes cannot promise a collision probability of {probability}"
        )
    return max(valid_sizes)


def scan_licenses(
    docs_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_containment: float = 0.8,
    probability: float = 0.999,
) -> DataFrame:
    """Add ``licenses``, the sorted names of the detected licenses, and ``matches``, the supporting template matches.

    ``templates`` maps each license to its notices. Words are lowercased runs of letters and digits, with "licence"
    normalized to "license". Shingles are five words long and never span a template's ``GAP``; a shorter template or
    part between gaps forms one shingle. A template matches if the text contains at least a ``min_containment`` fraction
    of its distinct shingles. Each match reports ``license``, ``containment``, the template's ``n_shingles`` and
    ``first_word``, the position of the first matching shingle. A match is suppressed by a better one on the same words,
    so BSD-3-Clause is not also reported as BSD-2-Clause, nor "Lesser GPL v3" as "GPL v3".

    Rows with null or empty text or a null ``doc_id`` get empty lists. Rows sharing a ``doc_id`` count as one document.
    """
    band_sizes = [
        rows_per_band(run_length / WINDOW, probability)
        for run_length in range(1, STRIDE + 1)
    ]
    passthrough = PassthroughColumns(docs_df, "doc_id", "text")
    template_shingles_df = _template_shingles(docs_df.sparkSession, templates)
    doc_shingles_df = materialize(
        _find_template_shingles(passthrough.rows, template_shingles_df)
    )

    windows_df = doc_shingles_df.withColumn(
        "window",
        F.explode(
            F.array(*[F.floor(doc_shingles_df.position / STRIDE) - n for n in (0, 1)])
        ),
    )
    window_bands_df = _minhash_signatures(
        windows_df, "doc_id", "width", "window"
    ).select(
        "doc_id",
        F.explode(
            F.concat(*[_lsh_band_keys(F.lit(size)) for size in sorted(set(band_sizes))])
        ).alias("band"),
    )
    candidates_df = join_lookup(
        window_bands_df, _template_bands(template_shingles_df, band_sizes), ["band"]
    )

    matches_df = _verify_candidates(
        candidates_df.select("doc_id", "template").distinct(),
        doc_shingles_df,
        template_shingles_df,
        min_containment,
    )
    scanned_df = join_lookup(
        passthrough.rows,
        _select_best_matches(matches_df, min_containment),
        ["doc_id"],
        "left",
    )
    matches = F.coalesce("matches", F.array())
    return passthrough.restore(
        scanned_df, licenses=F.array_distinct(matches["license"]), matches=matches
    )


def _split_words() -> Column:
    text = F.replace(F.lower("text"), F.lit("licence"), F.lit("license"))
    return evaluate_once(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)).alias(
        "words"
    )


def _explode_shingles(words_df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per shingle of ``width`` words."""
    shingle = F.slice("words", F.col("position") + 1, F.col("width"))
    positions = F.when(
        F.size("words") >= F.col("width"),
        F.sequence(F.lit(0), F.size("words") - F.col("width")),
    )
    exploded_df = words_df.withColumn("position", F.explode(positions))
    return exploded_df.withColumns(
        {"hash": F.xxhash64(shingle), "shingle": F.array_join(shingle, " ")}
    ).drop("words")


def _template_shingles(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    records = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    table = pa.Table.from_pylist(
        records, pa.schema({"license": pa.string(), "text": pa.string()})
    )
    templates_df = spark.createDataFrame(
        table.append_column("template", pa.array(range(len(table)), pa.int32()))
    )
    parts_df = templates_df.select(
        "template", "license", F.posexplode(F.split("text", GAP)).alias("part", "text")
    )
    words_df = parts_df.select("template", "license", "part", _split_words()).filter(
        F.size("words") > 0
    )
    return checkpoint(
        _explode_shingles(
            words_df.withColumn("width", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
        )
    )


def _find_template_shingles(
    docs_df: DataFrame, template_shingles_df: DataFrame
) -> DataFrame:
    """Return every document shingle occurrence whose hash matches a template shingle."""
    widths = sorted(
        row.width for row in template_shingles_df.select("width").distinct().collect()
    )
    words_df = docs_df.select("doc_id", _split_words()).withColumn(
        "width", F.explode(F.lit(widths).cast("array<int>"))
    )
    return join_lookup(
        _explode_shingles(words_df),
        template_shingles_df.select("hash").distinct(),
        ["hash"],
        "left_semi",
    )


def _minhash_signatures(shingles_df: DataFrame, *keys: str) -> DataFrame:
    minhash_sql = ", ".join(
        f"min(xxhash64({seed}, hash))" for seed in range(NUM_HASHES)
    )
    return shingles_df.groupBy(*keys).agg(
        F.expr(f"array({minhash_sql})").alias("signature")
    )


def _lsh_band_keys(band_size: Column) -> Column:
    """Split ``signature`` into bands of ``band_size`` hashes and return a key for each band."""
    starts = F.sequence(F.lit(1), NUM_HASHES - band_size + 1, band_size)
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            band_size, start, F.slice("signature", start, band_size)
        ),
    )


def _template_bands(
    template_shingles_df: DataFrame, band_sizes: Sequence[int]
) -> DataFrame:
    """Compute band keys for every run of shingles between gaps. Runs with fewer distinct shingles use smaller bands."""
    part_keys = ["template", "part"]
    last_run = F.greatest(
        F.max("position").over(Window.partitionBy(*part_keys)) - STRIDE + 1, F.lit(0)
    )
    run_starts = F.sequence(
        F.greatest(template_shingles_df.position - STRIDE + 1, F.lit(0)),
        F.least("position", "last_run"),
    )
    run_shingles_df = template_shingles_df.withColumn("last_run", last_run).withColumn(
        "run", F.explode(run_starts)
    )
    distinct_count = F.size(
        F.collect_set("hash").over(Window.partitionBy(*part_keys, "run"))
    )
    signatures_df = _minhash_signatures(
        run_shingles_df.withColumn(
            "rows", F.element_at(F.lit(band_sizes), distinct_count)
        ),
        *part_keys,
        "run",
        "rows",
    )
    return signatures_df.select(
        "template", F.explode(_lsh_band_keys(F.col("rows"))).alias("band")
    ).distinct()


def _verify_candidates(
    candidates_df: DataFrame,
    doc_shingles_df: DataFrame,
    template_shingles_df: DataFrame,
    min_containment: float,
) -> DataFrame:
    """Keep the candidates that reach ``min_containment``, comparing shingles by exact text."""
    expected_df = template_shingles_df.select(
        "template", "license", "shingle"
    ).distinct()
    expected_df = expected_df.withColumn(
        "n_shingles", F.count("*").over(Window.partitionBy("template"))
    )
    observed_df = doc_shingles_df.groupBy("doc_id", "shingle").agg(
        F.min("position").alias("position"), F.count("*").alias("uses")
    )
    overlap_df = join_lookup(candidates_df, expected_df, ["template"]).join(
        observed_df, ["doc_id", "shingle"]
    )
    matches_df = overlap_df.groupBy("doc_id", "template", "license", "n_shingles").agg(
        (F.count("*") / F.col("n_shingles")).alias("containment"),
        F.min("position").alias("first_word"),
        F.collect_list("shingle").alias("shared"),
        F.min("uses").alias("uses"),
    )
    return matches_df.filter(F.col("containment") >= min_containment)


def _select_best_matches(matches_df: DataFrame, min_overlap: float) -> DataFrame:
    """Collect each document's matches, at most one per template, dropping those superseded by a better match."""

    def pad_phrase(match: Column) -> Column:
        return F.concat(F.lit(" "), match.shared[0], F.lit(" "))

    def subsumes_phrase(other: Column, match: Column) -> Column:
        are_distinct_phrases = (
            (other.n_shingles == 1)
            & (match.n_shingles == 1)
            & (other.shared != match.shared)
        )
        return (
            are_distinct_phrases
            & pad_phrase(other).contains(pad_phrase(match))
            & (other.uses >= match.uses)
        )

    def supersedes(other: Column, match: Column) -> Column:
        ranks_higher = F.array(other.containment, other.n_shingles) > F.array(
            match.containment, match.n_shingles
        )
        overlap = F.size(F.array_intersect(other.shared, match.shared)) / F.size(
            match.shared
        )
        return (ranks_higher & (overlap >= min_overlap)) | subsumes_phrase(other, match)

    match_struct = F.struct(
        "license", "first_word", "containment", "n_shingles", "shared", "uses"
    )
    grouped_df = matches_df.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(match_struct)).alias("all")
    )
    best_matches = F.filter(
        "all", lambda match: ~F.exists("all", lambda other: supersedes(other, match))
    )
    output_matches = F.transform(
        best_matches, lambda match: match.dropFields("shared", "uses")
    )
    return grouped_df.select("doc_id", output_matches.alias("matches"))
