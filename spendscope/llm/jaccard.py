"""Exact Jaccard self-join on word shingles, using prefix filters with multiple global orderings (Rong et al., TKDE 2013).

Documents with identical shingle sets form an equivalence class, and only the one with the smallest ID is joined.
Candidate pairs must share a prefix token under the first ordering and pass the positional filter. Their prefixes must
also overlap under every other ordering. Only pairs that pass all filters are verified against their actual words.
"""

from fractions import Fraction
from functools import cached_property, lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import BINARY, Columns, map_slices
from spendscope.llm.identity import find_duplicate_ids
from spendscope.llm.shingles import profile_documents, shingle_set
from spendscope.plans.components import connected_components
from spendscope.plans.joins import Lookup, join_lookup, salted_join
from spendscope.plans.storage import materialize
from spendscope.schemas import LONG, make_schema

# Documents sharing a token are compared in blocks of about this size, to spread skewed tokens across tasks.
BLOCK_DOCUMENTS = 256

SIMILAR_PAIR_SCHEMA = make_schema(a=LONG, b=LONG, n_shared=LONG, n_union=LONG)


class JaccardJoin:
    """Finds documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is a single
    shingle. A text that is null or has no words has no shingles and matches nothing, not even another such text. Rows
    with a null ``doc_id`` are ignored. Rows that share a ``doc_id`` are deduplicated, keeping the maximum text.
    ``orders`` and ``block_documents`` affect only the plan, not the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        orders: int = 3,
        block_documents: int = BLOCK_DOCUMENTS,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1 or orders < 2:
            raise ValueError(
                "Expected 0 < threshold <= 1, shingle_words >= 1 and orders >= 2"
            )
        self._width = shingle_words
        self._block_documents = block_documents
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._docs = _deduplicate_by_id(
            docs.select(F.col("doc_id").cast(LONG), "text").dropna(subset="doc_id")
        )
        self._profiles = materialize(
            profile_documents(self._docs, shingle_words, self._threshold, orders)
        )

        digest = F.when(F.col("n_shingles") > 0, F.col("digest"))
        doc_digests = self._profiles.select(
            "doc_id", "n_shingles", digest.alias("group")
        )
        self.classes = materialize(_with_min_doc_id(doc_digests, "class_id"))
        self._postings = materialize(self._shared_postings())

    def links(self) -> DataFrame:
        """Return all pairs of similar classes as ``SIMILAR_PAIR_SCHEMA`` rows, with ``a`` < ``b``.

        The ``classes`` table maps each document to its ``class_id``. A cluster of n near-duplicates produces up to
        O(n^2) pairs, so use ``components`` if only the clusters are needed.
        """
        return self._links

    def link_counts(self) -> DataFrame:
        """Return ``classes`` with ``n_links``, the number of other documents similar to each document.

        Exact duplicates are counted from class sizes, so they are never expanded into pairs.
        """
        class_sizes = materialize(self.classes.groupBy("class_id").count())
        symmetric_pairs = self._links.select("a", "b").union(
            self._links.select("b", "a")
        )
        neighbor_sizes = join_lookup(
            symmetric_pairs, class_sizes.toDF("b", "count"), ["b"]
        ).select("a", "count")
        counts = (
            class_sizes.union(neighbor_sizes)
            .groupBy("class_id")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        return join_lookup(
            self.classes, counts.filter(F.col("n_links") > 0), ["class_id"], "left"
        ).fillna(0, "n_links")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in each document's connected component.

        Pairs that cannot change a component are skipped. The documents for each token are first compared with a single
        pivot. Only those outside the token's largest component are then compared with its other documents.
        """
        pivot_pairs = self._postings.filter(
            self._could_link("own", "pivot")
            & (F.col("doc_id") != F.col("pivot.doc_id"))
        )
        pivot_labels = Lookup(
            connected_components(
                self._verified(_distinct_id_pairs(pivot_pairs, "own", "pivot"))
            ),
            ["node"],
        )

        postings = self._postings.drop("pivot").withColumn("side", F.col("doc_id"))
        postings = materialize(_relabel(postings, pivot_labels, "side"))
        by_token = postings.groupBy("token", "side").count().groupBy("token")
        token_stats = by_token.agg(
            F.max(F.struct("count", "side"))["side"].alias("largest"),
            F.count("*").alias("sides"),
        )
        unresolved = materialize(
            salted_join(postings, token_stats.filter(F.col("sides") > 1), ["token"])
        )
        cross_edges = self._verified(
            self._pairs(
                unresolved.filter(F.col("side") != F.col("largest")), unresolved
            )
        )
        merged_labels = Lookup(
            connected_components(_relabel(cross_edges, pivot_labels, "a", "b")),
            ["node"],
        )

        grouped = self.classes.withColumnRenamed("class_id", "group")
        grouped = _relabel(
            _relabel(grouped, pivot_labels, "group"), merged_labels, "group"
        )
        return _with_min_doc_id(grouped, "component_id")

    @cached_property
    def _links(self) -> DataFrame:
        postings = self._postings.withColumn("side", F.col("doc_id"))
        return self._verified(self._pairs(postings, postings))

    def _shared_postings(self) -> DataFrame:
        """Return the postings for prefix tokens that occur in more than one class.

        A token's ``pivot`` is the document where it occurs earliest, so the one with the fewest shingles before it.
        """
        duplicates = self.classes.filter(F.col("doc_id") != F.col("class_id")).select(
            "doc_id"
        )
        representatives = join_lookup(
            self._profiles, duplicates, ["doc_id"], "left_anti"
        )
        postings = representatives.select(
            "doc_id", "n_shingles", F.posexplode("prefix").alias("position", "token")
        )
        doc_counts = (
            postings.groupBy("token")
            .agg(F.count("*").alias("documents"))
            .filter(F.col("documents") > 1)
        )
        posting = F.struct("position", "doc_id", "n_shingles").alias("own")
        shared = materialize(
            salted_join(postings, doc_counts, ["token"]).select(
                "token", "documents", "doc_id", posting
            )
        )
        return salted_join(
            shared, shared.groupBy("token").agg(F.min("own").alias("pivot")), ["token"]
        )

    def _could_link(self, left: str, right: str) -> Column:
        """Build the positional filter: whether two sets can reach the threshold if this is their first shared token."""
        left = F.col(left)
        right = F.col(right)
        threshold = self._threshold
        max_overlap = F.least(
            left.n_shingles - left.position, right.n_shingles - right.position
        )
        min_union = left.n_shingles + right.n_shingles - max_overlap
        return threshold.denominator * max_overlap >= threshold.numerator * min_union

    def _pairs(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Return candidate pairs of probes and postings that share a token and have different ``side`` values."""
        n_blocks = F.ceil(F.col("documents") / self._block_documents)
        left = probes.select(
            "token",
            F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"),
            "own",
            "side",
        )
        right = postings.select(
            "token", F.pmod(F.xxhash64("doc_id"), n_blocks), "own", "side"
        )
        joined = left.join(
            right.toDF("token", "block", "other", "other_side"), ["token", "block"]
        )
        sides_differ = F.col("side") != F.col("other_side")
        return _distinct_id_pairs(
            joined.filter(sides_differ & self._could_link("own", "other")),
            "own",
            "other",
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that pass the remaining orderings' prefix filters and the exact Jaccard check."""
        with_prefixes = _join_pair_values(
            candidates, self._profiles.select("doc_id", "other_prefixes")
        )
        all_overlap = F.array_min(F.zip_with("of_a", "of_b", F.arrays_overlap))
        texts = self._docs.select("doc_id", F.coalesce("text", F.lit("")).cast(BINARY))
        pairs = _join_pair_values(
            with_prefixes.filter(all_overlap).select("a", "b"), texts
        ).withColumnRenamed("of_a", "text")
        overlaps = map_slices(
            pairs, partial(_compute_overlaps, width=self._width), SIMILAR_PAIR_SCHEMA
        )
        is_similar = self._threshold.denominator * F.col(
            "n_shared"
        ) >= self._threshold.numerator * F.col("n_union")
        return materialize(overlaps.filter(is_similar & (F.col("n_shared") > 0)))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the maximum text for each ``doc_id``. Only rows with duplicate IDs are aggregated."""
    duplicate_ids = Lookup(find_duplicate_ids(docs), ["doc_id"])
    if duplicate_ids.table.isEmpty():
        return docs
    deduplicated = (
        duplicate_ids.join_to(docs, "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return duplicate_ids.join_to(docs, "left_anti").union(materialize(deduplicated))


def _with_min_doc_id(docs: DataFrame, output_col: str) -> DataFrame:
    """Replace ``group`` with its smallest ``doc_id``, as ``output_col``. The lookup excludes single-document groups."""
    groups = docs.groupBy("group").agg(
        F.min("doc_id").alias(output_col), F.count("*").alias("members")
    )
    joined = join_lookup(
        docs, groups.filter(F.col("members") > 1).drop("members"), ["group"], "left"
    )
    return joined.select(
        "doc_id", "n_shingles", F.coalesce(output_col, "doc_id").alias(output_col)
    )


def _distinct_id_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    id_cols = (f"{left_col}.doc_id", f"{right_col}.doc_id")
    return df.select(
        F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b")
    ).distinct()


def _relabel(df: DataFrame, components: Lookup, *id_cols: str) -> DataFrame:
    """Replace the IDs in ``id_cols`` with their component IDs, leaving unmatched IDs unchanged."""
    for id_col in id_cols:
        joined = components.join_to(df.withColumn("node", F.col(id_col)), "left")
        df = joined.withColumn(id_col, F.coalesce("component", "node")).drop(
            "node", "component"
        )
    return df


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``of_a`` and ``of_b`` from an (ID, value) table. Only values referenced by a pair are shuffled."""
    pairs = materialize(pairs)
    referenced_ids = pairs.select(
        F.explode(F.array("a", "b")).alias("doc_id")
    ).distinct()
    values = materialize(
        join_lookup(
            values.toDF("doc_id", "value"), referenced_ids, ["doc_id"], "left_semi"
        )
    )
    return salted_join(
        salted_join(pairs, values.toDF("b", "of_b"), ["b"]),
        values.toDF("a", "of_a"),
        ["a"],
    )


def _compute_overlaps(pairs: pa.RecordBatch, width: int) -> Columns:
    # Pairs are sorted by their first document, so a single-entry cache avoids rebuilding its shingle set.
    cached_shingle_set = lru_cache(maxsize=1)(shingle_set)
    n_shared, n_union = [], []
    for text_a, text_b in zip(pairs["text"], pairs["of_b"]):
        shingles_a = cached_shingle_set(text_a.as_py(), width)
        shingles_b = shingle_set(text_b.as_py(), width)
        n_shared.append(len(shingles_a & shingles_b))
        n_union.append(len(shingles_a) + len(shingles_b) - n_shared[-1])
    return {"a": pairs["a"], "b": pairs["b"], "n_shared": n_shared, "n_union": n_union}
