"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated into one equivalence class. A prefix filter prunes classes that
overlap too little with the rest of the corpus to have a match. The remaining classes are grouped by their minimum
token, which similar sets tend to share. `token_groups` then finds the similar pairs (links). Grouping affects only
performance: no pair is ever missed.

Only `doc_id` and `text` are read. Every row is treated as a document, including duplicate rows and duplicate ids. Rows
with no words or a null id never match. The similarity threshold is inclusive.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    floor,
    greatest,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from outskirts.arguments import Share, validate_count, validate_fraction
from outskirts.llm.shingles import prefix_tokens, shingle_set
from outskirts.llm.token_groups import TokenGroups, required_partitions
from outskirts.operators.joins import lookup
from outskirts.sources.scratch import (
    write_with_count,
    write_with_metrics,
    write_scratch,
)

# The prefix filter covers as many tokens as a matching set could lack, plus this fraction of the remaining tokens.
SCREEN_MARGIN = Fraction(1, 10)


class JaccardJoin:
    """Finds pairs of `documents` whose `width`-word shingle sets have a Jaccard similarity of at least `threshold`."""

    def __init__(
        self, documents: DataFrame, threshold: Share = 0.8, width: int = 5
    ) -> None:
        validate_count("width", width, 1)
        self._documents = documents.select("doc_id", "text")
        self._threshold = validate_fraction("threshold", threshold).limit_denominator(
            10**6
        )
        self._width = width

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `class_id` and `component_id` for each input row.

        `class_id` is the smallest id with the same shingle set; `component_id` is the smallest in the connected component.
        """
        return self._labeled().select(
            "doc_id", "n_shingles", *_coalesce_with_doc_id("class_id", "component_id")
        )

    def links(self) -> DataFrame:
        """Return all pairs of similar classes as `class_id`, `other_id` and `similarity`, with `class_id <= other_id`."""
        links = self._groups.links()
        for endpoint in ("node", "other"):
            class_ids = self._linkable.select(
                col("set_id").alias(endpoint),
                col("class_id").alias(f"{endpoint}_class"),
            )
            links = lookup(links, class_ids, [endpoint])
        id_cols = "node_class", "other_class"
        return links.select(
            least(*id_cols).alias("class_id"),
            greatest(*id_cols).alias("other_id"),
            "similarity",
        )

    def _labeled(self) -> DataFrame:
        linked = self._groups.components().join(
            self._linkable.select("set_id", "class_id"), "set_id"
        )
        linked, n_linked = write_with_count(linked)
        component_ids = linked.groupBy("component").agg(
            F.min("class_id").alias("component_id")
        )
        set_components = lookup(
            linked, component_ids, ["component"], table_rows=n_linked
        ).select("set_id", "component_id")
        classes = self._linkable.join(set_components, "set_id", "left")
        labels = classes.select(
            "digest",
            "class_id",
            coalesce("component_id", "class_id").alias("component_id"),
        )
        return lookup(
            self._profiles, labels, ["digest"], "left", where=col("doc_id").isNotNull()
        )

    @cached_property
    def _profiles(self) -> DataFrame:
        profiled = self._documents.select(
            "doc_id", shingle_set("text", self._width, with_tokens=False).alias("set")
        )
        return write_scratch(
            profiled.select("doc_id", "set.n_shingles", "set.digest", "set.min_hash")
        )

    @cached_property
    def _linkable(self) -> DataFrame:
        """Candidate classes that may match another class or contain multiple documents, each with a unique `set_id`."""
        profiles = self._profiles.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        candidates = profiles.join(self._screen(profiles), "doc_id", "semi")
        classes = candidates.groupBy("digest", "n_shingles", "min_hash").agg(
            F.min("doc_id").alias("class_id")
        )
        return write_scratch(
            classes.withColumn("set_id", monotonically_increasing_id())
        )

    def _screen(self, profiles: DataFrame) -> DataFrame:
        """Return the `doc_id` of each document that shares enough prefix tokens with others to possibly have a match.

        A set of size n has at most n - ceil(t * n) tokens that a matching set lacks. If each prefix holds that many of
        the set's lowest tokens plus a margin, the prefixes of two matching sets overlap by at least the smaller margin.
        """
        threshold = self._threshold

        def get_prefix_length(sizes):
            return (
                sizes
                - _ceil_fraction(threshold, sizes)
                + _ceil_fraction(SCREEN_MARGIN, _ceil_fraction(threshold, sizes))
            )

        prefix_token = explode_outer(
            prefix_tokens("text", self._width, get_prefix_length)
        ).alias("token")
        docs_by_token = (
            self._documents.select("doc_id", prefix_token).dropna().groupBy("token")
        )
        singleton_tokens = docs_by_token.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n")
        ).filter(col("n") == 1)
        singleton_counts = singleton_tokens.groupBy("doc_id").agg(
            count("*").alias("n_private")
        )

        size = col("n_shingles")
        min_margin = _ceil_fraction(
            SCREEN_MARGIN, _ceil_fraction(threshold, _ceil_fraction(threshold, size))
        )
        singleton_limits = profiles.groupBy("doc_id").agg(
            (F.sum(get_prefix_length(size)) - F.min(min_margin)).alias("max_private")
        )
        is_candidate = coalesce("n_private", lit(0)) <= col("max_private")
        return (
            singleton_limits.join(singleton_counts, "doc_id", "left")
            .filter(is_candidate)
            .select("doc_id")
        )

    @cached_property
    def _groups(self) -> TokenGroups:
        classes = self._linkable
        partition_counts = classes.groupBy("min_hash").agg(
            required_partitions("n_shingles", classes).alias("n_parts")
        )
        salt = pmod(xxhash64("digest"), coalesce("n_parts", lit(1)))
        group_assignments = lookup(
            classes, partition_counts.filter(col("n_parts") > 1), ["min_hash"], "left"
        ).select(
            col("class_id").alias("doc_id"),
            "set_id",
            "digest",
            xxhash64("min_hash", salt).alias("group_id"),
        )
        sets = lookup(self._documents, group_assignments, ["doc_id"]).withColumn(
            "set", shingle_set("text", self._width)
        )
        # Filter on the digest because rows with the same id may have different shingle sets.
        sets = sets.filter(col("set.digest") == col("digest")).select(
            "set_id", "group_id", "set.tokens"
        )
        return TokenGroups.build(sets, self._threshold)


def drop_near_duplicates(
    documents: DataFrame, threshold: Share = 0.8, width: int = 5
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate cluster, preserving all columns.

    For duplicate ids, the row with the longest text is kept. All rows with a null id are kept.
    """
    components = (
        JaccardJoin(documents, threshold, width)
        .components()
        .filter(col("doc_id").isNotNull())
    )
    id_stats = components.groupBy("doc_id").agg(
        F.max("component_id").alias("head"), count("*").alias("n_rows")
    )
    is_representative = col("head") == col("doc_id")
    affected_ids = id_stats.filter(~is_representative | (col("n_rows") > 1)).select(
        "doc_id", is_representative.alias("is_head")
    )
    affected_ids, metrics = write_with_metrics(
        affected_ids, ids=count("*"), repeated=count_if("is_head")
    )

    rows = documents.select("doc_id", struct("*").alias("row"))
    deduplicated = lookup(
        rows, affected_ids, ["doc_id"], "anti", table_rows=metrics.ids
    )
    if metrics.repeated:
        duplicate_id_rows = lookup(
            rows,
            affected_ids.filter("is_head"),
            ["doc_id"],
            "semi",
            table_rows=metrics.repeated,
        )
        longest_row = max_by("row", struct(length("row.text"), to_json("row")))
        deduplicated = deduplicated.union(
            duplicate_id_rows.groupBy("doc_id").agg(longest_row)
        )
    return deduplicated.select("row.*")


def _ceil_fraction(fraction: Fraction, sizes):
    """Compute `ceil(fraction * sizes)` for an integer column or array."""
    dividend = sizes * fraction.numerator + (fraction.denominator - 1)
    return (
        floor(dividend / fraction.denominator)
        if isinstance(sizes, Column)
        else dividend // fraction.denominator
    )


def _coalesce_with_doc_id(*names: str) -> list[Column]:
    return [coalesce(name, "doc_id").alias(name) for name in names]
