"""Exact set similarity join using a token-group matrix (based on Li, Yu and Koudas, VLDB 2021).

Similar sets are clustered into groups of bounded size, and each group stores the union of its tokens. A query's
overlap with that union is an upper bound on its overlap with any member, so a group is scanned only if the bound
meets the threshold. The token-group matrix is stored sparsely, and most groups are pruned for any given query:

- Prefix filtering: a query looks up only its rarest tokens, the *probes*. For any match, the rarest shared token must
  be one of these (Xiao et al., WWW 2008). Boilerplate tokens are frequent, so they are rarely probes.
- For connected components, a query first searches just one group per probe, which already connects near-duplicate
  clusters of any size. It then searches only groups that contain other components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from outskirts.kernels.graphs import label_components
from outskirts.limits import Limit
from outskirts.llm.arrays import lengths_to_offsets
from outskirts.operators.components import connected_components
from outskirts.operators.joins import lookup
from outskirts.sources.scratch import write_with_count, write_scratch

# Target number of tokens per group or query batch. Each set counts as at least `MIN_LOAD` tokens.
GROUP_TOKENS = Limit("spark.outskirts.groupTokens", 65_536)
MIN_LOAD = 512

_SEARCH = ("token_union", "members", "queries")


def required_partitions(size_col: str, df: DataFrame) -> Column:
    """Return an aggregate expression for the number of groups or batches needed, given the set sizes in `size_col`."""
    return ceil(F.sum(greatest(size_col, lit(MIN_LOAD))) / GROUP_TOKENS.of(df))


def search_group(
    union: np.ndarray,
    members: pa.StructArray,
    queries: pa.StructArray,
    threshold: Fraction,
) -> pa.Table:
    """Return the query (`node`) and group member (`other`) pairs whose Jaccard `similarity` meets `threshold`."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    member_ids, query_ids = (
        sets.field("set_id").to_numpy() for sets in (members, queries)
    )
    member_tokens, query_tokens = (sets.field("tokens") for sets in (members, queries))
    sizes, query_sizes = (
        lists.value_lengths().to_numpy().astype(np.int64)
        for lists in (member_tokens, query_tokens)
    )
    member_starts = lengths_to_offsets(sizes)[:-1]
    query_offsets = lengths_to_offsets(query_sizes)

    flat_query_tokens = query_tokens.flatten().to_numpy()
    query_positions = np.searchsorted(union, flat_query_tokens).clip(max=len(union) - 1)
    is_in_union = union[query_positions] == flat_query_tokens
    max_overlaps = np.minimum(
        np.diff(lengths_to_offsets(is_in_union)[query_offsets]), sizes.max()
    )
    is_candidate = denominator * max_overlaps >= numerator * (
        query_sizes + np.maximum(sizes.min() - max_overlaps, 0)
    )

    overlaps = np.zeros((len(queries), len(members)), np.int64)
    if is_candidate.any():
        member_positions = np.searchsorted(union, member_tokens.flatten().to_numpy())
        for query_index in np.flatnonzero(is_candidate):
            query_slice = slice(
                query_offsets[query_index], query_offsets[query_index + 1]
            )
            is_in_query = np.zeros(len(union), bool)
            is_in_query[query_positions[query_slice][is_in_union[query_slice]]] = True
            overlaps[query_index] = np.add.reduceat(
                is_in_query[member_positions], member_starts, dtype=np.int64
            )

    union_sizes = query_sizes[:, None] + sizes - overlaps
    matches = np.nonzero(
        (denominator * overlaps >= numerator * union_sizes)
        & (query_ids[:, None] != member_ids)
    )
    similarity = overlaps[matches] / union_sizes[matches]
    return pa.table(
        {
            "node": query_ids[matches[0]],
            "other": member_ids[matches[1]],
            "similarity": similarity,
        }
    )


@dataclass(frozen=True)
class TokenGroups:
    """An index of materialized `groups` for similarity search at a fixed `threshold`."""

    groups: DataFrame
    threshold: Fraction

    @classmethod
    def build(cls, sets: DataFrame, threshold: Fraction) -> TokenGroups:
        """Index `sets`, each with a unique `set_id`, non-empty sorted `tokens` and a bounded group's `group_id`."""
        groups = sets.groupBy("group_id").agg(
            collect_set(_set_struct()).alias("members")
        )
        union = sort_array(array_distinct(flatten("members.tokens")))
        return cls(write_scratch(groups.withColumn("token_union", union)), threshold)

    def links(self) -> DataFrame:
        """Return the distinct pairs of similar sets, with `node` < `other`, and their `similarity`."""
        candidates = self._visits_between(
            self._probes.withColumn("component", col("group_id"))
        )
        matches = self._search(
            self._at_home().union(self._away(candidates)), spanning=False
        )
        ordered_ids = least("node", "other").alias("node"), greatest(
            "node", "other"
        ).alias("other")
        return matches.select(*ordered_ids, "similarity").distinct()

    def components(self) -> DataFrame:
        """Label each `set_id` that has a match with its connected `component`, identified by a representative set."""
        hub_probes = self._probes.filter(col("group_id") != col("hub"))
        candidates = hub_probes.select("set_id", "size", col("hub").alias("group_id"))
        edges = self._search(
            self._at_home().union(self._away(candidates)), spanning=True
        )
        initial_components = write_scratch(connected_components(edges))

        probes = lookup(
            self._probes,
            initial_components.withColumnRenamed("node", "set_id"),
            ["set_id"],
            "left",
        )
        candidates = self._visits_between(
            probes.withColumn("component", coalesce("component", "set_id"))
        )
        edges = self._search(self._away(candidates), spanning=True).union(
            initial_components
        )
        return connected_components(edges).withColumnRenamed("node", "set_id")

    def _least_overlap(self, size: Column) -> Column:
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return ceil(size.cast("bigint") * numerator / denominator)

    @cached_property
    def _frontier(self) -> DataFrame:
        """Groups that may have cross-group matches, with the tokens `shared` with other groups, rarest first."""
        matrix = self.groups.select("group_id", explode("token_union").alias("token"))
        frequencies = (
            matrix.groupBy("token")
            .agg(count("*").alias("n_groups"))
            .filter(col("n_groups") > 1)
        )
        sorted_tokens = sort_array(collect_list(struct("n_groups", "token")))["token"]
        shared_tokens = (
            lookup(matrix, frequencies, ["token"])
            .groupBy("group_id")
            .agg(sorted_tokens.alias("shared"))
        )
        min_set_size = array_min(
            transform("members.tokens", lambda tokens: F.size(tokens))
        )
        joined = self.groups.join(shared_tokens, "group_id")
        return write_scratch(
            joined.filter(F.size("shared") >= self._least_overlap(min_set_size))
        )

    @cached_property
    def _probes(self) -> DataFrame:
        """Probes that may match another group: `token`, `set_id`, `group_id`, `size`, `reach` and `hub`.

        `reach` is the maximum size of a matching set, assuming this token is the rarest that the two sets share.
        `hub` is the group of the most representative set with the same probe: the one with the highest `reach`.
        """
        sets = self._frontier.select("group_id", "shared", inline("members"))
        ordered_tokens = array_intersect("shared", "tokens").alias("ordered")
        sets = sets.select(
            "group_id",
            "set_id",
            F.size("tokens").cast("bigint").alias("size"),
            ordered_tokens,
        )
        n_probes = greatest(
            F.size("ordered") - self._least_overlap(col("size")) + 1, lit(0)
        ).cast("int")
        sets = sets.withColumns(
            {"n_shared": F.size("ordered"), "ordered": F.slice("ordered", 1, n_probes)}
        )
        probes = sets.select(
            "*", posexplode_outer("ordered").alias("position", "token")
        )

        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        max_overlap = (col("n_shared") - col("position")).cast("bigint")
        max_match_size = floor(
            max_overlap * (numerator + denominator) / numerator
        ) - col("size")
        probes = probes.select(
            "token", "set_id", "group_id", "size", max_match_size.alias("reach")
        )
        probes = write_scratch(probes.filter(col("token").isNotNull()))

        token_stats = probes.groupBy("token").agg(
            F.max(struct("reach", "group_id"))["group_id"].alias("hub"),
            (F.min("group_id") != F.max("group_id")).alias("spans_groups"),
            *_size_bounds(),
        )
        filtered_probes = lookup(
            probes,
            token_stats.filter("spans_groups"),
            ["token"],
            where=_passes_length_filter(),
        )
        return write_scratch(filtered_probes.select(*probes.columns, "hub"))

    def _visits_between(self, probes: DataFrame) -> DataFrame:
        """Return the candidate (set, group) pairs needed to find all matches across `component` values.

        For each probe, the largest component issues no queries, so its size adds no cost. Sets in the remaining
        components query every group in which a set from a different component has the same probe.
        """
        probes, n_probes = write_with_count(probes)
        component = col("component")
        counts = probes.groupBy("token", "component").count()
        largest = counts.groupBy("token").agg(
            F.max(struct("count", component))["component"].alias("largest")
        )
        queries = lookup(
            probes,
            largest,
            ["token"],
            where=component != col("largest"),
            table_rows=n_probes,
        )

        component_bounds = F.min(component).alias("first_host"), F.max(component).alias(
            "last_host"
        )
        postings = probes.groupBy("token", "group_id").agg(
            *component_bounds, *_size_bounds()
        )
        is_cross_component = (component != col("first_host")) | (
            component != col("last_host")
        )
        candidates = lookup(
            queries.drop("group_id"),
            postings,
            ["token"],
            where=is_cross_component & _passes_length_filter(),
            table_rows=n_probes,
        )
        return candidates.select("set_id", "size", "group_id")

    def _at_home(self) -> DataFrame:
        """Build the search inputs that compare each set with its own group."""
        return (
            self.groups.filter(F.size("members") > 1)
            .select("token_union", "members", "members")
            .toDF(*_SEARCH)
        )

    def _away(self, candidates: DataFrame) -> DataFrame:
        """Build the search inputs for (`set_id`, `group_id`) candidates, replicating hot groups across tasks."""
        candidates, n_pairs = write_with_count(candidates.distinct())
        batch_counts = candidates.groupBy("group_id").agg(
            required_partitions("size", candidates).alias("n_batches")
        )
        salt = pmod(xxhash64("set_id"), "n_batches").alias("batch")
        queries = lookup(
            candidates, batch_counts, ["group_id"], table_rows=n_pairs
        ).select("set_id", "group_id", salt)
        queries = queries.join(self._frontier.select(inline("members")), "set_id")
        query_batches = queries.groupBy("group_id", "batch").agg(
            collect_list(_set_struct()).alias("queries")
        )
        all_salts = explode(sequence(lit(0), col("n_batches") - 1))
        replicated_groups = self._frontier.join(batch_counts, "group_id").withColumn(
            "batch", all_salts
        )
        return query_batches.join(replicated_groups, ["group_id", "batch"]).select(
            *_SEARCH
        )

    def _search(self, search_inputs: DataFrame, spanning: bool) -> DataFrame:
        """Return all matching pairs or, if `spanning`, just enough edges to preserve their connected components."""
        threshold = self.threshold

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = []
                for union, members, queries in zip(*batch.columns):
                    edges = search_group(
                        union.values.to_numpy(),
                        members.values,
                        queries.values,
                        threshold,
                    )
                    results.append(
                        label_components(edges).rename_columns(["node", "other"])
                        if spanning
                        else edges
                    )
                yield from pa.concat_tables(results).combine_chunks().to_batches()

        return search_inputs.mapInArrow(
            search_partition,
            "node bigint, other bigint" + ("" if spanning else ", similarity double"),
        )


def _set_struct() -> Column:
    return struct("set_id", "tokens")


def _size_bounds() -> tuple[Column, Column]:
    return F.min("size").alias("min_size"), F.max("reach").alias("max_reach")


def _passes_length_filter() -> Column:
    """Check whether set sizes allow a probe's set to match any of the sets summarized by `_size_bounds`."""
    return (col("reach") >= col("min_size")) & (col("size") <= col("max_reach"))
