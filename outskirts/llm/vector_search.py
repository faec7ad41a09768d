"""Approximate nearest neighbor search by inner product, using multi-index hashing.

All vectors are indexed in shards of bounded size. Shards are hash-partitioned by id so that duplicate embeddings are
spread evenly. Each query block is paired with each shard in a task, which probes the shard's `hamming_index` and
reranks the candidates by exact score. The top results from all shards are then merged.

Vectors have a `vec_id` and an `embedding`. Rows are dropped if the id is null, or if the embedding is null, all zeros
or has a null or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
lexicographically smallest embedding. Score ties go to the smaller id. With no vectors or no queries, the result is
empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from outskirts.arguments import validate_count, validate_fraction
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.limits import Limit
from outskirts.llm.hamming_index import BinaryCoder, ShardSearch, top_k_indices
from outskirts.operators.ranking import top_per_group
from outskirts.sources.scratch import write_scratch

# Maximum number of queries searched against a shard in one block.
BLOCK_QUERIES = Limit("spark.outskirts.blockQueries", 32_768)

# A factory that takes a shard's ids and vectors and returns a search function: (query_id, query, k) -> (ids, scores).
Searcher = Callable[
    [np.ndarray, np.ndarray],
    Callable[[int, np.ndarray, int], tuple[np.ndarray, np.ndarray]],
]


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the `vec_id` and `embedding` of the valid vectors, deduplicated by id."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


class VectorIndex:
    """An index of valid `vectors` in shards of about `shard_rows`, with codes trained on up to `sample_rows` rows."""

    def __init__(
        self,
        vectors: DataFrame,
        shard_rows: int = 32_768,
        sample_rows: int = 5_000,
        seed: int = DEFAULT_SEED,
    ) -> None:
        validate_count("shard_rows", shard_rows, 1)
        validate_count("sample_rows", sample_rows, 1)
        self.vectors = write_scratch(get_valid_vectors(vectors))
        n_vectors, dim = self.vectors.agg(count("*"), F.max(size("embedding"))).first()
        self._n_shards = max(math.ceil(n_vectors / shard_rows), 1)
        self._width = dim or 1
        sample = (
            self.vectors.orderBy(xxhash64(lit(seed), "vec_id"))
            .limit(sample_rows)
            .toArrow()
        )
        self.coder = BinaryCoder.learn(
            _embedding_matrix(sample, self._width) if dim else np.zeros((1, 1)), seed
        )

    def search(self, queries: DataFrame, k: int, recall: float = 0.95) -> DataFrame:
        """Return each query's approximate top `k` neighbors: `query_id`, `rank`, `vec_id` and the exact `score`.

        Self-matches are excluded. `recall` is the target probability of finding each true neighbor. If a query has
        fewer than `k` candidates, all of them are returned.
        """
        target_recall = float(validate_fraction("recall", recall))
        coder = self.coder
        return self._merge(
            queries,
            k,
            lambda ids, vectors: ShardSearch(
                ids, vectors, coder, target_recall
            ).nearest,
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact top `k` neighbors by brute force, with the same schema as `search`."""

        def build_exact_searcher(ids: np.ndarray, vectors: np.ndarray):
            def find_nearest(
                query_id: int, query: np.ndarray, k: int
            ) -> tuple[np.ndarray, np.ndarray]:
                candidate_ids = ids[ids != query_id]
                scores = np.einsum("ij,j->i", vectors, query)[ids != query_id]
                top_indices = top_k_indices(scores, candidate_ids, k)
                return candidate_ids[top_indices], scores[top_indices]

            return find_nearest

        return self._merge(queries, k, build_exact_searcher)

    def measure_recall(self, queries: DataFrame, k: int, recall: float = 0.95) -> float:
        """Return the fraction of exact neighbors that `search` finds (recall@k), or 1 if there are none."""
        approx_df = self.search(queries, k, recall).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        joined_df = self.exact_search(queries, k).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        n_found, n_exact = joined_df.agg(count("found"), count("*")).first()
        return n_found / n_exact if n_exact else 1.0

    def _merge(self, queries: DataFrame, k: int, searcher: Searcher) -> DataFrame:
        validate_count("k", k, 1)
        queries = get_valid_vectors(queries)
        dim = self._width
        spark = queries.sparkSession
        n_cores = spark.sparkContext.defaultParallelism
        n_blocks = math.ceil(
            max(queries.count() / BLOCK_QUERIES.of(spark), n_cores / self._n_shards)
        )
        n_buckets = {"shard": self._n_shards, "block": n_blocks}
        # Tasks are far more expensive than their input size suggests, so set the partition count instead of using AQE.
        n_tasks = max(2 * n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))

        def partition_and_replicate(df: DataFrame, bucket_col: str, replica_col: str):
            df = df.withColumn(
                bucket_col,
                pmod(xxhash64("vec_id"), lit(n_buckets[bucket_col])).cast("int"),
            )
            replica_ids = explode(sequence(lit(0), lit(n_buckets[replica_col] - 1)))
            return (
                df.withColumn(replica_col, replica_ids)
                .repartition(n_tasks, *n_buckets)
                .groupBy(*n_buckets)
            )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            query_ids, results = (
                block["vec_id"].to_pylist() if shard.num_rows else []
            ), []
            if query_ids:
                find_nearest = searcher(
                    shard["vec_id"].to_numpy(), _embedding_matrix(shard, dim)
                )
                results = [
                    find_nearest(query_id, query, k)
                    for query_id, query in zip(query_ids, _embedding_matrix(block, dim))
                ]
            ids = pa.array([ids for ids, _ in results], pa.list_(pa.int64()))
            scores = pa.array([scores for _, scores in results], pa.list_(pa.float64()))
            return pa.table(
                {
                    "query_id": pa.array(query_ids, pa.int64()),
                    "vec_id": ids,
                    "score": scores,
                }
            )

        cogrouped = partition_and_replicate(self.vectors, "shard", "block").cogroup(
            partition_and_replicate(queries, "block", "shard")
        )
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id array<bigint>, score array<double>"
        )
        candidates = candidates.select(
            "query_id", inline(arrays_zip("vec_id", "score"))
        )
        ranked = top_per_group(candidates, k, [desc("score"), "vec_id"], ["query_id"])
        return ranked.select("query_id", col("rank").cast("int"), "vec_id", "score")


def _embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    """Convert the embeddings to a float64 matrix, truncated or zero-padded to `dim` columns."""
    lengths = pc.list_value_length(table["embedding"]).to_numpy()
    has_value = np.arange(max(dim, lengths.max())) < lengths[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = pc.list_flatten(table["embedding"]).to_numpy()
    return np.ascontiguousarray(matrix[:, :dim])
