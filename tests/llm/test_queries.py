"""Tests for the built-in corpus queries: empty input tables and recovery from executor loss."""

import pytest

from outskirts.llm import queries, queries_sql
from outskirts.llm.tables import SCHEMAS
from outskirts.sources.scratch import run_concurrently
from outskirts.sources.tables import table_path
from tests.llm.corpus import collect_sorted, run_sql, table
from tests.test_execution import _simulate_executor_loss

QUERIES = (
    queries.quality_scores,
    queries.document_licenses,
    queries.nearest_embeddings,
    queries.quality_verdicts,
    queries.near_duplicate_components,
    queries.source_mix,
    queries.token_round_trip,
    queries.document_shards,
)


def test_empty_tables_return_no_rows(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        table(spark, [], schema).write.parquet(table_path(tmp_path, name))
    count_tasks = [
        lambda query=query: query(spark, str(tmp_path)).toArrow().num_rows
        for query in QUERIES
    ]
    assert run_concurrently(spark, *count_tasks) == [0] * len(QUERIES)


def test_near_duplicate_components_recover_from_executor_loss(spark, data_dir):
    with _simulate_executor_loss(spark):
        actual = collect_sorted(queries.near_duplicate_components(spark, data_dir))
    assert actual == run_sql(queries_sql.NEAR_DUPLICATE_COMPONENTS, data_dir)


@pytest.mark.parametrize("query", [queries.source_mix, queries.document_shards])
def test_results_are_deterministic_under_executor_loss(spark, data_dir, query):
    with _simulate_executor_loss(spark):
        actual = collect_sorted(query(spark, data_dir))
    assert actual == collect_sorted(query(spark, data_dir))
