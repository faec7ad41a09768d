"""The frequent-items job: from a stream of raw lines to the frequent ones among its first n items."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from outskirts.arguments import ArgumentError, Share, validate_count, validate_path
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.operators.comparison import list_estimates
from outskirts.operators.sticky import ErrorBounds
from outskirts.sources.results import publish
from outskirts.sources.scratch import new_scratch_path
from outskirts.sources.streams import (
    count_replay_batches,
    read_item_lines,
    replay_in_order,
)
from outskirts.sources.tables import SCHEMAS
from outskirts.streaming.comparison import MethodComparison

SOURCE_FORMATS = ("table", "parquet", "text", "socket")


def run_frequent_items_job(
    spark: SparkSession,
    n: int,
    phi: Share,
    epsilon: Share,
    delta: Share,
    source: str,
    *,
    source_format: str = "table",
    output: str | None = None,
    strict: bool = False,
    follow: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Consume the first `n` items of a stream, then print and return each method's frequent items.

    `source` is a stored 'table' of lines to replay in `seq` order, or a live source as in `read_item_lines`.
    Sockets, and directories with `follow`, are read until `n` items arrive; otherwise a shorter stream is
    reported as is. Restarting with the same `output` directory resumes the job.
    """
    validate_count("n", n, 1)
    error_bounds = ErrorBounds(phi, epsilon, delta)
    validate_path("source", source)
    if source_format not in SOURCE_FORMATS:
        raise ArgumentError(
            f"the source format must be one of {SOURCE_FORMATS}, not {source_format!r}"
        )
    output = output or new_scratch_path(spark, "frequent-items-job")

    job = MethodComparison(spark, output, n, error_bounds, strict, seed)
    if source_format == "table":
        lines = (
            spark.read.schema(SCHEMAS["item_lines"])
            .parquet(source)
            .select("seq", "line")
        )
        job.run_steps(
            replay_in_order(
                lines, f"{output}/replay", count_replay_batches(spark, source)
            )
        )
    else:
        job.run(
            read_item_lines(spark, source, source_format),
            follow or source_format == "socket",
        )

    method_results = publish(job.methods(), f"{output}/report")
    print(f"{source} n={n} phi={phi} epsilon={epsilon} delta={delta}")
    print(f"Items read: {job.n_taken}")
    print(f"Bad lines set aside: {job.n_bad}")
    print(*_format_report(sorted(method_results.collect())), sep="\n")
    return list_estimates(method_results)


def _format_report(method_results: Sequence[Row]) -> Iterator[str]:
    for result in method_results:
        yield f"Method {result.method}: holds {result.structure_size}, reports {len(result.estimates)}"
        yield from (
            f"  {estimate.item} {estimate.sign}" for estimate in result.estimates
        )
