"""Command-line interface for the three report jobs, the point loader and the predefined queries."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import ArgumentError
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.jobs.frequent_report import SOURCE_FORMATS, run_frequent_items_job
from outskirts.jobs.kcenter_report import run_kcenter_job
from outskirts.jobs.loading import load_point_files
from outskirts.jobs.outlier_report import run_outlier_job
from outskirts.plans import centers, grid, inputs, items, outliers, samplers, streams
from outskirts.session import build_session
from outskirts.sources.lines import BadLineError

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (inputs, grid, outliers, centers, items, samplers, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_POINTS_HELP = (
    "a text file, pattern or folder with one x,y per line, or a .parquet table of lines"
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 0 on success, 1 for an invalid line in strict mode, or 2 for an invalid argument."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    try:
        command(spark or build_session(), **options)
    except (ArgumentError, BadLineError) as error:
        print(f"outskirts: {error}", file=sys.stderr)
        return 2 if isinstance(error, ArgumentError) else 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="outskirts", description="Outliers, centers and frequent items."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_job(
        name: str, command: Callable, help_text: str, needs_output: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        sub.set_defaults(command=command)
        sub.add_argument(
            "--output", required=needs_output, help="the folder for the job's tables"
        )
        sub.add_argument(
            "--strict",
            action="store_true",
            help="fail on a bad line instead of setting it aside",
        )
        return sub

    sub = add_job(
        "outliers", run_outlier_job, "count and list the outliers of a set of points"
    )
    sub.add_argument("path", help=_POINTS_HELP)
    sub.add_argument(
        "distance",
        metavar="D",
        type=float,
        help="points within this distance are neighbors",
    )
    sub.add_argument(
        "max_neighbors",
        metavar="M",
        type=int,
        help="the most neighbors that an outlier has",
    )
    sub.add_argument(
        "k", metavar="K", type=int, help="how many outliers and cells to list"
    )
    sub.add_argument(
        "n_partitions", metavar="L", type=int, help="the least number of partitions"
    )

    sub = add_job(
        "kcenter",
        run_kcenter_job,
        "cluster a set of points, and count the outliers at its radius",
    )
    sub.add_argument("path", help=_POINTS_HELP)
    sub.add_argument(
        "max_neighbors",
        metavar="M",
        type=int,
        help="the most neighbors that an outlier has",
    )
    sub.add_argument("k", metavar="K", type=int, help="the number of centers")
    sub.add_argument("n_buckets", metavar="L", type=int, help="the number of buckets")

    sub = add_job(
        "frequent-items",
        run_frequent_items_job,
        "find the frequent ones among a stream's first n items",
    )
    sub.add_argument("n", type=int, help="how many items to read")
    sub.add_argument("phi", help="the share that makes an item frequent")
    sub.add_argument("epsilon", help="the accuracy of sticky sampling")
    sub.add_argument(
        "delta", help="the probability that sticky sampling misses a frequent item"
    )
    sub.add_argument(
        "source", help="a table of lines, a folder that receives files, or host:port"
    )
    sub.add_argument(
        "--format", dest="source_format", choices=SOURCE_FORMATS, default="table"
    )
    sub.add_argument(
        "--follow",
        action="store_true",
        help="wait for more files until n items have come",
    )
    sub.add_argument("--seed", type=int, default=DEFAULT_SEED)

    sub = add_job(
        "load-points",
        load_point_files,
        "load point text files into a table",
        needs_output=True,
    )
    sub.add_argument("path", help=_POINTS_HELP)

    query_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
    sub = subparsers.add_parser(
        "query",
        help="run a ready-made query over a folder of tables",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    sub.set_defaults(command=_run_query)
    sub.add_argument("name", choices=QUERIES, metavar="NAME")
    sub.add_argument("data_dir", help="the folder with the input tables")
    sub.add_argument(
        "parameters",
        nargs="*",
        type=_parameter,
        metavar="KEY=VALUE",
        help="such as d=2.5 m=3",
    )
    sub.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    return parser


def _parameter(text: str) -> tuple[str, object]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    try:
        return key, json.loads(value)
    except json.JSONDecodeError:
        return key, value


def _run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    parameters: Sequence[tuple[str, object]],
    save: str | None,
) -> None:
    query, kwargs = QUERIES[name], dict(parameters)
    allowed_params = inspect.getfullargspec(query).kwonlyargs
    if unknown_params := sorted(set(kwargs) - set(allowed_params)):
        raise ArgumentError(
            f"{name} takes the parameters {allowed_params}, not {unknown_params}"
        )
    result = query(spark, data_dir, **kwargs)
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=False)
