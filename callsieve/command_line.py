"""CLI helpers for running any ``(spark, data_dir)`` query function by name."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from callsieve.session import get_spark_session

Query = Callable[[SparkSession, str], DataFrame]


def get_public_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public query functions defined in the modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def run_query(
    program: str, queries: dict[str, Query], data_help: str, argv: Sequence[str] | None
) -> None:
    """Run the query named in ``argv``, then write the result as Parquet or show the first rows."""
    summaries = (
        f"  {name}\n      {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        program,
        description="Run a ready-made query on a folder of Parquet tables.",
        epilog="\n".join(["queries:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help=data_help)
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    args = parser.parse_args(argv)

    result_df = queries[args.query](get_spark_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
