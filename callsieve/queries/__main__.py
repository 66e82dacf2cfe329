"""CLI for the predefined queries: ``python -m callsieve.queries NAME --data FOLDER``."""

from collections.abc import Sequence

from callsieve.command_line import Query, get_public_queries, run_query
from callsieve.queries import (
    cleaning,
    customers,
    duplicates,
    estimates,
    incremental,
    learning,
    outliers,
    publishing,
    quality,
    traffic,
)

QUERY_MODULES = (
    cleaning,
    quality,
    duplicates,
    outliers,
    customers,
    traffic,
    estimates,
    learning,
    incremental,
    publishing,
)


def get_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return get_public_queries(*QUERY_MODULES)


def main(argv: Sequence[str] | None = None) -> None:
    run_query(
        "callsieve.queries",
        get_queries(),
        "the folder that holds raw_calls.parquet",
        argv,
    )


if __name__ == "__main__":
    main()
