"""CLI entry point for the corpus operators: ``python -m callsieve.llm NAME --data FOLDER``."""

from collections.abc import Sequence

from callsieve.command_line import get_public_queries, run_query
from callsieve.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    data_help = "the folder with the tables that the query reads: documents, labels, benchmark, pages or embeddings"
    run_query("callsieve.llm", get_public_queries(queries), data_help, argv)


if __name__ == "__main__":
    main()
