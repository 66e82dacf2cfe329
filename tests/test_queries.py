"""Check that every query with reference SQL matches DuckDB's result for that SQL."""

import inspect

import pytest

from callsieve.queries import (
    cleaning,
    customers,
    duplicates,
    incremental,
    outliers,
    publishing,
    quality,
    traffic,
)
from callsieve.queries.__main__ import main, get_queries
from tests.support import assert_matches_sql, data_folder

QUERIES = [
    pytest.param(function, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (
        cleaning,
        customers,
        duplicates,
        incremental,
        outliers,
        publishing,
        quality,
        traffic,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and hasattr(module, f"{name.upper()}_SQL")
] + [
    pytest.param(
        publishing.export_detail_csv, cleaning.SILVER_DETAIL_SQL, id="export_detail_csv"
    )
]


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_sample_tables(spark, query, sql):
    folder = data_folder("sf0.001")
    assert_matches_sql(query(spark, str(folder)), sql, folder)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_edge_case_tables_with_many_partitions(
    spark, odd_folder, query, sql
):
    assert_matches_sql(query(spark, str(odd_folder)), sql, odd_folder)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_folder, query, sql):
    assert_matches_sql(query(spark, str(empty_folder)), sql, empty_folder)


def test_cli_exposes_every_query_and_writes_result(spark, odd_folder, tmp_path):
    assert {query.id for query in QUERIES} < get_queries().keys()
    main(
        [
            "null_patterns",
            "--data",
            str(odd_folder),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        quality.NULL_PATTERNS_SQL,
        odd_folder,
    )
