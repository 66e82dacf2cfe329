"""Test the properties that keep jobs fast on large, skewed input: few shuffles, pruned scans and balanced tasks."""

import re

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from callsieve import workspace
from callsieve.models.anomalies import anomaly_scores
from callsieve.operators import duplicates, joins, versions
from callsieve.operators.cleaning import clean, valid_records, with_record_hash
from callsieve.operators.customers import customer_totals
from callsieve.operators.layouts import unexpected_values
from callsieve.operators.running import running_totals
from callsieve.operators.versions import latest_versions
from callsieve.plans import lookup
from callsieve.plans.call_versions import CallVersions
from callsieve.plans.stored_detail import (
    PartitionedDetailTable,
    AppendOnlyDetailTable,
    MergedDetailTable,
    ReplaceableDetailTable,
)
from callsieve.plans.summaries import CustomerSessions
from callsieve.queries import estimates, quality
from callsieve.sinks.commits import INSERT, UPSERT, KeyedTable
from callsieve.sources.landing import list_batches, read_batches
from callsieve.sources.tables import create_local_dataframe, read_raw_calls
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    assert_same_rows,
    make_call,
    largest_task_share,
    get_query_plan,
    make_raw_df,
    collect_rows,
    count_shuffles,
    write_files,
)


def test_cleaning_uses_partial_aggregation_one_shuffle_and_no_python_udfs(
    spark, odd_folder
):
    detail_df = clean(read_raw_calls(spark, odd_folder))
    plan = get_query_plan(detail_df)
    assert count_shuffles(detail_df) == 1
    assert "partial_min" in plan and "Python" not in plan


def test_older_versions_are_dropped_before_single_shuffle(spark, odd_folder):
    latest_df = latest_versions(
        with_record_hash(valid_records(read_raw_calls(spark, odd_folder)))
    )
    assert count_shuffles(latest_df) == 1
    assert "row_number(), 1, Partial" in get_query_plan(latest_df)


def test_unused_record_hash_is_pruned_from_plan(spark, odd_folder):
    detail_df = clean(read_raw_calls(spark, odd_folder))
    assert "sha2" in get_query_plan(detail_df)
    assert "sha2" not in get_query_plan(customer_totals(detail_df))


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (quality.records_by_file, "source_file"),
        (estimates.approx_heavy_customers, "customer_id"),
    ],
)
def test_single_column_query_prunes_other_columns(spark, odd_folder, query, column):
    assert re.findall(
        r"ReadSchema: (.*)", get_query_plan(query(spark, str(odd_folder)))
    ) == [f"struct<{column}:string>"]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_is_distributed_across_tasks(spark):
    skewed_df = spark.range(0, 8_000, 1, 8).select(
        "id", (col("id") < 0).alias("key"), lit(1).alias("n")
    )
    lookup_df = spark.range(2).select(
        (col("id") == 0).alias("key"), col("id").alias("entry")
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], spread_by="id")
    assert (
        largest_task_share(joined_df) < 0.3
        and joined_df.where("entry = 1").count() == joined_df.count() == 8_000
    )
    assert (
        largest_task_share(
            running_totals(skewed_df, ["key"], ["id"], ["n"]).where("n_so_far > 0")
        )
        < 0.6
    )


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    detail_table = MergedDetailTable(spark, tmp_path_factory.mktemp("history"))
    detail_table.load(make_raw_df(spark, make_edge_case_rows(1_000, seed=1)))
    return detail_table


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_history_is_pruned_to_matching_keys_without_shuffle(spark, history):
    batch_df = clean(make_raw_df(spark, make_edge_case_rows(100, seed=2)))
    incoming_df, existing_df = lookup.prune_for_join(batch_df, history.table)
    matches = collect_rows(history.read().join(batch_df, "record_hash", "left_semi"))
    assert matches and count_shuffles(existing_df) == 0
    assert_same_rows(collect_rows(existing_df), matches)
    assert_same_rows(collect_rows(incoming_df), collect_rows(batch_df))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_batch_over_key_limit_skips_broadcast_and_keeps_all_matches(
    spark, history, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", 10)
    batch_df = clean(make_raw_df(spark, make_edge_case_rows(100, seed=2)))
    _, existing_df = lookup.prune_for_join(batch_df, history.table)
    assert "Broadcast" not in get_query_plan(existing_df)
    assert (
        history.read()
        .join(batch_df, "record_hash", "left_semi")
        .join(existing_df, "record_hash", "left_anti")
        .isEmpty()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_upsert_totals_does_not_shuffle_or_rewrite_other_keys(spark, tmp_path):
    schema = StructType.fromDDL("key string, total long")
    table = KeyedTable(spark, tmp_path, schema, ["key"])
    other_rows = [(f"other {n}", n) for n in range(500)]
    lookup.upsert_totals(
        table,
        create_local_dataframe(
            spark, [*other_rows, ("a", 1), ("b", None), (None, 3)], schema
        ),
    )
    increments_df = create_local_dataframe(
        spark, [("a", None), ("b", 20), (None, 30), ("new", 40)], schema
    )
    _, existing_df = lookup.prune_for_join(increments_df, table, table.keys)
    assert count_shuffles(existing_df) == 0 and existing_df.count() == 3

    lookup.upsert_totals(table, increments_df)
    assert_same_rows(
        collect_rows(table.read()),
        [*other_rows, ("a", 1), ("b", 20), (None, 33), ("new", 40)],
    )
    changes = dict(
        collect_rows(table.read_write(table.log()[-1].write).select("key", "change"))
    )
    assert changes == {"a": UPSERT, "b": UPSERT, None: UPSERT, "new": INSERT}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_anomaly_scoring_distributes_skewed_customer_across_tasks(spark):
    rows = [
        make_call(call_id=f"K{n}", customer_id=f"A{n % 2 and n}") for n in range(8_000)
    ]
    assert largest_task_share(anomaly_scores(clean(make_raw_df(spark, rows)))) < 0.3


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_file_rows_are_not_shuffled_when_file_table_exceeds_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_FILE_TABLE_BYTES", 300)
    files = {
        f"{n}.csv": "call_id,note\n" + "K1,x\n" * (300 if n else 3_000)
        for n in range(11)
    }
    delivery = read_batches(
        spark, list_batches(spark, write_files(tmp_path, files)), with_cells=True
    )
    values_df = unexpected_values(delivery.headers, delivery.rows)
    assert (
        count_shuffles(values_df) == 0
        and values_df.count() == 6_000
        and largest_task_share(values_df) < 0.15
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "audit",
    [
        duplicates.duplicate_groups,
        duplicates.duplicate_file_pairs,
        duplicates.file_families,
        duplicates.call_id_conflicts,
        duplicates.redelivered_charges,
        versions.superseded_usage,
    ],
)
def test_duplicate_audit_scans_once_and_aggregates_before_first_shuffle(
    spark, odd_folder, monkeypatch, audit
):
    plans, original_store = [], workspace._store
    monkeypatch.setattr(
        workspace,
        "_store",
        lambda df, folder: plans.append(get_query_plan(df))
        or original_store(df, folder),
    )
    plans.append(get_query_plan(audit(read_raw_calls(spark, odd_folder))))
    _, after_scan = "".join(plans).split("raw_calls.parquet")
    assert re.search(r"^\(\d+\) (\w*Aggregate|Exchange)", after_scan, re.MULTILINE)[
        1
    ].endswith("Aggregate")


def make_calls_for_days(*days: str, **fields: str) -> list[dict]:
    return [
        make_call(
            ingestion_date=day,
            call_start=f"{day}T10:00:00",
            source_file=f"{day}.csv",
            **fields,
        )
        for day in days
    ]


def corrupt_partition(folder, day: str) -> None:
    """Corrupt the Parquet files in a date partition so that any read of them fails."""
    files = [file for file in folder.rglob("*.parquet") if f"={day}/" in str(file)]
    assert files
    for file in files:
        file.write_bytes(b"spoilt for the test")


@pytest.mark.parametrize(
    "kind",
    [
        MergedDetailTable,
        AppendOnlyDetailTable,
        ReplaceableDetailTable,
        PartitionedDetailTable,
        CallVersions,
    ],
)
def test_single_day_load_prunes_other_partitions(spark, tmp_path, kind):
    table = kind(spark, tmp_path / "table")
    table.load(make_raw_df(spark, make_calls_for_days("2024-03-01", "2024-03-02")))
    corrupt_partition(tmp_path, "2024-03-01")
    table.load(make_raw_df(spark, make_calls_for_days("2024-03-02", cost_usd="9")))


def test_session_update_reads_only_nearby_date_partitions(spark, tmp_path):
    detail_table = AppendOnlyDetailTable(spark, tmp_path / "ledger")
    sessions = CustomerSessions(spark, tmp_path / "sessions")
    detail_table.load(
        make_raw_df(spark, make_calls_for_days("2024-03-01", "2024-03-05"))
    )
    sessions.catch_up(detail_table)
    corrupt_partition(tmp_path, "2024-03-01")
    detail_table.load(
        make_raw_df(spark, make_calls_for_days("2024-03-05", call_id="K2"))
    )
    sessions.catch_up(detail_table)
    assert collect_rows(sessions.table.read(["2024-03-05"]).select("total_calls")) == [
        (2,)
    ]
