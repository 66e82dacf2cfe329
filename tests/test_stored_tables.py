"""Test incrementally loaded tables: commits, crash recovery and idempotent loads."""

from collections.abc import Iterable
from datetime import date

import pytest
from pyspark.sql.types import StructType

from callsieve.operators.cleaning import clean
from callsieve.plans.call_versions import CallVersions
from callsieve.plans.maintenance import RetainedDetail, compact, files_per_day
from callsieve.plans.quarantine import QuarantineTable
from callsieve.plans.stored_detail import (
    PartitionedDetailTable,
    AppendOnlyDetailTable,
    MergedDetailTable,
    ReplaceableDetailTable,
)
from callsieve.plans.summaries import CustomerTotals
from callsieve.sinks.commits import DELETE, INSERT, UPSERT, KeyedTable
from callsieve.sources.tables import create_local_dataframe
from tests.odd_tables import make_edge_case_rows
from tests.support import assert_same_rows, make_call, make_raw_df, collect_rows

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, tmp_path / "table [1]", StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
    )


def stop(*_) -> None:
    raise InterruptedError


def commit(
    table: KeyedTable, rows: dict, removed: Iterable = (), change: str = UPSERT
) -> None:
    changes = [(key, value, change) for key, value in rows.items()] + [
        (key, None, DELETE) for key in removed
    ]
    table.commit(
        create_local_dataframe(
            table.spark, changes, f"{KEY_VALUE_SCHEMA}, change string"
        )
    )


def test_deleted_key_can_be_reinserted_in_same_or_later_commit(table):
    commit(table, {"a": 1, "b": 2}, change=INSERT)
    commit(table, {"a": 10, "c": 3}, removed=["a", "b"], change=INSERT)
    commit(table, {"b": 20}, change=INSERT)
    assert_same_rows(collect_rows(table.read()), {"a": 10, "b": 20, "c": 3}.items())


def test_commits_insert_update_and_delete_keys(table):
    assert table.read().count() == 0
    commit(table, {"a": 1, "b": 2, "c": 3, None: 4})
    commit(table, {"a": 10, "d": 5, None: 40}, removed=["a", "b"])
    commit(table, {"b": 20}, removed=["d"])
    assert_same_rows(
        collect_rows(table.read()), {"a": 10, "b": 20, "c": 3, None: 40}.items()
    )
    assert_same_rows(
        collect_rows(table.read(through=1)), {"a": 10, "c": 3, "d": 5, None: 40}.items()
    )


def test_incomplete_commit_is_not_visible_to_readers(table, monkeypatch):
    commit(table, {"a": 1})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "publish", stop)
        commit(table, {"half-written": 2})
    assert collect_rows(table.read()) == [("a", 1)]
    commit(table, {"b": 2})
    assert_same_rows(collect_rows(table.read()), [("a", 1), ("b", 2)])
    assert len(table.superseded_folders()) == 1


def test_snapshots_supersede_older_commit_folders(table):
    table.SNAPSHOT_AFTER_COMMITS = 3
    for i in range(6):
        commit(table, {"latest": i, f"key {i}": i}, removed=[f"key {i - 2}"])
    superseded = table.superseded_folders()
    assert len(superseded) == 4 and table.release(superseded) == []
    assert_same_rows(
        collect_rows(table.read()), [("latest", 5), ("key 4", 4), ("key 5", 5)]
    )


def test_merging_same_batch_again_writes_no_rows(spark, tmp_path):
    detail_table = MergedDetailTable(spark, tmp_path)
    history_df = make_raw_df(spark, make_edge_case_rows(300, seed=2))
    batch_df = make_raw_df(spark, make_edge_case_rows(300, seed=1))
    for raw_df in (history_df, batch_df, batch_df):
        detail_table.load(raw_df)
    assert (
        detail_table.table.read_write(detail_table.table.log()[-1].write).count() == 0
    )
    columns = ["record_hash", "source_file"]
    assert_same_rows(
        collect_rows(detail_table.read().select(*columns)),
        collect_rows(clean(history_df.union(batch_df)).select(*columns)),
    )


def test_records_removed_from_replaced_file_fall_back_to_next_source_file(
    spark, tmp_path
):
    detail_table = ReplaceableDetailTable(spark, tmp_path)
    duplicate_rows = [
        make_call(call_id="shared", source_file=name)
        for name in ("a.csv", "b.csv", "c.csv")
    ]
    detail_table.load(
        make_raw_df(spark, [*duplicate_rows, make_call(call_id="only in a")])
    )
    invalid_df = make_raw_df(spark, [make_call(duration_seconds="-1")])
    for _ in range(2):
        detail_table.load(invalid_df)
        assert collect_rows(detail_table.read().select("call_id", "source_file")) == [
            ("shared", "b.csv")
        ]
    detail_table.load(make_raw_df(spark, duplicate_rows[:1]))
    assert collect_rows(detail_table.read().select("call_id", "source_file")) == [
        ("shared", "a.csv")
    ]


def test_load_writes_only_to_partitions_with_new_records(spark, tmp_path):
    def get_file_mtimes(day: str) -> dict:
        return {
            file: file.stat().st_mtime_ns
            for file in (tmp_path / f"ingestion_date={day}").glob("*.parquet")
        }

    detail_table = PartitionedDetailTable(spark, tmp_path)
    history = [
        make_call(),
        make_call(ingestion_date="2024-03-02"),
        make_call(ingestion_date=None),
    ]
    detail_table.load(make_raw_df(spark, history))
    day1_mtimes = get_file_mtimes("2024-03-01")
    day2_mtimes = get_file_mtimes("2024-03-02")
    inserted_df = detail_table.load(
        make_raw_df(
            spark, [*history, make_call(call_id="K2", ingestion_date="2024-03-02")]
        )
    )
    assert collect_rows(inserted_df.select("call_id", "ingestion_date")) == [
        ("K2", date(2024, 3, 2))
    ]
    assert get_file_mtimes("2024-03-01") == day1_mtimes
    assert day2_mtimes.items() < get_file_mtimes("2024-03-02").items()
    assert detail_table.read().count() == 4


def test_only_newer_valid_version_replaces_call(spark, tmp_path):
    versions = CallVersions(spark, tmp_path)
    updates = [
        ({"ingestion_date": None, "cost_usd": "1"}, 1.0),
        ({"ingestion_date": "2024-03-05", "cost_usd": None}, None),
        ({"ingestion_date": "2024-03-02", "cost_usd": "3"}, None),
        ({"ingestion_date": "2024-03-09", "duration_seconds": "-1"}, None),
        ({"ingestion_date": "2024-03-06", "cost_usd": "5"}, 5.0),
    ]
    for fields, expected_cost in updates:
        versions.load(
            make_raw_df(spark, [make_call(**fields), make_call(call_id=None)])
        )
        assert collect_rows(versions.read().select("cost_usd")) == [(expected_cost,)]


def test_totals_catch_up_after_crash_without_accumulating_rounding_error(
    spark, tmp_path
):
    detail_table = AppendOnlyDetailTable(spark, tmp_path / "ledger")
    totals = CustomerTotals(spark, tmp_path / "totals")
    detail_table.load(
        make_raw_df(
            spark,
            [make_call(cost_usd="0.004"), make_call(customer_id="idle", cost_usd=None)],
        )
    )
    totals.catch_up(detail_table)
    # Simulate a crash after each load, before the totals are updated.
    for _ in range(2):
        detail_table.load(
            make_raw_df(
                spark,
                [
                    make_call(call_id="K2", cost_usd="0.004"),
                    make_call(customer_id="new"),
                ],
            )
        )
    totals.catch_up(detail_table)
    totals.catch_up(detail_table)
    assert_same_rows(
        collect_rows(totals.read_with_changes(since=0)),
        [
            ("A1", 2, 2.0, 0.01, 1, "updated"),
            ("idle", 1, 1.0, None, 0, "unchanged"),
            ("new", 1, 1.0, 0.5, 1, "inserted"),
        ],
    )


@pytest.mark.parametrize("order", [1, -1])
def test_quarantined_record_is_resolved_regardless_of_load_order(
    spark, tmp_path, order
):
    invalid_rows = [
        make_call(call_id=call_id, duration_seconds="-5", source_file="b.csv")
        for call_id in ("K1", "K2", None)
    ]
    latest_row = make_call(ingestion_date="2024-03-09")
    resubmitted_rows = [
        make_call(),
        latest_row,
        make_call(call_id="K2", duration_seconds=None),
        invalid_rows[1] | {"source_file": "a.csv"},
    ]
    quarantine = QuarantineTable(spark, tmp_path)
    for rows in [invalid_rows, resubmitted_rows][::order]:
        quarantine.load(make_raw_df(spark, rows))
    resolving_hash = clean(make_raw_df(spark, [latest_row])).first().record_hash
    assert_same_rows(
        collect_rows(
            quarantine.read().select("call_id", "source_file", "status", "settled_by")
        ),
        [
            ("K1", "b.csv", "settled", resolving_hash),
            ("K2", "a.csv", "open", None),
            (None, "b.csv", "unmatchable", None),
        ],
    )


def test_interrupted_expiry_does_not_double_count_or_reload_expired_records(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_call(ingestion_date=day, cost_usd="0.004")
        for day in ("2024-02-29", "2024-03-01", None)
    ]
    detail_table = RetainedDetail(spark, tmp_path)
    detail_table.load(make_raw_df(spark, rows))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(detail_table.ledger, "release", stop)
        detail_table.expire(date(2024, 3, 1))
    # A separate run finds the expired files but leaves deleting them to the caller.
    assert len(RetainedDetail(spark, tmp_path).expire(date(2024, 3, 1))) == 1
    assert detail_table.expire(date(2024, 3, 1)) == [] and not list(
        tmp_path.glob("detail/*=2024-02-29/*/*.parquet")
    )
    detail_table.load(
        make_raw_df(
            spark, [*rows, make_call(call_id="late", ingestion_date="2024-01-01")]
        )
    )
    assert collect_rows(detail_table.lifetime_totals()) == [("A1", 1, 2, 3.0, 0.01)]


def test_interrupted_compaction_preserves_records_and_skips_compact_partitions(
    spark, tmp_path, monkeypatch
):
    detail_table = AppendOnlyDetailTable(spark, tmp_path)
    for i, days in enumerate(
        [("2024-03-01", "2024-03-02", None), ("2024-03-01", None)]
    ):
        detail_table.load(
            make_raw_df(
                spark,
                [
                    make_call(call_id=f"K{i}", ingestion_date=day, cost_usd="-0.0")
                    for day in days
                ],
            )
        )
    expected = collect_rows(detail_table.read())
    already_compact_files = set(tmp_path.glob("*=2024-03-02/*/*.parquet"))
    for step in ("publish", "release"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(detail_table, step, stop)
            compact(detail_table)
        assert_same_rows(collect_rows(detail_table.read()), expected)
    assert compact(detail_table).days == []
    assert_same_rows(collect_rows(detail_table.read()), expected)
    assert [row.files for row in files_per_day(detail_table).collect()] == [1, 1, 1]
    remaining_files = set(tmp_path.rglob("*.parquet"))
    assert len(remaining_files) == 3 and already_compact_files < remaining_files
    with pytest.raises(RuntimeError, match="was compacted"):
        CustomerTotals(spark, tmp_path / "late_totals").catch_up(detail_table)
