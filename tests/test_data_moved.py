"""Test shuffle volume, storage size, broadcast size and per-task load. All call records are synthetic."""

import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from callsieve import workspace
from callsieve.functions.transit import span_packing
from callsieve.models import anomalies
from callsieve.operators import duplicates, intervals, joins
from callsieve.operators.cleaning import clean, derived_columns, valid_records
from callsieve.plans import call_versions, lookup, outputs, summaries
from callsieve.plans.batch import run_on_rows
from callsieve.plans.lookup import prune_for_join
from callsieve.plans.maintenance import compact
from callsieve.plans.quarantine import QuarantineTable
from callsieve.plans.stored_detail import (
    AppendOnlyDetailTable,
    MergedDetailTable,
    ReplaceableDetailTable,
)
from callsieve.plans.summaries import CustomerSessions, CustomerTotals, HourlyTraffic
from callsieve.sinks.commits import KeyedTable
from callsieve.streaming.records import RecordStream
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    assert_same_rows,
    make_call,
    largest_task_share,
    get_query_plan,
    make_raw_df,
    collect_rows,
)


def calls(call_numbers, **fields) -> list[dict]:
    return [make_call(call_id=f"K{number}", **fields) for number in call_numbers]


def shuffled_columns(*plans: str) -> set[str]:
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", "\n".join(plans), re.MULTILINE
    )
    assert exchange_inputs
    return set(re.findall(r"(\w+)#\d+", "".join(exchange_inputs)))


def stored_bytes(files, *columns: str) -> int:
    row_groups = [
        footer.row_group(n)
        for footer in map(pq.read_metadata, files)
        for n in range(footer.num_row_groups)
    ]
    column_chunks = [
        row_group.column(n)
        for row_group in row_groups
        for n in range(row_group.num_columns)
    ]
    assert set(columns) <= {chunk.path_in_schema for chunk in column_chunks}
    return sum(
        chunk.total_compressed_size
        for chunk in column_chunks
        if chunk.path_in_schema in columns
    )


def shuffled_types(df) -> set[str]:
    """Return the data types of all columns shuffled in the DataFrame's physical plan."""
    types = set()
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
        if node.nodeName() == "Exchange":
            types.update(
                field.dataType().typeName() for field in node.schema().fields()
            )
    assert types
    return types


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **options):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


@pytest.mark.usefixtures("as_on_a_cluster")
def test_scoring_parallelism_scales_with_accounts_without_changing_scores(
    spark, monkeypatch
):
    num_tasks = spark.sparkContext.defaultParallelism + 10
    detail_df = clean(
        make_raw_df(
            spark,
            [
                make_call(customer_id=f"A{n}", cost_usd=str(n))
                for n in range(5 * num_tasks)
            ],
        )
    )
    expected = collect_rows(anomalies.anomaly_scores(detail_df))
    monkeypatch.setattr(anomalies, "CELLS_PER_TASK", 5)
    scores_df = anomalies.anomaly_scores(detail_df)
    assert (
        int(
            re.search(
                r"hashpartitioning\(account#\d+, (\d+)\)", get_query_plan(scores_df)
            )[1]
        )
        >= num_tasks
    )
    assert_same_rows(collect_rows(scores_df), expected)


def test_quarantine_stores_valid_calls_once_and_finds_them_after_interrupted_load(
    spark, tmp_path
):
    quarantine = QuarantineTable(spark, tmp_path)
    quarantine.detail.load(make_raw_df(spark, calls([500], ingestion_date=None)))
    invalid_calls = calls(
        [1, 500, 501], duration_seconds="-1", ingestion_date="2024-04-01"
    )
    quarantine.load(make_raw_df(spark, calls(range(200)) + invalid_calls))
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 210
    )
    statuses = dict(collect_rows(quarantine.read().select("call_id", "status")))
    assert statuses == {"K1": "settled", "K500": "settled", "K501": "open"}


def test_file_replacement_does_not_shuffle_record_hash_or_rewrite_unchanged_rows(
    spark, tmp_path, written_plans
):
    detail = ReplaceableDetailTable(spark, tmp_path)
    detail.load(make_raw_df(spark, calls([1, 2, 2]) + calls([3], source_file="c.csv")))
    detail.load(make_raw_df(spark, calls([2, 3, 4], source_file="b.csv")))
    assert "record_hash" not in shuffled_columns(*written_plans)
    assert (
        detail.table.read_write(detail.table.log()[-1].write)
        .where("source_file = 'a.csv'")
        .isEmpty()
    )
    expected = [("K1", "a.csv"), ("K2", "a.csv"), ("K3", "b.csv"), ("K4", "b.csv")]
    assert_same_rows(
        collect_rows(detail.read().select("call_id", "source_file")), expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_unchanged_rows_are_read_without_shuffle(spark, tmp_path, settings):
    df = spark.range(0, 800, 1, 8).selectExpr("id", "id AS value")
    table = KeyedTable(spark, tmp_path, df.schema, ["id"])
    table.commit(df)
    table.commit(spark.range(10).selectExpr("id", "-id AS value"))
    # Force all shuffled rows into a single partition.
    single_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": True,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 1,
    }
    with settings(single_partition_conf):
        assert largest_task_share(table.read()) < 0.3
    assert_same_rows(
        collect_rows(table.read()), [(n, -n if n < 10 else n) for n in range(800)]
    )


@pytest.mark.parametrize("words", [4, 2_000_000])
def test_load_and_compaction_do_not_shuffle_record_hash_and_are_exact_at_any_filter_size(
    spark, tmp_path, monkeypatch, written_plans, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    rows = [
        row | {"ingestion_date": "2024-03-01"}
        for row in make_edge_case_rows(300, seed=1)
    ]
    detail = AppendOnlyDetailTable(spark, tmp_path)
    for batch in (rows[:200], rows[150:]):
        detail.load(make_raw_df(spark, batch))
    assert compact(detail).days == ["2024-03-01"]
    assert "record_hash" not in shuffled_columns(*written_plans)
    expected_df = clean(make_raw_df(spark, rows)).select("record_hash")
    assert_same_rows(
        collect_rows(detail.read().select("record_hash")), collect_rows(expected_df)
    )


def stream_three_calls(spark, base_dir, *summary_tables) -> RecordStream:
    """Stream three distinct calls in two batches, with one call duplicated across both."""
    stream = RecordStream(spark, base_dir / "stream", *summary_tables)
    for call_numbers in ([1, 2], [2, 3]):
        make_raw_df(spark, calls(call_numbers)).write.parquet(
            str(base_dir / "raw"), mode="append"
        )
        stream.start(base_dir / "raw").awaitTermination()
    return stream


def test_streaming_sessions_do_not_shuffle_record_hash(spark, tmp_path, written_plans):
    sessions = CustomerSessions(spark, tmp_path / "sessions")
    stream_three_calls(spark, tmp_path, sessions)
    assert "record_hash" not in shuffled_columns(*written_plans)
    assert collect_rows(sessions.read().select("customer_id", "total_calls")) == [
        ("A1", 3)
    ]


def test_stream_does_not_write_record_hash_to_scratch_space(
    spark, tmp_path, monkeypatch
):
    stored_columns = set()
    original_store = workspace._store

    def store_spy(df, folder, **options):
        stored_columns.update(df.columns)
        return original_store(df, folder, **options)

    monkeypatch.setattr(workspace, "_store", store_spy)
    stream = stream_three_calls(spark, tmp_path)
    assert stored_columns and "record_hash" not in stored_columns
    assert_same_rows(
        collect_rows(stream.read()),
        collect_rows(clean(make_raw_df(spark, calls([1, 2, 3])))),
    )


def test_duplicate_groups_are_counted_without_row_expansion(spark):
    duplicate_rows = [
        make_call(),
        make_call(),
        make_call(call_type="voice"),
        make_call(source_file="b.csv"),
        make_call(cost_usd="0.50"),
    ]
    raw_df = make_raw_df(spark, duplicate_rows + calls([2]))
    groups_df = duplicates.duplicate_groups(raw_df)
    assert "Expand" not in get_query_plan(groups_df)
    assert collect_rows(groups_df) == [
        (
            clean(make_raw_df(spark, duplicate_rows)).first().record_hash,
            5,
            2,
            "a.csv",
            "b.csv",
            3,
        )
    ]


def test_streaming_customer_totals_do_not_shuffle_record_hash(
    spark, tmp_path, written_plans
):
    totals = CustomerTotals(spark, tmp_path / "totals")
    stream_three_calls(spark, tmp_path, totals)
    assert "record_hash" not in shuffled_columns(*written_plans)
    assert collect_rows(totals.read()) == [("A1", 3, 3.0, 1.5)]


def test_streaming_hourly_traffic_does_not_shuffle_record_hash(
    spark, tmp_path, written_plans
):
    hourly_traffic = HourlyTraffic(spark, tmp_path / "hours")
    stream_three_calls(spark, tmp_path, hourly_traffic)
    assert "record_hash" not in shuffled_columns(*written_plans)
    assert collect_rows(hourly_traffic.read().drop("hour_start")) == [
        ("VOICE", 3, 3.0, 1.5)
    ]


def test_lookup_broadcast_is_bounded_and_preserves_all_matches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 400)
    table = KeyedTable(spark, tmp_path, spark.range(0).schema, ["id"])
    table.commit(spark.range(5_000))
    _, pruned_df = prune_for_join(spark.range(4_900, 6_900), table, table.keys)
    broadcast_files = set(pruned_df.inputFiles()) - set(table.read().inputFiles())
    assert spark.read.parquet(*broadcast_files).count() <= 400
    assert pruned_df.where("id >= 4900").count() == 100 and pruned_df.count() < 250


def test_conflicting_record_fields_are_compared_without_row_expansion(
    spark, monkeypatch
):
    rows = (
        calls(range(200))
        + calls(range(100), customer_id="A2", cost_usd=None)
        + calls([150], source_file="b.csv")
    )
    expected = [(f"K{n}", 2, 2, 1, ["customer_id", "cost_usd"]) for n in range(100)]
    conflicts_df = duplicates.call_id_conflicts(make_raw_df(spark, rows))
    assert not re.search(r"\) Expand.*\nInput.*cost_usd", get_query_plan(conflicts_df))
    assert_same_rows(collect_rows(conflicts_df), expected)
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    assert_same_rows(
        collect_rows(duplicates.call_id_conflicts(make_raw_df(spark, rows))), expected
    )


def test_merge_does_not_shuffle_record_hash_and_writes_only_changes_with_saturated_filter(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    detail = MergedDetailTable(spark, tmp_path)
    detail.load(make_raw_df(spark, calls(range(200), source_file="b.csv")))
    detail.load(
        make_raw_df(spark, calls([0, 200]) + calls(range(100), source_file="c.csv"))
    )
    assert "record_hash" not in shuffled_columns(*written_plans)
    changes_df = detail.table.read_write(detail.table.log()[-1].write).select(
        "call_id", "source_file", "change"
    )
    assert_same_rows(
        collect_rows(changes_df),
        [("K0", "a.csv", "upsert"), ("K200", "a.csv", "insert")],
    )


def test_only_calls_with_multiple_versions_are_ranked(spark, tmp_path, monkeypatch):
    ranked_counts = []
    original_rank = call_versions.latest_versions
    monkeypatch.setattr(
        call_versions,
        "latest_versions",
        lambda df: ranked_counts.append(df.count()) or original_rank(df),
    )
    corrected_calls = calls([1, 2], ingestion_date="2024-03-02", cost_usd="2")
    versions = call_versions.CallVersions(spark, tmp_path)
    versions.load(make_raw_df(spark, calls(range(100)) + corrected_calls[:1]))
    versions.load(make_raw_df(spark, calls(range(100, 200)) + corrected_calls[1:]))
    assert ranked_counts == [2, 1]
    expected_df = clean(
        make_raw_df(spark, calls([0, *range(3, 200)]) + corrected_calls)
    )
    assert_same_rows(
        collect_rows(versions.read()),
        collect_rows(expected_df.select(*versions.table.schema.names)),
    )


def test_redelivery_does_not_shuffle_record_hash_or_change_totals(
    spark, tmp_path, written_plans
):
    detail = AppendOnlyDetailTable(spark, tmp_path / "ledger")
    totals = CustomerTotals(spark, tmp_path / "totals")
    for call_numbers in ([1, 2], [2, 3], [2, 3]):
        detail.load(make_raw_df(spark, calls(call_numbers)))
        totals.catch_up(detail)
    assert "record_hash" not in shuffled_columns(*written_plans)
    assert collect_rows(totals.read_with_changes(since=0)) == [
        ("A1", 3, 3.0, 1.5, 1, "updated")
    ]


def test_published_record_hash_compresses_to_near_32_bytes(spark, tmp_path):
    raw_df = make_raw_df(spark, calls(range(2_000)))
    result = run_on_rows(raw_df, tmp_path)
    assert (
        stored_bytes((tmp_path / outputs.DETAIL_PATH).glob("*.parquet"), "record_hash")
        < 2_000 * 40
    )
    assert_same_rows(collect_rows(result.silver_detail), collect_rows(clean(raw_df)))


@pytest.mark.parametrize("length", [None, "seconds"])
def test_packed_timestamps_round_trip_exactly(spark, length):
    micros = "NULL, 0, 1, -1, -1000000, 1709287200000000, 1709287260500000, -62135596800000000, 253402300799999999"
    timestamps_df = spark.sql(
        f"SELECT timestamp_micros(col) FROM explode(array({micros}))"
    )
    durations_df = spark.sql(f"SELECT explode(array(NULL, 0, 60, -5, {2**63 - 1}))")
    input_df = (
        timestamps_df.crossJoin(timestamps_df)
        .crossJoin(durations_df)
        .toDF("first", "last", "seconds")
    )
    restored_df = span_packing("first", "last", length).carry(
        input_df, lambda packed_df: packed_df.distinct()
    )
    assert restored_df.dtypes == input_df.dtypes
    assert_same_rows(collect_rows(restored_df), collect_rows(input_df))


def load_sessions(spark, base_dir, *deliveries: list[dict]) -> CustomerSessions:
    detail = AppendOnlyDetailTable(spark, base_dir / "ledger")
    sessions = CustomerSessions(spark, base_dir / "sessions")
    for rows in deliveries:
        detail.load(make_raw_df(spark, rows))
    sessions.catch_up(detail)
    return sessions


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sessions_are_shuffled_once_by_customer_and_once_by_day(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(summaries, "PIECES_PER_TASK", 1)
    num_calls = spark.sparkContext.defaultParallelism + 5
    sessions = load_sessions(spark, tmp_path, calls([0]), calls(range(1, num_calls)))
    assert len(re.findall(r"^\(\d+\) Exchange", written_plans[-1], re.MULTILINE)) == 2
    assert (
        int(
            re.search(r"hashpartitioning\(customer_id#\d+, (\d+)\)", written_plans[-1])[
                1
            ]
        )
        >= num_calls
    )
    assert collect_rows(sessions.read().select("total_calls")) == [(num_calls,)]


@pytest.mark.parametrize("busy_calls", [0, 2, 1_000])
def test_sessions_are_independent_of_skew_threshold(
    spark, tmp_path, monkeypatch, busy_calls
):
    def at_minute(minute: int) -> datetime:
        return datetime(2024, 3, 1) + timedelta(minutes=minute)

    def make_customer_calls(customer_id: str, *minutes: int, **fields) -> list[dict]:
        starts = enumerate(at_minute(minute).isoformat() for minute in minutes)
        return [
            make_call(
                call_id=f"K{n}", customer_id=customer_id, call_start=start, **fields
            )
            for n, start in starts
        ]

    monkeypatch.setattr(intervals, "BUSY_GROUP_CALLS", busy_calls)
    hourly_offsets = range(0, 600, 60)
    first_batch = (
        make_customer_calls("A", 0, 0, 60, 200)
        + make_customer_calls("B", 5)
        + make_customer_calls("C", *hourly_offsets)
    )
    second_batch = make_customer_calls("A", 30, 30, 31) + make_customer_calls(
        "B", 5, origin_country=None
    )
    expected = [
        ("A", at_minute(0), at_minute(60), 6, 6),
        ("A", at_minute(200), at_minute(200), 1, 1),
        ("B", at_minute(5), at_minute(5), 2, 1),
    ]
    unchanged = [
        ("C", at_minute(minute), at_minute(minute), 1, 1) for minute in hourly_offsets
    ]
    assert_same_rows(
        collect_rows(load_sessions(spark, tmp_path, first_batch, second_batch).read()),
        expected + unchanged,
    )


def test_records_are_packed_for_shuffle_by_day_and_call_ids_are_delta_encoded(
    spark, tmp_path, monkeypatch
):
    detail = AppendOnlyDetailTable(spark, tmp_path)
    staged_dfs = []
    monkeypatch.setattr(
        detail,
        "stage",
        lambda df: staged_dfs.append(df) or AppendOnlyDetailTable.stage(detail, df),
    )
    edge_cases = (
        calls([500], call_start=None)
        + calls([501], call_end="?")
        + calls([502], duration_seconds=str(2**63 - 1))
    )
    raw_df = make_raw_df(spark, calls(range(500)) + edge_cases)
    detail.commit(valid_records(raw_df), derived=derived_columns())
    assert "timestamp" not in shuffled_types(*staged_dfs)
    call_id_chunk = (
        pq.read_metadata(next(tmp_path.rglob("*.parquet")))
        .row_group(0)
        .column(detail.schema.names.index("call_id"))
    )
    assert "DELTA_BYTE_ARRAY" in call_id_chunk.encodings
    assert_same_rows(collect_rows(detail.read()), collect_rows(clean(raw_df)))


def test_materialized_delivery_stores_timestamps_compactly(
    spark, tmp_path, monkeypatch
):
    materialized_files = []

    def materialize_spy(df, **options):
        materialized_df = workspace.materialize(df, **options)
        materialized_files.extend(materialized_df.inputFiles())
        return materialized_df

    def make_timestamp(offset_seconds: int) -> str:
        return (datetime(2024, 3, 1) + timedelta(seconds=offset_seconds)).isoformat()

    monkeypatch.setattr(lookup, "materialize", materialize_spy)
    start_offsets = [20 * n + n * n % 17 for n in range(3_000)]
    detail = AppendOnlyDetailTable(spark, tmp_path / "ledger")
    totals = CustomerTotals(spark, tmp_path / "totals")
    detail.load(
        make_raw_df(
            spark,
            [
                make_call(call_start=make_timestamp(n), call_end=make_timestamp(n + 60))
                for n in start_offsets
            ],
        ).coalesce(1)
    )
    assert stored_bytes(materialized_files, "call_start", "call_end") < 3_000 * 2
    totals.catch_up(detail)
    assert collect_rows(totals.read()) == [("A1", 3_000, 3_000.0, 1_500.0)]


def test_load_builds_key_filter_only_when_target_table_is_much_larger(
    spark, tmp_path, monkeypatch
):
    filter_input_counts = []
    build_filter = joins.KeyFilter.of
    monkeypatch.setattr(
        joins.KeyFilter,
        "of",
        lambda df, keys: filter_input_counts.append(df.count())
        or build_filter(df, keys),
    )
    detail = AppendOnlyDetailTable(spark, tmp_path / "ledger")
    hourly_traffic = HourlyTraffic(spark, tmp_path / "hours")
    for call_numbers in (range(100), range(50, 150), range(145, 155)):
        detail.load(make_raw_df(spark, calls(call_numbers)))
    assert filter_input_counts == [10]
    hourly_traffic.catch_up(detail)
    assert collect_rows(hourly_traffic.read().drop("hour_start")) == [
        ("VOICE", 155, 155.0, 77.5)
    ]


def test_fingerprint_collisions_do_not_drop_distinct_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "_FINGERPRINT_BITS", 6)
    detail = AppendOnlyDetailTable(spark, tmp_path)
    for call_numbers in (range(60), range(40, 100)):
        detail.load(make_raw_df(spark, calls(call_numbers)))
    assert_same_rows(
        collect_rows(detail.read()),
        collect_rows(clean(make_raw_df(spark, calls(range(100))))),
    )


def test_redelivered_records_are_deduplicated_in_packed_form_using_all_time_fields(
    spark, tmp_path, monkeypatch
):
    detail = AppendOnlyDetailTable(spark, tmp_path)
    staged_dfs = []
    monkeypatch.setattr(
        detail,
        "stage",
        lambda df: staged_dfs.append(df) or AppendOnlyDetailTable.stage(detail, df),
    )
    timestamps = (
        None,
        "1970-01-01T00:00:00",
        "1970-01-01T00:01:00",
        "2024-03-01T10:00:00",
    )
    rows = [
        make_call(call_start=start, call_end=end, duration_seconds=n)
        for start in timestamps
        for end in timestamps
        for n in (None, "0", "60")
    ]
    for delivery in (rows[:30], rows + rows):
        detail.load(make_raw_df(spark, delivery))
    assert "timestamp" not in shuffled_types(staged_dfs[-1])
    assert_same_rows(
        collect_rows(detail.read()), collect_rows(clean(make_raw_df(spark, rows)))
    )
