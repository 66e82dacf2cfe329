"""Check that streaming jobs match a batch run over the same input, regardless of micro-batch boundaries."""

import os
import shutil
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from callsieve.functions.totals import rounded_totals
from callsieve.operators.cleaning import clean
from callsieve.operators.customers import customer_totals
from callsieve.operators.quality import quality_counts_by_file
from callsieve.operators.traffic import hourly_sums
from callsieve.plans.lookup import upsert_totals
from callsieve.plans.summaries import CustomerSessions, CustomerTotals, HourlyTraffic
from callsieve.sources.landing import read_delivery
from callsieve.streaming.__main__ import main
from callsieve.streaming.file_quality import FileQualityStream
from callsieve.streaming.landing import LandingStream
from callsieve.streaming.records import RecordStream
from callsieve.streaming.runner import Pace
from tests.odd_tables import make_edge_case_rows, write_table
from tests.support import (
    HEADER,
    assert_same_rows,
    make_call,
    make_csv_line,
    collect_dicts,
    make_raw_df,
    collect_rows,
    write_files,
)

ROWS = make_edge_case_rows(900, seed=4)
MICRO_BATCHES = [ROWS[:500], [], ROWS[500:700], ROWS[700:]]


def drop_last_checkpoint_commit(folder) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the sink write."""
    commits_dir = folder / "progress" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def run_batches_with_replay(stream, input_dir, batches) -> None:
    """Restart the stream for each batch, replaying the previous micro-batch first."""
    input_dir.mkdir(exist_ok=True)
    for rows in batches:
        if any(input_dir.iterdir()):
            drop_last_checkpoint_commit(stream.folder)
        write_table(input_dir / f"{len(list(input_dir.iterdir()))}.parquet", rows)
        stream.start(input_dir).awaitTermination()


def reference_sessions(records: list[dict]) -> list[tuple]:
    sessions_by_customer = defaultdict(list)
    eligible = (
        record
        for record in records
        if record["customer_id"] is not None and record["call_start"] is not None
    )
    for record in sorted(eligible, key=lambda record: record["call_start"]):
        sessions = sessions_by_customer[record["customer_id"]]
        if not sessions or record["call_start"] - sessions[-1][-1][
            "call_start"
        ] > timedelta(seconds=1_800):
            sessions.append([])
        sessions[-1].append(record)
    return [
        (
            customer,
            session[0]["call_start"],
            session[-1]["call_start"],
            len(session),
            sum(record["is_international_call"] is True for record in session),
        )
        for customer, sessions in sessions_by_customer.items()
        for session in sessions
    ]


def test_detail_and_summaries_count_each_record_once(spark, tmp_path):
    summary_classes = (CustomerTotals, HourlyTraffic, CustomerSessions)
    totals, hourly_traffic, sessions = (
        cls(spark, tmp_path / cls.__name__) for cls in summary_classes
    )
    run_batches_with_replay(
        RecordStream(spark, tmp_path / "stream", totals, sessions),
        tmp_path / "in",
        MICRO_BATCHES,
    )
    # Add the hourly summary late so it has to backfill, and resend the first batch.
    stream = RecordStream(spark, tmp_path / "stream", totals, hourly_traffic, sessions)
    run_batches_with_replay(stream, tmp_path / "in", MICRO_BATCHES[:1])

    detail_df = stream.read()
    expected_df = clean(make_raw_df(spark, ROWS))
    assert_same_rows(
        collect_rows(detail_df.select("record_hash")),
        collect_rows(expected_df.select("record_hash")),
    )
    assert stream.ledger.read_write(stream.ledger.log()[-1].write).count() == 0
    assert_same_rows(
        collect_rows(totals.read()), collect_rows(customer_totals(detail_df))
    )
    expected_hourly_df = hourly_sums(detail_df).select(
        "hour_start", "call_type", *rounded_totals()
    )
    assert_same_rows(
        collect_rows(hourly_traffic.read()), collect_rows(expected_hourly_df)
    )
    assert_same_rows(
        collect_rows(sessions.read()), reference_sessions(collect_dicts(detail_df))
    )


def test_late_record_merges_adjacent_sessions(spark, tmp_path):
    def make_calls(*times: str) -> list[dict]:
        return [make_call(call_start=f"2024-03-01T{time}") for time in times]

    def get_session_spans() -> list[tuple]:
        rows = collect_rows(sessions.read())
        return sorted(
            (str(first.time()), str(last.time()), count)
            for _, first, last, count, _ in rows
        )

    sessions = CustomerSessions(spark, tmp_path / "sessions")
    stream = RecordStream(spark, tmp_path / "stream", sessions)
    run_batches_with_replay(
        stream, tmp_path / "in", [make_calls("10:00:00", "11:00:00", "11:30:01")]
    )
    assert len(get_session_spans()) == 3
    run_batches_with_replay(
        stream, tmp_path / "in", [make_calls("10:30:00"), make_calls("09:30:00")]
    )
    assert get_session_spans() == [
        ("09:30:00", "11:00:00", 4),
        ("11:30:01", "11:30:01", 1),
    ]


def test_sessions_merge_across_midnight_and_multiple_days(spark, tmp_path):
    start = datetime(2024, 3, 1, 23, 15)
    rows = [
        make_call(call_start=(start + timedelta(minutes=30 * step)).isoformat())
        for step in range(250)
    ]
    sessions = CustomerSessions(spark, tmp_path / "sessions")
    stream = RecordStream(spark, tmp_path / "stream", sessions)
    run_batches_with_replay(
        stream, tmp_path / "in", [rows[:50], rows[50:-1], rows[-1:]]
    )
    assert collect_rows(sessions.read()) == [
        ("A1", start, start + timedelta(minutes=30 * 249), 250, 250)
    ]


def copy_without_checkpoint(folder):
    """A copy of a stream's folder that has lost its progress."""
    return shutil.copytree(
        folder, folder.with_name("restored"), ignore=shutil.ignore_patterns("progress")
    )


def test_record_stream_starts_on_existing_table_and_recovers_from_checkpoint_loss(
    spark, tmp_path
):
    stream = RecordStream(spark, tmp_path / "stream")
    stream.ledger.load(make_raw_df(spark, [make_call(call_id="history")]))
    run_batches_with_replay(stream, tmp_path / "in", [[make_call(call_id="first")]])
    write_table(tmp_path / "in" / "later.parquet", [make_call(call_id="later")])
    stream = RecordStream(spark, copy_without_checkpoint(stream.folder))
    stream.start(tmp_path / "in").awaitTermination()
    assert_same_rows(
        collect_rows(stream.read().select("call_id")),
        [("history",), ("first",), ("later",)],
    )


def test_non_idempotent_streams_start_on_existing_table_but_fail_on_checkpoint_loss(
    spark, tmp_path
):
    history_df = make_raw_df(spark, [make_call()])
    quality_stream = FileQualityStream(spark, tmp_path / "counts/stream")
    landing_stream = LandingStream(spark, tmp_path / "rows/stream")
    upsert_totals(quality_stream.table, quality_counts_by_file(history_df))
    landing_stream.table.commit(history_df)
    run_batches_with_replay(quality_stream, tmp_path / "in", [[make_call()]])
    landing_stream.start(
        write_files(tmp_path / "landing", {"b.csv": f"{HEADER}\n{make_csv_line()}"})
    ).awaitTermination()
    assert (
        quality_stream.table.read().first().raw_rows
        == landing_stream.read().count()
        == 2
    )
    for stream in (quality_stream, landing_stream):
        with pytest.raises(RuntimeError, match="lost its progress"):
            type(stream)(spark, copy_without_checkpoint(stream.folder)).start(
                tmp_path / "in"
            )


def test_file_quality_counts_match_batch_run_despite_replays(spark, tmp_path):
    stream = FileQualityStream(spark, tmp_path / "stream")
    run_batches_with_replay(stream, tmp_path / "in", MICRO_BATCHES)
    expected_df = quality_counts_by_file(make_raw_df(spark, ROWS))
    assert_same_rows(collect_rows(stream.table.read()), collect_rows(expected_df))
    assert stream.read().count() == 9 * expected_df.count()


def test_stream_rejects_path_with_glob_characters(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_table(tmp_path / "in" / "a[1].parquet", ROWS)
    with pytest.raises(StreamingQueryException, match="must not have"):
        FileQualityStream(spark, tmp_path / "stream").start(
            tmp_path / "in"
        ).awaitTermination()


def test_each_landing_file_is_loaded_once_with_its_own_header(spark, tmp_path):
    csv_text = f"{HEADER}\n{make_csv_line()}\n{make_csv_line()}\n"
    deliveries = [
        {"_hidden.csv": csv_text, "folder.csv/x.csv": csv_text},
        {
            "a b.csv": csv_text,
            "b[1].csv": csv_text,
            "ñ+%20.csv": csv_text,
            "x.txt": csv_text,
            "state=held/x.csv": csv_text,
        },
        {
            "reordered.csv": "extra,cost_usd,call_id\nx,1,K9\n",
            "empty.csv": "",
            "old.csv": csv_text,
            "_k=v.csv": csv_text,
        },
    ]
    landing_dir = tmp_path / "in [box]"
    stream = LandingStream(spark, tmp_path / "stream")
    for i, files in enumerate(deliveries):
        write_files(landing_dir, files)
        if i == 2:
            os.utime(landing_dir / "old.csv", (1e9, 1e9))
            drop_last_checkpoint_commit(stream.folder)
        stream.start(landing_dir, Pace(max_files_per_batch=2)).awaitTermination()
    assert stream.read().count() == 9
    assert_same_rows(
        collect_rows(stream.read()),
        collect_rows(read_delivery(spark, landing_dir).rows),
    )


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    (tmp_path / "in").mkdir()
    stream = RecordStream(spark, tmp_path / "stream")
    query = stream.start(tmp_path / "in", Pace(interval="100 milliseconds"))
    try:
        write_table(tmp_path / "staged", [make_call(), make_call()])
        (tmp_path / "staged").rename(tmp_path / "in" / "0.parquet")
        query.processAllAvailable()
        assert query.isActive and stream.read().count() == 1
    finally:
        query.stop()


def test_cli_updates_totals_as_files_arrive(spark, tmp_path):
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "tables"
    deliveries = [
        {"b.csv": f"{HEADER}\n{make_csv_line()}\n"},
        {"folder.csv/x.csv": f"{HEADER}\n{make_csv_line(call_id='no batch')}\n"},
        {
            "a.csv": f"note,{HEADER}\nresent,{make_csv_line()}\nnew,{make_csv_line(call_id='K2')}\n"
        },
    ]
    for files in deliveries:
        main(
            [
                "--input",
                str(write_files(landing_dir, files)),
                "--output",
                str(output_dir),
            ]
        )
        drop_last_checkpoint_commit(output_dir)
    assert RecordStream(spark, output_dir).read().count() == 2
    assert collect_rows(
        CustomerTotals(spark, output_dir / "customer_totals").read()
    ) == [("A1", 2, 2.0, 1.0)]
