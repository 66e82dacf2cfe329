"""End-to-end tests for the batch job, from CSV input to its five outputs."""

import csv
import json
import math
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from callsieve import run_batch
from callsieve.__main__ import main
from callsieve.operators.cleaning import clean
from callsieve.plans import outputs
from callsieve.plans.gate import publish_accepted
from callsieve.plans.report import OUTLIER_METHOD, flatten_report_metrics
from callsieve.plans.validation import (
    InvalidOutputError,
    reconcile_outputs,
    validate_outputs,
)
from callsieve.schema import DETAIL_SCHEMA, RECORD_FIELDS
from callsieve.sinks.exports import publish_csv, publish_parquet, read_csv_copy
from tests.support import (
    HEADER,
    assert_same_rows,
    make_call,
    make_csv_line,
    make_raw_df,
    collect_rows,
    write_files,
)

FIRST_DAY = [
    make_csv_line(
        call_id=f"K{n}",
        customer_id=f"A{n % 2}",
        duration_seconds=f"{60 * n}",
        cost_usd=f"{n}.5",
    )
    for n in range(1, 7)
]
SECOND_DAY = [
    make_csv_line(call_id="K1", call_type="VoIcE", cost_usd="1.50"),
    make_csv_line(call_id="K7", duration_seconds="-50"),
    make_csv_line(call_id="K7", duration_seconds="-50"),
    make_csv_line(call_id="K8", customer_id="", duration_seconds="900", cost_usd=""),
]
BATCHES = {
    "day1.csv": "\n".join([HEADER, *FIRST_DAY]),
    "day2.csv": "\n".join(
        [f"{HEADER},record_status", *(f"{line},OK" for line in SECOND_DAY)]
    ),
    "day3.csv": HEADER,
}
AGGREGATES = [("A0", 3, 12.0, 13.5), ("A1", 3, 9.0, 10.5)]
ALL_OUTPUTS = [
    outputs.DETAIL_PATH,
    outputs.AGGREGATES_PATH,
    outputs.DETAIL_CSV_PATH,
    outputs.AGGREGATES_CSV_PATH,
    outputs.REPORT_PATH,
]


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("landing"), BATCHES)


@pytest.fixture(scope="module")
def finished(spark, landing, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("outputs") / "run [1]"
    return run_batch(spark, landing, output_dir), output_dir


def read_csv_records(csv_dir) -> list[list[str]]:
    """Read a CSV export without Spark, as an external consumer would, skipping header rows."""
    return [
        row
        for file in sorted(csv_dir.glob("*.csv"))
        for row in list(csv.reader(file.open(newline="")))[1:]
    ]


def assert_outputs_agree(spark, output_dir, records=7, customers=2):
    expected = [
        (path, n, n, n)
        for path, n in zip(ALL_OUTPUTS, [records, customers] * 2, strict=False)
    ]
    assert_same_rows(collect_rows(reconcile_outputs(spark, output_dir)), expected)


def test_writes_tables_and_csv_exports(spark, finished):
    result, output_dir = finished
    assert collect_rows(result.customer_aggregates) == AGGREGATES
    assert read_csv_records(output_dir / outputs.AGGREGATES_CSV_PATH) == [
        list(map(str, row)) for row in AGGREGATES
    ]
    assert {
        row[5] for row in read_csv_records(output_dir / outputs.DETAIL_CSV_PATH)
    } == {"2024-03-01T10:00:00.000Z"}
    assert validate_outputs(spark, output_dir).count() == 19
    assert_outputs_agree(spark, output_dir)


def test_report_contains_run_metadata_and_metrics(spark, landing, finished):
    result, output_dir = finished
    report_json = (output_dir / outputs.REPORT_PATH).read_text()
    assert report_json == json.dumps(result.report, indent=2, sort_keys=True) + "\n"

    report = json.loads(report_json)
    assert report["input"]["path"] == str(landing)
    assert report["input"]["records_by_file"] == {"day1.csv": 6, "day2.csv": 4}
    assert report["input"]["files"].keys() == BATCHES.keys()
    assert report["input"]["files"]["day2.csv"] == {
        "columns": [*RECORD_FIELDS, "record_status"],
        "unexpected_columns": ["record_status"],
        "missing_columns": [],
    }
    checks = report["quality_checks"]
    assert checks["raw_record_count"] == 10
    assert (checks["duplicates_removed"], checks["customer_id_nulls_in_silver"]) == (
        1,
        1,
    )
    assert checks["discarded_records"] == {"negative_duration": 2, "total": 2}
    assert checks["critical_nulls"]["customer_id"] == {
        "null_count": 1,
        "null_percentage": 10.0,
    }
    assert checks["quintile_outlier_candidates"]["duration_seconds"] == {
        "quintiles": {"p20": 120.0, "p40": 180.0, "p60": 300.0, "p80": 360.0},
        "lower_tail_count": 1,
        "upper_tail_count": 1,
        "outlier_candidate_count": 2,
        "method": OUTLIER_METHOD,
    }
    assert report["outputs"] == {
        "silver_detail_rows": 7,
        "customer_aggregate_rows": 2,
        "customer_aggregate_input_rows": 6,
        "silver_detail_path": "silver/cdr_calls",
        "customer_aggregate_path": "silver/customer_aggregates",
        "silver_detail_csv_path": "csv/cdr_calls",
        "customer_aggregate_csv_path": "csv/customer_aggregates",
    }
    assert report["idempotency"]["key_column"] == "record_hash"
    metrics = dict(flatten_report_metrics(spark, report).collect())
    assert (len(metrics), metrics["input/records_by_file/day2.csv"]) == (42, 4.0)


def test_dry_run_returns_same_report_without_writing(
    spark, landing, finished, tmp_path
):
    dry_run = run_batch(spark, landing, tmp_path / "outputs", write=False)
    assert dry_run.report == finished[0].report
    assert_same_rows(
        collect_rows(dry_run.silver_detail), collect_rows(finished[0].silver_detail)
    )
    assert not (tmp_path / "outputs").exists()


def test_rerun_overwrites_outputs_and_deduplicates_renamed_batch(
    spark, finished, tmp_path
):
    previous_input_dir = write_files(
        tmp_path / "other", {"x.csv": f"{HEADER}\n{make_csv_line(customer_id='gone')}"}
    )
    run_batch(spark, previous_input_dir, tmp_path / "outputs")
    previous_files = set((tmp_path / "outputs").rglob("part-*"))
    landing_with_duplicate = write_files(
        tmp_path / "landing", BATCHES | {"resent.csv": BATCHES["day1.csv"]}
    )
    rerun = run_batch(spark, landing_with_duplicate, tmp_path / "outputs")
    assert_same_rows(
        collect_rows(rerun.silver_detail), collect_rows(finished[0].silver_detail)
    )
    assert previous_files and not any(file.exists() for file in previous_files)
    assert_outputs_agree(spark, tmp_path / "outputs")


@pytest.mark.parametrize("last_written", ALL_OUTPUTS[:-1])
def test_rerun_recovers_from_interrupted_run(spark, landing, tmp_path, last_written):
    def interrupt(published_path: str) -> None:
        if published_path == last_written:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_batch(spark, landing, tmp_path, on_published=interrupt)
    assert not (tmp_path / outputs.REPORT_PATH).exists()
    run_batch(spark, landing, tmp_path)
    assert_outputs_agree(spark, tmp_path)


def test_interrupted_rerun_leaves_no_stale_metrics(spark, landing, tmp_path):
    def interrupt(_: str) -> None:
        raise InterruptedError

    run_batch(spark, landing, tmp_path)
    with pytest.raises(InterruptedError):
        run_batch(spark, landing / "day1.csv", tmp_path, on_published=interrupt)
    assert list(json.loads((tmp_path / outputs.REPORT_PATH).read_text())) == ["status"]


def test_run_executes_nine_actions_that_trigger_jobs(spark, landing, tmp_path):
    def get_execution_ids_with_jobs() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(50)
        )
        recent_executions = (
            executions.apply(index) for index in range(executions.size())
        )
        return {
            execution.executionId()
            for execution in recent_executions
            if execution.jobs().nonEmpty()
        }

    ids_before = get_execution_ids_with_jobs()
    run_batch(spark, landing, tmp_path)
    assert len(get_execution_ids_with_jobs() - ids_before) == 9


def test_publishes_only_accepted_batches_and_keeps_outputs_when_none_accepted(
    spark, tmp_path
):
    lines = [make_csv_line(call_id=f"K{n}") for n in range(3)]
    rejected_batches = {
        "a_bad.csv": "\n".join([HEADER, *lines[:2], make_csv_line(cost_usd=" ")]),
        "b_narrow.csv": "call_id\nK9",
        "c_empty.csv": "call_id",
    }
    accepted_batch = {
        "d_quarter.csv": "\n".join(
            [HEADER, *lines, make_csv_line(duration_seconds="-1")]
        )
    }
    expected_rejections = [
        ("a_bad.csv", 3, 1, "too_faulty", 0),
        ("b_narrow.csv", 1, 1, "missing_columns", 0),
    ]
    expected_rejections.append(("c_empty.csv", 0, 0, "empty", 0))
    first_run_df = publish_accepted(
        spark,
        write_files(tmp_path / "first", rejected_batches | accepted_batch),
        tmp_path / "out",
    )
    assert_same_rows(
        collect_rows(first_run_df),
        [*expected_rejections, ("d_quarter.csv", 4, 1, "accepted", 3)],
    )
    assert_same_rows(
        collect_rows(
            publish_accepted(
                spark,
                write_files(tmp_path / "next", rejected_batches),
                tmp_path / "out",
            )
        ),
        expected_rejections,
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "out" / outputs.QUARANTINED_BATCHES_PATH)
        ).count()
        == 4
    )
    assert_outputs_agree(spark, tmp_path / "out", records=3, customers=1)


@pytest.mark.usefixtures("spark")
def test_example_batches_run_from_checkout(capsys):
    main(["--input", str(Path(__file__).parents[1] / "examples/landing"), "--dry-run"])
    checks = json.loads(capsys.readouterr().out)["quality_checks"]
    assert (
        checks["raw_record_count"],
        checks["duplicates_removed"],
        checks["discarded_records"]["total"],
    ) == (8, 1, 1)


def test_empty_batches_produce_empty_tables_and_zero_counts(spark, tmp_path):
    result = run_batch(
        spark,
        write_files(tmp_path / "in", {"a.csv": HEADER, "b.csv": ""}),
        tmp_path / "out",
    )
    checks = result.report["quality_checks"]
    assert checks["critical_nulls"]["call_id"] == {
        "null_count": 0,
        "null_percentage": 0.0,
    }
    assert checks["quintile_outlier_candidates"]["cost_usd"] == {
        "quintiles": dict.fromkeys(["p20", "p40", "p60", "p80"]),
        "lower_tail_count": 0,
        "upper_tail_count": 0,
        "outlier_candidate_count": 0,
    }
    assert_outputs_agree(spark, tmp_path / "out", records=0, customers=0)


@pytest.mark.usefixtures("spark", "as_on_a_cluster")
def test_cli_processes_single_file_and_prints_report(landing, tmp_path, capsys):
    main(
        [
            "--input",
            str(landing / "day1.csv"),
            "--output",
            str(tmp_path),
            "--single-csv-file",
            "--validate",
        ]
    )
    assert list(json.loads(capsys.readouterr().out)["input"]["files"]) == ["day1.csv"]
    for csv_path in (outputs.DETAIL_CSV_PATH, outputs.AGGREGATES_CSV_PATH):
        assert len(list((tmp_path / csv_path).glob("*.csv"))) == 1
    assert [
        row[0] for row in read_csv_records(tmp_path / outputs.AGGREGATES_CSV_PATH)
    ] == ["A0", "A1"]


def test_csv_export_round_trips_edge_case_values(spark, tmp_path):
    # Synthetic edge-case strings.
    texts = [
        'a,"b"',
        '"',
        '""',
        "\\",
        '\\"',
        "a\\",
        "\ta\t",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "\r",
    ]
    texts += ["NULL", "NA", "#x", "a\0b", "é😀" * 9_000]
    costs = ["NaN", "inf", "-inf", "-0.0", "3e-7", None]
    rows = [
        make_call(call_id=text, call_type=text, source_file=text, cost_usd=costs[n % 6])
        for n, text in enumerate(texts)
    ]
    detail_df = clean(
        make_raw_df(
            spark,
            [
                *rows,
                make_call(
                    call_start="0001-01-01T00:00:00", ingestion_date="1582-10-10"
                ),
            ],
        )
    )
    publish_csv(detail_df, tmp_path)
    csv_df = read_csv_copy(spark, tmp_path, DETAIL_SCHEMA)
    assert_same_rows(collect_rows(csv_df), collect_rows(detail_df))
    assert {row[2] for row in read_csv_records(tmp_path)} == {*texts, "K1"}
    assert any(
        math.copysign(1, row.cost_usd) < 0
        for row in csv_df.select("cost_usd").where("cost_usd = 0").collect()
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.drop("call_type"), "lacks"),
        (lambda df: df.withColumn("note", lit("x")), "note"),
        (
            lambda df: df.withColumn("duration_seconds", lit(1)),
            "'duration_seconds', 'int'",
        ),
        (lambda df: df.union(df.limit(1)), "repeats its key"),
        (
            lambda df: df.withColumn("source_file", lit(None).cast("string")),
            "required column source_file",
        ),
        (
            lambda df: df.withColumn("duration_seconds", -col("duration_seconds")),
            "negative durations",
        ),
        (lambda df: df.where("call_id <> 'K1'"), "counts 6 calls, but 5"),
    ],
)
def test_validation_raises_descriptive_errors(
    spark, finished, tmp_path, damage, complaint
):
    result, _ = finished
    publish_parquet(damage(result.silver_detail), tmp_path / outputs.DETAIL_PATH)
    publish_parquet(result.customer_aggregates, tmp_path / outputs.AGGREGATES_PATH)
    with pytest.raises(InvalidOutputError, match=complaint):
        validate_outputs(spark, tmp_path)
