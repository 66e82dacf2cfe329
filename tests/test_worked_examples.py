"""Test audit and summary queries on small datasets against hand-computed edge-case results."""

import math
from datetime import date, datetime

import pytest

from callsieve.operators.cleaning import clean
from callsieve.operators.outliers import outlier_report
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
from callsieve.sources.tables import create_local_dataframe
from tests.odd_tables import write_table
from tests.support import assert_same_rows, make_call, make_raw_df, collect_rows


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on historical and new rows and checks the selected columns (all by default)."""

    def assert_query_result(
        query,
        history_rows: list[dict],
        expected: list[tuple],
        columns: str = "*",
        new_rows: list[dict] = (),
    ) -> None:
        write_table(tmp_path / "raw_calls.parquet", history_rows)
        write_table(tmp_path / "new_calls.parquet", list(new_rows))
        assert_same_rows(
            collect_rows(query(spark, str(tmp_path)).select(*columns.split())), expected
        )

    return assert_query_result


def march_date(day: int) -> date:
    return date(2024, 3, day)


def between(start: str, end: str, **overrides: str) -> dict:
    """Build a call record in March 2024 from start and end times formatted as ddTHH:mm."""
    return make_call(
        call_start=f"2024-03-{start}:00", call_end=f"2024-03-{end}:00", **overrides
    )


def test_duplicate_groups_count_raw_variants_and_ignore_discarded_rows(check):
    rows = [make_call(customer_id=None, source_file="b.csv")] * 2 + [
        make_call(customer_id="", source_file="B.csv")
    ]
    rows += [
        make_call(customer_id=None, cost_usd="0.50", source_file="c.csv"),
        make_call(),
        *[make_call(duration_seconds="-1")] * 2,
    ]
    columns = "copy_count file_count kept_file last_file spelling_count"
    check(duplicates.duplicate_groups, rows, [(4, 3, "B.csv", "c.csv", 3)], columns)


def test_duplicate_files_are_paired_only_with_retained_file(check):
    rows = [
        make_call(source_file=source_file)
        for source_file in ("a.csv", "b.csv", "b.csv", "c.csv")
    ]
    rows += [
        make_call(call_id="own", source_file="b.csv"),
        make_call(duration_seconds="-1", source_file="c.csv"),
    ]
    check(
        duplicates.duplicate_file_pairs,
        rows,
        [("b.csv", "a.csv", 1, 2, 0.5), ("c.csv", "a.csv", 1, 1, 1.0)],
    )


def test_file_families_link_transitively_except_via_discarded_rows_or_null_ids(check):
    rows = [
        make_call(call_id=call_id, source_file=source_file)
        for call_id, source_file in ["1a", "1b", "2b", "2c", (None, "c"), (None, "d")]
    ]
    rows += [
        make_call(duration_seconds="-1", source_file=source_file)
        for source_file in "ae"
    ]
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    check(duplicates.batch_file_families, rows, expected)


def test_conflicts_treat_null_as_distinct_and_signed_zeros_as_equal(check):
    rows = [
        make_call(cost_usd="0"),
        make_call(cost_usd="-0.0", customer_id=None, source_file="b.csv"),
        make_call(call_id="k1"),
    ]
    rows += [make_call(call_id="K2"), make_call(call_id="K2", call_type="voice")]
    check(duplicates.call_id_conflicts, rows, [("K1", 2, 1, 2, ["customer_id"])])


def test_excess_charges_include_redeliveries_but_not_corrections(check):
    rows = [
        make_call(ingestion_date=day)
        for day in ("2024-03-01", "2024-03-01", "2024-03-04", None)
    ] + [make_call(cost_usd="9")]
    rows += [
        make_call(call_id="K2", cost_usd="NaN", ingestion_date=day)
        for day in ("2024-03-01", "2024-03-02")
    ]
    expected = [
        ("K1", 3, march_date(1), march_date(4), 1.0),
        ("K2", 2, march_date(1), march_date(2), None),
    ]
    columns = (
        "call_id delivery_count first_ingestion_date last_ingestion_date excess_cost"
    )
    check(duplicates.redelivered_call_charges, rows, expected, columns)


def test_superseded_usage_sums_all_versions_except_latest(check):
    rows = [make_call(), make_call(), make_call(ingestion_date=None, cost_usd="2")]
    rows.append(make_call(ingestion_date="2024-03-02", customer_id="A2"))
    check(
        duplicates.superseded_customer_usage,
        [*rows, make_call(call_id="K2")],
        [("A1", 2, 2.0, 2.5)],
    )


def test_run_diff_reports_added_removed_and_moved_records_and_ignores_formatting(check):
    history_rows = [
        make_call(call_id=call_id) for call_id in ("same", "gone", "moves")
    ] + [make_call(call_id="moves", source_file="b.csv")]
    expected = [
        ("added", None, "a.csv"),
        ("removed", "a.csv", None),
        ("moved", "a.csv", "b.csv"),
    ]
    new_rows = [make_call(call_id=" same "), make_call(call_id="new")]
    check(
        incremental.diff_between_runs,
        history_rows,
        expected,
        "change_kind old_source_file new_source_file",
        new_rows,
    )


def test_duration_repair_marks_day_long_sms_and_existing_call_as_not_loadable(check):
    rows = [
        make_call(call_id=call_id, duration_seconds="-60")
        for call_id in ("K1", "K2", None)
    ] + [make_call(), make_call(call_id=None)]
    rows.append(
        between(
            "01T10:00", "02T10:00", call_id="K3", call_type="SMS", duration_seconds="-3"
        )
    )
    rows.append(between("01T10:00", "01T09:00", call_id="K4", duration_seconds="-3600"))
    expected = [
        ("K1", "60", "sign", "already_present"),
        ("K3", "86400", "value", "implausible"),
    ]
    expected += [(call_id, "60", "sign", "loadable") for call_id in ("K2", None)]
    check(
        cleaning.repair_negative_durations,
        rows,
        expected,
        "call_id duration_seconds fault status",
    )


def test_adjacent_calls_and_versions_of_same_call_do_not_overlap(check):
    rows = [
        between("01T10:00", "01T10:10"),
        between("01T10:10", "01T10:20"),
        between("01T10:05", "01T10:15"),
    ]
    rows += [between("01T10:20", "01T10:30", cost_usd=cost) for cost in "12"]
    rows += [
        between("01T09:00", "01T11:00", call_type="DATA"),
        between("01T09:00", "01T11:00", customer_id="A2"),
    ]
    expected = [
        (datetime(2024, 3, 1, 10, minute), count)
        for minute, count in [(0, 1), (10, 1), (5, 2)]
    ]
    check(traffic.overlapping_calls, rows, expected, "call_start overlap_count")


def test_peak_concurrency_includes_overnight_calls_and_reports_earliest_peak(check):
    rows = [
        between("01T23:00", "02T09:00"),
        between("02T01:00", "02T02:00"),
        between("02T02:00", "02T03:00"),
    ]
    expected = [
        ("DE", march_date(1), 1, 1, datetime(2024, 3, 1, 23)),
        ("DE", march_date(2), 2, 2, datetime(2024, 3, 2, 1)),
    ]
    check(
        traffic.peak_concurrent_calls,
        [*rows, between("02T01:30", "02T01:30")],
        expected,
    )


def test_rollup_grain_distinguishes_null_call_type_from_subtotal(check):
    rows = [
        make_call(),
        make_call(call_type=None, cost_usd="inf"),
        make_call(call_start=None, customer_id=None),
    ]
    expected = [
        ("day_type", march_date(1), "VOICE", 1, 1.0, 0.5, 1),
        ("day_type", march_date(1), None, 1, 1.0, None, 1),
        ("day_type", None, "VOICE", 1, 1.0, 0.5, 0),
        ("day", march_date(1), None, 2, 2.0, 0.5, 1),
        ("day", None, None, 1, 1.0, 0.5, 0),
        ("all", None, None, 3, 3.0, 1.0, 1),
    ]
    check(traffic.daily_traffic_rollup, rows, expected)


def test_route_origin_share_includes_unknown_destinations(check):
    rows = [
        make_call(),
        make_call(call_id="K2", destination_country=" fr"),
        *(make_call(destination_country=country) for country in ("DE", "")),
    ]
    expected = [
        ("FR", True, 2, 1.0, 0.5),
        ("DE", False, 1, 0.5, 0.25),
        (None, None, 1, 0.5, 0.25),
    ]
    columns = (
        "destination_country is_international_call total_calls total_cost origin_share"
    )
    check(traffic.country_route_traffic, rows, expected, columns)


def test_unattributed_usage_counts_only_missing_customer_ids(check):
    rows = [
        make_call(customer_id=customer_id)
        for customer_id in (" ", "NULL", "unknown", "A1")
    ] + [make_call(ingestion_date="2024-03-02")]
    check(traffic.unattributed_usage, rows, [(march_date(1), 1, 1.0, 0.5, 0.25)])


def test_monthly_usage_groups_calls_by_utc_start_month(check):
    rows = [
        make_call(call_start="2024-02-29T23:59:59"),
        make_call(call_start="2024-03-01T00:00:00", call_type="sms"),
    ]
    rows.append(make_call(call_type=None, destination_country=None, cost_usd="NaN"))
    expected = [
        ("A1", date(2024, 2, 1), 1, 1.0, 0.5, 1, 0, 0, 0, 1),
        ("A1", march_date(1), 2, 2.0, 0.5, 0, 1, 0, 1, 1),
    ]
    check(customers.customer_monthly_usage, rows, expected)


def test_customers_with_equal_spend_share_a_quintile(check):
    cases = {
        "a": ("-1", 1),
        "b": ("2", 2),
        "c": ("2.001", 2),
        "d": ("3", 4),
        "e": ("inf", 5),
        "f": ("NaN", None),
    }
    rows = [
        make_call(customer_id=customer_id, cost_usd=cost)
        for customer_id, (cost, _) in cases.items()
    ]
    expected = [(customer_id, band) for customer_id, (_, band) in cases.items()]
    check(customers.customer_spend_quintiles, rows, expected, "customer_id spend_band")


def test_top_customers_break_tie_at_rank_ten_by_smaller_id(check):
    rows = [make_call(customer_id=f"A{n}", cost_usd=str(20 - n)) for n in range(1, 10)]
    rows += [
        make_call(customer_id="a", cost_usd="1.004"),
        make_call(customer_id="Z", cost_usd="1"),
    ]
    rows += [
        make_call(customer_id="home", cost_usd="99", destination_country="DE"),
        make_call(customer_id="x", cost_usd="inf"),
    ]
    expected = [*((n, f"A{n}") for n in range(1, 10)), (10, "Z")]
    check(customers.top_customers_by_country, rows, expected, "spend_rank customer_id")


def test_rolling_spend_window_covers_current_and_six_preceding_days(check):
    rows = [
        between(f"{day:02d}T00:00", "31T00:00", cost_usd="0.004") for day in (1, 7, 14)
    ]
    expected = [
        (march_date(1), 1, 0.0),
        (march_date(7), 2, 0.01),
        (march_date(14), 1, 0.0),
    ]
    check(
        customers.customer_rolling_spend,
        rows,
        expected,
        "call_date week_calls week_cost",
    )


def test_scorecard_includes_files_with_only_duplicates(check):
    rows = [
        make_call(),
        make_call(),
        make_call(customer_id=" "),
        make_call(duration_seconds="-1"),
        make_call(source_file="b.csv"),
    ]
    check(
        quality.file_quality_scorecard,
        rows,
        [("a.csv", 4, 1, 1, 1, 2, 1), ("b.csv", 1, 0, 0, 1, 0, 0)],
    )


def test_quality_alert_requires_more_than_twice_the_seven_day_baseline(check):
    fault_counts_by_day = {1: 1, 8: 2, 16: 1, 17: 3}
    rows = [
        make_call(
            ingestion_date=str(march_date(day)), cost_usd="" if n < fault_count else "x"
        )
        for day, fault_count in fault_counts_by_day.items()
        for n in range(4)
    ]
    expected = [
        (march_date(1), None, False),
        (march_date(8), 0.25, False),
        (march_date(16), None, False),
        (march_date(17), 0.25, True),
    ]
    check(
        quality.daily_quality_trend,
        rows,
        expected,
        "ingestion_date baseline_rate is_alert",
    )


def test_column_profile_summarizes_missing_unparseable_and_valid_values(check):
    rows = [
        make_call(cost_usd=cost)
        for cost in (None, "  ", "b", "a", " 😀😀😀😀 ", "0", "-0.0", "NaN", "nan", "1")
    ]

    def get_cost_profile(spark, data_dir):
        return quality.column_profile(spark, data_dir).where("column_name = 'cost_usd'")

    check(get_cost_profile, rows, [("cost_usd", 2, 3, 5, 3, 6, "a")])


def test_null_patterns_ignore_unparseable_values_and_missing_ingestion_date(check):
    rows = [
        make_call(cost_usd="free"),
        make_call(ingestion_date=None),
        make_call(cost_usd=" ", call_id=None, source_file="b.csv"),
    ]
    rows.append(make_call(cost_usd=None, call_id=""))
    check(
        quality.null_patterns, rows, [("", 2, 1, 0.5), ("call_id,cost_usd", 2, 2, 0.5)]
    )


def test_time_consistency_audit_has_one_second_tolerance(check):
    rows = [make_call(duration_seconds=seconds) for seconds in ("61", "58")] + [
        make_call(call_end=None, ingestion_date=None)
    ]
    rows += [
        between("01T10:00", "01T09:59", duration_seconds=None),
        between("02T00:00", "02T00:01"),
    ]
    expected = [
        (60, False, True, False),
        (-60, True, False, False),
        (60, False, False, True),
    ]
    columns = (
        "elapsed_seconds ends_before_start duration_mismatch starts_after_ingestion"
    )
    check(quality.time_consistency_audit, rows, expected, columns)


def test_ingestion_lag_uses_calendar_days_and_excludes_nulls_from_cumulative_share(
    check,
):
    rows = [
        make_call(),
        make_call(call_id="K2"),
        make_call(call_start="2024-02-29T23:59:59"),
        make_call(ingestion_date="2024-02-28"),
    ]
    expected = [(-2, 1, 0.25), (0, 2, 0.75), (1, 1, 1.0), (None, 1, None)]
    check(
        quality.ingestion_lag_distribution,
        [*rows, make_call(call_start=None)],
        expected,
    )


def test_inspection_sample_selects_twenty_smallest_hashes_per_file(spark, check):
    rows = [make_call(call_id=f"K{n}") for n in range(25)]
    hashes = sorted(
        row.record_hash for row in clean(make_raw_df(spark, rows)).collect()
    )
    expected = [
        ("a.csv", record_hash, rank, 25)
        for rank, record_hash in enumerate(hashes[:20], 1)
    ]
    columns = "source_file record_hash sample_rank file_rows"
    check(
        publishing.inspection_sample,
        [*rows, make_call(source_file="b.csv")],
        expected,
        columns,
    )


EVENLY_SPACED_CALLS = [
    make_call(duration_seconds=str(n), cost_usd=str(6 - n)) for n in range(1, 6)
]


def test_distribution_drift_for_delivery_in_single_band(check):
    bands = [(band, 0, 1 / 7) if band != 2 else (2, 1, 3 / 7) for band in range(1, 6)]
    expected = [
        ("duration_seconds", band, 1, new_count, (share - 0.2) * math.log(share / 0.2))
        for band, new_count, share in bands
    ]
    expected += [("cost_usd", band, 1, 0, 0.0) for band in range(1, 6)]
    columns = "column_name band baseline_count new_count drift"
    new_rows = [make_call(duration_seconds="2", cost_usd="NaN")]
    check(
        outliers.delivery_distribution_drift,
        EVENLY_SPACED_CALLS,
        expected,
        columns,
        new_rows,
    )


def test_outlier_candidates_exclude_boundary_values_and_put_nan_in_upper_tail(check):
    expected = [
        ("duration_seconds", 5.0, "upper", 4.0),
        ("cost_usd", 5.0, "upper", 4.0),
    ]
    rows = [*EVENLY_SPACED_CALLS, make_call(duration_seconds=None, cost_usd="NaN")]
    expected.append(("cost_usd", math.nan, "upper", 4.0))
    check(
        outliers.outlier_candidate_rows, rows, expected, "column_name value tail bound"
    )


def test_inversely_correlated_duration_and_cost_fill_quintile_matrix_antidiagonal(
    check,
):
    rows = [
        *EVENLY_SPACED_CALLS,
        make_call(duration_seconds=None, cost_usd="NaN", destination_country="DE"),
    ]
    check(
        outliers.quintile_band_matrix,
        rows,
        [*((n, 6 - n, 1, 1) for n in range(1, 6)), (None, 5, 1, 0)],
    )


def test_csv_export_sorts_customer_ids_in_byte_order(check):
    customer_ids = ["\tz", "B", "NULL", "a", "é", "～", "😀"]
    expected = [
        (customer_id, position) for position, customer_id in enumerate(customer_ids, 1)
    ]
    rows = [
        make_call(customer_id=customer_id) for customer_id in reversed(customer_ids)
    ]
    check(publishing.export_aggregates_csv, rows, expected, "customer_id row_position")


def test_outlier_report_accepts_numeric_columns_and_rejects_non_numeric_or_missing(
    spark,
):
    df = create_local_dataframe(
        spark,
        [(n, None, "x") for n in range(1, 11)],
        "`a.b` int, value double, note string",
    )
    expected = [
        ("a.b", 10, 2.0, 4.0, 6.0, 8.0, 1, 2, 3),
        ("value", 0, None, None, None, None, 0, 0, 0),
    ]
    assert_same_rows(collect_rows(outlier_report(df, ["a.b", "value"])), expected)
    for invalid_column in ("note", "absent"):
        with pytest.raises(ValueError, match=invalid_column):
            outlier_report(df, [invalid_column])
