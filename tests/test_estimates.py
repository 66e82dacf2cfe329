"""Test that sketch estimates are within their stated error bounds of exact counts computed in Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from callsieve.operators import sketches
from callsieve.operators.cleaning import (
    drop_negative_durations,
    normalize,
    with_record_hash,
)
from callsieve.queries import cleaning, estimates
from callsieve.sources.tables import read_raw_calls
from tests.support import data_folder, collect_dicts, collect_rows


@pytest.fixture(params=["delivered", "odd", "empty"])
def folder(request):
    if request.param == "delivered":
        return str(data_folder("sf0.01"))
    return str(request.getfixturevalue(f"{request.param}_folder"))


def test_approx_quintiles_are_within_rank_error_and_tail_counts_are_exact(
    spark, folder
):
    records = collect_dicts(cleaning.silver_detail(spark, folder))
    report = estimates.approx_quintile_outliers(spark, folder).collect()
    assert sorted(row.column_name for row in report) == ["cost_usd", "duration_seconds"]
    for (
        column_name,
        count,
        *quintiles,
        lower_count,
        upper_count,
        candidate_count,
    ) in report:
        values = [
            record[column_name] for record in records if record[column_name] is not None
        ]
        sorted_values = sorted(value for value in values if not math.isnan(value))
        assert count == len(sorted_values)
        if not sorted_values:
            assert (quintiles, lower_count, upper_count, candidate_count) == (
                [None] * 4,
                0,
                0,
                0,
            )
            continue
        for k, quintile in enumerate(quintiles, start=1):
            target_rank = math.ceil(k * count / 5)
            tolerance = 0.001 * count + 1
            assert quintile in sorted_values
            assert (
                bisect_left(sorted_values, quintile) + 1 - tolerance
                <= target_rank
                <= bisect_right(sorted_values, quintile) + tolerance
            )
        assert lower_count == sum(value < quintiles[0] for value in values)
        assert upper_count == sum(not value <= quintiles[3] for value in values)
        assert candidate_count == lower_count + upper_count


def test_active_customers_per_day_week_and_overall(spark, folder):
    callers_by_period = defaultdict(list)
    for customer_id, start in collect_rows(
        cleaning.silver_detail(spark, folder)
        .select("customer_id", "call_start")
        .dropna()
    ):
        day = start.date()
        for period in (
            ("day", day),
            ("week", day - timedelta(days=day.weekday())),
            ("all", None),
        ):
            callers_by_period[period].append(customer_id)
    report = estimates.approx_active_customers(spark, folder).collect()
    estimates_by_period = {(grain, start): metrics for grain, start, *metrics in report}
    assert estimates_by_period.keys() == callers_by_period.keys()
    for period, (call_count, customer_count) in estimates_by_period.items():
        assert call_count == len(callers_by_period[period])
        assert customer_count == pytest.approx(
            len(set(callers_by_period[period])), rel=0.02, abs=1
        )


def test_distinct_records_per_ingestion_date(spark, folder):
    hashes_by_day = defaultdict(list)
    valid_df = with_record_hash(
        drop_negative_durations(normalize(read_raw_calls(spark, folder)))
    )
    for day, record_hash in collect_rows(
        valid_df.select("ingestion_date", "record_hash")
    ):
        hashes_by_day[day].append(record_hash)
    estimates_by_day = {
        day: metrics
        for day, *metrics in estimates.approx_distinct_records(spark, folder).collect()
    }
    assert estimates_by_day.keys() == hashes_by_day.keys()
    for day, (row_count, distinct_count, duplicate_rate) in estimates_by_day.items():
        assert row_count == len(hashes_by_day[day]) and 1 <= distinct_count <= row_count
        assert distinct_count == pytest.approx(
            len(set(hashes_by_day[day])), rel=0.02, abs=1
        )
        assert duplicate_rate == 1 - distinct_count / row_count


def assert_heavy_customers_found(report, exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimated_counts = {row.customer_id: row.estimated_rows for row in report}
    assert {row.total_rows for row in report} <= {total}
    assert {
        customer_id
        for customer_id, count in exact_counts.items()
        if count >= 0.005 * total
    } <= estimated_counts.keys()
    for customer_id, estimate in estimated_counts.items():
        assert exact_counts[customer_id] >= 0.004 * total
        assert abs(estimate - exact_counts[customer_id]) <= 0.001 * total


def test_heavy_customers(spark, folder):
    customer_ids = (
        raw_id.strip(" ")
        for (raw_id,) in collect_rows(
            read_raw_calls(spark, folder).select("customer_id").dropna()
        )
    )
    report = estimates.approx_heavy_customers(spark, folder).collect()
    assert_heavy_customers_found(report, Counter(filter(None, customer_ids)))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_heavy_customers_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1_000
    frequent_id = (
        when(bucket < 300, "third")
        .when(bucket < 305, "on the limit")
        .when(bucket < 308, "below")
    )
    customer_id = frequent_id.otherwise(col("id").cast("string"))
    raw_df = spark.range(0, 400_000, 1, 6).select(customer_id.alias("customer_id"))
    assert_heavy_customers_found(
        sketches.heavy_customers(raw_df).collect(),
        Counter(raw_id for (raw_id,) in collect_rows(raw_df)),
    )
