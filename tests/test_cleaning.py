"""Tests for schema conformance, hashing, deduplication and aggregation on rows with known results."""

import hashlib
import json
import math
import random

from pyspark.sql import functions as F

from callsieve.operators.cleaning import (
    build_detail,
    clean,
    conform_to_raw_schema,
    discarded_rows,
    normalize,
    records_with_field,
    with_record_hash,
)
from callsieve.operators.customers import customer_aggregates
from callsieve.operators.quality import critical_nulls, quality_counts_by_file
from callsieve.plans.validation import validate_schema
from callsieve.schema import CUSTOMER_AGGREGATE_SCHEMA, DETAIL_SCHEMA, RAW_SCHEMA
from callsieve.sources.tables import create_local_dataframe
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    assert_same_rows,
    make_call,
    collect_dicts,
    make_raw_df,
    collect_rows,
)


def test_conform_matches_columns_by_exact_name_not_position(spark):
    source_df = create_local_dataframe(
        spark,
        [("x", 7, "", "y")],
        "CALL_ID string, cost_usd int, customer_id string, `a.b` string",
    )
    conformed_df = conform_to_raw_schema(source_df, make_raw_df(spark, [make_call()]))
    assert conformed_df.columns == RAW_SCHEMA.names
    assert collect_dicts(conformed_df) == [
        dict.fromkeys(RAW_SCHEMA.names) | {"cost_usd": "7", "customer_id": ""},
        make_call(),
    ]


def test_record_hash_is_sha256_of_normalized_fields_as_json(spark):
    row = make_call(
        call_id=' é"\\\t ',
        customer_id=None,
        call_start="2024-03-10T02:30:00",
        call_type="sms",
        cost_usd="25e6",
    )
    timestamps = ["2024-03-10 02:30:00", "2024-03-01 10:01:00"]
    normalized_values = [
        'é"\\\t',
        "__NULL__",
        *timestamps,
        "60",
        "SMS",
        "DE",
        "FR",
        "2.5E7",
        "2024-03-01",
    ]
    expected = hashlib.sha256(
        json.dumps(
            normalized_values, separators=(",", ":"), ensure_ascii=False
        ).encode()
    ).hexdigest()
    assert (
        with_record_hash(normalize(make_raw_df(spark, [row]))).first().record_hash
        == expected
    )


def test_detail_has_declared_schema_and_derived_columns(spark):
    rows = [
        make_call(
            call_id="domestic",
            duration_seconds="478",
            origin_country="cl",
            destination_country=" CL",
        ),
        make_call(call_id="abroad", customer_id=" "),
        make_call(call_id="unknown", duration_seconds="abc", origin_country=None),
        make_call(call_id="negative", duration_seconds="-50"),
    ]
    detail_df = clean(make_raw_df(spark, rows))
    validate_schema(detail_df, DETAIL_SCHEMA, "detail")
    assert_same_rows(
        collect_rows(
            detail_df.select(
                "call_id",
                "customer_id_is_null",
                "call_duration_minutes",
                "is_international_call",
            )
        ),
        [
            ("domestic", False, 478 / 60, False),
            ("abroad", True, 1.0, True),
            ("unknown", False, None, None),
        ],
    )


def test_build_detail_on_normalized_records_matches_clean(spark):
    raw_df = make_raw_df(spark, make_edge_case_rows(500, seed=3))
    assert_same_rows(
        collect_rows(build_detail(normalize(raw_df))), collect_rows(clean(raw_df))
    )


def test_deduplicates_normalized_rows_keeping_min_source_file(spark):
    rows = [
        make_call(source_file="é.csv"),
        make_call(
            source_file="b.csv",
            call_type=" voice",
            duration_seconds="60.9",
            cost_usd=".50",
        ),
        make_call(source_file="Z.csv", origin_country="de"),
        make_call(source_file="c.csv", call_id="k1"),
        make_call(source_file="d.csv", ingestion_date="2024-03-02"),
    ]
    assert sorted(
        row.source_file for row in clean(make_raw_df(spark, rows)).collect()
    ) == ["Z.csv", "c.csv", "d.csv"]


def test_retained_duplicate_determines_null_or_null_sentinel(spark):
    rows = [
        make_call(call_id="1", customer_id="__NULL__", source_file="a.csv"),
        make_call(call_id="1", customer_id=None, source_file="b.csv"),
        make_call(call_id="2", customer_id="__NULL__", source_file="b.csv"),
        make_call(call_id="2", customer_id="", source_file="a.csv"),
    ]
    assert dict(
        collect_rows(clean(make_raw_df(spark, rows)).select("call_id", "customer_id"))
    ) == {"1": "__NULL__", "2": None}


def test_keys_match_detail_when_deduplication_is_skipped(spark):
    raw_df = make_raw_df(spark, make_edge_case_rows(2_000, seed=3))
    for field in ("call_id", "customer_id"):
        keys_df = with_record_hash(records_with_field(raw_df, field)).select(
            "record_hash", field
        )
        assert set(collect_rows(keys_df)) == set(
            collect_rows(clean(raw_df).select("record_hash", field).dropna())
        )


def test_positive_and_negative_zero_costs_are_distinct_records(spark):
    detail_df = clean(
        make_raw_df(
            spark,
            [make_call(cost_usd=cost) for cost in ("0", "-0.0", "-0", "NaN", "nan")],
        )
    )
    assert sorted(repr(row.cost_usd) for row in detail_df.collect()) == [
        "-0.0",
        "0.0",
        "nan",
    ]


def test_deduplication_by_fields_matches_deduplication_by_hash(spark):
    raw_df = make_raw_df(spark, make_edge_case_rows(2_000, seed=3))
    valid_df = with_record_hash(normalize(raw_df)).where(
        "duration_seconds IS NULL OR duration_seconds >= 0"
    )
    expected_df = valid_df.groupBy("record_hash").agg(F.min("source_file"))
    assert_same_rows(
        collect_rows(clean(raw_df).select("record_hash", "source_file")),
        collect_rows(expected_df),
    )
    assert discarded_rows(raw_df).count() + valid_df.count() == 2_000


def test_customer_aggregates_handle_null_and_extreme_costs(spark):
    costs_by_customer = {
        "half": ["1.0", "0.005"],
        "credit": ["-1.0", "-0.005"],
        "none": [None, "n/a"],
        "nan": ["1", "NaN"],
        "both": ["inf", "-inf"],
        "inf": ["1", "-inf"],
        "huge": ["1e308", "1"],
        None: ["5"],
    }
    rows = [
        make_call(
            call_id=str(index),
            customer_id=customer,
            cost_usd=cost,
            duration_seconds=str(2**63 - 1) if customer == "huge" else None,
        )
        for customer, costs in costs_by_customer.items()
        for index, cost in enumerate(costs)
    ]
    aggregates_df = customer_aggregates(clean(make_raw_df(spark, rows)))
    validate_schema(aggregates_df, CUSTOMER_AGGREGATE_SCHEMA, "totals")
    expected = [
        ("both", 2, None, math.nan),
        ("credit", 2, None, -1.01),
        ("half", 2, None, 1.01),
        ("huge", 2, 2**64 / 60, 1e308),
        ("inf", 2, None, -math.inf),
        ("nan", 2, None, math.nan),
        ("none", 2, None, None),
    ]
    assert_same_rows(collect_rows(aggregates_df), expected)
    assert [row.customer_id for row in aggregates_df.collect()] == [
        row[0] for row in expected
    ]


def test_half_cent_rounding_is_independent_of_summation_order(spark):
    rng = random.Random(5)
    thousandths = [rng.randrange(5_000) for _ in range(999)]
    thousandths.append((5 - sum(thousandths)) % 10)
    detail_df = clean(
        make_raw_df(
            spark,
            [
                make_call(call_id=str(n), cost_usd=str(t / 1_000))
                for n, t in enumerate(thousandths)
            ],
        )
    )
    totals = {
        customer_aggregates(detail_df.repartition(num_partitions)).first().total_cost
        for num_partitions in (1, 3, 7)
    }
    assert totals == {(sum(thousandths) + 5) / 1_000}


def test_missing_values_are_counted_on_raw_strings(spark):
    rows = [
        make_call(
            customer_id="  ",
            duration_seconds="abc",
            call_type="\t",
            ingestion_date=None,
        )
    ] + [make_call()] * 31
    null_stats = {
        name: stats
        for name, *stats in critical_nulls(
            quality_counts_by_file(make_raw_df(spark, rows))
        ).collect()
    }
    assert null_stats.pop("customer_id") == [1, 3.12]
    assert list(null_stats.values()) == [[0, 0.0]] * 8
