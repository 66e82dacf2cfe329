"""Evaluate the models on held-out data and synthetic test cases."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit, when

from callsieve.models.anomalies import anomaly_scores
from callsieve.models.costs import estimate_costs
from callsieve.models.header_mapping import (
    recover_drifted_batches,
    suggest_header_mapping,
)
from callsieve.models.segments import TOTAL_COLUMNS, customer_segments
from callsieve.models.verdicts import labelled_detail, review_scores
from callsieve.operators.cleaning import clean
from callsieve.queries import cleaning, learning
from callsieve.schema import CUSTOMER_AGGREGATE_SCHEMA, RECORD_FIELDS
from callsieve.sources.landing import list_batches, read_headers, read_lines
from callsieve.sources.tables import create_local_dataframe, read_table
from tests.support import (
    HEADER,
    assert_same_rows,
    make_call,
    make_csv_line,
    data_folder,
    make_raw_df,
    collect_rows,
    write_files,
)


def sample_data_dir() -> str:
    return str(data_folder("sf0.01"))


def test_segments_are_compact_and_ordered_by_usage(spark):
    customers = learning.customer_segments(spark, sample_data_dir()).toPandas()
    totals = customers[list(TOTAL_COLUMNS)].astype(float)
    eligible = (np.isfinite(totals) & (totals >= 0)).all(axis=1)
    assert customers.segment.notna().equals(eligible)

    log_totals = np.log1p(totals[eligible])
    segment = customers.segment[eligible].astype(int)
    features = (log_totals - log_totals.mean()) / log_totals.std(ddof=0)
    centroids = features.groupby(segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(features)), segment]
    assert (
        centroids.index.tolist() == [0, 1, 2, 3]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= 0.45 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("eligible", [0, 1, 3])
def test_segmentation_handles_few_identical_customers(spark, eligible):
    rows = [(f"A{n}", 1, 2.0, 3.0) for n in range(eligible)]
    rows += [("x", 1, None, 1.0), ("y", 1, 1.0, -1.0), ("z", 1, 1.0, np.nan)]
    segments_df = customer_segments(
        create_local_dataframe(spark, rows, CUSTOMER_AGGREGATE_SCHEMA)
    )
    expected = {
        customer: 0 if customer.startswith("A") else None for customer, *_ in rows
    }
    assert dict(collect_rows(segments_df.select("customer_id", "segment"))) == expected


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_review_classifier_meets_holdout_auc_without_label_leakage(spark):
    labelled_df = labelled_detail(
        read_table(spark, sample_data_dir(), "reviewed_calls")
    )
    scores = (
        review_scores(labelled_df, learning.TEST_FROM)
        .toPandas()
        .set_index("record_hash")
        .sort_index()
    )
    held_out = scores[scores.row_role == "test"]
    assert area_under_curve(held_out.label, held_out.review_probability) >= 0.75

    is_train = col("ingestion_date") < lit(learning.TEST_FROM)
    flipped_df = labelled_df.withColumn(
        "label", when(is_train, col("label")).otherwise(1 - col("label"))
    )
    flipped_scores = (
        review_scores(flipped_df, learning.TEST_FROM)
        .toPandas()
        .set_index("record_hash")
        .sort_index()
    )
    np.testing.assert_allclose(
        flipped_scores.review_probability, scores.review_probability, atol=1e-9
    )


def test_review_label_takes_precedence_and_single_class_gives_constant_score(spark):
    rows = [make_call(call_id=name) for name in ("OK", " review ", "PENDING")] + [
        make_call(call_id="OK", ingestion_date=None)
    ]
    reviewed_df = make_raw_df(spark, rows).withColumn("record_status", col("call_id"))
    approved_df = reviewed_df.where("ingestion_date IS NOT NULL AND call_id = 'OK'")
    conflicting_df = reviewed_df.union(
        approved_df.withColumn("record_status", lit("Review"))
    )
    scores_df = review_scores(labelled_detail(conflicting_df), date(2024, 3, 2)).drop(
        "record_hash"
    )
    expected = [
        (1, "train", 0.75),
        (1, "train", 0.75),
        (None, "unlabelled", 0.75),
        (0, "test", 0.75),
    ]
    assert_same_rows(collect_rows(scores_df), expected)


def test_cost_model_beats_holdout_baseline_without_target_leakage(spark):
    detail_df = cleaning.silver_detail(spark, sample_data_dir())
    estimates = (
        estimate_costs(detail_df, learning.TEST_FROM)
        .toPandas()
        .set_index("record_hash")
        .sort_index()
    )
    train, test = (estimates[estimates.row_role == role] for role in ("train", "test"))
    baseline_error = (test.cost_usd - train.cost_usd.median()).abs().mean()
    assert (test.cost_usd - test.estimated_cost).abs().mean() <= 0.5 * baseline_error

    is_train = col("ingestion_date") < lit(learning.TEST_FROM)
    altered_df = detail_df.withColumn(
        "cost_usd", when(is_train, col("cost_usd")).otherwise(500.0)
    )
    altered_estimates = (
        estimate_costs(altered_df, learning.TEST_FROM)
        .toPandas()
        .set_index("record_hash")
        .sort_index()
    )
    np.testing.assert_allclose(
        altered_estimates.estimated_cost, estimates.estimated_cost, atol=1e-9
    )


def test_costs_are_zero_without_training_records(spark):
    detail_df = clean(
        make_raw_df(
            spark,
            [make_call(), make_call(cost_usd="NaN"), make_call(cost_usd="1000.5")],
        )
    )
    estimates_df = estimate_costs(detail_df, date(2024, 1, 1)).select(
        "row_role", "estimated_cost"
    )
    assert_same_rows(
        collect_rows(estimates_df), [("test", 0.0), ("unrated", 0.0), ("unrated", 0.0)]
    )


@pytest.mark.parametrize(
    ("query", "score", "limit"),
    [
        (learning.review_status_classifier, "review_probability", 1),
        (learning.estimate_missing_costs, "estimated_cost", 1_000),
        (learning.call_anomaly_scores, "anomaly_score", 200),
    ],
)
def test_each_edge_case_record_gets_one_score_in_range(
    spark, odd_folder, empty_folder, query, score, limit
):
    scores = query(spark, str(odd_folder)).toPandas()
    assert (
        len(scores) > 100
        and scores.record_hash.is_unique
        and scores[score].between(0, limit).all()
    )
    assert query(spark, str(empty_folder)).count() == 0


def test_anomaly_scores_use_per_customer_baselines(spark):
    rng = random.Random(1)

    def make_customer_call(
        call_id: str,
        customer: str,
        hour: int,
        country: str,
        seconds: int,
        cost: float | None = None,
    ) -> dict:
        return make_call(
            call_id=call_id,
            customer_id=customer,
            call_start=f"2024-03-01T{hour:02d}:00:00",
            destination_country=country,
            duration_seconds=str(seconds),
            cost_usd=str(seconds / 600 if cost is None else cost),
        )

    rows = [
        make_customer_call(
            f"day {n}", "office", rng.randrange(8, 16), "DE", rng.choice([60, 200])
        )
        for n in range(200)
    ]
    rows += [
        make_customer_call(
            f"night {n}", "night owl", rng.randrange(4), "BR", rng.choice([60, 3_000])
        )
        for n in range(200)
    ]
    # Each feature value below is common overall, but rare for this customer or in this combination.
    rows += [
        make_customer_call("hour", "office", 2, "DE", 60),
        make_customer_call("route", "office", 9, "BR", 60),
        make_customer_call("duration", "office", 9, "DE", 3_000),
        make_customer_call("cost", "night owl", 2, "BR", 60, cost=5.0),
    ]
    detail_df = clean(make_raw_df(spark, rows))
    scores_df = anomaly_scores(detail_df).join(
        detail_df.select("record_hash", "call_id"), "record_hash"
    )
    top_anomalies = scores_df.orderBy(desc("anomaly_score")).take(4)
    reasons = {row.call_id: row.main_reason for row in top_anomalies}
    assert reasons == {name: name for name in ("hour", "route", "duration", "cost")}


def test_drifted_columns_are_mapped_by_content_name_and_position(spark, tmp_path):
    rng = random.Random(2)

    def make_lines(count: int, suffix: str = "") -> list[str]:
        return [
            make_csv_line(
                call_id=f"K{rng.randrange(10**6):06d}",
                customer_id=f"A{rng.randrange(10**4):04d}",
                duration_seconds=str(rng.randrange(500)),
                call_type=rng.choice(["VOICE", "SMS"]),
                origin_country=rng.choice(["DE", "FR"]),
                destination_country=rng.choice(["DE", "FR"]),
                cost_usd=f"{rng.random():.2f}",
            )
            + suffix
            for _ in range(count)
        ]

    renamed_header = HEADER.replace("call_id", "ref").replace(
        "call_start,call_end", "End,Start"
    )
    renamed_header = renamed_header.replace("cost_usd", '"price, USD"')
    files = {
        "good.csv": [HEADER, *make_lines(200)],
        "headerless.csv": make_lines(30),
        "semicolons.csv": [
            line.replace(",", ";") for line in [HEADER, *make_lines(30)]
        ],
        "renamed.csv": [f"{renamed_header},status", *make_lines(30, ",OK")],
        "swapped.csv": [
            HEADER.replace("call_start,call_end", "CALL_END,CALL_START"),
            *make_lines(30),
        ],
        "empty.csv": [],
    }
    batches = list_batches(
        spark,
        write_files(
            tmp_path, {name: "\n".join(lines) for name, lines in files.items()}
        ),
    )
    mapping_df = suggest_header_mapping(
        read_headers(spark, batches), read_lines(spark, batches)
    )
    fields = list(enumerate(RECORD_FIELDS, start=1))
    assert_same_rows(
        collect_rows(
            mapping_df.select(
                "source_file",
                "delimiter",
                "has_header",
                "column_position",
                "suggested_field",
            )
        ),
        [("headerless.csv", ",", False, *field) for field in fields]
        + [("semicolons.csv", ";", True, *field) for field in fields]
        + [
            ("swapped.csv", ",", True, *field)
            for field in [(3, "call_end"), (4, "call_start")]
        ]
        + [
            ("renamed.csv", ",", True, *field)
            for field in [
                (1, "call_id"),
                (3, "call_end"),
                (4, "call_start"),
                (9, "cost_usd"),
                (11, None),
            ]
        ],
    )


def test_recovers_values_from_batches_with_drifted_headers(spark, tmp_path):
    rows = [
        make_call(
            call_id=f"K{n:06d}", customer_id=f"A{n % 7:03d}", cost_usd=f"{n % 9}.25"
        )
        for n in range(40)
    ]
    aliases = {
        "cost_usd": "price",
        "call_end": "End",
        "customer_id": "acct",
        "call_start": "Start",
        "call_id": "ref",
    }
    column_order = [*aliases, *(name for name in RECORD_FIELDS if name not in aliases)]

    def format_lines(fields, delimiter: str) -> list[str]:
        return [delimiter.join(row[name] for name in fields) for row in rows]

    files = {
        "good.csv": [HEADER, *format_lines(RECORD_FIELDS, ",")],
        "scrambled.csv": [
            ";".join(aliases.get(name, name) for name in column_order),
            *format_lines(column_order, ";"),
        ],
        "headerless.csv": format_lines(RECORD_FIELDS, ","),
    }
    batches = list_batches(
        spark,
        write_files(
            tmp_path, {name: "\n".join(lines) for name, lines in files.items()}
        ),
    )
    recovered_df = recover_drifted_batches(
        read_headers(spark, batches), read_lines(spark, batches)
    )
    expected = [
        row | {"source_file": name}
        for name in ("scrambled.csv", "headerless.csv")
        for row in rows
    ]
    assert_same_rows(
        collect_rows(recovered_df), [tuple(row.values()) for row in expected]
    )
