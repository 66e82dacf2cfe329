"""Machine learning queries that fit models to the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callsieve.models import anomalies, costs, segments, verdicts
from callsieve.operators.cleaning import clean, conform_to_raw_schema
from callsieve.operators.customers import customer_totals
from callsieve.queries.cleaning import silver_detail
from callsieve.sources.tables import read_table

# Records ingested on or after this date are held out as the test set for model evaluation.
TEST_FROM = date(2024, 3, 25)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer totals with each customer assigned to one of four usage segments."""
    return segments.customer_segments(customer_totals(silver_detail(spark, data_dir)))


def review_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each record needs review, using a model trained on earlier review labels."""
    return verdicts.review_scores(
        verdicts.labelled_detail(read_table(spark, data_dir, "reviewed_calls")),
        TEST_FROM,
    )


def estimate_missing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cost of every rated and unrated record, using a model trained on rated records."""
    raw_df = conform_to_raw_schema(
        read_table(spark, data_dir, "raw_calls"),
        read_table(spark, data_dir, "unrated_calls"),
    )
    return costs.estimate_costs(clean(raw_df), TEST_FROM)


def call_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each call's route, hour, duration and cost are for its customer."""
    return anomalies.anomaly_scores(silver_detail(spark, data_dir))
