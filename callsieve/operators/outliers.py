"""Outlier candidates and distribution checks built on the quintiles of duration and cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    ln,
    struct,
    when,
)

from callsieve.functions.numbers import is_comparable, round_half_even
from callsieve.operators.quantiles import (
    QUINTILES,
    TAIL_COUNTS,
    assign_band,
    cut_points,
    histogram,
    measure_histogram,
    unpivot_measures,
    quintiles,
)
from callsieve.schema import MEASURES
from callsieve.sources.tables import create_local_dataframe
from callsieve.workspace import run_concurrently, materialize

BANDS = range(1, len(QUINTILES) + 2)


def outlier_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per given numeric column, with its exact quintiles (rounded to six decimals) and tail counts."""
    rounded_quintiles = (
        round_half_even(col(name), 6).alias(name) for name in QUINTILES
    )
    exact_quintiles = quintiles(measure_histogram(df, columns), ["column_name"])
    return exact_quintiles.select(
        "column_name", "value_count", *rounded_quintiles, *TAIL_COUNTS
    )


def quintile_outliers(detail: DataFrame) -> DataFrame:
    """Return the ``outlier_report`` for duration and cost, formatted for the quality report."""
    return outlier_report(detail, MEASURES).drop("value_count")


def quintiles_by_call_type(detail: DataFrame) -> DataFrame:
    """Compute quintiles and tail counts of both measures per call type, split by domestic and international."""
    dimensions = ["call_type", "is_international_call"]
    keys = [*dimensions, "column_name"]
    return quintiles(histogram(unpivot_measures(detail, *dimensions), keys), keys)


def quintiles_by_customer(detail: DataFrame) -> DataFrame:
    """Compute cost quintiles and tail counts per customer."""
    costs = detail.where(~col("customer_id_is_null")).select(
        "customer_id", col("cost_usd").alias("value")
    )
    return quintiles(histogram(costs, ["customer_id"]), ["customer_id"])


def outlier_candidate_rows(detail: DataFrame) -> DataFrame:
    """Return one row per record and measure whose value lies in a tail, with the bound it crosses."""
    records = materialize(detail.select("record_hash", "customer_id", *MEASURES))
    boundaries = cut_points(measure_histogram(records))

    def classify_tail(name: str) -> Column:
        value = col(name).cast("double")
        p20, *_, p80 = (
            lit(boundary).cast("double")
            for boundary in boundaries.get(name, (None, None))
        )
        return struct(
            lit(name).alias("column_name"),
            value.alias("value"),
            when(value < p20, "lower").when(value > p80, "upper").alias("tail"),
            when(value < p20, p20).otherwise(p80).alias("bound"),
        )

    return (
        records.select(
            "record_hash", "customer_id", inline(array(*map(classify_tail, MEASURES)))
        )
        .where(col("tail").isNotNull())
        .select("record_hash", "column_name", "customer_id", "value", "tail", "bound")
    )


def quintile_band_matrix(detail: DataFrame) -> DataFrame:
    """Count records per duration band and cost band, to reveal short expensive calls and long cheap ones."""
    pair_counts = materialize(
        detail.groupBy(*MEASURES).agg(
            count("*").alias("copies"),
            count_if("is_international_call").alias("international"),
        )
    )
    boundaries = cut_points(
        unpivot_measures(pair_counts, "copies")
        .groupBy("column_name", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    return pair_counts.groupBy(
        assign_band(
            col("duration_seconds").cast("double"),
            boundaries.get("duration_seconds", ()),
        ).alias("duration_band"),
        assign_band(col("cost_usd"), boundaries.get("cost_usd", ())).alias("cost_band"),
    ).agg(
        F.sum("copies").alias("record_count"),
        F.sum("international").alias("international_count"),
    )


def distribution_drift(baseline: DataFrame, delivery: DataFrame) -> DataFrame:
    """Compare the measure distributions of new and baseline call detail over the baseline's quintile bands.

    ``drift`` is the band's contribution to the population stability index (PSI). Counts are
    smoothed by adding 0.5 to every band, so an empty band has a nonzero share.
    """
    spark = baseline.sparkSession
    baseline_histogram, new_histogram = run_concurrently(
        spark,
        lambda: materialize(measure_histogram(baseline)),
        lambda: materialize(measure_histogram(delivery)),
    )
    value = col("value")
    boundaries = cut_points(baseline_histogram)
    value_band = coalesce(
        *(
            when(
                col("column_name") == name, assign_band(value, boundaries.get(name, ()))
            )
            for name in MEASURES
        )
    )
    banded_counts = (
        baseline_histogram.withColumnRenamed("copies", "baseline_count")
        .unionByName(
            new_histogram.withColumnRenamed("copies", "new_count"),
            allowMissingColumns=True,
        )
        .where(is_comparable(value))
        .select("column_name", value_band.alias("band"), "baseline_count", "new_count")
    )
    all_bands = create_local_dataframe(
        spark,
        [(name, band, 0, 0) for name in MEASURES for band in BANDS],
        "column_name string, band int, baseline_count bigint, new_count bigint",
    )

    def smoothed_share(count_column: str) -> Column:
        return (col(count_column) + 0.5) / F.sum(col(count_column) + 0.5).over(
            Window.partitionBy("column_name")
        )

    baseline_share = col("baseline_share")
    new_share = col("new_share")
    return (
        banded_counts.union(all_bands)
        .groupBy("column_name", "band")
        .agg(
            F.sum("baseline_count").alias("baseline_count"),
            F.sum("new_count").alias("new_count"),
        )
        .withColumns(
            {
                "baseline_share": smoothed_share("baseline_count"),
                "new_share": smoothed_share("new_count"),
            }
        )
        .withColumn(
            "drift", (new_share - baseline_share) * ln(new_share / baseline_share)
        )
    )
