"""Batch pipeline that turns CSV files into cleaned call detail, customer aggregates, CSV exports and a report."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from callsieve.operators.cleaning import clean
from callsieve.operators.customers import customer_aggregates
from callsieve.operators.outliers import quintile_outliers
from callsieve.plans import outputs
from callsieve.plans.report import (
    build_report,
    count_input,
    count_output,
    invalidate_report,
    write_report,
)
from callsieve.sinks.exports import publish_csv, publish_parquet
from callsieve.sources.files import Location, join_path
from callsieve.sources.landing import read_delivery
from callsieve.workspace import run_concurrently, materialize


@dataclass(frozen=True)
class BatchResult:
    """Outputs of a batch run. Both DataFrames read from storage, so using them does not rerun the cleaning."""

    silver_detail: DataFrame
    customer_aggregates: DataFrame
    report: dict


def run_batch(
    spark: SparkSession,
    input_path: Location,
    output_path: Location = "outputs",
    write: bool = True,
    *,
    single_csv_file: bool = False,
    on_published: Callable[[str], None] | None = None,
) -> BatchResult:
    """Run the pipeline on a landing directory, or on a single file with any extension.

    If ``write`` is False, nothing is published and the output directory is left untouched. See
    ``run_on_rows`` for the other options.
    """
    delivery = read_delivery(spark, input_path)
    return run_on_rows(
        delivery.rows,
        output_path if write else None,
        headers=delivery.headers,
        input_path=input_path,
        single_csv_file=single_csv_file,
        on_published=on_published,
    )


def run_on_rows(
    raw_df: DataFrame,
    output_path: Location | None,
    *,
    headers: DataFrame | None = None,
    input_path: Location = "",
    single_csv_file: bool = False,
    on_published: Callable[[str], None] | None = None,
) -> BatchResult:
    """Run the pipeline on raw rows and publish to ``output_path`` unless it is None.

    The raw rows are scanned twice, once for counting and once for cleaning. Everything else is
    derived from the stored detail table, so the report reflects what was written.

    Each output is overwritten. The previous report is invalidated first and the new one is written
    last. To recover from an interrupted run, rerun it. ``on_published`` is called with the relative
    path of each completed output. ``single_csv_file`` writes each CSV export as a single file.
    """
    spark = raw_df.sparkSession

    def notify_published(relative_path: str) -> None:
        if on_published is not None:
            on_published(relative_path)

    def write_table(df: DataFrame, relative_path: str) -> DataFrame:
        if output_path is None:
            return materialize(df)
        stored_df = publish_parquet(df, join_path(output_path, relative_path))
        notify_published(relative_path)
        return stored_df

    def export_csv(df: DataFrame, relative_path: str, *order_by: str) -> None:
        if output_path is not None:
            publish_csv(
                df, join_path(output_path, relative_path), order_by, single_csv_file
            )
            notify_published(relative_path)

    def write_aggregates() -> tuple[DataFrame, Row]:
        stored_df = write_table(customer_aggregates(detail_df), outputs.AGGREGATES_PATH)
        output_counts, _ = run_concurrently(
            spark,
            lambda: count_output(detail_df, stored_df),
            lambda: export_csv(stored_df, outputs.AGGREGATES_CSV_PATH, "customer_id"),
        )
        return stored_df.orderBy("customer_id"), output_counts

    if output_path is not None:
        invalidate_report(spark, join_path(output_path, outputs.REPORT_PATH))
    detail_df, file_stats = run_concurrently(
        spark,
        lambda: write_table(clean(raw_df), outputs.DETAIL_PATH),
        lambda: count_input(raw_df, headers),
    )
    outliers, (aggregates_df, output_counts), _ = run_concurrently(
        spark,
        lambda: quintile_outliers(detail_df).collect(),
        write_aggregates,
        lambda: export_csv(detail_df, outputs.DETAIL_CSV_PATH),
    )
    report = build_report(file_stats, output_counts, outliers, input_path)
    if output_path is not None:
        write_report(spark, report, join_path(output_path, outputs.REPORT_PATH))
        notify_published(outputs.REPORT_PATH)
    return BatchResult(detail_df, aggregates_df, report)
