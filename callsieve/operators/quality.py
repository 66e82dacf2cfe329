"""Data quality metrics for missing, unparsable, discarded, duplicate and inconsistent data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    length,
    lit,
    nullif,
    nvl2,
    posexplode,
    row_number,
    sequence,
    struct,
    trim,
    try_divide,
    when,
)

from callsieve.functions.numbers import round_half_even
from callsieve.functions.reuse import built_once
from callsieve.functions.times import elapsed_seconds, utc_date
from callsieve.operators.cleaning import (
    PARSERS,
    is_discarded,
    is_incomplete,
    is_missing,
    parsed,
)
from callsieve.schema import CRITICAL_FIELDS, RECORD_FIELDS
from callsieve.sources.tables import create_local_dataframe

BASELINE_DAYS = 7
ALERT_FACTOR = 2
DURATION_TOLERANCE_SECONDS = 1

BLANK_COUNTS = {field: f"blank_{field}" for field in CRITICAL_FIELDS}

# Fields where different trimmed strings can parse to the same value, such as 1.5 and 1.50.
_NORMALIZED_FIELDS = (
    "duration_seconds",
    "call_type",
    "origin_country",
    "destination_country",
    "cost_usd",
)


@built_once
def _quality_count_aggregates() -> tuple[Column, ...]:
    return (
        count("*").alias("raw_rows"),
        count_if(is_incomplete()).alias("incomplete_rows"),
        count_if(is_discarded()).alias("negative_duration"),
        *(
            count_if(is_missing(field)).alias(name)
            for field, name in BLANK_COUNTS.items()
        ),
    )


def quality_counts_by_file(raw: DataFrame) -> DataFrame:
    """Compute all quality counts on the raw text per ``source_file`` in one pass. ``raw`` may be a stream.

    The columns are ``raw_rows``, ``incomplete_rows``, ``negative_duration`` and ``blank_FIELD``
    for each critical field.
    """
    return raw.groupBy("source_file").agg(*_quality_count_aggregates())


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0)).alias(column)


def blank_counts(quality_counts: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the blank counts to long format: ``id_columns``, ``column_name`` and ``null_count``."""
    renamed = quality_counts.withColumnsRenamed(
        {name: field for field, name in BLANK_COUNTS.items()}
    )
    return renamed.unpivot(
        list(id_columns), list(CRITICAL_FIELDS), "column_name", "null_count"
    )


def critical_nulls(quality_counts: DataFrame) -> DataFrame:
    """Return the count and percentage of raw rows missing each critical field, across all files."""
    totals = quality_counts.agg(
        _sum_or_zero("raw_rows"), *map(_sum_or_zero, BLANK_COUNTS.values())
    )
    percentage = coalesce(try_divide("null_count", "raw_rows") * 100, lit(0.0))
    return blank_counts(totals, "raw_rows").select(
        "column_name",
        "null_count",
        round_half_even(percentage, 2).alias("null_percentage"),
    )


def row_reconciliation(quality_counts: DataFrame, detail: DataFrame) -> DataFrame:
    """Reconcile the raw row count in one row: discarded, duplicate, or retained with or without a customer."""
    has_customer = col("customer_id").isNotNull()
    counts_by_customer = detail.groupBy("customer_id").agg(count("*").alias("kept"))
    counts = counts_by_customer.select(
        "kept",
        when(has_customer, col("kept")).alias("attributed"),
        has_customer.cast("int").alias("customers"),
    ).unionByName(
        quality_counts.select("raw_rows", "negative_duration"), allowMissingColumns=True
    )
    return counts.agg(*map(_sum_or_zero, counts.columns)).select(
        col("raw_rows").alias("raw_record_count"),
        "negative_duration",
        (col("raw_rows") - col("negative_duration") - col("kept")).alias(
            "duplicates_removed"
        ),
        col("kept").alias("silver_detail_rows"),
        (col("kept") - col("attributed")).alias("customer_id_nulls_in_silver"),
        col("attributed").alias("customer_aggregate_input_rows"),
        col("customers").alias("customer_aggregate_rows"),
    )


def file_scorecard(quality_counts: DataFrame, detail: DataFrame) -> DataFrame:
    """Count the raw, incomplete, discarded, duplicate and retained rows per batch file."""
    silver_counts = detail.groupBy("source_file").agg(
        count("*").alias("silver_rows"),
        count_if("customer_id_is_null").alias("null_customer_rows"),
    )
    return (
        quality_counts.join(silver_counts, "source_file", "left")
        .fillna(0, ["silver_rows", "null_customer_rows"])
        .select(
            "source_file",
            "raw_rows",
            "incomplete_rows",
            "negative_duration",
            (col("raw_rows") - col("negative_duration") - col("silver_rows")).alias(
                "duplicates_removed"
            ),
            "silver_rows",
            "null_customer_rows",
        )
    )


def daily_trend(raw: DataFrame) -> DataFrame:
    """Compute the fault rate per ingestion date, with an alert if it exceeds twice that of the prior seven days.

    A row is faulty if it is incomplete or has a negative duration.
    """
    daily_counts = raw.groupBy(parsed("ingestion_date").alias("day")).agg(
        count("*").alias("rows"),
        count_if(is_incomplete() | is_discarded()).alias("faults"),
    )
    # Explode each day's counts to that day and to the later days whose baseline window includes it.
    exploded_counts = daily_counts.withColumn(
        "ahead", explode(sequence(lit(0), lit(BASELINE_DAYS)))
    )
    is_current = col("ahead") == 0
    is_baseline = col("ahead") > 0
    fault_rate = col("faulty_rows") / col("raw_rows")
    return (
        exploded_counts.groupBy(date_add("day", "ahead").alias("ingestion_date"))
        .agg(
            F.sum(when(is_current, col("rows"))).alias("raw_rows"),
            F.sum(when(is_current, col("faults"))).alias("faulty_rows"),
            (
                F.sum(when(is_baseline, col("faults")))
                / F.sum(when(is_baseline, col("rows")))
            ).alias("baseline_rate"),
        )
        .where(col("raw_rows").isNotNull() & col("ingestion_date").isNotNull())
        .select(
            "ingestion_date",
            "raw_rows",
            "faulty_rows",
            fault_rate.alias("fault_rate"),
            "baseline_rate",
            coalesce(
                fault_rate > ALERT_FACTOR * col("baseline_rate"), lit(False)
            ).alias("is_alert"),
        )
    )


def null_patterns(raw: DataFrame) -> DataFrame:
    """Count the rows and files for each combination of missing critical fields."""
    pattern = concat_ws(
        ",", *(when(is_missing(field), field) for field in CRITICAL_FIELDS)
    )
    counts_by_file = raw.groupBy(
        pattern.alias("missing_columns"), "source_file"
    ).count()
    total_rows = raw.agg(count("*")).scalar()
    return (
        counts_by_file.groupBy("missing_columns")
        .agg(F.sum("count").alias("row_count"), count("*").alias("file_count"))
        .withColumn("row_share", col("row_count") / total_rows)
    )


@built_once
def _parse_result_columns() -> tuple[Column, ...]:
    """Build ``is_filled``, ``unparsable`` and ``value`` by parsing the trimmed ``text`` of field index ``field``.

    ``value`` is set only for fields that must be normalized before counting distinct values.
    """
    text = col("text")
    validity_checks, normalized_values = [], []
    for index, field in enumerate(RECORD_FIELDS):
        is_field = col("field") == index
        value = PARSERS[field](text)
        validity_checks.append(when(is_field, value.isNotNull()))
        if field in _NORMALIZED_FIELDS:
            # Adding zero turns -0.0 into 0.0.
            normalized_values.append(
                when(
                    is_field,
                    (value + 0.0 if field == "cost_usd" else value).cast("string"),
                )
            )
    is_valid = coalesce(*validity_checks)
    return (
        (text != "").alias("is_filled"),
        when(~is_valid, nullif(text, lit(""))).alias("unparsable"),
        coalesce(*normalized_values).alias("value"),
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each field: blank, unparsable, valid and exact distinct counts, and the most common unparsable string.

    All ten fields share one scan and one large shuffle, which counts their trimmed strings. Each
    distinct string is therefore parsed once, however many rows contain it.
    """
    cells = raw.select(posexplode(array(*RECORD_FIELDS)).alias("field", "written"))
    text_counts = cells.groupBy(
        "field", coalesce(trim("written"), lit("")).alias("text")
    ).agg(count("*").alias("rows"), F.max(length("written")).alias("length"))
    parse_results = text_counts.groupBy("field", *_parse_result_columns()).agg(
        F.sum("rows").alias("rows"),
        count("*").alias("texts"),
        F.max("length").alias("length"),
    )
    all_fields = create_local_dataframe(
        raw.sparkSession, enumerate(RECORD_FIELDS), "field int, column_name string"
    )

    def sum_if(column: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, column)), lit(0))

    row_count = col("rows")
    is_filled = col("is_filled")
    is_unparsable = col("unparsable").isNotNull()
    return (
        parse_results.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            F.max("column_name").alias("column_name"),
            sum_if(row_count, ~is_filled).alias("blank_count"),
            sum_if(row_count, is_unparsable).alias("unparsable_count"),
            sum_if(row_count, is_filled & ~is_unparsable).alias("valid_count"),
            sum_if(nvl2("value", lit(1), "texts"), is_filled & ~is_unparsable).alias(
                "distinct_count"
            ),
            F.max("length").alias("max_length"),
            F.min(when(is_unparsable, struct(-row_count, "unparsable")))[
                "unparsable"
            ].alias("top_unparsable"),
        )
        .drop("field")
    )


def time_inconsistency_flags() -> dict[str, Column]:
    """Return the flags for inconsistent time fields, by name. A flag is false if any of its inputs is null."""
    elapsed = elapsed_seconds("call_start", "call_end")
    tolerance = DURATION_TOLERANCE_SECONDS
    flags = {
        "ends_before_start": elapsed < 0,
        "duration_mismatch": ~col("duration_seconds").between(
            elapsed - tolerance, elapsed + tolerance
        ),
        "starts_after_ingestion": utc_date("call_start") > col("ingestion_date"),
    }
    return {name: coalesce(flag, lit(False)) for name, flag in flags.items()}


def time_inconsistencies(detail: DataFrame) -> DataFrame:
    """Return the records whose start, end, duration and ingestion date are inconsistent."""
    flags = time_inconsistency_flags()
    return detail.select(
        "record_hash",
        "source_file",
        "duration_seconds",
        elapsed_seconds("call_start", "call_end").alias("elapsed_seconds"),
        *(flag.alias(name) for name, flag in flags.items()),
    ).where(" OR ".join(flags))


def ingestion_lags(detail: DataFrame) -> DataFrame:
    """Count records by the lag in days from call to ingestion, with the cumulative share at each lag."""
    lag_counts = detail.groupBy(
        datediff("ingestion_date", utc_date("call_start")).alias("lag_days")
    ).agg(count("*").alias("record_count"))
    # The window has one row per distinct lag, so its size is bounded by the date range.
    has_lag = col("lag_days").isNotNull()
    window = Window.partitionBy(has_lag)
    share = F.sum("record_count").over(window.orderBy("lag_days")) / F.sum(
        "record_count"
    ).over(window)
    return lag_counts.withColumn("cumulative_share", when(has_lag, share))


def inspection_sample(detail: DataFrame, rows_per_file: int = 20) -> DataFrame:
    """Return a deterministic sample of each file by taking the records with the smallest hashes."""
    # Spark also applies the rank limit before the shuffle, so even a large file shuffles few rows.
    rank = row_number().over(Window.partitionBy("source_file").orderBy("record_hash"))
    sample = detail.withColumn("sample_rank", rank).where(
        col("sample_rank") <= rows_per_file
    )
    counts_by_file = detail.groupBy("source_file").agg(count("*").alias("file_rows"))
    return sample.join(counts_by_file, "source_file").select(
        *detail.columns, "sample_rank", "file_rows"
    )
