"""Data quality queries over the raw rows and the silver detail table."""

from pyspark.sql import DataFrame, SparkSession

from callsieve.operators import quality
from callsieve.queries.cleaning import silver_detail, cleaning_cte_sql
from callsieve.schema import CRITICAL_FIELDS, RECORD_FIELDS
from callsieve.sources.tables import read_raw_calls

# Predicates over the "typed" CTE: a blank check per critical field, and one that matches if any is blank.
BLANK_SQL = {
    field: f"coalesce(trim(written.{field}, ' '), '') = ''" for field in CRITICAL_FIELDS
}
INCOMPLETE_SQL = " OR ".join(BLANK_SQL.values())


def _count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_counts_by_file(read_raw_calls(spark, data_dir))


def records_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in each batch file."""
    return _count_by_file(spark, data_dir).select("source_file", "raw_rows")


RECORDS_BY_FILE_SQL = (
    "SELECT source_file, count(*) AS raw_rows FROM raw_calls GROUP BY 1"
)


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row reconciliation of raw and silver row counts."""
    return quality.row_reconciliation(
        _count_by_file(spark, data_dir), silver_detail(spark, data_dir)
    )


# Must be appended to the cleaning CTEs.
ROW_ACCOUNTING_SQL = """
SELECT
    (SELECT count(*) FROM typed) AS raw_record_count,
    (SELECT count(*) FROM typed WHERE duration_seconds < 0) AS negative_duration,
    (SELECT count(*) FROM valid) - count(*) AS duplicates_removed,
    count(*) AS silver_detail_rows,
    count(*) - count(customer_id) AS customer_id_nulls_in_silver,
    count(customer_id) AS customer_aggregate_input_rows,
    count(DISTINCT customer_id) AS customer_aggregate_rows
FROM detail
"""
QUALITY_COUNTS_SQL = cleaning_cte_sql() + ROW_ACCOUNTING_SQL


def critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of null or blank raw values for each critical field."""
    return quality.critical_nulls(_count_by_file(spark, data_dir))


# Must be appended to the cleaning CTEs.
NULL_RATES_SQL = " UNION ALL ".join(f"""
    SELECT '{field}' AS column_name, count(*) FILTER ({is_blank}) AS null_count,
        printf('%.2f', null_count / greatest(count(*), 1) * 100)::DOUBLE AS null_percentage
    FROM typed""" for field, is_blank in BLANK_SQL.items())
CRITICAL_NULLS_SQL = cleaning_cte_sql() + NULL_RATES_SQL


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw, incomplete, rejected, duplicate and retained rows per batch file."""
    return quality.file_scorecard(
        _count_by_file(spark, data_dir), silver_detail(spark, data_dir)
    )


FILE_QUALITY_SCORECARD_SQL = f"""{cleaning_cte_sql()},
came AS (
    SELECT source_file, count(*) AS raw_rows, count(*) FILTER ({INCOMPLETE_SQL}) AS incomplete_rows,
        count(*) FILTER (duration_seconds < 0) AS negative_duration
    FROM typed GROUP BY 1
)
SELECT
    source_file, raw_rows, incomplete_rows, negative_duration,
    raw_rows - negative_duration - count(record_hash) AS duplicates_removed,
    count(record_hash) AS silver_rows, count(*) FILTER (customer_id_is_null) AS null_customer_rows
FROM came LEFT JOIN detail USING (source_file) GROUP BY 1, 2, 3, 4
"""


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault rate per ingestion date, flagging dates well above the trailing 7-day baseline."""
    return quality.daily_trend(read_raw_calls(spark, data_dir))


DAILY_QUALITY_TREND_SQL = f"""{cleaning_cte_sql()},
days AS (
    SELECT ingestion_date, count(*) AS raw_rows,
        count(*) FILTER (duration_seconds < 0 OR {INCOMPLETE_SQL}) AS faulty_rows
    FROM typed WHERE ingestion_date IS NOT NULL GROUP BY 1
),
rates AS (
    SELECT *, faulty_rows / raw_rows AS fault_rate, sum(faulty_rows) OVER w / sum(raw_rows) OVER w AS baseline_rate
    FROM days WINDOW w AS (ORDER BY ingestion_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, coalesce(fault_rate > 2 * baseline_rate, false) AS is_alert FROM rates
"""


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each combination of missing critical fields."""
    return quality.null_patterns(read_raw_calls(spark, data_dir))


_MISSING_NAMES_SQL = ", ".join(
    f"CASE WHEN {is_blank} THEN '{field}' END" for field, is_blank in BLANK_SQL.items()
)
NULL_PATTERNS_SQL = f"""{cleaning_cte_sql()}
SELECT
    concat_ws(',', {_MISSING_NAMES_SQL}) AS missing_columns, count(*) AS row_count,
    count(DISTINCT source_file) AS file_count, count(*) / (SELECT count(*) FROM raw) AS row_share
FROM typed GROUP BY 1
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field: blank, unparsable, valid and distinct counts, and the most frequent unparsable value."""
    return quality.column_profile(read_raw_calls(spark, data_dir))


COLUMN_PROFILE_SQL = cleaning_cte_sql() + " UNION ALL ".join(f"""
    SELECT
        '{field}' AS column_name,
        count(*) FILTER (coalesce(trim(written.{field}, ' '), '') = '') AS blank_count,
        count(*) FILTER (trim(written.{field}, ' ') <> '' AND {field} IS NULL) AS unparsable_count,
        count({field}) AS valid_count,
        count(DISTINCT {field}) AS distinct_count,
        max(length(written.{field}))::INTEGER AS max_length,
        (
            SELECT trim(written.{field}, ' ') AS text FROM typed WHERE text <> '' AND {field} IS NULL
            GROUP BY text ORDER BY count(*) DESC, text LIMIT 1
        ) AS top_unparsable
    FROM typed""" for field in RECORD_FIELDS)


def time_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose start time, end time, duration and ingestion date are inconsistent."""
    return quality.time_inconsistencies(silver_detail(spark, data_dir))


TIME_CONSISTENCY_AUDIT_SQL = f"""{cleaning_cte_sql()}
SELECT
    record_hash, source_file, duration_seconds, date_diff('second', call_start, call_end) AS elapsed_seconds,
    coalesce(elapsed_seconds < 0, false) AS ends_before_start,
    coalesce(abs(elapsed_seconds::HUGEINT - duration_seconds) > 1, false) AS duration_mismatch,
    coalesce(call_start::DATE > ingestion_date, false) AS starts_after_ingestion
FROM detail WHERE ends_before_start OR duration_mismatch OR starts_after_ingestion
"""


def ingestion_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the lag, in days, between call start and ingestion."""
    return quality.ingestion_lags(silver_detail(spark, data_dir))


INGESTION_LAG_DISTRIBUTION_SQL = f"""{cleaning_cte_sql()},
lags AS (
    SELECT (ingestion_date - call_start::DATE)::INTEGER AS lag_days, count(*) AS record_count FROM detail GROUP BY 1
)
SELECT
    *,
    (SELECT sum(record_count) FROM lags shorter WHERE shorter.lag_days <= lags.lag_days)
        / (SELECT sum(record_count) FROM lags WHERE lag_days IS NOT NULL) AS cumulative_share
FROM lags
"""
