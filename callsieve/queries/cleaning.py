"""Queries that conform, cast, hash and deduplicate raw rows."""

from pyspark.sql import DataFrame, SparkSession

from callsieve.operators import cleaning, repairs
from callsieve.schema import RECORD_FIELDS
from callsieve.sinks.exports import publish_parquet
from callsieve.sources.tables import read_raw_calls, read_table
from callsieve.workspace import new_scratch_path

FIELDS_SQL = ", ".join(RECORD_FIELDS)

# Must follow "WITH raw AS (...),". Defines the CTEs "typed" (all rows normalized and hashed, with the
# raw strings in the "written" struct), "valid" (negative durations removed) and "detail" (deduplicated).
CLEANING_SQL = r"""
trimmed AS (
    SELECT raw AS written, source_file, nullif(trim(COLUMNS(* EXCLUDE (source_file)), ' '), '') FROM raw
),
normalized AS (
    SELECT
        written,
        call_id,
        customer_id,
        CASE WHEN regexp_full_match(call_start, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND call_start >= '0001' THEN try_cast(call_start AS TIMESTAMP) END AS call_start,
        CASE WHEN regexp_full_match(call_end, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND call_end >= '0001' THEN try_cast(call_end AS TIMESTAMP) END AS call_end,
        CASE WHEN regexp_full_match(duration_seconds, '[\s\v]*[+-]?(\d+\.?\d*|\.\d*)[\s\v]*') THEN try_cast(
            regexp_extract(duration_seconds, '[+-]') || '0' || regexp_extract(duration_seconds, '^[^.\d]*(\d*)', 1)
            AS BIGINT) END AS duration_seconds,
        upper(replace(call_type, 'ß', 'ss')) AS call_type,
        upper(replace(origin_country, 'ß', 'ss')) AS origin_country,
        upper(replace(destination_country, 'ß', 'ss')) AS destination_country,
        try_cast(coalesce(
            nullif(regexp_extract(cost_usd, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[dDfF]?[\s\v]*$', 1), ''),
            regexp_extract(lower(cost_usd), '^[\s\v]*(nan|[+-]?inf(inity)?)[\s\v]*$', 1)) AS DOUBLE) AS cost_usd,
        CASE WHEN regexp_full_match(ingestion_date, '\d{4}-\d\d-\d\d')
            AND ingestion_date >= '0001' THEN try_cast(ingestion_date AS DATE) END AS ingestion_date,
        source_file
    FROM trimmed
),
spelled AS (
    SELECT
        *,
        trim(replace(regexp_extract(cost_usd::VARCHAR, '[\d.]+'), '.', ''), '0') AS cost_digits,
        CASE
            WHEN isnan(cost_usd) THEN 'NaN'
            WHEN isinf(cost_usd) THEN if(cost_usd > 0, 'Infinity', '-Infinity')
            WHEN cost_usd = 0 OR (abs(cost_usd) >= 0.001 AND abs(cost_usd) < 1e7) THEN cost_usd::VARCHAR
            ELSE if(cost_usd < 0, '-', '') || cost_digits[1] || '.' || coalesce(nullif(cost_digits[2:], ''), '0')
                || 'E' || split_part(printf('%.14e', cost_usd), 'e', 2)::INTEGER
        END AS cost_text
    FROM normalized
),
typed AS (
    SELECT
        * EXCLUDE (cost_digits, cost_text),
        sha256(to_json(list_transform(
            [call_id, customer_id, call_start::VARCHAR, call_end::VARCHAR, duration_seconds::VARCHAR, call_type,
                origin_country, destination_country, cost_text, ingestion_date::VARCHAR],
            lambda text: coalesce(text, '__NULL__')))::VARCHAR) AS record_hash
    FROM spelled
),
valid AS (SELECT * FROM typed WHERE duration_seconds IS NULL OR duration_seconds >= 0),
detail AS (
    SELECT
        record_hash, source_file, call_id, customer_id, customer_id IS NULL AS customer_id_is_null, call_start,
        call_end, duration_seconds, duration_seconds::DOUBLE / 60 AS call_duration_minutes, call_type,
        origin_country, destination_country, origin_country <> destination_country AS is_international_call,
        cost_usd, ingestion_date
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY record_hash
        ORDER BY source_file, [text IS NOT NULL FOR text IN
            [destination_country, origin_country, call_type, customer_id, call_id]]
    ) = 1
)"""


def cleaning_cte_sql(source_sql: str = "FROM raw_calls") -> str:
    """Build a WITH clause that applies ``CLEANING_SQL`` to the result of ``source_sql``."""
    return f"WITH raw AS ({source_sql}), {CLEANING_SQL}"


def detail_sql(source_sql: str) -> str:
    """Build a subquery that returns the cleaned detail records for ``source_sql``."""
    return f"({cleaning_cte_sql(source_sql)} FROM detail)"


def conform_and_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform three feeds with extra, missing and reordered columns to the raw schema and union them."""
    feeds = ("raw_calls", "reviewed_calls", "unrated_calls")
    return cleaning.conform_to_raw_schema(
        *(read_table(spark, data_dir, name) for name in feeds)
    )


CONFORM_AND_UNION_SQL = f"""
SELECT {FIELDS_SQL}, source_file
FROM (FROM raw_calls UNION ALL BY NAME FROM reviewed_calls UNION ALL BY NAME FROM unrated_calls)
"""


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, upper-case and cast the raw rows, replacing invalid values with null."""
    return cleaning.normalize(read_raw_calls(spark, data_dir))


NORMALIZE_RECORDS_SQL = (
    f"{cleaning_cte_sql()} SELECT {FIELDS_SQL}, source_file FROM typed"
)


def record_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the content hash of each raw row."""
    return cleaning.with_record_hash(normalize_records(spark, data_dir)).select(
        "source_file", "call_id", "record_hash"
    )


RECORD_HASHES_SQL = (
    f"{cleaning_cte_sql()} SELECT source_file, call_id, record_hash FROM typed"
)


def silver_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned call detail records, with duplicates and negative durations removed."""
    return cleaning.clean(read_raw_calls(spark, data_dir))


SILVER_DETAIL_SQL = f"{cleaning_cte_sql()} FROM detail"


def quarantine_discarded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the discarded rows with their raw values to a quarantine directory and read them back."""
    discarded_df = cleaning.discarded_rows(read_raw_calls(spark, data_dir))
    return publish_parquet(discarded_df, new_scratch_path(spark, "quarantine"))


QUARANTINE_DISCARDED_RECORDS_SQL = f"""{cleaning_cte_sql()}
SELECT written.*, duration_seconds AS parsed_duration_seconds, 'negative_duration' AS reason
FROM typed WHERE duration_seconds < 0
"""


def repair_negative_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute negative durations from start and end times where possible, and flag rows that can be reloaded."""
    return repairs.repaired_durations(read_raw_calls(spark, data_dir))


REPAIR_NEGATIVE_DURATIONS_SQL = f"""{cleaning_cte_sql()},
discarded AS (
    SELECT
        written.*, duration_seconds AS delivered_duration, date_diff('second', call_start, call_end) AS elapsed,
        EXISTS (FROM valid WHERE valid.call_id = typed.call_id AND valid.call_start = typed.call_start) AS present
    FROM typed WHERE duration_seconds < 0 AND call_start <= call_end
)
SELECT
    * EXCLUDE (elapsed, present) REPLACE (elapsed::VARCHAR AS duration_seconds),
    if(delivered_duration = -elapsed, 'sign', 'value') AS fault,
    CASE WHEN present THEN 'already_present' WHEN elapsed > 43200 THEN 'implausible' ELSE 'loadable' END AS status
FROM discarded
"""
