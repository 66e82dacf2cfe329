"""Queries that detect duplicate records, duplicate files and reused call IDs."""

from pyspark.sql import DataFrame, SparkSession

from callsieve.operators import duplicates, versions
from callsieve.queries.cleaning import FIELDS_SQL, cleaning_cte_sql
from callsieve.queries.customers import FINITE_TOTALS_SQL
from callsieve.schema import RECORD_FIELDS
from callsieve.sources.tables import read_raw_calls


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each duplicated record: its occurrence count, its source files and the copy that was kept."""
    return duplicates.duplicate_groups(read_raw_calls(spark, data_dir))


_WRITTEN_FIELDS_SQL = ", ".join(f"written.{field}" for field in RECORD_FIELDS)
DUPLICATE_GROUPS_SQL = f"""{cleaning_cte_sql()}
SELECT
    record_hash, count(*) AS copy_count, count(DISTINCT source_file) AS file_count, min(source_file) AS kept_file,
    max(source_file) AS last_file, count(DISTINCT [{_WRITTEN_FIELDS_SQL}]) AS spelling_count
FROM valid GROUP BY 1 HAVING count(*) > 1
"""


def duplicate_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of batch files where one duplicates records from the other, with the size of the overlap."""
    return duplicates.duplicate_file_pairs(read_raw_calls(spark, data_dir))


DUPLICATE_FILE_PAIRS_SQL = f"""{cleaning_cte_sql()},
held AS (
    SELECT source_file AS repeating_file, min(source_file) OVER (PARTITION BY record_hash) AS kept_file,
        count(*) OVER (PARTITION BY source_file) AS records
    FROM (SELECT DISTINCT record_hash, source_file FROM valid)
)
SELECT
    repeating_file, kept_file, count(*) AS shared_records, records AS file_records, count(*) / records AS shared_share
FROM held WHERE repeating_file <> kept_file GROUP BY repeating_file, kept_file, records
"""


def batch_file_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group batch files into connected components, linking files that share a record."""
    return duplicates.file_families(read_raw_calls(spark, data_dir))


BATCH_FILE_FAMILIES_SQL = f"""
WITH RECURSIVE
held AS ({cleaning_cte_sql()} SELECT DISTINCT record_hash, source_file FROM valid WHERE call_id IS NOT NULL),
links AS (SELECT DISTINCT a.source_file AS one, b.source_file AS other FROM held a JOIN held b USING (record_hash)),
reached (source_file, relative) AS (
    SELECT DISTINCT source_file, source_file FROM raw_calls
    UNION
    SELECT source_file, other FROM reached JOIN links ON relative = one
)
SELECT source_file, min(relative) AS family_id, count(*) AS family_files FROM reached GROUP BY 1
"""


def call_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call IDs shared by multiple distinct records, with the columns that differ."""
    return duplicates.call_id_conflicts(read_raw_calls(spark, data_dir))


_DIFFERING_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT [{field}]) > 1 THEN '{field}' END"
    for field in RECORD_FIELDS
    if field != "call_id"
)
CALL_ID_CONFLICTS_SQL = f"""{cleaning_cte_sql()}
SELECT
    call_id, count(*) AS record_count, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT source_file) AS file_count,
    list_filter([{_DIFFERING_SQL}], lambda name: name IS NOT NULL) AS differing_columns
FROM detail WHERE call_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def redelivered_call_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls redelivered with a different ingestion date, and their double-counted cost."""
    return duplicates.redelivered_charges(read_raw_calls(spark, data_dir))


REDELIVERED_CALL_CHARGES_SQL = f"""{cleaning_cte_sql()}
SELECT
    min(record_hash) AS record_hash, call_id, customer_id, count(*) AS delivery_count,
    min(ingestion_date) AS first_ingestion_date, max(ingestion_date) AS last_ingestion_date,
    CASE WHEN isfinite(cost_usd) THEN cost_usd * (count(*) - 1) END AS excess_cost
FROM detail WHERE call_id IS NOT NULL
GROUP BY {FIELDS_SQL.removesuffix(", ingestion_date")} HAVING count(*) > 1
"""


def superseded_customer_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's overcounted usage from superseded versions of corrected or redelivered calls."""
    return versions.superseded_usage(read_raw_calls(spark, data_dir))


SUPERSEDED_CUSTOMER_USAGE_SQL = f"""{cleaning_cte_sql()},
superseded AS (
    FROM detail WHERE call_id IS NOT NULL AND call_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY call_id, call_start ORDER BY ingestion_date DESC NULLS LAST, record_hash DESC
    ) > 1
)
SELECT customer_id, {FINITE_TOTALS_SQL} FROM superseded WHERE customer_id IS NOT NULL GROUP BY 1
"""
