"""Call traffic queries: daily totals, country routes and concurrency."""

from pyspark.sql import DataFrame, SparkSession

from callsieve.operators import intervals, traffic
from callsieve.operators.cleaning import clean, parsed, records_with_field
from callsieve.queries.cleaning import silver_detail, cleaning_cte_sql
from callsieve.queries.customers import FINITE_TOTALS_SQL
from callsieve.sources.tables import read_raw_calls


def daily_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by date and call type, with daily subtotals and a grand total."""
    return traffic.daily_rollup(silver_detail(spark, data_dir))


DAILY_TRAFFIC_ROLLUP_SQL = f"""{cleaning_cte_sql()}
SELECT
    CASE grouping(call_date, call_type) WHEN 0 THEN 'day_type' WHEN 1 THEN 'day' ELSE 'all' END AS grain,
    call_date, call_type, {FINITE_TOTALS_SQL}, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, call_start::DATE AS call_date FROM detail)
GROUP BY ROLLUP (call_date, call_type) HAVING count(*) > 0
"""


def country_route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by origin and destination country."""
    return traffic.route_traffic(silver_detail(spark, data_dir))


COUNTRY_ROUTE_TRAFFIC_SQL = f"""{cleaning_cte_sql()}
SELECT
    origin_country, destination_country, is_international_call, {FINITE_TOTALS_SQL},
    count(*) / sum(count(*)) OVER (PARTITION BY origin_country) AS origin_share
FROM detail GROUP BY 1, 2, 3
"""


def unattributed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage per ingestion date that customer totals exclude because ``customer_id`` is null."""
    return traffic.unattributed_usage(silver_detail(spark, data_dir))


UNATTRIBUTED_USAGE_SQL = f"""{cleaning_cte_sql()}
SELECT ingestion_date, {FINITE_TOTALS_SQL}, count(*) / any_value(day_rows) AS call_share
FROM (SELECT *, count(*) OVER (PARTITION BY ingestion_date) AS day_rows FROM detail)
WHERE customer_id IS NULL GROUP BY ingestion_date
"""


def _read_voice_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw voice call rows. Filtering before cleaning is safe because duplicates share a call type."""
    return read_raw_calls(spark, data_dir).where(parsed("call_type") == "VOICE")


def overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voice calls that overlap another voice call by the same customer."""
    return intervals.overlapping_calls(
        records_with_field(_read_voice_calls(spark, data_dir), "customer_id")
    )


OVERLAPPING_CALLS_SQL = f"""{cleaning_cte_sql()},
calls AS (
    SELECT DISTINCT customer_id, call_start, call_end FROM detail
    WHERE call_type = 'VOICE' AND customer_id IS NOT NULL AND call_start < call_end
)
SELECT a.customer_id, a.call_start, a.call_end, count(*) - 1 AS overlap_count
FROM calls a JOIN calls b ON a.customer_id = b.customer_id AND a.call_start < b.call_end AND b.call_start < a.call_end
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak of concurrent voice calls per origin country."""
    return intervals.peak_concurrent_calls(clean(_read_voice_calls(spark, data_dir)))


PEAK_CONCURRENT_CALLS_SQL = f"""{cleaning_cte_sql()},
calls AS (FROM detail WHERE call_type = 'VOICE' AND origin_country IS NOT NULL AND call_start < call_end),
starts AS (SELECT origin_country, call_start AS moment, count(*) AS started FROM calls GROUP BY 1, 2),
levels AS (
    SELECT s.origin_country, moment, started, count(*) AS in_progress
    FROM starts s JOIN calls c ON s.origin_country = c.origin_country AND c.call_start <= moment AND moment < c.call_end
    GROUP BY 1, 2, 3
)
SELECT
    origin_country, moment::DATE AS call_date, sum(started)::BIGINT AS calls_started, max(in_progress) AS peak_calls,
    first(moment ORDER BY in_progress DESC, moment) AS peak_at
FROM levels GROUP BY 1, 2
"""
