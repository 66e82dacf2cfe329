"""Usage and spend per customer."""

from pyspark.sql import DataFrame, SparkSession

from callsieve.operators import customers
from callsieve.operators.cleaning import clean, parsed
from callsieve.queries.cleaning import silver_detail, cleaning_cte_sql
from callsieve.sources.tables import read_raw_calls


def cost_sum_sql(condition: str = "true", over_clause: str = "") -> str:
    """Build SQL that sums the costs matching ``condition``, rounded to two decimal places.

    Uses decimal arithmetic when all matching costs are below 1e15 in magnitude.
    """
    agg_clauses = f"FILTER ({condition}) {over_clause}"
    return f"""CASE WHEN bool_and(abs(cost_usd) < 1e15) {agg_clauses}
        THEN round(sum(try_cast(cost_usd::VARCHAR AS DECIMAL(38, 12))) {agg_clauses}, 2)::DOUBLE
        ELSE round(sum(cost_usd) {agg_clauses}, 2) END"""


_CALLS_AND_MINUTES_SQL = "count(*) AS total_calls, round(sum(duration_seconds) / 60, 2) AS total_duration_minutes"
TOTALS_SQL = f"{_CALLS_AND_MINUTES_SQL}, {cost_sum_sql()} AS total_cost"
FINITE_TOTALS_SQL = (
    f"{_CALLS_AND_MINUTES_SQL}, {cost_sum_sql('isfinite(cost_usd)')} AS total_cost"
)

# Must follow a WITH clause that defines "detail".
CUSTOMER_TOTALS_SQL = f"SELECT customer_id, {TOTALS_SQL} FROM detail WHERE customer_id IS NOT NULL GROUP BY customer_id"


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, minutes and cost per customer, ordered by customer ID."""
    return customers.customer_aggregates(silver_detail(spark, data_dir))


CUSTOMER_AGGREGATES_SQL = (
    f"{cleaning_cte_sql()} {CUSTOMER_TOTALS_SQL} ORDER BY customer_id"
)


def customer_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage per customer and calendar month, with call counts by type."""
    return customers.monthly_usage(silver_detail(spark, data_dir))


CUSTOMER_MONTHLY_USAGE_SQL = f"""{cleaning_cte_sql()}
SELECT
    customer_id, date_trunc('month', call_start)::DATE AS call_month, {FINITE_TOTALS_SQL},
    count(*) FILTER (call_type = 'VOICE') AS voice_calls,
    count(*) FILTER (call_type = 'SMS') AS sms_calls,
    count(*) FILTER (call_type = 'DATA') AS data_calls,
    count(*) FILTER (call_type IS NULL OR call_type NOT IN ('VOICE', 'SMS', 'DATA')) AS other_calls,
    count(*) FILTER (is_international_call) AS international_calls
FROM detail WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""


def customer_spend_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a quintile by total spend."""
    return customers.spend_quintiles(
        customers.customer_totals(silver_detail(spark, data_dir))
    )


CUSTOMER_SPEND_QUINTILES_SQL = f"""{cleaning_cte_sql()},
totals AS ({CUSTOMER_TOTALS_SQL}),
spend AS (SELECT list(total_cost ORDER BY total_cost) AS sorted FROM totals WHERE NOT isnan(total_cost)),
cuts AS (SELECT [sorted[(k * len(sorted) + 4) // 5] FOR k IN [1, 2, 3, 4]] AS cuts FROM spend)
SELECT
    customer_id, total_cost,
    CASE WHEN NOT isnan(total_cost) THEN 1 + len([c FOR c IN cuts IF c < total_cost]) END::INTEGER AS spend_band
FROM totals, cuts
"""


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by international spend for each destination country."""
    # Duplicates of a domestic call are also domestic, so these rows can be filtered out before cleaning.
    is_domestic = parsed("origin_country").eqNullSafe(parsed("destination_country"))
    return customers.top_customers_by_country(
        clean(read_raw_calls(spark, data_dir).where(~is_domestic))
    )


TOP_CUSTOMERS_BY_COUNTRY_SQL = f"""{cleaning_cte_sql()},
spend AS (
    SELECT destination_country, customer_id, {TOTALS_SQL} FROM detail
    WHERE customer_id IS NOT NULL AND isfinite(cost_usd) AND is_international_call GROUP BY 1, 2
)
SELECT
    destination_country,
    row_number() OVER (PARTITION BY destination_country ORDER BY total_cost DESC, customer_id)::INTEGER AS spend_rank,
    customer_id, total_calls, total_cost
FROM spend QUALIFY spend_rank <= 10
"""


def customer_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day call counts and cost per customer and active day."""
    return customers.rolling_spend(silver_detail(spark, data_dir))


CUSTOMER_ROLLING_SPEND_SQL = f"""{cleaning_cte_sql()}
SELECT DISTINCT
    customer_id, call_start::DATE AS call_date,
    count(*) OVER same_day AS day_calls, {cost_sum_sql("isfinite(cost_usd)", "OVER same_day")} AS day_cost,
    count(*) OVER last_week AS week_calls, {cost_sum_sql("isfinite(cost_usd)", "OVER last_week")} AS week_cost
FROM detail WHERE customer_id IS NOT NULL AND call_start IS NOT NULL
WINDOW
    same_day AS (PARTITION BY customer_id, call_start::DATE),
    last_week AS (
        PARTITION BY customer_id ORDER BY call_start::DATE RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
    )
"""
