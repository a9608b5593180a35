"""Data quality, freshness and build order checks on the warehouse layers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.contracts.sales import BRONZE, DAILY_SUMMARY, SILVER, TOP_PRODUCTS
from tallyhouse.operators.gold import daily_revenue, product_totals
from tallyhouse.operators.silver import to_silver
from tallyhouse.quality import completeness, runs, values
from tallyhouse.queries.common import (
    GOLD_VIEWS,
    LIVE_VIEW,
    REVENUE,
    SILVER_VIEW,
    month_sql,
    source_sales,
    source_silver,
)
from tallyhouse.sources.inputs import read_input
from tallyhouse.streaming.feed import filter_valid_sales

_TARGETS_VIEW = """
targets(layer, sla_minutes) AS (
    VALUES ('bronze_sales', 60), ('silver_sales', 90), ('gold_daily_summary', 120), ('gold_top_products', 120))"""


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report regions outside the allowed values and the revenue attributed to them."""
    return values.unknown_regions(source_sales(spark, data_dir))


CHECK_ENUM_SQL = f"""
SELECT region, count(*) AS violations, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(*) FILTER (quantity > 0 AND unit_price > 0) AS silver_rows,
       coalesce(sum({REVENUE}) FILTER (quantity > 0 AND unit_price > 0), 0) AS silver_revenue
FROM source_sales WHERE region NOT IN ('EMEA', 'APAC', 'AMER') GROUP BY region"""


def check_minimums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze values and product name lengths below the contract's minimums, by month."""
    return values.monthly_minimums(source_sales(spark, data_dir))


CHECK_MINIMUMS_SQL = f"""
WITH measured(sale_date, column_name, measure, minimum) AS (
    SELECT sale_date, 'sale_id', CAST(sale_id AS DECIMAL(38,2)), 1 FROM source_sales
    UNION ALL SELECT sale_date, 'quantity', quantity, 1 FROM source_sales
    UNION ALL SELECT sale_date, 'unit_price', unit_price, 0.01 FROM source_sales
    UNION ALL SELECT sale_date, 'product', length(product), 1 FROM source_sales)
SELECT {month_sql()} AS sale_month, column_name, count(*) AS rows_checked,
       count(*) FILTER (measure < minimum) AS violations, min(measure) AS lowest, violations = 0 AS passed
FROM measured GROUP BY sale_month, column_name"""


def check_numeric_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each layer that would overflow a 32-bit integer or DECIMAL(10,2)."""
    bronze = source_sales(spark, data_dir)
    silver = to_silver(bronze)
    return values.numeric_capacity(
        {
            BRONZE: bronze,
            SILVER: silver,
            DAILY_SUMMARY: daily_revenue(silver),
            TOP_PRODUCTS: product_totals(silver),
        }
    )


CHECK_NUMERIC_CAPACITY_SQL = f"""
WITH {GOLD_VIEWS},
findings(layer, column_name, rows_checked, violations, largest) AS (
    SELECT 'bronze_sales', 'sale_id', count(*), count(*) - count(try_cast(sale_id AS INT)), max(sale_id)
    FROM source_sales
    UNION ALL
    SELECT 'silver_sales', 'revenue', count(*), count(*) FILTER (revenue > 99999999.99), max(revenue) FROM silver
    UNION ALL
    SELECT 'gold_daily_summary', 'daily_revenue', count(*), count(*) FILTER (daily_revenue > 99999999.99),
           max(daily_revenue) FROM summary
    UNION ALL
    SELECT 'gold_top_products', 'total_revenue', count(*), count(*) FILTER (total_revenue > 99999999.99),
           max(total_revenue) FROM ranking
    UNION ALL
    SELECT 'gold_top_products', 'total_units', count(*), count(*) FILTER (total_units > 2147483647),
           max(total_units) FROM ranking)
SELECT *, violations = 0 AS passed FROM findings"""


def check_derived_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reseller rows whose reported revenue differs from quantity times unit price."""
    return values.find_revenue_mismatches(
        read_input(spark, data_dir, "reseller_sales"), keep=("reseller", "sale_id")
    )


CHECK_DERIVED_REVENUE_SQL = """
SELECT reseller, sale_id, revenue,
       CAST(round(CAST(quantity AS DECIMAL(20,0)) * unit_price, 2) AS DECIMAL(20,2)) AS expected_revenue,
       CAST(revenue - expected_revenue AS DECIMAL(24,4)) AS difference, abs(difference) <= 0.01 AS within_tolerance
FROM reseller_sales WHERE difference <> 0"""


def check_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver sales that duplicate another sale under a different ID, by date."""
    return values.double_bookings(source_silver(spark, data_dir))


CHECK_DOUBLE_BOOKINGS_SQL = f"""
WITH {SILVER_VIEW}
SELECT sale_date, count(*) AS sale_count, count(*) FILTER (copy > 1) AS repeated_sales,
       coalesce(sum(revenue) FILTER (copy > 1), 0) AS repeated_revenue, repeated_sales / sale_count AS repeated_share
FROM (SELECT *, row_number() OVER (PARTITION BY sale_date, product, region, quantity, unit_price) AS copy FROM silver)
GROUP BY sale_date"""


def check_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each product sold on at least 80 of the last 90 days and report its longest gap."""
    return values.product_date_coverage(source_silver(spark, data_dir))


CHECK_DATE_COVERAGE_SQL = f"""
WITH {SILVER_VIEW},
days AS (
    SELECT DISTINCT product, sale_date, least((SELECT max(sale_date) FROM silver) - sale_date, 90) AS age FROM silver),
gaps AS (SELECT *, lead(age, 1, 90) OVER (PARTITION BY product ORDER BY age) - age - 1 AS gap FROM days)
SELECT product, CAST(count(*) FILTER (age < 90) AS INT) AS days_with_sales,
       CAST(greatest(min(age), max(gap)) AS INT) AS longest_gap, max(sale_date) AS last_sale_date,
       days_with_sales >= 80 AS passed
FROM gaps GROUP BY product"""


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each layer against its freshness SLA as of 2026-04-01 00:00."""
    return runs.freshness(
        read_input(spark, data_dir, "run_log"), as_of=datetime(2026, 4, 1)
    )


CHECK_FRESHNESS_SQL = f"""
WITH {_TARGETS_VIEW},
loads AS (SELECT * FROM run_log WHERE status = 'success' AND finished_at <= TIMESTAMP '2026-04-01')
SELECT layer, sla_minutes, max(finished_at) AS last_loaded_at,
       date_sub('second', last_loaded_at, TIMESTAMP '2026-04-01') AS age_seconds,
       coalesce(last_loaded_at + to_minutes(sla_minutes) >= TIMESTAMP '2026-04-01', false) AS passed
FROM targets LEFT JOIN loads USING (layer) GROUP BY layer, sla_minutes"""


def freshness_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every past interval in which a layer breached its freshness SLA."""
    return runs.freshness_breaches(read_input(spark, data_dir, "run_log"))


FRESHNESS_BREACHES_SQL = f"""
WITH {_TARGETS_VIEW},
periods AS (
    SELECT layer, finished_at + to_minutes(sla_minutes) AS stale_from,
           lead(finished_at) OVER (PARTITION BY layer ORDER BY finished_at) AS stale_until
    FROM run_log JOIN targets USING (layer) WHERE status = 'success' AND finished_at IS NOT NULL)
SELECT *, date_sub('second', stale_from, stale_until) AS stale_seconds FROM periods WHERE stale_until > stale_from"""


def run_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find layer builds that started before their upstream dependency was ready."""
    return runs.order_violations(read_input(spark, data_dir, "run_log"))


RUN_ORDER_AUDIT_SQL = """
SELECT build.run_id, build.layer, build.started_at,
       min(upstream.finished_at) FILTER (upstream.status = 'success') AS upstream_ready_at,
       CASE WHEN upstream_ready_at IS NULL THEN 'upstream_unfinished'
            WHEN upstream_ready_at > build.started_at THEN 'started_early' END AS problem
FROM run_log build JOIN run_log upstream ON upstream.run_id = build.run_id AND upstream.layer = CASE
    WHEN build.layer = 'silver_sales' THEN 'bronze_sales'
    WHEN build.layer IN ('gold_daily_summary', 'gold_top_products') THEN 'silver_sales' END
WHERE build.status = 'success' GROUP BY build.run_id, build.layer, build.started_at HAVING problem IS NOT NULL"""


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's live feed revenue sent by end of day and the delay of late-arriving revenue."""
    return completeness.feed_completeness(
        filter_valid_sales(read_input(spark, data_dir, "sale_feed"))
    )


FEED_COMPLETENESS_SQL = f"""
WITH {LIVE_VIEW},
waits AS (
    SELECT *, greatest((epoch_us(sent_at) - epoch_us(CAST(sale_date + 1 AS TIMESTAMP)) + 999999) // 1000000, 0) AS wait
    FROM live),
running AS (
    SELECT *, sum(revenue) OVER (PARTITION BY sale_date ORDER BY wait) AS so_far,
           sum(revenue) OVER (PARTITION BY sale_date) AS whole
    FROM waits)
SELECT sale_date, count(*) AS sale_count, sum(revenue) AS final_revenue,
       coalesce(sum(revenue) FILTER (wait = 0), 0) AS revenue_at_close,
       coalesce(sum(revenue) FILTER (wait <= 7200), 0) AS revenue_at_target,
       min(wait) FILTER (so_far * 100 >= whole * 99) AS seconds_to_99,
       min(wait) FILTER (so_far * 1000 >= whole * 999) AS seconds_to_99_9, max(wait) AS seconds_to_final
FROM running GROUP BY sale_date"""
