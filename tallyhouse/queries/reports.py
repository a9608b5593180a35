"""Revenue, ranking and price reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import prices, rankings, revenue
from tallyhouse.queries.common import (
    GOLD_VIEWS,
    LIVE_VIEW,
    SILVER_VIEW,
    mean_sql,
    month_sql,
    source_silver,
)
from tallyhouse.sources.inputs import read_input
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.feed import filter_valid_sales

_CALENDAR_VIEW = """
calendar AS (
    SELECT region, sale_date, coalesce(sum(revenue), 0) AS daily_revenue
    FROM (SELECT region, CAST(unnest(generate_series(min(min(sale_date)) OVER (), max(max(sale_date)) OVER (),
                                                     INTERVAL 1 DAY)) AS DATE) AS sale_date
          FROM silver GROUP BY region)
    LEFT JOIN silver USING (region, sale_date) GROUP BY region, sale_date)"""
_ROLLING_MEAN = mean_sql("sum(daily_revenue) OVER w", "count(*) OVER w")


def calendar_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per region for every calendar date, with a rolling average over seven calendar days."""
    return revenue.calendar_daily_summary(source_silver(spark, data_dir))


CALENDAR_DAILY_SUMMARY_SQL = f"""
WITH {SILVER_VIEW}, {_CALENDAR_VIEW}
SELECT *, {_ROLLING_MEAN} AS rolling_7d_rev FROM calendar
WINDOW w AS (PARTITION BY region ORDER BY sale_date ROWS 6 PRECEDING)"""


def product_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary for each product."""
    return revenue.product_daily_summary(source_silver(spark, data_dir))


PRODUCT_DAILY_SUMMARY_SQL = f"""
WITH {SILVER_VIEW}
SELECT *, {_ROLLING_MEAN} AS rolling_7d_rev
FROM (SELECT product, sale_date, sum(revenue) AS daily_revenue, CAST(sum(quantity) AS BIGINT) AS daily_units
      FROM silver GROUP BY product, sale_date)
WINDOW w AS (PARTITION BY product ORDER BY sale_date ROWS 6 PRECEDING)"""


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates when a region's revenue deviated sharply from its recent median for that weekday."""
    return revenue.daily_anomalies(source_silver(spark, data_dir))


DAILY_REVENUE_ANOMALIES_SQL = f"""
WITH {SILVER_VIEW}, {_CALENDAR_VIEW},
compared AS (
    SELECT *, list_sort([lag(daily_revenue, 7) OVER w, lag(daily_revenue, 14) OVER w,
                         lag(daily_revenue, 21) OVER w, lag(daily_revenue, 28) OVER w]) AS earlier
    FROM calendar WHERE region IN ('EMEA', 'APAC', 'AMER') WINDOW w AS (PARTITION BY region ORDER BY sale_date))
SELECT region, sale_date, daily_revenue, {mean_sql("earlier[2] + earlier[3]", "2")} AS expected_revenue,
       CASE WHEN daily_revenue > 2 * expected_revenue THEN 'high'
            WHEN 2 * daily_revenue < expected_revenue THEN 'low' END AS direction
FROM compared WHERE list_count(earlier) = 4 AND expected_revenue > 0 AND direction IS NOT NULL"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the revenue cube by month, region and product, including all subtotals."""
    table = Warehouse.temporary(spark).table("gold_revenue_cube")
    return table.read(
        table.replace(revenue.revenue_cube(source_silver(spark, data_dir)))
    )


REVENUE_CUBE_SQL = f"""
WITH {SILVER_VIEW}
SELECT sale_month, region, product, count(*) AS sale_count, CAST(sum(quantity) AS BIGINT) AS total_units,
       sum(revenue) AS total_revenue,
       CAST({mean_sql("sum(unit_price)", "count(*)")} AS DECIMAL(10,2)) AS avg_unit_price
FROM (SELECT *, {month_sql()} AS sale_month FROM silver)
GROUP BY CUBE (sale_month, region, product) HAVING count(*) > 0"""


def regional_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per region and month, with their rank in the previous month."""
    return rankings.regional_top_products(source_silver(spark, data_dir))


REGIONAL_TOP_PRODUCTS_SQL = f"""
WITH {SILVER_VIEW},
ranked AS (
    SELECT region, sale_month, product, sum(revenue) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units,
           CAST(dense_rank() OVER (PARTITION BY region, sale_month ORDER BY sum(revenue) DESC) AS INT) AS rank
    FROM (SELECT *, {month_sql()} AS sale_month FROM silver) GROUP BY region, sale_month, product)
SELECT now.*, was.rank AS previous_rank
FROM ranked now LEFT JOIN ranked was
  ON was.region = now.region AND was.product = now.product AND was.sale_month + INTERVAL 1 MONTH = now.sale_month
WHERE now.rank <= 10"""


def trailing_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products over the trailing 90 days for each date."""
    return rankings.trailing_leaderboard(source_silver(spark, data_dir))


TRAILING_LEADERBOARD_SQL = f"""
WITH {SILVER_VIEW}
SELECT as_of, product, sum(revenue) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST(dense_rank() OVER (PARTITION BY as_of ORDER BY sum(revenue) DESC) AS INT) AS rank
FROM (SELECT DISTINCT sale_date AS as_of FROM silver) JOIN silver ON sale_date BETWEEN as_of - 89 AND as_of
GROUP BY as_of, product QUALIFY rank <= 10"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue share by product rank, with ABC classification."""
    return rankings.revenue_concentration(source_silver(spark, data_dir))


REVENUE_CONCENTRATION_SQL = f"""
WITH {GOLD_VIEWS},
shares AS (
    SELECT *, sum(total_revenue) OVER (ORDER BY rank) AS cumulative_revenue, sum(total_revenue) OVER () AS everything,
           sum(total_revenue) OVER (ORDER BY rank) - sum(total_revenue) OVER (PARTITION BY rank) AS ahead
    FROM ranking)
SELECT product, total_revenue, cumulative_revenue, cumulative_revenue / everything AS cumulative_share,
       CASE WHEN ahead * 100 < everything * 80 THEN 'A' WHEN ahead * 100 < everything * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM shares"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver sales priced above three times or below a third of their product's median price."""
    return prices.price_outliers(source_silver(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH {SILVER_VIEW},
medians AS (
    SELECT product, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM silver GROUP BY product HAVING count(*) >= 10)
SELECT sale_id, product, unit_price, median_price,
       CASE WHEN unit_price > 3 * median_price THEN 'high'
            WHEN 3 * unit_price < median_price THEN 'low' END AS direction
FROM silver JOIN medians USING (product) WHERE direction IS NOT NULL"""


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between the live and silver price distributions for each region."""
    live_df = filter_valid_sales(read_input(spark, data_dir, "sale_feed")).select(
        "sale_id", "region", "unit_price"
    )
    return prices.price_drift(source_silver(spark, data_dir), live_df.distinct())


PRICE_DRIFT_SQL = f"""
WITH {SILVER_VIEW}, {LIVE_VIEW},
shares AS (
    SELECT region,
           count(*) FILTER (NOT is_live) OVER whole AS silver_rows, count(*) FILTER (is_live) OVER whole AS live_rows,
           count(*) FILTER (NOT is_live) OVER below AS silver_below, count(*) FILTER (is_live) OVER below AS live_below
    FROM (SELECT region, unit_price, false AS is_live FROM silver UNION ALL SELECT region, unit_price, true FROM live)
    WINDOW whole AS (PARTITION BY region), below AS (PARTITION BY region ORDER BY unit_price))
SELECT region, silver_rows, live_rows, max(abs(silver_below / silver_rows - live_below / live_rows)) AS distance
FROM shares WHERE silver_rows > 0 AND live_rows > 0 GROUP BY region, silver_rows, live_rows"""
