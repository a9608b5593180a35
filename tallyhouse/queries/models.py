"""Models fitted to the silver rows of the extract."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import cancellations, forecasts, pricing, segments
from tallyhouse.queries.common import SILVER_VIEW, month_sql, source_silver
from tallyhouse.sources.inputs import read_input

_SALE_AGE_VIEW = "aged AS (SELECT *, max(sale_date) OVER () AS last_date, last_date - sale_date AS age FROM silver)"


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index, controlling for product mix."""
    return pricing.monthly_price_index(source_silver(spark, data_dir))


# The observations that the index is fitted to.
MONTHLY_LOG_PRICES_SQL = f"""
WITH {SILVER_VIEW}
SELECT product, {month_sql()} AS sale_month, ln(sum(revenue) / sum(quantity)) AS log_price
FROM silver GROUP BY product, sale_month"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of quantity per sale for each product with enough sales."""
    return pricing.price_elasticity(source_silver(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""
WITH {SILVER_VIEW},
usable AS (
    SELECT * FROM silver WINDOW w AS (PARTITION BY product)
    QUALIFY 2 * unit_price * count(*) OVER w >= sum(unit_price) OVER w
        AND unit_price * count(*) OVER w <= 2 * sum(unit_price) OVER w)
SELECT product, count(*) AS sale_count, regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
       regr_intercept(ln(quantity), ln(unit_price)) AS intercept
FROM usable GROUP BY product HAVING count(*) >= 30 AND count(DISTINCT unit_price) > 1"""


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments by price level, quantity per sale and weekend share."""
    return segments.product_segments(source_silver(spark, data_dir))


PRODUCT_FEATURES_SQL = f"""
WITH {SILVER_VIEW}
SELECT product, ln(avg(unit_price)) AS log_price, ln(avg(quantity)) AS log_quantity,
       count(*) FILTER (isodow(sale_date) > 5) / count(*) AS weekend_share
FROM silver GROUP BY product HAVING count(*) >= 10"""


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each region's daily revenue forecast on the last 28 days, training on earlier data."""
    return forecasts.daily_revenue_forecast(source_silver(spark, data_dir))


REVENUE_BASELINE_SQL = f"""
WITH {SILVER_VIEW}, {_SALE_AGE_VIEW},
days AS (
    SELECT region, last_date, CAST(unnest(range(28)) AS INT) AS age
    FROM (SELECT DISTINCT region, last_date FROM aged WHERE age >= 28 AND region IN ('EMEA', 'APAC', 'AMER')))
SELECT region, days.last_date - days.age AS sale_date,
       coalesce(sum(revenue) FILTER (aged.age = days.age), 0) AS actual_revenue,
       coalesce(sum(revenue) FILTER (aged.age = 28 + days.age % 7), 0) AS baseline_revenue
FROM days JOIN aged USING (region) GROUP BY 1, 2"""


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each product's unit demand forecast on the last 28 days, training on earlier data."""
    return forecasts.product_demand_forecast(source_silver(spark, data_dir))


DEMAND_BASELINE_SQL = f"""
WITH {SILVER_VIEW}, {_SALE_AGE_VIEW}
SELECT product, CAST(coalesce(sum(quantity) FILTER (age < 28), 0) AS BIGINT) AS actual_units,
       CAST(coalesce(sum(quantity) FILTER (age BETWEEN 28 AND 55), 0) AS BIGINT) AS baseline_units
FROM aged GROUP BY product HAVING max(age) >= 28"""


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation risk of each sale in the latest month, training on earlier months."""
    changes = read_input(spark, data_dir, "sale_changes")
    return cancellations.cancellation_risk(source_silver(spark, data_dir), changes)


CANCELLATION_LABELS_SQL = f"""
WITH {SILVER_VIEW}
SELECT sale_id, sale_id IN (SELECT sale_id FROM sale_changes WHERE is_delete) AS cancelled, revenue
FROM silver WHERE sale_date >= (SELECT max({month_sql()}) FROM silver)"""
