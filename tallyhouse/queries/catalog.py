"""Queries for products sold under more than one name."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import catalog
from tallyhouse.queries.common import GOLD_VIEWS, SILVER_VIEW, source_silver
from tallyhouse.sources.inputs import read_input


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names that differ only in case, whitespace or Unicode normalization form."""
    return catalog.name_variants(source_silver(spark, data_dir))


PRODUCT_NAME_VARIANTS_SQL = rf"""
WITH {SILVER_VIEW},
spellings AS (
    SELECT product, count(*) AS sales, sum(revenue) AS total_revenue,
           trim(regexp_replace(lower(nfc_normalize(product)), '[ \t\n\r\xA0]+', ' ', 'g'), ' ') AS normal_name
    FROM silver GROUP BY product)
SELECT product, normal_name,
       first_value(product) OVER (PARTITION BY normal_name ORDER BY sales DESC, product) AS preferred_name,
       total_revenue, sum(total_revenue) OVER (PARTITION BY normal_name) AS merged_revenue
FROM spellings QUALIFY count(*) OVER (PARTITION BY normal_name) > 1"""


def renamed_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products after resolving each rename chain to its current name."""
    renames = read_input(spark, data_dir, "product_renames")
    return catalog.product_totals_by_current_name(
        source_silver(spark, data_dir), renames
    )


RENAMED_PRODUCT_TOTALS_SQL = f"""
WITH RECURSIVE {GOLD_VIEWS},
links AS (
    SELECT old_name, new_name FROM product_renames WHERE old_name <> new_name
    QUALIFY row_number() OVER (PARTITION BY old_name ORDER BY renamed_at DESC, new_name) = 1),
reached(product, name) AS (
    SELECT old_name, new_name FROM links
    UNION SELECT product, new_name FROM reached JOIN links ON old_name = name),
ends AS (
    SELECT product, min(name) AS current_name FROM reached
    WHERE name NOT IN (SELECT old_name FROM links) OR name IN (SELECT name FROM reached WHERE name = product)
    GROUP BY product)
SELECT coalesce(current_name, product) AS product, count(*) AS name_count, sum(total_revenue) AS total_revenue,
       CAST(sum(total_units) AS BIGINT) AS total_units,
       CAST(dense_rank() OVER (ORDER BY sum(total_revenue) DESC) AS INT) AS rank
FROM ranking LEFT JOIN ends USING (product) GROUP BY 1"""


def product_typo_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product names linked by typos and report the revenue split across each group."""
    return catalog.typo_groups(source_silver(spark, data_dir))


PRODUCT_TYPO_GROUPS_SQL = f"""
WITH RECURSIVE {GOLD_VIEWS},
names AS (SELECT product FROM ranking WHERE length(product) >= 8),
shortened AS (
    SELECT product, position, product[:position - 1] || product[position + 1:] AS rest
    FROM (SELECT product, unnest(generate_series(1, length(product))) AS position FROM names)),
links(a, b) AS (
    SELECT one.product, other.product FROM shortened one JOIN shortened other USING (position, rest)
    UNION SELECT product, rest FROM shortened WHERE rest IN (SELECT product FROM names)
    UNION SELECT rest, product FROM shortened WHERE rest IN (SELECT product FROM names)),
reached(product, member) AS (
    SELECT a, b FROM links UNION SELECT product, b FROM reached JOIN links ON a = member)
SELECT reached.product, max(total_revenue) FILTER (member = reached.product) AS total_revenue,
       first(member ORDER BY ranking.total_revenue DESC, member) AS group_name, count(*) AS group_size,
       sum(ranking.total_revenue) AS group_revenue
FROM reached JOIN ranking ON ranking.product = member GROUP BY reached.product HAVING group_size > 1"""
