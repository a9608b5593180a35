"""Shared query inputs, warehouse setup helpers and their reference SQL views."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.contracts.sales import SILVER
from tallyhouse.operators.silver import to_silver
from tallyhouse.plans.layers import rebuild_layer
from tallyhouse.sources.inputs import input_path, read_input
from tallyhouse.storage.warehouse import Warehouse


def source_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source system's extract, which has the same columns as bronze."""
    return read_input(spark, data_dir, "source_sales")


def source_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract and transform it to silver without persisting it."""
    return to_silver(source_sales(spark, data_dir))


def warehouse_with_bronze(
    spark: SparkSession, data_dir: str, partitioning: str | None = None
) -> Warehouse:
    """Create a temporary warehouse whose bronze layer reads the extract in place."""
    warehouse = Warehouse.temporary(spark, partitioning)
    warehouse.bronze.attach(input_path(data_dir, "source_sales"))
    return warehouse


def warehouse_with_silver(
    spark: SparkSession, data_dir: str, partitioning: str | None = None
) -> Warehouse:
    """Create a warehouse with :func:`warehouse_with_bronze`, then build and write silver."""
    warehouse = warehouse_with_bronze(spark, data_dir, partitioning)
    rebuild_layer(warehouse, SILVER)
    return warehouse


SALE = "sale_id, sale_date, product, region, quantity, unit_price"
REVENUE = "CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(20,2))"


def mean_sql(amount: str, count: str) -> str:
    """Build SQL to divide a positive amount by a count, rounding half up to the cent.

    The arithmetic uses integer cents because DuckDB divides decimals as doubles.
    """
    cents = (
        f"(2 * CAST(({amount}) * 100 AS HUGEINT) + {count}) // NULLIF(2 * {count}, 0)"
    )
    return f"CAST(CAST({cents} AS DECIMAL(34,0)) * 0.01 AS DECIMAL(38,2))"


def month_sql(column: str = "sale_date") -> str:
    """Build SQL to truncate a column to the first day of its month."""
    return f"CAST(date_trunc('month', {column}) AS DATE)"


def silver_sql(sales_view: str) -> str:
    """Build SQL to derive silver rows from a view with the sale columns."""
    return f"SELECT {SALE}, {REVENUE} AS revenue FROM {sales_view} WHERE quantity > 0 AND unit_price > 0"


def daily_summary_sql(silver_view: str) -> str:
    """Build SQL for the daily summary of a silver view."""
    return f"""
    SELECT sale_date, daily_revenue, {mean_sql("sum(daily_revenue) OVER w", "count(*) OVER w")} AS rolling_7d_rev
    FROM (SELECT sale_date, sum(revenue) AS daily_revenue FROM {silver_view} GROUP BY sale_date)
    WINDOW w AS (ORDER BY sale_date ROWS 6 PRECEDING)"""


def top_products_sql(silver_view: str) -> str:
    """Build SQL for the product ranking of a silver view."""
    return f"""
    SELECT product, sum(revenue) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units,
           CAST(dense_rank() OVER (ORDER BY sum(revenue) DESC) AS INT) AS rank
    FROM {silver_view} GROUP BY product"""


def stacked_gold_sql(silver_view: str) -> str:
    """Build SQL for the union of both gold tables derived from a silver view."""
    return f"""
    SELECT 'gold_daily_summary' AS layer, CAST(sale_date AS VARCHAR) AS entry, daily_revenue AS revenue,
           rolling_7d_rev, NULL AS total_units, NULL AS rank
    FROM ({daily_summary_sql(silver_view)})
    UNION ALL
    SELECT 'gold_top_products', product, total_revenue, NULL, total_units, rank FROM ({top_products_sql(silver_view)})"""


def typed_sql(raw_view: str) -> str:
    """Build SQL to cast raw sale columns, keeping the original strings as ``*_text`` and adding a ``usable`` flag."""
    return f"""
    SELECT *, list_count([{", ".join(f"CAST({name} AS VARCHAR)" for name in SALE.split(", "))}]) = 6 AS usable
    FROM (
        SELECT * RENAME (sale_id AS sale_id_text, sale_date AS sale_date_text, quantity AS quantity_text,
                         unit_price AS unit_price_text),
            CASE WHEN regexp_full_match(t.sale_id, '-?[0-9]+') THEN try_cast(t.sale_id AS BIGINT) END AS sale_id,
            CASE WHEN regexp_full_match(t.sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND t.sale_date >= '0001'
                 THEN try_cast(t.sale_date AS DATE) END AS sale_date,
            CASE WHEN regexp_full_match(t.quantity, '-?[0-9]+') THEN try_cast(t.quantity AS INT) END AS quantity,
            CASE WHEN regexp_full_match(t.unit_price, '-?[0-9]+([.][0-9]+)?')
                 THEN try_cast(t.unit_price AS DECIMAL(10,2)) END AS unit_price
        FROM {raw_view} t)"""


SILVER_VIEW = f"silver AS ({silver_sql('source_sales')})"
GOLD_VIEWS = f"{SILVER_VIEW}, summary AS ({daily_summary_sql('silver')}), ranking AS ({top_products_sql('silver')})"
TYPED_VIEW = f"typed AS ({typed_sql('raw_sales')})"

CHANGE_VIEWS = f"""
changes AS (
    SELECT DISTINCT * FROM sale_changes
    WHERE is_delete OR (sale_date IS NOT NULL AND product IS NOT NULL AND region IS NOT NULL
                        AND quantity IS NOT NULL AND unit_price IS NOT NULL)),
latest AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, change_id DESC) = 1),
corrected AS (
    SELECT {SALE} FROM source_sales ANTI JOIN latest USING (sale_id)
    UNION ALL SELECT {SALE} FROM latest WHERE NOT is_delete),
corrected_silver AS ({silver_sql("corrected")})"""

LIVE_VIEW = f"""
live AS (
    SELECT DISTINCT *, CAST(sold_at AS DATE) AS sale_date, {REVENUE} AS revenue FROM sale_feed
    WHERE sold_at IS NOT NULL AND product IS NOT NULL AND region IS NOT NULL AND quantity > 0 AND unit_price > 0)"""

CSV_VIEW = r"""
csv_fields AS (
    SELECT file_id, line_no,
        CASE WHEN text <> '' AND regexp_full_match(text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM (SELECT *, CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279)) THEN line_text[2:]
                         ELSE line_text END AS text FROM csv_lines))"""
