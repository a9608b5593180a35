"""Ingestion from raw text deliveries, CSV files and an order warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.contracts.sales import DAILY_SUMMARY, SALE_COLUMNS
from tallyhouse.plans import consolidation, ingest
from tallyhouse.queries.common import (
    CSV_VIEW,
    REVENUE,
    SALE,
    TYPED_VIEW,
    daily_summary_sql,
    silver_sql,
    typed_sql,
)
from tallyhouse.sources.inputs import input_path, read_input
from tallyhouse.sources.star_schema import STAR_TABLES
from tallyhouse.storage.warehouse import Warehouse

_IS_VALID_DELIVERY = "bool_and(usable) AND count(DISTINCT sale_id) = count(*)"
_IS_LATEST_VERSION = "row_number() OVER (PARTITION BY sale_id ORDER BY row_id DESC) = 1"


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze from the deliveries in which every row passes validation."""
    bronze = ingest.load_deliveries(
        Warehouse.temporary(spark), read_input(spark, data_dir, "raw_sales")
    )
    return bronze.select(*SALE_COLUMNS, "delivery_id")


LOAD_BRONZE_SQL = f"""
WITH {TYPED_VIEW}
SELECT {SALE}, delivery_id FROM typed
WHERE delivery_id IN (SELECT delivery_id FROM typed GROUP BY delivery_id HAVING {_IS_VALID_DELIVERY})
QUALIFY {_IS_LATEST_VERSION}"""


def raw_to_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all layers from valid, complete deliveries and return the daily summary."""
    warehouse = Warehouse.temporary(spark)
    raw = read_input(spark, data_dir, "raw_sales")
    manifest = read_input(spark, data_dir, "deliveries")
    ingest.refresh_from_deliveries(warehouse, raw, manifest)
    return warehouse.layer(DAILY_SUMMARY).read()


RAW_TO_GOLD_REFRESH_SQL = f"""
WITH {TYPED_VIEW},
accepted AS (
    SELECT delivery_id FROM typed LEFT JOIN deliveries USING (delivery_id) GROUP BY delivery_id, expected_rows
    HAVING {_IS_VALID_DELIVERY} AND count(*) = coalesce(expected_rows, count(*))),
bronze AS (SELECT {SALE} FROM typed SEMI JOIN accepted USING (delivery_id) QUALIFY {_IS_LATEST_VERSION}),
silver AS ({silver_sql("bronze")})
{daily_summary_sql("silver")}"""


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows that pass row-level validation and return the outcome of every input row."""
    return ingest.load_usable_rows(
        Warehouse.temporary(spark), read_input(spark, data_dir, "raw_sales")
    )


QUARANTINE_LOAD_SQL = f"""
WITH {TYPED_VIEW},
faults AS (
    SELECT *,
        CASE WHEN sale_id_text IS NULL THEN 'sale_id' WHEN sale_date_text IS NULL THEN 'sale_date'
             WHEN product IS NULL THEN 'product' WHEN region IS NULL THEN 'region'
             WHEN quantity_text IS NULL THEN 'quantity' WHEN unit_price_text IS NULL THEN 'unit_price' END AS missing,
        CASE WHEN sale_id IS NULL THEN 'sale_id' WHEN sale_date IS NULL THEN 'sale_date'
             WHEN quantity IS NULL THEN 'quantity' WHEN unit_price IS NULL THEN 'unit_price' END AS unconverted,
        max(row_id) FILTER (usable) OVER (PARTITION BY sale_id) AS last_row_id
    FROM typed)
SELECT row_id, delivery_id,
    CASE WHEN missing IS NOT NULL THEN 'null_field' WHEN unconverted IS NOT NULL THEN 'bad_value'
         WHEN row_id < last_row_id THEN 'repeated_key'
         WHEN quantity > 0 AND unit_price > 0 THEN 'loaded' ELSE 'rejected' END AS outcome,
    coalesce(missing, unconverted) AS bad_column,
    CASE WHEN outcome = 'loaded' THEN {REVENUE} END AS revenue
FROM faults"""


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store CSV lines as typed sales, quarantining malformed lines."""
    return ingest.load_csv(
        Warehouse.temporary(spark), read_input(spark, data_dir, "csv_lines")
    )


READ_SALES_CSV_SQL = f"""
WITH {CSV_VIEW},
headers AS (
    SELECT file_id, fields AS header FROM csv_fields
    WHERE line_no = 1
      AND list_sort([name FOR name IN fields IF name IN {SALE_COLUMNS}]) = {sorted(SALE_COLUMNS)}),
texts AS (
    SELECT file_id, line_no,
        {", ".join(f"nullif(fields[list_position(header, '{name}')], '') AS {name}" for name in SALE_COLUMNS)}
    FROM csv_fields JOIN headers USING (file_id) WHERE line_no > 1 AND len(fields) = len(header))
SELECT file_id, line_no, {SALE} FROM ({typed_sql("texts")}) WHERE usable"""


def star_schema_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze from the order lines of a star schema, assigning surrogate keys."""
    warehouse = Warehouse.temporary(spark)
    ingest.extract_orders(
        warehouse,
        {name: spark.read.parquet(input_path(data_dir, name)) for name in STAR_TABLES},
    )
    return warehouse.bronze.read()


# Reference for star_schema_extract. Surrogate keys are omitted because their values are arbitrary.
FLATTENED_ORDERS_SQL = """
SELECT * FROM (
    SELECT CAST(l_shipdate AS DATE) AS sale_date, p_name AS product,
           CASE r_name WHEN 'AMERICA' THEN 'AMER' WHEN 'ASIA' THEN 'APAC' ELSE 'EMEA' END AS region,
           try_cast(trunc(l_quantity) AS INT) AS quantity,
           try_cast(CAST(p_retailprice AS VARCHAR) AS DECIMAL(10,2)) AS unit_price
    FROM lineitem JOIN part ON l_partkey = p_partkey JOIN supplier ON l_suppkey = s_suppkey
    JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey)
WHERE COLUMNS(*) IS NOT NULL"""


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four sales sources into one warehouse and aggregate silver by source and date."""
    warehouse = Warehouse.temporary(spark)
    consolidation.consolidate_sources(
        warehouse,
        *(read_input(spark, data_dir, name) for name in consolidation.SOURCES),
    )
    return consolidation.revenue_by_source(warehouse)


CONSOLIDATE_SOURCES_SQL = f"""
WITH {TYPED_VIEW},
sent AS (
    SELECT DISTINCT * REPLACE (try_cast(round(unit_price, 2) AS DECIMAL(10,2)) AS unit_price) FROM (
        SELECT 'source_sales' AS source, '' AS reseller, {SALE} FROM source_sales
        UNION ALL SELECT 'reseller_sales', reseller, {SALE} FROM reseller_sales
        UNION ALL SELECT 'sale_feed', '', {SALE} FROM (SELECT *, CAST(sold_at AS DATE) AS sale_date FROM sale_feed))),
sales AS (
    (SELECT source, {SALE} FROM sent WHERE COLUMNS(*) IS NOT NULL
     QUALIFY count(*) OVER (PARTITION BY source, reseller, sale_id) = 1)
    UNION ALL (SELECT 'raw_sales', {SALE} FROM typed WHERE usable QUALIFY {_IS_LATEST_VERSION}))
SELECT source, sale_date, count(*) AS sale_count, CAST(sum(quantity) AS BIGINT) AS units, sum({REVENUE}) AS revenue
FROM sales WHERE quantity > 0 AND unit_price > 0 GROUP BY source, sale_date"""
