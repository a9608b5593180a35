"""Table-level contract validation and cross-layer reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contracts.drafting import draft_contract
from tallyhouse.contracts.model import load_packaged_contract
from tallyhouse.contracts.sales import (
    BRONZE,
    DAILY_SUMMARY,
    LAYERS,
    SALE_COLUMNS,
    SILVER,
    TOP_PRODUCTS,
)
from tallyhouse.contracts.validation import enforce_layer, validate_layer
from tallyhouse.operators.changes import apply_changes
from tallyhouse.operators.gold import (
    daily_revenue,
    daily_summary,
    product_totals,
    top_products,
)
from tallyhouse.operators.silver import to_silver
from tallyhouse.plans import audits
from tallyhouse.plans.layers import write_rejected_rows, overwrite_layer, rebuild_layer
from tallyhouse.quality import gold, reconciliation
from tallyhouse.queries.common import (
    CHANGE_VIEWS,
    GOLD_VIEWS,
    SILVER_VIEW,
    TYPED_VIEW,
    source_sales,
    source_silver,
    stacked_gold_sql,
    warehouse_with_silver,
)
from tallyhouse.sources.inputs import input_path, read_input
from tallyhouse.storage.warehouse import Warehouse


def _read_with_inferred_schema(
    spark: SparkSession, data_dir: str, input_name: str
) -> DataFrame:
    """Read an input with its inferred schema, since a declared schema would fill missing columns with nulls."""
    return spark.read.parquet(input_path(data_dir, input_name))


def validate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all raw text rows against the bronze contract."""
    return validate_layer(
        _read_with_inferred_schema(spark, data_dir, "raw_sales"), LAYERS[BRONZE]
    ).drop("requirement")


VALIDATE_BRONZE_SQL = f"""
WITH {TYPED_VIEW},
counts AS (
    SELECT count(*) AS rows_checked,
        count(*) - count(sale_id_text) AS "not_null sale_id",
        count(*) - count(sale_date_text) AS "not_null sale_date",
        count(*) - count(product) AS "not_null product",
        count(*) - count(region) AS "not_null region",
        count(*) - count(quantity_text) AS "not_null quantity",
        count(*) - count(unit_price_text) AS "not_null unit_price",
        count(sale_id_text) - count(sale_id) AS "type sale_id",
        count(sale_date_text) - count(sale_date) AS "type sale_date",
        count(quantity_text) - count(quantity) AS "type quantity",
        count(unit_price_text) - count(unit_price) AS "type unit_price",
        count(*) FILTER (sale_id < 1) AS "minimum sale_id",
        count(*) FILTER (quantity < 1) AS "minimum quantity",
        count(*) FILTER (unit_price < 0.01) AS "minimum unit_price",
        count(unit_price) FILTER (length(rtrim(split_part(unit_price_text, '.', 2), '0')) > 2)
            AS "multiple_of unit_price",
        count(*) FILTER (product = '') AS "min_length product",
        count(*) FILTER (region NOT IN ('EMEA', 'APAC', 'AMER')) AS "enum region",
        count(DISTINCT sale_id) FILTER (copies > 1) AS "primary_key sale_id"
    FROM (SELECT *, count(*) OVER (PARTITION BY sale_id) AS copies FROM typed))
SELECT split_part(name, ' ', 1) AS check_name, split_part(name, ' ', 2) AS column_name,
       CASE WHEN check_name IN ('not_null', 'type', 'primary_key') THEN 'fail_load' ELSE 'alert' END AS action,
       rows_checked, violations, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE rows_checked) INTO NAME name VALUE violations)"""


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reseller's typed rows against silver's value and primary key constraints, including bronze's."""
    reseller_df = _read_with_inferred_schema(spark, data_dir, "reseller_sales")
    report_df = validate_layer(reseller_df, LAYERS[SILVER], by=["reseller"]).drop(
        "requirement"
    )
    return report_df.filter(F.col("check_name") != "type")


VALIDATE_SILVER_SQL = f"""
WITH counts AS (
    SELECT reseller, count(*) AS rows_checked,
        {", ".join(f'count(*) - count({name}) AS "not_null {name}"' for name in (*SALE_COLUMNS, "revenue"))},
        count(*) FILTER (sale_id < 1) AS "minimum sale_id",
        count(*) FILTER (quantity < 1) AS "minimum quantity",
        count(*) FILTER (unit_price < 0.01) AS "minimum unit_price",
        count(*) FILTER (revenue < 0.01) AS "minimum revenue",
        count(*) FILTER (unit_price % 0.01 <> 0) AS "multiple_of unit_price",
        count(*) FILTER (revenue % 0.01 <> 0) AS "multiple_of revenue",
        count(*) FILTER (product = '') AS "min_length product",
        count(*) FILTER (region NOT IN ('EMEA', 'APAC', 'AMER')) AS "enum region",
        count(*) FILTER (quantity <= 0) AS "positive quantity",
        count(*) FILTER (unit_price <= 0) AS "positive unit_price",
        count(*) FILTER (revenue <> round(CAST(quantity AS DECIMAL(20,0)) * unit_price, 2)) AS "derivation revenue",
        count(DISTINCT sale_id) FILTER (copies > 1) AS "primary_key sale_id"
    FROM (SELECT *, count(*) OVER (PARTITION BY reseller, sale_id) AS copies FROM reseller_sales)
    GROUP BY reseller)
SELECT reseller, split_part(name, ' ', 1) AS check_name, split_part(name, ' ', 2) AS column_name,
       CASE WHEN check_name IN ('not_null', 'primary_key') THEN 'fail_load'
            WHEN check_name = 'positive' THEN 'reject_row' ELSE 'alert' END AS action,
       rows_checked, violations, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (reseller, rows_checked)) INTO NAME name VALUE violations)"""


def enforce_silver_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reseller rows rejected by the silver contract, with their original values and all rejection reasons."""
    _, rejected_df = enforce_layer(
        _read_with_inferred_schema(spark, data_dir, "reseller_sales"), LAYERS[SILVER]
    )
    return rejected_df


ENFORCE_SILVER_CONTRACT_SQL = f"""
SELECT *, concat_ws('; ',
    {", ".join(f"CASE WHEN {name} IS NULL THEN '{name}: not_null' END" for name in SALE_COLUMNS)},
    CASE WHEN abs(unit_price) >= 99999999.995 THEN 'unit_price: type' END,
    CASE WHEN revenue IS NULL THEN 'revenue: not_null' END,
    CASE WHEN quantity <= 0 THEN 'quantity: positive' END,
    CASE WHEN unit_price <= 0 THEN 'unit_price: positive' END,
    CASE WHEN count(sale_id) OVER (PARTITION BY sale_id) > 1 THEN 'sale_id: primary_key' END) AS reasons
FROM reseller_sales QUALIFY reasons <> ''
"""


def validate_custom_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate outlet and reseller rows against a custom contract, using the example ``partners.json``."""
    contract = load_packaged_contract("partners")

    def validate(layer: str, table: str) -> DataFrame:
        report_df = validate_layer(
            _read_with_inferred_schema(spark, data_dir, table), contract[layer]
        )
        return report_df.select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "*"
        )

    return validate("outlet_deliveries", "raw_sales").unionByName(
        validate("reseller_submissions", "reseller_sales")
    )


def suggest_contract_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a draft contract from the raw sales and report each rule's violations on that same data."""
    raw_df = read_input(spark, data_dir, "raw_sales")
    report_df = validate_layer(raw_df, draft_contract(raw_df, SALE_COLUMNS))
    return report_df.select(
        "column_name",
        "check_name",
        "requirement",
        "action",
        "rows_checked",
        "violations",
        (1 - F.try_divide("violations", "rows_checked")).alias("support"),
    )


def validate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both gold tables and audit the stored data."""
    warehouse = Warehouse.temporary(spark)
    silver_df = source_silver(spark, data_dir)
    overwrite_layer(warehouse, DAILY_SUMMARY, daily_summary(silver_df))
    overwrite_layer(warehouse, TOP_PRODUCTS, top_products(silver_df))
    return audits.gold_audit(warehouse)


VALIDATE_GOLD_SQL = f"""
WITH {GOLD_VIEWS},
entries AS (
    SELECT CAST(sale_date AS VARCHAR) AS name, [daily_revenue, rolling_7d_rev] AS measures,
           count(*) OVER (PARTITION BY sale_date) AS copies FROM summary
    UNION ALL SELECT product, [total_revenue, total_units, rank], count(*) OVER (PARTITION BY product) FROM ranking),
findings(check_name, observed, bound) AS (
    SELECT 'rolling_bound', max(rolling_7d_rev), max(daily_revenue) + 0.01 FROM summary
    UNION ALL SELECT 'date_coverage', count(*), 80 FROM summary
    UNION ALL SELECT 'rank_start', min(rank), 1 FROM ranking
    UNION ALL SELECT 'rank_gaps', max(rank), count(DISTINCT rank) FROM ranking
    UNION ALL SELECT 'empty_names', count(*), 0 FROM entries WHERE name = ''
    UNION ALL SELECT 'null_values', count(*), 0 FROM entries WHERE name IS NULL OR list_count(measures) < len(measures)
    UNION ALL SELECT 'repeated_keys', count(*), 0 FROM entries WHERE copies > 1
    UNION ALL SELECT 'negative_measures', count(*), 0 FROM entries WHERE list_min(measures) < 0)
SELECT *, coalesce(CASE check_name WHEN 'rolling_bound' THEN observed <= bound
                   WHEN 'date_coverage' THEN observed >= bound ELSE observed = bound END, false) AS passed
FROM findings"""


def check_rolling_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no rolling average exceeds the maximum daily revenue."""
    return gold.rolling_bound(daily_summary(source_silver(spark, data_dir)))


CHECK_ROLLING_BOUND_SQL = (
    f"SELECT * FROM ({VALIDATE_GOLD_SQL}) WHERE check_name = 'rolling_bound'"
)


def check_rank_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the product ranks start at 1 and have no gaps."""
    return gold.rank_integrity(top_products(source_silver(spark, data_dir)))


CHECK_RANK_INTEGRITY_SQL = f"SELECT * FROM ({VALIDATE_GOLD_SQL}) WHERE check_name IN ('rank_start', 'rank_gaps')"


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver and rejected rows, then reconcile their counts with bronze by date."""
    warehouse = warehouse_with_silver(spark, data_dir)
    write_rejected_rows(warehouse)
    return audits.row_count_audit(warehouse)


RECONCILE_ROW_COUNTS_SQL = """
SELECT sale_date, count(*) AS bronze_rows,
       count(*) FILTER (quantity > 0 AND unit_price > 0) AS silver_rows,
       count(*) FILTER (quantity <= 0 OR unit_price <= 0) AS rejected_rows,
       silver_rows = bronze_rows AS lossless, silver_rows + rejected_rows = bronze_rows AS passed
FROM source_sales GROUP BY sale_date"""


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gold and silver revenue totals before and after applying the changes to silver only."""
    warehouse = warehouse_with_silver(spark, data_dir)
    rebuild_layer(warehouse, DAILY_SUMMARY)
    rebuild_layer(warehouse, TOP_PRODUCTS)
    initial_audit_df = audits.revenue_audit(warehouse).select(
        F.lit("as_built").alias("state"), "*"
    )
    corrected_df = apply_changes(
        warehouse.bronze.read(), read_input(spark, data_dir, "sale_changes")
    )
    overwrite_layer(warehouse, SILVER, to_silver(corrected_df))
    return initial_audit_df.unionByName(
        audits.revenue_audit(warehouse).withColumn("state", F.lit("after_changes"))
    )


RECONCILE_REVENUE_SQL = f"""
WITH {GOLD_VIEWS}, {CHANGE_VIEWS},
totals AS (
    SELECT *, (SELECT coalesce(sum(daily_revenue), 0) FROM summary) AS daily_total,
              (SELECT coalesce(sum(total_revenue), 0) FROM ranking) AS product_total
    FROM (SELECT 'as_built' AS state, coalesce(sum(revenue), 0) AS silver_total FROM silver
          UNION ALL SELECT 'after_changes', coalesce(sum(revenue), 0) FROM corrected_silver))
SELECT *, product_total - silver_total AS difference,
       abs(difference) < 1 AND abs(daily_total - silver_total) < 1 AS passed
FROM totals"""


def stale_gold_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and products whose gold totals become stale once the changes are applied to silver."""
    sales_df = source_sales(spark, data_dir)
    silver_df = to_silver(sales_df)
    corrected_df = apply_changes(sales_df, read_input(spark, data_dir, "sale_changes"))
    return reconciliation.stale_gold_entries(
        to_silver(corrected_df), daily_revenue(silver_df), product_totals(silver_df)
    )


STALE_GOLD_ENTRIES_SQL = f"""
WITH {SILVER_VIEW}, {CHANGE_VIEWS}
SELECT layer, entry, coalesce(was.revenue, 0) AS gold_revenue, coalesce(now.revenue, 0) AS silver_revenue
FROM ({stacked_gold_sql("silver")}) was FULL JOIN ({stacked_gold_sql("corrected_silver")}) now USING (layer, entry)
WHERE gold_revenue <> silver_revenue"""
