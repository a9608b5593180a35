"""Data quality checks on raw sales deliveries and CSV files from outlets."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.contracts.sales import SALE_COLUMNS
from tallyhouse.quality import deliveries, resends
from tallyhouse.queries.common import CSV_VIEW, SALE, TYPED_VIEW, month_sql
from tallyhouse.sources.csv_files import validate_headers
from tallyhouse.sources.inputs import read_input


def _read_raw_and_manifest(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "raw_sales"), read_input(
        spark, data_dir, "deliveries"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values by delivery and column."""
    return deliveries.missing_values(read_input(spark, data_dir, "raw_sales"))


CHECK_NOT_NULL_SQL = f"""
SELECT delivery_id, column_name, count(*) AS rows_checked, count(*) - count(text) AS violations,
       min(row_id) FILTER (text IS NULL) AS first_row_id, violations = 0 AS passed
FROM raw_sales UNPIVOT INCLUDE NULLS (text FOR column_name IN ({SALE}))
GROUP BY delivery_id, column_name"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale IDs and count the distinct versions of each."""
    return deliveries.find_duplicate_ids(read_input(spark, data_dir, "raw_sales"))


CHECK_PRIMARY_KEY_SQL = f"""
WITH {TYPED_VIEW}
SELECT sale_id, count(*) AS copies, count(DISTINCT delivery_id) AS delivery_count,
       count(DISTINCT [sale_date_text, product, region, quantity_text, unit_price_text]) AS versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM typed GROUP BY sale_id HAVING count(sale_id) > 1"""


def check_multiple_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw unit prices with fractional cents."""
    return deliveries.fractional_prices(read_input(spark, data_dir, "raw_sales"))


CHECK_MULTIPLE_OF_SQL = f"""
WITH {TYPED_VIEW}
SELECT row_id, delivery_id, unit_price_text AS unit_price, typed.unit_price AS loaded_price FROM typed
WHERE regexp_full_match(unit_price_text, '-?[0-9]+[.][0-9]+')
  AND length(rtrim(split_part(unit_price_text, '.', 2), '0')) > 2"""


def check_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed dates by producer and format pattern."""
    return deliveries.malformed_dates(*_read_raw_and_manifest(spark, data_dir))


CHECK_DATE_FORMAT_SQL = f"""
WITH {TYPED_VIEW}
SELECT producer, regexp_replace(sale_date_text, '[0-9]', '9', 'g') AS shape, count(*) AS violations,
       count(DISTINCT delivery_id) AS delivery_count, min(sale_date_text) AS example
FROM typed LEFT JOIN deliveries USING (delivery_id)
WHERE sale_date_text IS NOT NULL AND sale_date IS NULL GROUP BY producer, shape"""


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's row count with the manifest."""
    return deliveries.delivery_sizes(*_read_raw_and_manifest(spark, data_dir))


CHECK_ROW_COUNT_SQL = """
SELECT delivery_id, expected_rows, count(row_id) AS actual_rows,
       CASE WHEN received_at IS NULL THEN 'unlisted' WHEN expected_rows IS NULL THEN 'undeclared'
            WHEN actual_rows < expected_rows THEN 'short' WHEN actual_rows > expected_rows THEN 'over'
            ELSE 'ok' END AS status,
       status = 'ok' AS passed
FROM deliveries FULL JOIN raw_sales USING (delivery_id) GROUP BY delivery_id, expected_rows, received_at"""


def delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize malformed rows, rejected rows and maximum delivery delay by producer and month."""
    return deliveries.scorecard(*_read_raw_and_manifest(spark, data_dir))


DELIVERY_SCORECARD_SQL = f"""
WITH {TYPED_VIEW}
SELECT producer, {month_sql("received_at")} AS received_month, count(DISTINCT delivery_id) AS delivery_count,
       count(row_id) AS row_count, count(*) FILTER (NOT usable) AS bad_rows,
       count(*) FILTER (usable AND (quantity <= 0 OR unit_price <= 0)) AS rejected_rows,
       CAST(max(CAST(received_at AS DATE) - sale_date) FILTER (usable) AS INT) AS max_delay_days
FROM deliveries LEFT JOIN typed USING (delivery_id) GROUP BY producer, received_month"""


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header against the six required sale columns."""
    return validate_headers(read_input(spark, data_dir, "csv_lines")).drop("header")


CHECK_SCHEMA_SQL = f"""
WITH {CSV_VIEW},
files AS (
    SELECT file_id, {list(SALE_COLUMNS)} AS required, count(*) FILTER (line_no > 1) AS data_lines,
           coalesce(any_value(fields) FILTER (line_no = 1), []) AS header
    FROM csv_fields GROUP BY file_id),
findings AS (
    SELECT *, [name FOR name IN required IF NOT list_contains(header, name)] AS missing,
              [name FOR name IN required IF len([field FOR field IN header IF field = name]) > 1] AS repeated
    FROM files)
SELECT file_id, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(repeated, ','), '') AS repeated_columns,
       CAST(len([field FOR field IN header IF NOT list_contains(required, field)]) AS INT) AS extra_fields,
       header = required AS standard_layout, data_lines, len(missing) + len(repeated) = 0 AS passed
FROM findings"""


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null count, empty count, maximum length and approximate distinct count."""
    return deliveries.text_profile(read_input(spark, data_dir, "raw_sales"))


# Reference for approx_raw_profile, with exact distinct counts in place of the estimates.
EXACT_RAW_PROFILE_SQL = f"""
SELECT column_name, count(*) AS rows_checked, count(*) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count, max(length(text)) AS max_length,
       count(DISTINCT text) AS distinct_count
FROM raw_sales UNPIVOT INCLUDE NULLS (text FOR column_name IN ({SALE})) GROUP BY column_name"""


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each resend to the earlier delivery it corrects and count the rows that differ."""
    return resends.resent_deliveries(read_input(spark, data_dir, "raw_sales"))


RESENT_DELIVERIES_SQL = f"""
WITH {TYPED_VIEW},
sent AS (
    SELECT delivery_id, sale_id, to_json([sale_date_text, product, region, quantity_text, unit_price_text]) AS texts,
           min(row_id) OVER (PARTITION BY delivery_id) AS arrival
    FROM typed),
ids AS (SELECT DISTINCT delivery_id, arrival, sale_id FROM sent WHERE sale_id IS NOT NULL),
pairs AS (
    SELECT new.delivery_id, old.delivery_id AS corrects_delivery_id, count(*) AS shared_ids
    FROM ids new JOIN ids old ON new.sale_id = old.sale_id AND old.arrival < new.arrival
    GROUP BY new.delivery_id, old.delivery_id, old.arrival
    QUALIFY row_number() OVER (PARTITION BY new.delivery_id ORDER BY count(*) DESC, old.arrival DESC) = 1),
compared AS (
    SELECT pairs.*, (SELECT bool_or(old.texts = new.texts) FROM sent old
                     WHERE old.delivery_id = corrects_delivery_id AND old.sale_id = new.sale_id) AS same
    FROM pairs JOIN sent new USING (delivery_id))
SELECT delivery_id, corrects_delivery_id, shared_ids, count(*) AS row_count, count(*) FILTER (same) AS same_rows,
       count(*) FILTER (NOT same) AS changed_rows, count(*) - count(same) AS unmatched_rows,
       (SELECT count(*) FROM ids WHERE ids.delivery_id = corrects_delivery_id) - shared_ids AS missing_ids
FROM compared GROUP BY delivery_id, corrects_delivery_id, shared_ids"""
