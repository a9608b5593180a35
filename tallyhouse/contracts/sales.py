"""The warehouse's sales contract: the source of truth for schemas, quality rules and freshness targets."""

from tallyhouse.contracts.model import (
    load_packaged_contract,
    read_packaged_document,
    parse_terms,
)

BRONZE = "bronze_sales"
SILVER = "silver_sales"
DAILY_SUMMARY = "gold_daily_summary"
TOP_PRODUCTS = "gold_top_products"

# In dependency order: each layer comes after its upstream layer.
LAYERS = load_packaged_contract("sales")
TERMS = parse_terms(read_packaged_document("sales"))

SALE_TYPES = LAYERS[BRONZE].types
SALE_COLUMNS = tuple(SALE_TYPES)
SALE_VALUES = tuple(name for name in SALE_COLUMNS if name not in LAYERS[BRONZE].key)
REGIONS = tuple(LAYERS[BRONZE].columns["region"].enum)
