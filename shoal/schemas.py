"""Column names, code lists and schemas of the trade tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Source file headers and the clean raw column name each becomes.
FACT_HEADER_MAP = {
    "TRADE_FLOW.ALPHA_CODE": "TRADE_FLOW_CODE",
    "COUNTRY_REPORTER.UN_CODE": "COUNTRY_UN_CODE",
    "COMMODITY.FAO_CODE": "COMMODITY_FAO_CODE",
    "MEASURE": "MEASURE",
    "PERIOD": "PERIOD",
    "STATUS": "STATUS",
    "VALUE": "VALUE",
}

# The seven raw fact columns, in stored order.
FACT_COLUMNS = [
    "TRADE_FLOW_CODE",
    "COUNTRY_UN_CODE",
    "COMMODITY_FAO_CODE",
    "MEASURE",
    "PERIOD",
    "STATUS",
    "VALUE",
]

# The further column of facts that also name the other country.
PARTNER_COLUMN = "PARTNER_UN_CODE"

RAW_FACT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FACT_COLUMNS])

# Whole-field text that the loaders read as a missing value. These are the
# default missing-value markers of the pandas CSV reader the source files were
# first loaded with; matching is exact and case-sensitive.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Country list columns kept by the loader, in this order, when present.
COUNTRY_COLUMNS = ["UN_Code", "Name_En", "ISO2_Code", "ISO3_Code", "Continent_Group"]

COMMODITY_COLUMNS = ["fao_code", "commodity_name_en", "isscaap_group"]

# Natural key of a staged fact row.
NATURAL_KEY = ["trade_flow_code", "country_un_code", "commodity_fao_code", "trade_year"]

# Status flags trusted by the marts and questions: official and estimated.
TRUSTED_FLAGS = ("A", "E")

# Trade flow codes and their labels.
FLOW_LABELS = {"E": "Export", "I": "Import", "R": "Reexport"}
ACCEPTED_FLOWS = ("E", "I", "R")

# Status flags and their labels; anything else is labelled "Other".
QUALITY_LABELS = {"A": "Official", "E": "Estimated"}

# Status of rows that staging drops as negligible.
NEGLIGIBLE_STATUS = "N"

STAGED_VALUE_COLUMNS = [
    "trade_flow_code",
    "country_un_code",
    "commodity_fao_code",
    "trade_year",
    "data_quality_flag",
    "value_usd_thousands",
    "value_usd",
    "data_quality_label",
]

STAGED_QUANTITY_COLUMNS = [
    "trade_flow_code",
    "country_un_code",
    "commodity_fao_code",
    "trade_year",
    "data_quality_flag",
    "quantity_tonnes",
]

COMBINED_COLUMNS = [
    "trade_flow_code",
    "country_un_code",
    "commodity_fao_code",
    "trade_year",
    "data_quality_flag",
    "data_quality_label",
    "value_usd_thousands",
    "value_usd",
    "quantity_tonnes",
    "unit_price_usd_per_tonne",
    "country_name",
    "country_iso3",
    "trade_flow_label",
    "commodity_name",
    "isscaap_group",
]

COMBINED_SCHEMA = T.StructType(
    [
        T.StructField("trade_flow_code", T.StringType()),
        T.StructField("country_un_code", T.StringType()),
        T.StructField("commodity_fao_code", T.StringType()),
        T.StructField("trade_year", T.LongType()),
        T.StructField("data_quality_flag", T.StringType()),
        T.StructField("data_quality_label", T.StringType()),
        T.StructField("value_usd_thousands", T.DoubleType()),
        T.StructField("value_usd", T.DoubleType()),
        T.StructField("quantity_tonnes", T.DoubleType()),
        T.StructField("unit_price_usd_per_tonne", T.DoubleType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_iso3", T.StringType()),
        T.StructField("trade_flow_label", T.StringType()),
        T.StructField("commodity_name", T.StringType()),
        T.StructField("isscaap_group", T.StringType()),
    ]
)

TOP_EXPORTERS_KEY = ["country_name", "country_iso3", "commodity_name", "isscaap_group", "trade_year"]
PRICE_TRENDS_KEY = ["trade_year", "commodity_name", "isscaap_group", "trade_flow_label"]
PRICE_SERIES_KEY = ["commodity_name", "isscaap_group", "trade_flow_label"]

# Stored table names.
RAW_VALUE = "raw_trade_value"
RAW_QUANTITY = "raw_trade_quantity"
REF_COMMODITY = "ref_commodity"
REF_COUNTRY = "ref_country"
MART_COMBINED = "mart_trade_combined"
MART_TOP_EXPORTERS = "mart_top_exporters"
MART_PRICE_TRENDS = "mart_price_trends"

# Names of the staging views.
STAGING_VALUE = "stg_trade_value"
STAGING_QUANTITY = "stg_trade_quantity"
