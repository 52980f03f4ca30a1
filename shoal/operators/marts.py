"""The combined analysis table and the exporter and price marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions import decade, flow_label, quality_label, ratio, scale_to_usd, trusted, unit_price
from shoal.operators.aggregates import (
    mean_unit_price_col,
    record_count_col,
    sum_measures,
    total_tonnes,
    total_value,
)
from shoal.operators.joins import (
    join_commodity,
    join_country,
    join_value_quantity,
)
from shoal.schemas import COMBINED_COLUMNS, NATURAL_KEY, PRICE_TRENDS_KEY, TOP_EXPORTERS_KEY, TRUSTED_FLAGS


def build_trade_combined(
    value: DataFrame,
    quantity: DataFrame,
    countries: DataFrame,
    commodities: DataFrame,
) -> DataFrame:
    """Staged values with their quantities, unit price, names and flow label.

    One row per value row and matching quantity row; a value row without a
    match appears once with NULL tonnes. Joins run in the order quantity,
    country, commodity. Columns that follow from others are added after them, so
    that the joins don't shuffle these.
    """
    return describe_facts(match_facts(value, quantity), countries, commodities)


def match_facts(value: DataFrame, quantity: DataFrame, key: Sequence[str] = NATURAL_KEY) -> DataFrame:
    """The columns of staged values that others don't follow from, with their quantities.

    ``key`` holds the natural key, and any columns that follow from it and are to be kept.
    """
    return join_value_quantity(value.select(*key, "data_quality_flag", "value_usd_thousands"), quantity, key)


def describe_facts(facts: DataFrame, countries: DataFrame, commodities: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Matched facts as rows of the combined table, followed by the columns ``keep``.

    These rows are several times as wide. Facts that are to be stored in a certain
    layout are therefore best brought into it before.
    """
    combined = join_country(facts, countries)
    combined = join_commodity(combined, commodities)
    combined = combined.withColumns({
        "value_usd": scale_to_usd("value_usd_thousands"),
        "data_quality_label": quality_label("data_quality_flag"),
        "trade_flow_label": flow_label("trade_flow_code"),
    })
    combined = combined.withColumn("unit_price_usd_per_tonne", unit_price("value_usd", "quantity_tonnes"))
    return combined.select(*COMBINED_COLUMNS, *keep)


def filter_trusted_flags(combined: DataFrame, flags: Sequence[str] = TRUSTED_FLAGS) -> DataFrame:
    """Rows whose value flag is one of ``flags`` (official and estimated by default)."""
    return combined.filter(trusted("data_quality_flag", flags))


def trusted_exports(combined: DataFrame, flags: Sequence[str] = TRUSTED_FLAGS) -> DataFrame:
    """Trusted rows of flow exactly E (re-exports are not exports)."""
    return filter_trusted_flags(combined, flags).filter(F.col("trade_flow_code") == "E")


def filter_named_exports(combined: DataFrame) -> DataFrame:
    """Trusted exports with a known country and commodity."""
    return trusted_exports(combined).filter(
        F.col("country_name").isNotNull() & F.col("commodity_name").isNotNull()
    )


def filter_priced_rows(combined: DataFrame) -> DataFrame:
    """Trusted rows with a known commodity and a positive quantity."""
    return filter_trusted_flags(combined).filter(
        F.col("commodity_name").isNotNull() & (F.col("quantity_tonnes") > 0)
    )


def build_top_exporters(combined: DataFrame) -> DataFrame:
    """Export totals per country name, ISO3, commodity name, group and year.

    The mean unit price is the plain mean of row prices; the tonnes total is
    NULL when no row has a quantity; record_count includes unpriced rows.
    """
    agg = filter_named_exports(combined).groupBy(*TOP_EXPORTERS_KEY).agg(
        total_value().alias("total_export_value_usd"),
        total_tonnes().alias("total_export_tonnes"),
        mean_unit_price_col().alias("avg_unit_price_usd_per_tonne"),
        record_count_col().alias("record_count"),
    )
    return agg.select(
        *TOP_EXPORTERS_KEY,
        decade("trade_year").alias("decade"),
        "total_export_value_usd",
        "total_export_tonnes",
        "avg_unit_price_usd_per_tonne",
        "record_count",
    )


def build_price_trends(combined: DataFrame) -> DataFrame:
    """World volume-weighted price, value, tonnes and reporter count per year,
    commodity name, group and flow label.

    Reporters are summed first and then counted. Hardly any has several rows in a
    group, so the rows are shuffled once for both steps.
    """
    measures = filter_priced_rows(combined).select(*PRICE_TRENDS_KEY, "country_un_code", "value_usd", "quantity_tonnes")
    by_reporter = sum_measures(measures.repartition(*PRICE_TRENDS_KEY), [*PRICE_TRENDS_KEY, "country_un_code"])
    agg = by_reporter.groupBy(*PRICE_TRENDS_KEY).agg(
        total_value().alias("global_total_value_usd"),
        total_tonnes().alias("global_total_tonnes"),
        F.count("country_un_code").alias("reporting_country_count"),
    )
    return agg.select(
        *PRICE_TRENDS_KEY,
        ratio("global_total_value_usd", "global_total_tonnes").alias("global_avg_price_usd_per_tonne"),
        "global_total_value_usd",
        "global_total_tonnes",
        "reporting_country_count",
    )


def sort_price_trends(trends: DataFrame) -> DataFrame:
    """Read order of the price mart: year, then commodity name, then the rest of the key."""
    return trends.orderBy("trade_year", "commodity_name", "isscaap_group", "trade_flow_label")


def export_totals_by_country_year(combined: DataFrame) -> DataFrame:
    """Trusted export value, rows and tonnes per named country and year."""
    return (
        trusted_exports(combined)
        .filter(F.col("country_name").isNotNull())
        .groupBy("country_name", "trade_year")
        .agg(
            F.sum("value_usd").alias("value_usd"),
            F.count(F.lit(1)).alias("record_count"),
            F.sum("quantity_tonnes").alias("quantity_tonnes"),
        )
    )

