"""Staging: clean and type the raw fact rows.

Staging keeps rows with a status other than N, a non-NULL value and a value
above zero, and converts text strictly: a kept row whose value is not a
number or whose period is not a whole number fails the job rather than
being dropped silently. The rows staging drops can be kept for audit with
:func:`rejected_fact_rows`, which reports unparseable text instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions import number_or_null, quality_label, scale_to_usd, strict_double, strict_long
from shoal.schemas import FACT_COLUMNS, NEGLIGIBLE_STATUS


def kept_by_status_and_value(status: Column, value: Column) -> Column:
    """Whether staging may keep a row, before its value is read as a number."""
    # A NULL status is dropped too: NULL != 'N' is not true.
    return status.isNotNull() & (status != NEGLIGIBLE_STATUS) & value.isNotNull()


def _positive(x: Column) -> Column:
    # NaN compares above every number in Spark, so it is excluded explicitly.
    return (x > 0) & ~F.isnan(x)


def filter_valid_observations(raw: DataFrame) -> DataFrame:
    """Rows with a status other than N, a value present and above zero (strict parse)."""
    return raw.filter(kept_by_status_and_value(F.col("STATUS"), F.col("VALUE"))).filter(
        _positive(strict_double("VALUE"))
    )


def stage_trade_value(raw: DataFrame, dimensions: Sequence[str] = ()) -> DataFrame:
    """Raw value rows -> typed rows in USD with a quality label; MEASURE is dropped.

    ``dimensions`` are further columns to keep, in lower case.
    """
    kept = raw.filter(kept_by_status_and_value(F.col("STATUS"), F.col("VALUE")))
    typed = kept.select(
        F.col("TRADE_FLOW_CODE").alias("trade_flow_code"),
        F.col("COUNTRY_UN_CODE").alias("country_un_code"),
        F.col("COMMODITY_FAO_CODE").alias("commodity_fao_code"),
        F.col("PERIOD"),
        F.col("STATUS").alias("data_quality_flag"),
        strict_double("VALUE").alias("value_usd_thousands"),
        *dimensions,
    ).filter(_positive(F.col("value_usd_thousands")))
    return typed.select(
        "trade_flow_code",
        "country_un_code",
        "commodity_fao_code",
        strict_long("PERIOD").alias("trade_year"),
        "data_quality_flag",
        "value_usd_thousands",
        scale_to_usd("value_usd_thousands").alias("value_usd"),
        quality_label("data_quality_flag").alias("data_quality_label"),
        *[F.col(name).alias(name.lower()) for name in dimensions],
    )


def stage_trade_quantity(raw: DataFrame, dimensions: Sequence[str] = ()) -> DataFrame:
    """Raw quantity rows -> typed rows; every quantity is read as tonnes, MEASURE ignored.

    ``dimensions`` are further columns to keep, in lower case.
    """
    kept = raw.filter(kept_by_status_and_value(F.col("STATUS"), F.col("VALUE")))
    typed = kept.select(
        F.col("TRADE_FLOW_CODE").alias("trade_flow_code"),
        F.col("COUNTRY_UN_CODE").alias("country_un_code"),
        F.col("COMMODITY_FAO_CODE").alias("commodity_fao_code"),
        F.col("PERIOD"),
        F.col("STATUS").alias("data_quality_flag"),
        strict_double("VALUE").alias("quantity_tonnes"),
        *dimensions,
    ).filter(_positive(F.col("quantity_tonnes")))
    return typed.select(
        "trade_flow_code",
        "country_un_code",
        "commodity_fao_code",
        strict_long("PERIOD").alias("trade_year"),
        "data_quality_flag",
        "quantity_tonnes",
        *[F.col(name).alias(name.lower()) for name in dimensions],
    )


def reject_reason() -> Column:
    """Why staging drops a raw row, or NULL when staging keeps it.

    The first that applies: null_status, status_n, null_value, unparseable
    (value not a number, or a period present but not a whole number),
    not_positive (zero, negative or NaN).
    """
    status, value, period = F.col("STATUS"), F.col("VALUE"), F.col("PERIOD")
    number = number_or_null(value)
    bad_period = period.isNotNull() & period.try_cast("long").isNull()
    return (
        F.when(status.isNull(), F.lit("null_status"))
        .when(status == NEGLIGIBLE_STATUS, F.lit("status_n"))
        .when(value.isNull(), F.lit("null_value"))
        .when(number.isNull() | bad_period, F.lit("unparseable"))
        .when(~_positive(number), F.lit("not_positive"))
    )


def rejected_fact_rows(raw_value: DataFrame, raw_quantity: DataFrame) -> DataFrame:
    """Every raw fact row staging drops, with its source and the reason."""

    def rejected(raw: DataFrame, source: str) -> DataFrame:
        return (
            raw.select(F.lit(source).alias("source"), *FACT_COLUMNS, reject_reason().alias("reason"))
            .filter(F.col("reason").isNotNull())
        )

    return rejected(raw_value, "value").unionByName(rejected(raw_quantity, "quantity"))
