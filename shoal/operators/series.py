"""Trade series without holes, so that totals of different years can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.expressions import number_or_null
from shoal.operators.marts import filter_trusted_flags
from shoal.schemas import NEGLIGIBLE_STATUS

SERIES = ["country_un_code", "commodity_fao_code", "trade_flow_code"]
#: First and last year that the sources cover.
COVERED_YEARS = (1976, 2023)


def negligible_years(raw: DataFrame) -> DataFrame:
    """The years for which raw rows report a trade too small to count, or zero."""
    small = (F.col("STATUS") == NEGLIGIBLE_STATUS) | (number_or_null("VALUE") == 0)
    return raw.filter(small).select(*(F.col(name.upper()).alias(name) for name in SERIES), F.col("PERIOD").try_cast("long").alias("trade_year"))


def fill_unreported_years(value: DataFrame, negligible: DataFrame, years: tuple[int, int] = COVERED_YEARS) -> DataFrame:
    """One row for each year of a series from its first to its last known one.

    ``value`` holds staged rows, one for each series and year at most. Only trusted
    ones count; years of ``negligible`` without one are known as 0. In the years
    between, the value changes by equal amounts and ``estimated`` is true.
    A series needs a trusted value; NULL codes are codes of their own.
    Repeated rows combine before the shuffle, so a series has one row a year at most.
    """
    known = filter_trusted_flags(value).select(*SERIES, "trade_year", "value_usd")
    known = known.unionByName(negligible.withColumn("value_usd", F.lit(None).cast("double")))
    known = known.filter(F.col("trade_year").between(*years)).groupBy(*SERIES, "trade_year").agg(F.max("value_usd").alias("reported"))
    series = Window.partitionBy(*SERIES)
    later = series.orderBy("trade_year")
    usd = F.coalesce("reported", F.lit(0.0))
    spans = known.select(
        *SERIES,
        F.col("trade_year").alias("known_year"),
        usd.alias("usd"),
        F.lead("trade_year").over(later).alias("next_year"),
        F.lead(usd).over(later).alias("next_usd"),
        F.count("reported").over(series).alias("values"),
    ).filter("values > 0")
    until = F.coalesce(F.col("next_year") - 1, "known_year")
    filled = spans.withColumn("trade_year", F.explode(F.sequence("known_year", until)))
    passed = F.col("trade_year") - F.col("known_year")
    between = F.col("usd") + (F.col("next_usd") - F.col("usd")) * passed / (F.col("next_year") - F.col("known_year"))
    return filled.select(*SERIES, "trade_year", F.when(passed == 0, F.col("usd")).otherwise(between).alias("value_usd"), (passed > 0).alias("estimated"))
