"""Grouped measures of the marts and questions.

Each measure is offered twice: as an aggregate ``Column`` to combine with
others in one ``agg`` (one pass, partial aggregation map-side), and as a
``DataFrame -> DataFrame`` function over grouping keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions import ratio


def total_value() -> Column:
    """Sum of value_usd; NULL for a group without values."""
    return F.sum("value_usd")


def total_tonnes() -> Column:
    """Sum of quantity_tonnes; NULL when no row of the group has a quantity."""
    return F.sum("quantity_tonnes")


def mean_unit_price_col() -> Column:
    """Unweighted mean of row unit prices, NULL prices skipped."""
    return F.avg("unit_price_usd_per_tonne")


def record_count_col() -> Column:
    """Rows in the group, rows without quantity included."""
    return F.count(F.lit(1))


def reporting_countries_col() -> Column:
    """Exact number of distinct reporter codes (as text)."""
    return F.count_distinct("country_un_code")


def weighted_price_col() -> Column:
    """Volume-weighted price: total value over total tonnes (NULL without tonnes)."""
    return ratio(F.sum("value_usd"), F.sum("quantity_tonnes"))


def sum_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(total_value().alias("value_usd"), total_tonnes().alias("quantity_tonnes"))


def mean_unit_price(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(mean_unit_price_col().alias("avg_unit_price_usd_per_tonne"))


def record_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(record_count_col().alias("record_count"))


def reporting_countries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(reporting_countries_col().alias("reporting_country_count"))


def weighted_price(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(weighted_price_col().alias("price_usd_per_tonne"))
