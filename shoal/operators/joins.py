"""Joins of the fact rows with each other and with the code lists.

All are left outer equi-joins on text, so ``'036'`` never matches ``'36'`` and
NULL keys never match. Nothing is deduplicated: a repeated quantity key or
lookup code multiplies the value rows, as in the marts' definition.

How a code list is joined is left to Spark, which broadcasts it if its measured
size is below the session's limit, and otherwise shuffles both sides and splits
skewed partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.schemas import NATURAL_KEY


def join_value_quantity(value: DataFrame, quantity: DataFrame, key: Sequence[str] = NATURAL_KEY) -> DataFrame:
    """Attach quantity_tonnes to staged value rows on the natural key, or on another ``key``.

    Both sides are fact tables that grow with the data, so the quantity side
    is never broadcast (a compressed file can look small to the planner's
    size estimate while decoding to far more): the join is a sort-merge join
    on the natural key, which spills rather than failing, and adaptive
    execution splits a skewed partition if one appears.
    """
    q = quantity.select(*key, "quantity_tonnes").hint("merge")
    return value.join(q, on=list(key), how="left")


def country_lookup(countries: DataFrame) -> DataFrame:
    """Loaded country list -> (UN_Code, country_name, country_iso3)."""
    cols = countries.columns
    return countries.select(
        F.col("UN_Code").alias("_un_code"),
        (F.col("Name_En") if "Name_En" in cols else F.lit(None).cast("string")).alias("country_name"),
        (F.col("ISO3_Code") if "ISO3_Code" in cols else F.lit(None).cast("string")).alias("country_iso3"),
    )


def commodity_lookup(commodities: DataFrame) -> DataFrame:
    """Loaded commodity list -> (fao_code, commodity_name, isscaap_group)."""
    return commodities.select(
        F.col("fao_code").alias("_fao_code"),
        F.col("commodity_name_en").alias("commodity_name"),
        F.col("isscaap_group"),
    )


def join_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add country_name and country_iso3 by UN code."""
    lookup = country_lookup(countries)
    return df.join(lookup, df["country_un_code"] == lookup["_un_code"], "left").drop("_un_code")


def join_commodity(df: DataFrame, commodities: DataFrame) -> DataFrame:
    """Add commodity_name and isscaap_group by commodity code."""
    lookup = commodity_lookup(commodities)
    return df.join(lookup, df["commodity_fao_code"] == lookup["_fao_code"], "left").drop("_fao_code")


def with_continent(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``continent``: Continent_Group of the country row with the same UN code.

    Raises if the loaded country list has no Continent_Group column.
    """
    if "Continent_Group" not in countries.columns:
        raise ValueError("the loaded country list has no Continent_Group column")
    lookup = countries.select(F.col("UN_Code").alias("_un_code"), F.col("Continent_Group").alias("continent"))
    return df.join(lookup, df["country_un_code"] == lookup["_un_code"], "left").drop("_un_code")
