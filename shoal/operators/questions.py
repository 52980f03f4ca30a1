"""The analyst questions, as parameterized operators over the combined table.

Shared rules: only official and estimated rows count, unless ``flags`` names
other status flags; "exports" means flow
exactly E; a species is a case-insensitive literal substring of the
commodity name; rankings leave out NULL names and break ties by name
ascending; year ranges are inclusive; a ratio with a missing or zero base is
NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions import ratio, species_match
from shoal.operators.joins import with_continent
from shoal.operators.marts import filter_trusted_flags, trusted_exports
from shoal.schemas import TRUSTED_FLAGS


def _top(df: DataFrame, measure: str, name: str, n: int) -> DataFrame:
    return df.orderBy(F.col(measure).desc(), F.col(name).asc()).limit(n)


def _sum_when(cond, col: str = "value_usd"):
    return F.sum(F.when(cond, F.col(col)))


def top_exporting_countries(combined: DataFrame, species: str, year: int, n: int = 5,
                            flags: Sequence[str] = TRUSTED_FLAGS) -> DataFrame:
    """The n largest exporters of a species in one year: country_name, value_usd."""
    rows = trusted_exports(combined, flags).filter(
        (F.col("trade_year") == year) & species_match("commodity_name", species) & F.col("country_name").isNotNull()
    )
    agg = rows.groupBy("country_name").agg(F.sum("value_usd").alias("value_usd"))
    return _top(agg, "value_usd", "country_name", n)


def price_history(combined: DataFrame, species: str, since: int, flow: str = "E",
                  flags: Sequence[str] = TRUSTED_FLAGS) -> DataFrame:
    """World weighted price of a species by year, with the change from the
    previous reported year in percent: trade_year, price_usd_per_tonne, change_pct."""
    rows = filter_trusted_flags(combined, flags).filter(
        (F.col("trade_flow_code") == flow)
        & (F.col("trade_year") >= since)
        & (F.col("quantity_tonnes") > 0)
        & species_match("commodity_name", species)
    )
    yearly = rows.groupBy("trade_year").agg(
        ratio(F.sum("value_usd"), F.sum("quantity_tonnes")).alias("price_usd_per_tonne")
    )
    # One row per year, so the unpartitioned window is bounded by the year span.
    prev = F.lag("price_usd_per_tonne").over(Window.orderBy("trade_year"))
    return yearly.select(
        "trade_year",
        "price_usd_per_tonne",
        (ratio(F.col("price_usd_per_tonne") - prev, prev) * 100).alias("change_pct"),
    )


def imports_by_continent(combined: DataFrame, countries: DataFrame, year: int, n: int = 1,
                         flags: Sequence[str] = TRUSTED_FLAGS) -> DataFrame:
    """Continents ranked by trusted import value in one year: continent, value_usd."""
    rows = filter_trusted_flags(combined, flags).filter((F.col("trade_flow_code") == "I") & (F.col("trade_year") == year))
    rows = with_continent(rows.select("country_un_code", "value_usd"), countries)
    agg = rows.filter(F.col("continent").isNotNull()).groupBy("continent").agg(F.sum("value_usd").alias("value_usd"))
    return _top(agg, "value_usd", "continent", n)


def top_commodities(combined: DataFrame, year: int, n: int = 10,
                    flags: Sequence[str] = TRUSTED_FLAGS) -> DataFrame:
    """Commodity names ranked by trusted export value in one year: commodity_name, value_usd."""
    rows = trusted_exports(combined, flags).filter((F.col("trade_year") == year) & F.col("commodity_name").isNotNull())
    agg = rows.groupBy("commodity_name").agg(F.sum("value_usd").alias("value_usd"))
    return _top(agg, "value_usd", "commodity_name", n)


def export_increase(combined: DataFrame, species: str, year0: int, year1: int, n: int = 10,
                    flags: Sequence[str] = TRUSTED_FLAGS) -> DataFrame:
    """Countries ranked by the absolute gain of their species export value
    between two years; a year without rows counts as 0."""
    rows = trusted_exports(combined, flags).filter(
        species_match("commodity_name", species)
        & F.col("country_name").isNotNull()
        & F.col("trade_year").isin(year0, year1)
    )
    agg = rows.groupBy("country_name").agg(
        F.coalesce(_sum_when(F.col("trade_year") == year0), F.lit(0.0)).alias("value_start"),
        F.coalesce(_sum_when(F.col("trade_year") == year1), F.lit(0.0)).alias("value_end"),
    )
    agg = agg.withColumn("increase_usd", F.col("value_end") - F.col("value_start"))
    return _top(agg, "increase_usd", "country_name", n)


def top_commodity_by_volume(combined: DataFrame, country: str | None = None, n: int = 1,
                            flags: Sequence[str] = TRUSTED_FLAGS) -> DataFrame:
    """Each country's n leading export commodity names by tonnes over all years."""
    rows = trusted_exports(combined, flags).filter(
        F.col("country_name").isNotNull() & F.col("commodity_name").isNotNull()
    )
    if country is not None:
        rows = rows.filter(F.col("country_name") == country)
    agg = (
        rows.groupBy("country_name", "commodity_name")
        .agg(F.sum("quantity_tonnes").alias("quantity_tonnes"))
        .filter(F.col("quantity_tonnes").isNotNull())
    )
    w = Window.partitionBy("country_name").orderBy(F.col("quantity_tonnes").desc(), F.col("commodity_name").asc())
    return agg.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def leading_exporters(combined: DataFrame, species: str | None = None, since: int | None = None,
                      until: int | None = None, n: int = 2,
                      flags: Sequence[str] = TRUSTED_FLAGS) -> DataFrame:
    """The n named countries with the largest trusted export value, optionally of
    one species and within a year range; used to pick countries to compare."""
    rows = trusted_exports(combined, flags).filter(F.col("country_name").isNotNull())
    if species is not None:
        rows = rows.filter(species_match("commodity_name", species))
    if since is not None:
        rows = rows.filter(F.col("trade_year") >= since)
    if until is not None:
        rows = rows.filter(F.col("trade_year") <= until)
    agg = rows.groupBy("country_name").agg(F.sum("value_usd").alias("value_usd"))
    return _top(agg, "value_usd", "country_name", n)


def compare_countries(combined: DataFrame, species: str, country_1: str, country_2: str,
                      year0: int, year1: int,
                      flags: Sequence[str] = TRUSTED_FLAGS) -> DataFrame:
    """Yearly species export values of two countries side by side; gaps stay NULL."""
    rows = trusted_exports(combined, flags).filter(
        species_match("commodity_name", species)
        & F.col("trade_year").between(year0, year1)
        & F.col("country_name").isin(country_1, country_2)
    )
    return rows.groupBy("trade_year").agg(
        _sum_when(F.col("country_name") == country_1).alias("country_1_value_usd"),
        _sum_when(F.col("country_name") == country_2).alias("country_2_value_usd"),
    )


def export_share(combined: DataFrame, species: str, countries: Sequence[str], since: int,
                 flags: Sequence[str] = TRUSTED_FLAGS) -> DataFrame:
    """One row: a country group's share of world species export value since a year."""
    rows = trusted_exports(combined, flags).filter(
        species_match("commodity_name", species) & (F.col("trade_year") >= since)
    )
    agg = rows.agg(
        _sum_when(F.col("country_name").isin(*countries)).alias("group_value_usd"),
        F.sum("value_usd").alias("world_value_usd"),
    )
    return agg.withColumn("share", ratio("group_value_usd", "world_value_usd"))


def price_change(combined: DataFrame, species: str, year0: int, year1: int, flow: str = "E",
                 flags: Sequence[str] = TRUSTED_FLAGS) -> DataFrame:
    """One row: weighted species price in two years and the change in percent."""
    rows = filter_trusted_flags(combined, flags).filter(
        (F.col("trade_flow_code") == flow)
        & (F.col("quantity_tonnes") > 0)
        & species_match("commodity_name", species)
        & F.col("trade_year").isin(year0, year1)
    )
    y0, y1 = F.col("trade_year") == year0, F.col("trade_year") == year1
    agg = rows.agg(
        ratio(_sum_when(y0), _sum_when(y0, "quantity_tonnes")).alias("price_start"),
        ratio(_sum_when(y1), _sum_when(y1, "quantity_tonnes")).alias("price_end"),
    )
    return agg.withColumn(
        "change_pct", ratio(F.col("price_end") - F.col("price_start"), F.col("price_start")) * 100
    )


def export_growth_multiple(combined: DataFrame, country: str, year0: int, year1: int,
                           flags: Sequence[str] = TRUSTED_FLAGS) -> DataFrame:
    """One row: a country's total export value in two years and their ratio."""
    rows = trusted_exports(combined, flags).filter(
        (F.col("country_name") == country) & F.col("trade_year").isin(year0, year1)
    )
    agg = rows.agg(
        _sum_when(F.col("trade_year") == year0).alias("value_start"),
        _sum_when(F.col("trade_year") == year1).alias("value_end"),
    )
    return agg.withColumn("multiple", ratio("value_end", "value_start"))
