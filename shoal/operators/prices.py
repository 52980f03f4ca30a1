"""World price series: changes, rolling prices, spread, trends and forecasts.

A series is one (commodity name, species group, flow label) of the price
mart, one row per year, so every window here ranges over at most the year
span of one series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions import ratio
from shoal.operators.marts import trusted_exports
from shoal.schemas import PRICE_SERIES_KEY

PRICE = "global_avg_price_usd_per_tonne"


def _series_window():
    return Window.partitionBy(*PRICE_SERIES_KEY).orderBy("trade_year")


def price_yoy_all_commodities(price_trends: DataFrame) -> DataFrame:
    """Year-over-year change of every series' world weighted price."""
    w = _series_window()
    rows = price_trends.filter(F.col("trade_year").isNotNull()).select(
        *PRICE_SERIES_KEY,
        "trade_year",
        F.col(PRICE).alias("price"),
        F.lag("trade_year").over(w).alias("prev_year"),
        F.lag(PRICE).over(w).alias("prev_price"),
    )
    return rows.withColumn("change_pct", ratio(F.col("price") - F.col("prev_price"), F.col("prev_price")) * 100)


def rolling_price_average(price_trends: DataFrame, span_years: int = 3) -> DataFrame:
    """Weighted world price over the series' rows of the last ``span_years`` years."""
    w = _series_window().rangeBetween(-(span_years - 1), 0)
    rows = price_trends.filter(F.col("trade_year").isNotNull()).select(
        *PRICE_SERIES_KEY,
        "trade_year",
        F.sum("global_total_value_usd").over(w).alias("rolling_value_usd"),
        F.sum("global_total_tonnes").over(w).alias("rolling_tonnes"),
        F.count(F.lit(1)).over(w).alias("window_years"),
    )
    return rows.select(
        *PRICE_SERIES_KEY,
        "trade_year",
        "rolling_value_usd",
        "rolling_tonnes",
        ratio("rolling_value_usd", "rolling_tonnes").alias("rolling_price"),
        "window_years",
    )


def price_volatility(price_trends: DataFrame) -> DataFrame:
    """Spread of each series' yearly world prices: mean, sample stddev, cv, extremes."""
    agg = price_trends.groupBy(*PRICE_SERIES_KEY).agg(
        F.count(F.lit(1)).alias("years"),
        F.avg(PRICE).alias("mean_price"),
        F.stddev_samp(PRICE).alias("stddev_price"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
    )
    return agg.select(
        *PRICE_SERIES_KEY,
        "years",
        "mean_price",
        "stddev_price",
        ratio("stddev_price", "mean_price").alias("cv"),
        "min_price",
        "max_price",
    )


def price_premium_by_exporter(combined: DataFrame) -> DataFrame:
    """Each named exporter's weighted price for a commodity name and year against
    the world export price of that name and year (all reporters, all groups)."""
    rows = trusted_exports(combined).filter(
        (F.col("quantity_tonnes") > 0) & F.col("commodity_name").isNotNull() & F.col("trade_year").isNotNull()
    )
    per = rows.groupBy("country_name", "commodity_name", "trade_year").agg(
        F.sum("value_usd").alias("_v"), F.sum("quantity_tonnes").alias("_t")
    )
    world = Window.partitionBy("commodity_name", "trade_year")
    per = per.select(
        "country_name",
        "commodity_name",
        "trade_year",
        ratio("_v", "_t").alias("exporter_price"),
        ratio(F.sum("_v").over(world), F.sum("_t").over(world)).alias("world_price"),
    )
    return per.filter(F.col("country_name").isNotNull()).withColumn(
        "premium", ratio("exporter_price", "world_price") - 1
    )


def top_price_movers(price_trends: DataFrame, year0: int, year1: int, n: int = 20) -> DataFrame:
    """Commodity names whose world export price moved most, in percent, between two years."""
    rows = price_trends.filter((F.col("trade_flow_label") == "Export") & F.col("trade_year").isin(year0, year1))

    def price_in(y):
        yr = F.col("trade_year") == y
        return ratio(
            F.sum(F.when(yr, F.col("global_total_value_usd"))), F.sum(F.when(yr, F.col("global_total_tonnes")))
        )

    agg = rows.groupBy("commodity_name").agg(price_in(year0).alias("price_start"), price_in(year1).alias("price_end"))
    agg = agg.filter(F.col("price_start").isNotNull() & F.col("price_end").isNotNull()).withColumn(
        "change_pct", ratio(F.col("price_end") - F.col("price_start"), F.col("price_start")) * 100
    )
    return agg.orderBy(F.abs("change_pct").desc(), F.col("commodity_name")).limit(n)


def price_trend_slope(price_trends: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares line of each series' world price on the year (years weighted equally)."""
    rows = price_trends.filter(F.col("trade_year").isNotNull())
    x, y = F.col("trade_year").cast("double"), F.col(PRICE)
    agg = rows.groupBy(*PRICE_SERIES_KEY).agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("_r2"),
        F.var_pop(y).alias("_vy"),
    )
    return agg.filter(F.col("years") >= min_years).select(
        *PRICE_SERIES_KEY,
        "years",
        "slope",
        "intercept",
        F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2"),
    )


def price_forecast(price_trends: DataFrame, min_years: int = 5) -> DataFrame:
    """Next year's world export price per commodity name and group from a
    log-linear trend fitted over its yearly prices."""
    rows = price_trends.filter((F.col("trade_flow_label") == "Export") & F.col("trade_year").isNotNull())
    x, ly = F.col("trade_year").cast("double"), F.log(F.col(PRICE))
    agg = rows.groupBy("commodity_name", "isscaap_group").agg(
        F.count(F.lit(1)).alias("years"),
        F.max("trade_year").alias("_last"),
        F.regr_slope(ly, x).alias("_b"),
        F.regr_intercept(ly, x).alias("_a"),
    )
    fy = F.col("_last") + 1
    return agg.filter(F.col("years") >= min_years).select(
        "commodity_name",
        "isscaap_group",
        "years",
        fy.alias("forecast_year"),
        F.exp(F.col("_a") + F.col("_b") * fy).alias("forecast_price"),
        (F.exp(F.col("_b")) - 1).alias("growth_rate"),
    )
