"""What stands behind a country's exports: growth by cause, specialisation, and the choice of flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.operators.marts import trusted_exports


def export_growth_drivers(combined: DataFrame) -> DataFrame:
    """Each country's yearly change in export value, split into price, volume, new and dropped commodities.

    Trusted exports with tonnes, a country name and a year count. A commodity's
    change is split at the mean of both years, so the parts add up to the change.
    A row needs exports in the year and in the calendar year before.
    """
    known = trusted_exports(combined).filter("quantity_tonnes > 0 AND country_name IS NOT NULL AND trade_year IS NOT NULL")
    yearly = known.groupBy("country_name", "commodity_fao_code", "trade_year").agg(F.sum("value_usd").alias("v"), F.sum("quantity_tonnes").alias("q"))
    # Each figure counts in its own year and as the year before of the next.
    seen = yearly.select(
        "country_name",
        "commodity_fao_code",
        F.explode(F.array(*[F.struct((F.col("trade_year") + later).alias("trade_year"), F.lit(later).alias("later")) for later in (0, 1)])).alias("at"),
        "v",
        "q",
    )
    now, before = F.col("at.later") == 0, F.col("at.later") == 1
    only = lambda when, column: F.max(F.when(when, F.col(column)))
    pairs = seen.groupBy("country_name", "commodity_fao_code", F.col("at.trade_year").alias("trade_year")).agg(
        only(before, "v").alias("v0"), only(before, "q").alias("q0"), only(now, "v").alias("v1"), only(now, "q").alias("q1")
    )
    v0, q0, v1, q1 = map(F.col, ("v0", "q0", "v1", "q1"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0.0))
    split = pairs.groupBy("country_name", "trade_year").agg(
        (total("v1") - total("v0")).alias("change_usd"),
        total((v1 / q1 - v0 / q0) * (q0 + q1) / 2).alias("price_effect_usd"),
        total((q1 - q0) * (v0 / q0 + v1 / q1) / 2).alias("volume_effect_usd"),
        total(F.when(v0.isNull(), v1)).alias("new_usd"),
        (-total(F.when(v1.isNull(), v0))).alias("dropped_usd"),
        F.count("v0").alias("earlier"),
        F.count("v1").alias("own"),
    )
    return split.filter("earlier > 0 AND own > 0").drop("earlier", "own")


def export_specialisation(combined: DataFrame) -> DataFrame:
    """How much more a country's exports hold of a commodity name than the world's, per year.

    Reporters without a name count in the world's figures only.
    """
    known = trusted_exports(combined).filter("commodity_name IS NOT NULL AND trade_year IS NOT NULL")
    sums = known.groupBy("country_name", "commodity_name", "trade_year").agg(F.sum("value_usd").alias("value_usd"))
    of_world = sums.groupBy("commodity_name", "trade_year").agg(F.sum("value_usd").alias("traded"))
    of_years = sums.groupBy("trade_year").agg(F.sum("value_usd").alias("all_traded"))
    of_country = sums.groupBy("country_name", "trade_year").agg(F.sum("value_usd").alias("exported"))
    joined = sums.filter("country_name IS NOT NULL").join(of_country, ["country_name", "trade_year"])
    joined = joined.join(of_world, ["commodity_name", "trade_year"]).join(of_years, "trade_year")
    shares = joined.withColumns({"country_share": F.col("value_usd") / F.col("exported"), "world_share": F.col("traded") / F.col("all_traded")})
    columns = ["country_name", "commodity_name", "trade_year", "value_usd", "country_share", "world_share"]
    return shares.select(*columns, (F.col("country_share") / F.col("world_share")).alias("advantage"))


FLAG_CHOICES = (("A",), ("A", "E"), ("A", "E", "X"))


def exports_by_flag_choice(combined: DataFrame, choices: Sequence[Sequence[str]] = FLAG_CHOICES) -> DataFrame:
    """Exporting countries ranked per year under each choice of status flags.

    Rows are added up by flag once; the choices then add up those sums.
    """
    exports = combined.filter("trade_flow_code = 'E' AND country_name IS NOT NULL AND trade_year IS NOT NULL")
    sums = exports.groupBy("trade_year", "country_name", "data_quality_flag").agg(F.sum("value_usd").alias("value_usd"))
    chosen = F.filter(F.array(*[F.when(F.col("data_quality_flag").isin(*flags), ",".join(flags)) for flags in choices]), lambda name: name.isNotNull())
    totals = sums.withColumn("flags", F.explode(chosen)).groupBy("flags", "trade_year", "country_name").agg(F.sum("value_usd").alias("value_usd"))
    order = Window.partitionBy("flags", "trade_year").orderBy(F.desc("value_usd"))
    return totals.withColumn("export_rank", F.rank().over(order).cast("long"))
