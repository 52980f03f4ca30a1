"""Export unit value index: how world export prices move year to year.

Trade statistics measure price change with a unit value index: each
commodity code's unit value (value over tonnes) in a year, compared with the
previous year over the codes traded in both, weighted by quantities. The
Fisher index (geometric mean of Laspeyres and Paasche) is chain-linked over
consecutive years, starting at 100 in the first year:

    L_t = sum p_t q_(t-1) / sum p_(t-1) q_(t-1)
    P_t = sum p_t q_t     / sum p_(t-1) q_t
    F_t = sqrt(L_t * P_t)
    index_t = 100 * F_(base+1) * ... * F_t

A year that shares no code with the year before starts a new chain at 100;
``base_year`` names the year a chain starts in.

Unit values come from trusted rows with tonnes above zero. The per-code,
per-year table is joined with itself shifted by one year, so the work is two
aggregations and one equi-join; the chain runs over one row per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions import ratio, trusted
from shoal.session import ensure_checkpoint_dir


def unit_values(combined: DataFrame, flow: str = "E") -> DataFrame:
    """(commodity_fao_code, trade_year, value_usd, tonnes, unit_value) over trusted priced rows."""
    rows = combined.filter(
        trusted()
        & (F.col("trade_flow_code") == flow)
        & (F.col("quantity_tonnes") > 0)
        & F.col("trade_year").isNotNull()
        & F.col("commodity_fao_code").isNotNull()
    )
    agg = rows.groupBy("commodity_fao_code", "trade_year").agg(
        F.sum("value_usd").alias("value_usd"), F.sum("quantity_tonnes").alias("tonnes")
    )
    return agg.withColumn("unit_value", ratio("value_usd", "tonnes"))


def unit_value_index(combined: DataFrame, flow: str = "E") -> DataFrame:
    """One row per year: matched codes, Laspeyres, Paasche and Fisher links and the chained index.

    The unit value table is read three times (this year, last year, all
    years), so it is checkpointed once to the shared folder: the fact join
    runs once and a lost executor does not recompute it.
    """
    ensure_checkpoint_dir(combined.sparkSession)
    uv = unit_values(combined, flow).checkpoint()
    cur = uv.select("commodity_fao_code", "trade_year", F.col("unit_value").alias("p1"), F.col("tonnes").alias("q1"))
    prev = uv.select(
        "commodity_fao_code",
        (F.col("trade_year") + 1).alias("trade_year"),
        F.col("unit_value").alias("p0"),
        F.col("tonnes").alias("q0"),
    )
    pairs = cur.join(prev, ["commodity_fao_code", "trade_year"])
    links = pairs.groupBy("trade_year").agg(
        F.count(F.lit(1)).alias("matched_codes"),
        ratio(F.sum(F.col("p1") * F.col("q0")), F.sum(F.col("p0") * F.col("q0"))).alias("laspeyres"),
        ratio(F.sum(F.col("p1") * F.col("q1")), F.sum(F.col("p0") * F.col("q1"))).alias("paasche"),
    ).withColumn("fisher", F.sqrt(F.col("laspeyres") * F.col("paasche")))
    years = uv.select("trade_year").distinct()
    series = years.join(links, "trade_year", "left").withColumn("matched_codes", F.coalesce("matched_codes", F.lit(0).cast("long")))
    # One row per year: these windows span the year range only.
    upto = Window.orderBy("trade_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = series.withColumn("base_year", F.max(F.when(F.col("fisher").isNull(), F.col("trade_year"))).over(upto))
    chain = Window.partitionBy("base_year").orderBy("trade_year")
    chained = F.lit(100.0) * F.exp(F.sum(F.coalesce(F.log(F.col("fisher")), F.lit(0.0))).over(chain))
    return series.withColumn("chain_index", chained)
