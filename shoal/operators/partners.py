"""Trade between pairs of countries, from facts that also name the partner.

The partner's code is one more key column of the facts. Sellers and buyers each
report a flow in their own figures, so the same trade can be seen from both
sides. All results are plain aggregations that combine rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.operators.joins import commodity_lookup, join_value_quantity
from shoal.operators.marts import filter_trusted_flags
from shoal.operators.quantiles import nearest_rank_quantiles
from shoal.operators.repairs import padded_country
from shoal.schemas import NATURAL_KEY

PARTNER = "partner_un_code"
PAIR_KEY = ["exporter_un_code", "importer_un_code", "commodity_fao_code", "trade_year"]


def partner_flows(value: DataFrame, quantity: DataFrame, countries: DataFrame) -> DataFrame:
    """What each country sold to each partner per year, from staged facts with a partner column.

    Quantities are attached by the natural key and the partner. Trusted rows of
    flow E count; a NULL partner or year is a group of its own.
    """
    exports = filter_trusted_flags(value).filter("trade_flow_code = 'E'")
    joined = join_value_quantity(exports, quantity.filter("trade_flow_code = 'E'"), [*NATURAL_KEY, PARTNER])
    flows = joined.groupBy("country_un_code", PARTNER, "trade_year").agg(
        F.sum("value_usd").alias("export_value_usd"), F.sum("quantity_tonnes").alias("export_tonnes")
    )
    for code, name in (("country_un_code", "country_name"), (PARTNER, "partner_name")):
        flows = flows.join(countries.select(F.col("UN_Code").alias(code), F.col("Name_En").alias(name)), code, "left")
    return flows.select("country_un_code", "country_name", PARTNER, "partner_name", "trade_year", "export_value_usd", "export_tonnes")


def padded_partners(value: DataFrame) -> DataFrame:
    """Both countries' codes with leading zeros."""
    return value.withColumns({"country_un_code": padded_country("country_un_code"), PARTNER: padded_country(PARTNER)})


def mirror_trade_gaps(value: DataFrame) -> DataFrame:
    """Exports as sellers report them beside imports as buyers report them, per pair of countries, commodity and year.

    Each trusted row of flow E or I with a partner and a year counts in one
    output row. ``reported_by`` says which side reports, ``gap_usd`` how much
    more the buyer does.
    """
    known = padded_partners(filter_trusted_flags(value)).filter(F.col("trade_flow_code").isin("E", "I") & F.col(PARTNER).isNotNull() & F.col("trade_year").isNotNull())
    sold = F.col("trade_flow_code") == "E"
    sides = known.select(
        F.when(sold, F.col("country_un_code")).otherwise(F.col(PARTNER)).alias("exporter_un_code"),
        F.when(sold, F.col(PARTNER)).otherwise(F.col("country_un_code")).alias("importer_un_code"),
        "commodity_fao_code",
        "trade_year",
        F.when(sold, F.col("value_usd")).alias("sold"),
        F.when(~sold, F.col("value_usd")).alias("bought"),
    )
    pairs = sides.groupBy(*PAIR_KEY).agg(F.sum("sold").alias("export_value_usd"), F.sum("bought").alias("import_value_usd"))
    reported_by = F.when(F.col("import_value_usd").isNull(), "exporter").when(F.col("export_value_usd").isNull(), "importer").otherwise("both")
    return pairs.withColumns({"gap_usd": F.col("import_value_usd") - F.col("export_value_usd"), "reported_by": reported_by})


def import_dependence(value: DataFrame, commodities: DataFrame) -> DataFrame:
    """How concentrated the suppliers of each country's imports are, per species group and year.

    Shares are of all imports of the group, also those without a partner. Of
    equal suppliers the lowest code leads.
    """
    imports = padded_partners(filter_trusted_flags(value)).filter("trade_flow_code = 'I' AND trade_year IS NOT NULL")
    groups = commodity_lookup(commodities).select(F.col("_fao_code").alias("commodity_fao_code"), "isscaap_group")
    key = ["country_un_code", "isscaap_group", "trade_year"]
    suppliers = imports.join(groups, "commodity_fao_code", "left").groupBy(*key, PARTNER).agg(F.sum("value_usd").alias("supplied"))
    known = F.col(PARTNER).isNotNull()
    lead = F.min(F.when(known, F.struct((-F.col("supplied")).alias("less"), F.col(PARTNER).alias("code"))))
    whole = suppliers.groupBy(*key).agg(
        F.sum("supplied").alias("import_value_usd"),
        F.count(PARTNER).alias("supplier_count"),
        lead.alias("lead"),
        F.sum(F.when(known, F.col("supplied") * F.col("supplied"))).alias("squares"),
    )
    total = F.col("import_value_usd")
    return whole.select(
        *key,
        "import_value_usd",
        "supplier_count",
        F.col("lead.code").alias("top_supplier"),
        (-F.col("lead.less") / total).alias("top_share"),
        (F.col("squares") / total / total).alias("concentration"),
    )


def reconciled_trade_matrix(gaps: DataFrame) -> DataFrame:
    """One figure for each flow of :func:`mirror_trade_gaps`, from the reports of both sides.

    Buyers' figures include freight: they are divided by the median ratio of both
    figures. Where both sides report, each counts by the other's error, the mean
    difference of its logarithms over all flows that both sides report; so the
    more reliable side counts more.
    """
    both = gaps.filter("reported_by = 'both'").withColumn("ratio", F.col("import_value_usd") / F.col("export_value_usd"))
    freight = nearest_rank_quantiles(both, [], "ratio", [0.5], ["median"]).first()["median"] or 1.0
    seller, buyer = F.col("export_value_usd"), F.col("import_value_usd") / F.lit(freight)
    sides = F.array_distinct(F.array("exporter_un_code", "importer_un_code"))
    errors = both.select(F.explode(sides).alias("code"), F.abs(F.log(buyer / seller)).alias("miss")).groupBy("code").agg(F.avg("miss").alias("error"))
    error_of = lambda side: errors.select(F.col("code").alias(f"{side}_un_code"), F.col("error").alias(f"{side}_error"))
    known = gaps.join(error_of("exporter"), "exporter_un_code", "left").join(error_of("importer"), "importer_un_code", "left")
    total = F.col("exporter_error") + F.col("importer_error")
    share = F.when(total > 0, F.col("importer_error") / total).otherwise(0.5)
    mean = F.greatest(F.least(seller, buyer), F.least(F.greatest(seller, buyer), seller * share + buyer * (1 - share)))
    figure = F.when(F.col("reported_by") == "both", mean).otherwise(F.coalesce(seller, buyer))
    return known.select(*PAIR_KEY, figure.alias("trade_value_usd"), "reported_by")
