"""Commodity name families: codes linked through shared names, transitively.

Two codes are linked when their English names match after trimming outer
white space and lower-casing, or their French names match exactly. A family is a
connected set of codes: every code is linked to the smallest code that bears
the same name, and the families are the connected components of those links. A
name shared by very many codes is combined map-side, not gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.operators.components import connected_components


def name_links(codes: DataFrame, code: str = "Code", name_en: str = "Name_En", name_fr: str = "Name_Fr") -> DataFrame:
    """(code, node) edges: one per non-NULL normalized English name and French name."""
    en = codes.select(
        F.col(code).alias("code"), F.concat(F.lit("en:"), F.lower(F.regexp_replace(F.col(name_en), r"^\s+|\s+$", ""))).alias("node")
    ).filter(F.col(name_en).isNotNull())
    fr = codes.select(F.col(code).alias("code"), F.concat(F.lit("fr:"), F.col(name_fr)).alias("node")).filter(
        F.col(name_fr).isNotNull()
    )
    return en.unionByName(fr).distinct()


def commodity_name_families(commodities: DataFrame) -> DataFrame:
    """One row per code: Code, family_id (smallest code of its family), family_size."""
    codes = commodities.select("Code").dropna().distinct()
    names = name_links(commodities)
    least = names.groupBy("node").agg(F.min("code").alias("least"))
    families = connected_components(names.join(least, "node"), "code", "least").withColumnRenamed("node", "Code")
    labelled = codes.join(families, "Code", "left").select("Code", F.coalesce("component", "Code").alias("family_id"))
    sizes = labelled.groupBy("family_id").agg(F.count(F.lit(1)).alias("family_size"))
    return labelled.join(sizes, "family_id").select("Code", "family_id", "family_size")
