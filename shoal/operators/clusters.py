"""Clustering reporting countries by the species-group mix of their exports.

Each reporter becomes a vector of shares: its trusted export value per
species group over its total. Countries with similar mixes are grouped with
Spark ML's distributed k-means (k-means|| initialisation, fixed seed). The
vectors have one entry per species group, a short fixed list, so the pivot
that builds them stays narrow however many rows feed it.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.operators.marts import trusted_exports
from shoal.session import stored_once

NO_GROUP = "none"


def exports_by_group(combined: DataFrame) -> DataFrame:
    """Trusted export value of each reporter code and species group, with the reporter's name."""
    return trusted_exports(combined).groupBy("country_un_code", "isscaap_group").agg(
        F.max("country_name").alias("country_name"), F.sum("value_usd").alias("v")
    )


def export_mix(by_group: DataFrame) -> DataFrame:
    """Per reporter code: value share of each species group (one column per group)."""
    share = F.col("v") / F.sum("v").over(Window.partitionBy("country_un_code"))
    shares = by_group.select("country_un_code", F.coalesce("isscaap_group", F.lit(NO_GROUP)).alias("grp"), share.alias("share"))
    return shares.groupBy("country_un_code").pivot("grp").agg(F.sum("share")).na.fill(0.0)


def country_export_clusters(combined: DataFrame, k: int = 6, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """One row per exporting reporter code: its name, total export value, leading
    species group and its share, and the cluster of countries with a similar mix."""
    by_group = stored_once(exports_by_group(combined), "export-clusters")
    mix = export_mix(by_group)
    features = [c for c in mix.columns if c != "country_un_code"]
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(mix)
    n_countries = assembled.count()
    k_used = max(1, min(k, n_countries))
    model = KMeans(k=k_used, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(
        assembled
    )
    clustered = model.transform(assembled).select("country_un_code", "cluster")

    totals = by_group.groupBy("country_un_code").agg(
        F.max("country_name").alias("country_name"), F.sum("v").alias("export_value_usd")
    )
    w = Window.partitionBy("country_un_code").orderBy(F.col("v").desc(), F.col("isscaap_group").asc_nulls_last())
    lead = (
        by_group.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("country_un_code", F.col("isscaap_group").alias("leading_group"), F.col("v").alias("_lead_v"))
    )
    out = clustered.join(totals, "country_un_code").join(lead, "country_un_code")
    return out.select(
        "country_un_code",
        "country_name",
        F.col("cluster").cast("long").alias("cluster"),
        "export_value_usd",
        "leading_group",
        (F.col("_lead_v") / F.col("export_value_usd")).alias("leading_group_share"),
    )
