"""Audits of the loaded and staged rows: what the marts multiply, lose or merge.

Each audit is one aggregation or anti-join over the fact rows, so it runs in
a single distributed pass (plus a broadcast of a code list whose size is
checked first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.schemas import FACT_COLUMNS, NATURAL_KEY


def natural_key_duplicates(staged_value: DataFrame, staged_quantity: DataFrame) -> DataFrame:
    """Natural keys held by more than one staged row, per source.

    A NULL year groups with other NULL years. distinct_amounts = 1 means the
    repeats are exact copies of the amount. One shuffle by key serves both steps:
    counting equal amounts, then summing up each key.
    """
    rows = staged_value.select(
        F.lit("value").alias("source"), *NATURAL_KEY, F.col("value_usd_thousands").alias("amount")
    ).unionByName(
        staged_quantity.select(F.lit("quantity").alias("source"), *NATURAL_KEY, F.col("quantity_tonnes").alias("amount"))
    )
    key = ["source", *NATURAL_KEY]
    amounts = rows.repartition(*key).groupBy(*key, "amount").agg(F.count(F.lit(1)).alias("copies"))
    return (
        amounts.groupBy(*key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("amount").alias("distinct_amounts"),
            F.max("amount").alias("max_amount"),
            F.min("amount").alias("min_amount"),
        )
        .filter(F.col("row_count") > 1)
    )


def exact_duplicate_rows(raw_value: DataFrame, raw_quantity: DataFrame) -> DataFrame:
    """Loaded fact rows repeated field for field (NULL equals NULL), with copies.

    Every row is shuffled, so it travels as one text with the lengths of its
    fields, which takes less room than a column for each; repeated rows are cut
    into their fields again.
    """
    fields = F.concat(*[F.coalesce(F.col(c), F.lit("")) for c in FACT_COLUMNS]).alias("fields")
    lengths = F.concat_ws(",", *[F.coalesce(F.octet_length(c).cast("string"), F.lit("")) for c in FACT_COLUMNS]).alias("lengths")
    rows = raw_value.select(F.lit("value").alias("source"), fields, lengths).unionByName(
        raw_quantity.select(F.lit("quantity").alias("source"), fields, lengths)
    )
    repeated = rows.groupBy("source", "fields", "lengths").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    start, columns = F.lit(1), []
    for i, name in enumerate(FACT_COLUMNS):
        text = F.split("lengths", ",")[i]
        length = F.when(text != "", text).otherwise("0").cast("int")
        columns.append(F.when(text != "", F.substring(F.col("fields").cast("binary"), start, length).cast("string")).alias(name))
        start = start + length
    return repeated.select("source", *columns, "copies")


def _pad3(c):
    return F.when(F.length(c) >= 3, c).otherwise(F.lpad(c, 3, "0"))


def unmatched_country_codes(
    staged_value: DataFrame, countries: DataFrame
) -> DataFrame:
    """Reporter codes missing from the country list, with their rows and value,
    and whether padding the code with zeros to three characters would match."""
    per_code = staged_value.groupBy("country_un_code").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("value_usd").alias("value_usd")
    )
    codes = countries.select(F.col("UN_Code").alias("_code")).distinct()
    missing = per_code.join(codes, per_code["country_un_code"] == codes["_code"], "left_anti")
    padded = missing.join(codes, _pad3(missing["country_un_code"]) == codes["_code"], "left")
    return padded.select(
        "country_un_code", "row_count", "value_usd", F.col("_code").isNotNull().alias("padded_match")
    )


def unmatched_commodity_codes(
    staged_value: DataFrame, commodities: DataFrame
) -> DataFrame:
    """Commodity codes missing from the commodity list, with the rows, value and
    years that lose their names."""
    per_code = staged_value.groupBy("commodity_fao_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("value_usd").alias("value_usd"),
        F.min("trade_year").alias("first_year"),
        F.max("trade_year").alias("last_year"),
    )
    codes = commodities.select(F.col("fao_code").alias("_code"))
    return per_code.join(codes, per_code["commodity_fao_code"] == codes["_code"], "left_anti")


def orphan_quantities(staged_value: DataFrame, staged_quantity: DataFrame) -> DataFrame:
    """Staged quantity rows with no staged value row on their natural key."""
    keys = staged_value.select(*NATURAL_KEY)
    return staged_quantity.join(keys, on=NATURAL_KEY, how="left_anti")


def shared_commodity_names(commodities: DataFrame) -> DataFrame:
    """English names held by two or more codes (exact text, NULL left out)."""
    return (
        commodities.filter(F.col("commodity_name_en").isNotNull())
        .groupBy(F.col("commodity_name_en").alias("commodity_name"))
        .agg(
            F.count(F.lit(1)).alias("code_count"),
            F.count_distinct("isscaap_group").alias("group_count"),
            F.min("fao_code").alias("min_code"),
            F.max("fao_code").alias("max_code"),
        )
        .filter(F.col("code_count") >= 2)
    )


def status_profile(raw_value: DataFrame, raw_quantity: DataFrame) -> DataFrame:
    """Loaded rows per source, flow code and status, with NULL values and share."""
    rows = raw_value.select(F.lit("value").alias("source"), "TRADE_FLOW_CODE", "STATUS", "VALUE").unionByName(
        raw_quantity.select(F.lit("quantity").alias("source"), "TRADE_FLOW_CODE", "STATUS", "VALUE")
    )
    agg = rows.groupBy("source", F.col("TRADE_FLOW_CODE").alias("trade_flow_code"), F.col("STATUS").alias("status")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("VALUE").isNull()).cast("long").alias("null_value_count")
    )
    # The profile has a handful of rows per source, so this window is small.
    total = F.sum("row_count").over(Window.partitionBy("source"))
    return agg.withColumn("share", F.col("row_count") / total)


def yearly_coverage(combined: DataFrame) -> DataFrame:
    """Per year and flow code: rows, reporters, commodities, value, rows without
    quantity and value without a country or commodity name."""
    unnamed = F.col("country_name").isNull() | F.col("commodity_name").isNull()
    return combined.groupBy("trade_year", "trade_flow_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("country_un_code").alias("reporters"),
        F.count_distinct("commodity_fao_code").alias("commodities"),
        F.sum("value_usd").alias("value_usd"),
        F.count_if(F.col("quantity_tonnes").isNull()).cast("long").alias("rows_without_quantity"),
        F.coalesce(F.sum(F.when(unnamed, F.col("value_usd"))), F.lit(0.0)).alias("unnamed_value_usd"),
    )


def estimated_value_share(staged_value: DataFrame) -> DataFrame:
    """Per reporter and year: staged value and the shares flagged A, E and other."""
    flag = F.col("data_quality_flag")

    def part(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("value_usd"))), F.lit(0.0))

    agg = staged_value.groupBy("country_un_code", "trade_year").agg(
        F.sum("value_usd").alias("value_usd"),
        part(flag == "A").alias("_a"),
        part(flag == "E").alias("_e"),
        part(~flag.isin("A", "E")).alias("_o"),
    )
    return agg.select(
        "country_un_code",
        "trade_year",
        "value_usd",
        (F.col("_a") / F.col("value_usd")).alias("official_share"),
        (F.col("_e") / F.col("value_usd")).alias("estimated_share"),
        (F.col("_o") / F.col("value_usd")).alias("other_share"),
    )


def series_gaps(staged_value: DataFrame) -> DataFrame:
    """Reporter, commodity and flow series with years missing inside their span.

    Years are marked as bits, those from 1920 to 2047 in the same two numbers, so
    that a series takes one row of an aggregation instead of one for each year.
    """
    series, year = ["country_un_code", "commodity_fao_code", "trade_flow_code"], F.col("trade_year")
    bit = F.expr("shiftleft(1L, cast(trade_year & 63 AS int))")
    upper = year.bitwiseAND(64) != 0
    spans = (
        staged_value.filter(year.isNotNull())
        .groupBy(*series, F.shiftright(year, 7).alias("span"))
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.bit_or(F.when(upper, 0).otherwise(bit)).alias("lower"),
            F.bit_or(F.when(upper, bit).otherwise(0)).alias("upper"),
        )
    )
    agg = spans.groupBy(*series).agg(
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.sum(F.bit_count("lower") + F.bit_count("upper")).alias("years_present"),
    )
    missing = F.col("last_year") - F.col("first_year") + 1 - F.col("years_present")
    return agg.withColumn("missing_years", missing).filter(F.col("missing_years") > 0)


def flag_conflicts(staged_value: DataFrame, staged_quantity: DataFrame) -> DataFrame:
    """Matched value and quantity rows whose status flags differ."""
    v = staged_value.select(*NATURAL_KEY, F.col("data_quality_flag").alias("value_flag"), "value_usd")
    qty = staged_quantity.select(*NATURAL_KEY, F.col("data_quality_flag").alias("quantity_flag"), "quantity_tonnes")
    return (
        v.join(qty, on=NATURAL_KEY, how="inner")
        .filter(F.col("value_flag") != F.col("quantity_flag"))
        .select(*NATURAL_KEY, "value_flag", "quantity_flag", "value_usd", "quantity_tonnes")
    )


def mixed_measure_keys(raw_quantity: DataFrame) -> DataFrame:
    """Quantity keys (raw text, NULL equals NULL) reported in two or more units.

    One shuffle by key serves both steps: counting each unit's rows, then listing
    the units of each key.
    """
    key = ["TRADE_FLOW_CODE", "COUNTRY_UN_CODE", "COMMODITY_FAO_CODE", "PERIOD"]
    units = raw_quantity.select(*key, "MEASURE").repartition(*key).groupBy(*key, "MEASURE").agg(F.count(F.lit(1)).alias("copies"))
    agg = units.groupBy(*key).agg(
        F.count("MEASURE").alias("measures"),
        F.sum("copies").alias("row_count"),
        # One entry per distinct unit, so the set stays a few items long.
        F.array_join(F.array_sort(F.collect_set("MEASURE")), ",").alias("measure_list"),
    )
    return agg.filter(F.col("measures") >= 2)
