"""Staging, the combined table, both marts and the checks on hand-worked rows."""

import pytest

from shoal.operators.marts import build_price_trends, build_top_exporters, build_trade_combined
from shoal.plans.inputs import TradeTables
from tests import golden


@pytest.fixture(scope="module")
def tables(spark):
    import tempfile

    folder = golden.write_sources(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return TradeTables.from_sources(spark, folder)


def test_row_counts(tables):
    assert tables.raw_value.count() == 17
    assert tables.raw_quantity.count() == 11
    assert tables.staged_value().count() == 12
    assert tables.staged_quantity().count() == 9
    assert tables.combined().count() == 12


def test_namibia_iso2_is_null(tables):
    row = tables.countries.filter("UN_Code = '516'").first()
    assert row.ISO2_Code is None and row.Name_En == "Namibia"


def test_combined_prices_and_labels(tables):
    rows = {
        (r.trade_flow_code, r.country_un_code, r.commodity_fao_code, r.trade_year): r
        for r in tables.combined().collect()
    }
    assert rows[("E", "578", "S1", 2010)].unit_price_usd_per_tonne == 5000
    assert rows[("E", "578", "S2", 2010)].unit_price_usd_per_tonne == 10000
    assert rows[("E", "152", "S1", 2010)].unit_price_usd_per_tonne is None
    assert rows[("E", "578", "S1", 2022)].unit_price_usd_per_tonne == 12000
    assert rows[("I", "036", "P1", 2020)].unit_price_usd_per_tonne == 5000
    assert rows[("I", "036", "P1", 2020)].country_name == "Australia"
    assert rows[("R", "516", "T1", 1999)].quantity_tonnes is None
    assert rows[("R", "516", "T1", 1999)].trade_flow_label == "Reexport"
    assert rows[("E", "356", "T1", 2022)].data_quality_label == "Other"
    assert rows[("E", "356", "Z9", 2022)].commodity_name is None
    assert rows[("E", "999", "P1", 2022)].country_name is None
    assert rows[("P", "578", "T1", 2022)].trade_flow_label == "P"
    assert rows[("E", "578", "S1", 2010)].value_usd == 100000


def test_top_exporters(tables):
    got = sorted(
        (r.country_name, r.trade_year, r.decade, r.total_export_value_usd, r.total_export_tonnes,
         r.avg_unit_price_usd_per_tonne, r.record_count)
        for r in build_top_exporters(tables.combined()).collect()
    )
    assert got == [
        ("Chile", 2010, 2010.0, 100000.0, None, None, 1),
        ("Chile", 2022, 2020.0, 400000.0, 50.0, 8000.0, 1),
        ("India", 2022, 2020.0, 900000.0, 100.0, 9000.0, 1),
        ("Norway", 2010, 2010.0, 400000.0, 50.0, 7500.0, 2),
        ("Norway", 2022, 2020.0, 600000.0, 50.0, 12000.0, 1),
    ]


def test_price_trends(tables):
    got = sorted(
        (r.trade_year, r.commodity_name, r.trade_flow_label, r.global_avg_price_usd_per_tonne,
         r.global_total_value_usd, r.global_total_tonnes, r.reporting_country_count)
        for r in build_price_trends(tables.combined()).collect()
    )
    assert got == [
        (2010, "Salmon, fresh", "Export", 8000.0, 400000.0, 50.0, 1),
        (2020, "Shrimps, frozen", "Import", 5000.0, 2500.0, 0.5, 1),
        (2022, "Salmon, fresh", "Export", 10000.0, 1000000.0, 100.0, 2),
        (2022, "Shrimps, frozen", "Export", 8000.0, 1000000.0, 125.0, 2),
    ]


def test_repeated_quantity_multiplies_rows(spark, tables):
    extra = tables.raw_quantity.filter("COMMODITY_FAO_CODE = 'S1' AND PERIOD = '2010' AND COUNTRY_UN_CODE = '578'")
    t = TradeTables(tables.raw_value, tables.raw_quantity.unionByName(extra), tables.commodities, tables.countries)
    assert t.combined().count() == 13
    norway_2010 = [
        r for r in build_top_exporters(t.combined()).collect() if r.country_name == "Norway" and r.trade_year == 2010
    ][0]
    assert norway_2010.total_export_value_usd == 500000


def test_unpadded_code_does_not_match(spark, tables):
    raw = tables.raw_value.replace({"036": "36"}, subset=["COUNTRY_UN_CODE"])
    t = TradeTables(raw, tables.raw_quantity, tables.commodities, tables.countries)
    row = t.combined().filter("country_un_code = '36' AND trade_flow_code = 'I'").first()
    assert row.country_name is None


def test_bad_value_text_fails(spark, tables):
    from pyspark.sql import functions as F

    bad = tables.raw_value.withColumn(
        "VALUE", F.when(F.col("COMMODITY_FAO_CODE") == "S2", F.lit("abc")).otherwise(F.col("VALUE"))
    )
    with pytest.raises(Exception, match="not a number"):
        TradeTables(bad, tables.raw_quantity, tables.commodities, tables.countries).staged_value().collect()


def test_bad_period_text_fails(spark, tables):
    from pyspark.sql import functions as F

    bad = tables.raw_value.withColumn(
        "PERIOD", F.when(F.col("COMMODITY_FAO_CODE") == "S2", F.lit("2020.0")).otherwise(F.col("PERIOD"))
    )
    with pytest.raises(Exception, match="whole number"):
        TradeTables(bad, tables.raw_quantity, tables.commodities, tables.countries).staged_value().collect()


def test_nan_text_is_dropped(spark, tables):
    from pyspark.sql import functions as F

    odd = tables.raw_value.withColumn(
        "VALUE", F.when(F.col("COMMODITY_FAO_CODE") == "S2", F.lit("NAN")).otherwise(F.col("VALUE"))
    )
    t = TradeTables(odd, tables.raw_quantity, tables.commodities, tables.countries)
    assert t.staged_value().count() == 11


def test_combined_columns(tables):
    from shoal.schemas import COMBINED_COLUMNS

    assert tables.combined().columns == COMBINED_COLUMNS
    assert dict(tables.combined().dtypes)["trade_year"] == "bigint"


def test_build_combined_direct(tables):
    df = build_trade_combined(tables.staged_value(), tables.staged_quantity(), tables.countries, tables.commodities)
    assert df.count() == 12


def test_valid_observation_filter_keeps_staged_rows(tables):
    from shoal.operators.staging import filter_valid_observations

    kept = filter_valid_observations(tables.raw_value)
    assert kept.count() == tables.staged_value().count() == 12
    assert kept.columns == tables.raw_value.columns


def test_named_aggregates(tables):
    from shoal.operators import aggregates as ag
    from shoal.operators.marts import filter_named_exports, filter_priced_rows

    exports = filter_named_exports(tables.combined())
    keys = ["country_name", "trade_year"]
    sums = {(r.country_name, r.trade_year): (r.value_usd, r.quantity_tonnes) for r in ag.sum_measures(exports, keys).collect()}
    assert sums[("Norway", 2010)] == (400000.0, 50.0)
    assert sums[("Chile", 2010)] == (100000.0, None)
    means = {(r.country_name, r.trade_year): r.avg_unit_price_usd_per_tonne for r in ag.mean_unit_price(exports, keys).collect()}
    assert means[("Norway", 2010)] == 7500.0
    counts = {(r.country_name, r.trade_year): r.record_count for r in ag.record_count(exports, keys).collect()}
    assert counts[("Norway", 2010)] == 2
    priced = filter_priced_rows(tables.combined())
    ykeys = ["trade_year", "commodity_name", "trade_flow_label"]
    price = {tuple(r[:3]): r.price_usd_per_tonne for r in ag.weighted_price(priced, ykeys).collect()}
    assert price[(2010, "Salmon, fresh", "Export")] == 8000.0
    reporters = {tuple(r[:3]): r.reporting_country_count for r in ag.reporting_countries(priced, ykeys).collect()}
    assert reporters[(2022, "Shrimps, frozen", "Export")] == 2


def test_strict_conversion_does_not_depend_on_ansi_mode(spark, tables):
    from pyspark.sql import functions as F

    bad = tables.raw_value.withColumn(
        "VALUE", F.when(F.col("COMMODITY_FAO_CODE") == "S2", F.lit("abc")).otherwise(F.col("VALUE"))
    )
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="not a number"):
            TradeTables(bad, tables.raw_quantity, tables.commodities, tables.countries).staged_value().collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
