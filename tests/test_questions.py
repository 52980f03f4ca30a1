"""The analyst questions on hand-worked rows."""

import pytest

from shoal.operators import questions as q
from shoal.plans.inputs import TradeTables
from tests import golden


@pytest.fixture(scope="module")
def tables(spark):
    import tempfile

    folder = golden.write_sources(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return TradeTables.from_sources(spark, folder)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_exporting_countries(tables):
    assert rows(q.top_exporting_countries(tables.combined(), "shrimp", 2022)) == [("India", 900000.0)]


def test_price_history(tables):
    got = sorted(rows(q.price_history(tables.combined(), "salmon", 2000)))
    assert got == [(2010, 8000.0, None), (2022, 10000.0, 25.0)]


def test_imports_by_continent(tables):
    assert rows(q.imports_by_continent(tables.combined(), tables.countries, 2020)) == [("Oceania", 2500.0)]


def test_top_commodities_tie_by_name(tables):
    assert rows(q.top_commodities(tables.combined(), 2022)) == [
        ("Salmon, fresh", 1000000.0),
        ("Shrimps, frozen", 1000000.0),
    ]


def test_export_increase(tables):
    assert rows(q.export_increase(tables.combined(), "salmon", 2010, 2022)) == [
        ("Chile", 100000.0, 400000.0, 300000.0),
        ("Norway", 400000.0, 600000.0, 200000.0),
    ]


def test_top_commodity_by_volume(tables):
    assert rows(q.top_commodity_by_volume(tables.combined(), "India")) == [("India", "Shrimps, frozen", 100.0)]


def test_compare_countries(tables):
    got = sorted(rows(q.compare_countries(tables.combined(), "salmon", "Norway", "Chile", 2010, 2023)))
    assert got == [(2010, 400000.0, 100000.0), (2022, 600000.0, 400000.0)]


def test_export_share(tables):
    (g, w, s), = rows(q.export_share(tables.combined(), "salmon", ["Norway"], 2000))
    assert (g, w) == (1000000.0, 1500000.0)
    assert s == pytest.approx(2 / 3)


def test_price_change(tables):
    assert rows(q.price_change(tables.combined(), "salmon", 2010, 2022)) == [(8000.0, 10000.0, 25.0)]


def test_export_growth_multiple(tables):
    assert rows(q.export_growth_multiple(tables.combined(), "Chile", 2010, 2022)) == [(100000.0, 400000.0, 4.0)]


def test_species_match_is_literal(tables):
    # A regex-looking species must match literally, not as a pattern.
    assert rows(q.top_exporting_countries(tables.combined(), "s.lmon", 2022)) == []


def test_other_status_flags_on_request(spark):
    columns = "trade_flow_code string, data_quality_flag string, trade_year long, commodity_name string, value_usd double"
    facts = [("E", "A", 2020, "Cod", 5.0), ("E", "X", 2020, "Cod", 3.0), ("I", "X", 2020, "Cod", 9.0), ("E", None, 2020, "Cod", 7.0)]
    combined = spark.createDataFrame(facts, columns)
    assert rows(q.top_commodities(combined, 2020)) == [("Cod", 5.0)]
    assert rows(q.top_commodities(combined, 2020, flags=["X"])) == [("Cod", 3.0)]
    assert rows(q.top_commodities(combined, 2020, flags=["A", "X"])) == [("Cod", 8.0)]
