"""Audits, market and price jobs on invented rows, with results checked by hand."""

import tempfile

import pytest

from shoal import jobs
from tests import golden
from tests.helpers import rows_close, sorted_rows

SALMON, SHRIMPS = "Salmon, fresh", "Shrimps, frozen"

#: What each job returns for the rows of ``golden.FACTS``.
EXPECTED = {
    "natural_key_duplicates": [],
    "exact_duplicate_rows": [],
    "mixed_measure_keys": [],
    "unmatched_country_codes": [("999", 1, 100000.0, False)],
    "unmatched_commodity_codes": [("Z9", 1, 5000.0, 2022, 2022)],
    "orphan_quantities": [("E", "578", "P1", 2022, "A", 1.0)],
    "shared_commodity_names": [(SALMON, 2, 1, "S1", "S2")],
    "commodity_name_families": [("P1", "P1", 1), ("S1", "S1", 2), ("S2", "S1", 2), ("T1", "T1", 1)],
    "status_profile": [
        ("quantity", "E", "A", 6, 0, 6 / 11),
        ("quantity", "E", "E", 1, 0, 1 / 11),
        ("quantity", "E", "N", 1, 0, 1 / 11),
        ("quantity", "E", "X", 1, 0, 1 / 11),
        ("quantity", "I", "A", 1, 0, 1 / 11),
        ("quantity", "R", "A", 1, 0, 1 / 11),
        ("value", "E", "A", 10, 1, 10 / 17),
        ("value", "E", "E", 1, 0, 1 / 17),
        ("value", "E", "N", 1, 0, 1 / 17),
        ("value", "E", "X", 1, 0, 1 / 17),
        ("value", "E", None, 1, 0, 1 / 17),
        ("value", "I", "A", 1, 0, 1 / 17),
        ("value", "P", "A", 1, 0, 1 / 17),
        ("value", "R", "A", 1, 0, 1 / 17),
    ],
    "yearly_coverage": [
        (1999, "R", 1, 1, 1, 10000.0, 1, 0.0),
        (2010, "E", 3, 2, 2, 500000.0, 1, 0.0),
        (2020, "I", 1, 1, 1, 2500.0, 0, 0.0),
        (2022, "E", 6, 4, 4, 2075000.0, 1, 105000.0),
        (2022, "P", 1, 1, 1, 8000.0, 1, 0.0),
    ],
    "estimated_value_share": [
        ("036", 2020, 2500.0, 1.0, 0.0, 0.0),
        ("152", 2010, 100000.0, 1.0, 0.0, 0.0),
        ("152", 2022, 400000.0, 1.0, 0.0, 0.0),
        ("356", 2022, 975000.0, 905 / 975, 0.0, 70 / 975),
        ("516", 1999, 10000.0, 1.0, 0.0, 0.0),
        ("578", 2010, 400000.0, 0.25, 0.75, 0.0),
        ("578", 2022, 608000.0, 1.0, 0.0, 0.0),
        ("999", 2022, 100000.0, 1.0, 0.0, 0.0),
    ],
    "series_gaps": [("152", "S1", "E", 2010, 2022, 2, 11), ("578", "S1", "E", 2010, 2022, 2, 11)],
    "flag_conflicts": [
        ("E", "152", "S1", 2022, "A", "E", 400000.0, 50.0),
        ("E", "356", "T1", 2022, "X", "A", 70000.0, 7.0),
        ("E", "578", "S1", 2022, "A", "X", 600000.0, 50.0),
        ("E", "578", "S2", 2010, "E", "A", 300000.0, 30.0),
    ],
    "rejected_fact_rows": [
        ("quantity", "E", "356", "Z9", "Q_TPW", "2022", "N", "0.2", "status_n"),
        ("quantity", "R", "516", "T1", "Q_TPW", "1999", "A", "0", "not_positive"),
        ("value", "E", "036", "P1", "V_USD_1000", "2022", "A", "0", "not_positive"),
        ("value", "E", "036", "T1", "V_USD_1000", "2022", "A", "-4", "not_positive"),
        ("value", "E", "152", "P1", "V_USD_1000", "2022", None, "50", "null_status"),
        ("value", "E", "516", "P1", "V_USD_1000", "2022", "A", None, "null_value"),
        ("value", "E", "578", "P1", "V_USD_1000", "2022", "N", "0.3", "status_n"),
    ],
    "decade_top_exporters": [
        (2010.0, SALMON, 1, "Norway", 400000.0),
        (2010.0, SALMON, 2, "Chile", 100000.0),
        (2020.0, SALMON, 1, "Norway", 600000.0),
        (2020.0, SALMON, 2, "Chile", 400000.0),
        (2020.0, SHRIMPS, 1, "India", 900000.0),
    ],
    "export_rank_by_year": [
        (2010, SALMON, "Chile", 100000.0, 2, 2),
        (2010, SALMON, "Norway", 400000.0, 1, 2),
        (2022, SALMON, "Chile", 400000.0, 2, 2),
        (2022, SALMON, "Norway", 600000.0, 1, 2),
        (2022, SHRIMPS, "India", 900000.0, 1, 1),
    ],
    # The world's exports include those of countries without a name.
    "leading_exporter_by_commodity": [
        (2010, SALMON, "Norway", 400000.0, 500000.0, 0.8),
        (2022, SALMON, "Norway", 600000.0, 1000000.0, 0.6),
        (2022, SHRIMPS, "India", 900000.0, 1000000.0, 0.9),
    ],
    "export_market_share": [
        (2010, SALMON, "Chile", 100000.0, 500000.0, 0.2),
        (2010, SALMON, "Norway", 400000.0, 500000.0, 0.8),
        (2022, SALMON, "Chile", 400000.0, 1000000.0, 0.4),
        (2022, SALMON, "Norway", 600000.0, 1000000.0, 0.6),
        (2022, SHRIMPS, "India", 900000.0, 1000000.0, 0.9),
    ],
    "exporter_concentration": [
        (2010, SALMON, 2, 0.8**2 + 0.2**2, 0.8),
        (2022, SALMON, 2, 0.6**2 + 0.4**2, 0.6),
        (2022, SHRIMPS, 2, 0.9**2 + 0.1**2, 0.9),
    ],
    "trade_balance": [
        ("Australia", 2020, 0.0, 0.0, 2500.0, -2500.0),
        ("Chile", 2010, 100000.0, 0.0, 0.0, 100000.0),
        ("Chile", 2022, 400000.0, 0.0, 0.0, 400000.0),
        ("India", 2022, 905000.0, 0.0, 0.0, 905000.0),
        ("Namibia", 1999, 0.0, 10000.0, 0.0, 10000.0),
        ("Norway", 2010, 400000.0, 0.0, 0.0, 400000.0),
        ("Norway", 2022, 600000.0, 0.0, 0.0, 600000.0),
    ],
    "reexport_ratio": [("Australia", 2020, 2500.0, 0.0, 0.0, 0.5, None, None)],
    "cumulative_exports": [
        ("Chile", 2010, 100000.0, 100000.0, 1),
        ("Chile", 2022, 400000.0, 500000.0, 2),
        ("India", 2022, 905000.0, 905000.0, 1),
        ("Norway", 2010, 400000.0, 400000.0, 1),
        ("Norway", 2022, 600000.0, 1000000.0, 2),
    ],
    "continent_trade_summary": [
        ("Africa", "Reexport", 1999, 10000.0, None, 1),
        ("Americas", "Export", 2010, 100000.0, None, 1),
        ("Americas", "Export", 2022, 400000.0, 50.0, 1),
        ("Asia", "Export", 2022, 905000.0, 100.0, 1),
        ("Europe", "Export", 2010, 400000.0, 50.0, 1),
        ("Europe", "Export", 2022, 600000.0, 50.0, 1),
        ("Europe", "P", 2022, 8000.0, None, 1),
        ("Oceania", "Import", 2020, 2500.0, 0.5, 1),
        (None, "Export", 2022, 100000.0, 25.0, 1),
    ],
    "species_group_summary": [
        ("23", "Export", 2010, 500000.0, 400000.0, 50.0, 8000.0),
        ("23", "Export", 2022, 1000000.0, 1000000.0, 100.0, 10000.0),
        ("36", "P", 2022, 8000.0, None, None, None),
        ("36", "Reexport", 1999, 10000.0, None, None, None),
        ("45", "Export", 2022, 1000000.0, 1000000.0, 125.0, 8000.0),
        ("45", "Import", 2020, 2500.0, 2500.0, 0.5, 5000.0),
        (None, "Export", 2022, 5000.0, None, None, None),
    ],
    "country_profile": [
        ("036", "Australia", 2020, 2020, 1, 1, 0.0, 2500.0),
        ("152", "Chile", 2010, 2022, 2, 1, 500000.0, 0.0),
        ("356", "India", 2022, 2022, 1, 2, 905000.0, 0.0),
        ("516", "Namibia", 1999, 1999, 1, 1, 0.0, 0.0),
        ("578", "Norway", 2010, 2022, 2, 3, 1000000.0, 0.0),
        ("999", None, 2022, 2022, 1, 1, 100000.0, 0.0),
    ],
    "new_export_lines": [
        ("Chile", SALMON, 2010, 100000.0, 2),
        ("India", SHRIMPS, 2022, 900000.0, 1),
        ("Norway", SALMON, 2010, 400000.0, 2),
    ],
    "export_value_rollup": [
        (2010, "continent", "Americas", None, 100000.0),
        (2010, "continent", "Europe", None, 400000.0),
        (2010, "country", "Americas", "Chile", 100000.0),
        (2010, "country", "Europe", "Norway", 400000.0),
        (2010, "year", None, None, 500000.0),
        (2022, "continent", "Americas", None, 400000.0),
        (2022, "continent", "Asia", None, 905000.0),
        (2022, "continent", "Europe", None, 600000.0),
        (2022, "continent", None, None, 100000.0),
        (2022, "country", "Americas", "Chile", 400000.0),
        (2022, "country", "Asia", "India", 905000.0),
        (2022, "country", "Europe", "Norway", 600000.0),
        (2022, "country", None, None, 100000.0),
        (2022, "year", None, None, 2005000.0),
    ],
    "price_yoy_all_commodities": [
        (SALMON, "23", "Export", 2010, 8000.0, None, None, None),
        (SALMON, "23", "Export", 2022, 10000.0, 2010, 8000.0, 25.0),
        (SHRIMPS, "45", "Export", 2022, 8000.0, None, None, None),
        (SHRIMPS, "45", "Import", 2020, 5000.0, None, None, None),
    ],
    # 2010 lies outside the window of 2022.
    "rolling_price_average": [
        (SALMON, "23", "Export", 2010, 400000.0, 50.0, 8000.0, 1),
        (SALMON, "23", "Export", 2022, 1000000.0, 100.0, 10000.0, 1),
        (SHRIMPS, "45", "Export", 2022, 1000000.0, 125.0, 8000.0, 1),
        (SHRIMPS, "45", "Import", 2020, 2500.0, 0.5, 5000.0, 1),
    ],
    "price_volatility": [
        (SALMON, "23", "Export", 2, 9000.0, 2000 / 2**0.5, 2 / 9 / 2**0.5, 8000.0, 10000.0),
        (SHRIMPS, "45", "Export", 1, 8000.0, None, None, 8000.0, 8000.0),
        (SHRIMPS, "45", "Import", 1, 5000.0, None, None, 5000.0, 5000.0),
    ],
    "price_premium_by_exporter": [
        ("Chile", SALMON, 2022, 8000.0, 10000.0, -0.2),
        ("India", SHRIMPS, 2022, 9000.0, 8000.0, 0.125),
        ("Norway", SALMON, 2010, 8000.0, 8000.0, 0.0),
        ("Norway", SALMON, 2022, 12000.0, 10000.0, 0.2),
    ],
    "top_price_movers": [(SALMON, 8000.0, 10000.0, 25.0)],
    "price_quantiles": [
        (SALMON, 2010, 2, 5000.0, 5000.0, 10000.0),
        (SALMON, 2022, 2, 8000.0, 8000.0, 12000.0),
        (SHRIMPS, 2022, 2, 4000.0, 4000.0, 9000.0),
    ],
    "adhoc_sql": [("Norway", 1000000.0, 100.0), ("India", 905000.0, 100.0), ("Chile", 500000.0, 50.0)],
}

#: What each job returns for the rows of ``golden.SERIES``.
EXPECTED_OF_SERIES = {
    "exact_duplicate_rows": [("value", "I", "036", "P1", "V_USD_1000", "2012", "A", "5", 2)],
    "export_cagr": [("Norway", 1000.0, 1000.0 * 2**20, 1.0)],
    "export_jump_anomalies": [("Chile", SALMON, 2011, 100000.0, 2010, 10000.0, 10.0)],
    "price_trend_slope": [(SALMON, "23", "Export", 5, 3600.0, 6200.0 - 3600.0 * 2002, 27 / 31)],
    "price_forecast": [(SALMON, "23", 5, 2005, 32000.0, 1.0)],
    "unit_price_outliers": [("036", "T1", "E", 2015, "A", 10000.0, 100.0, 100.0, 10.0, 10.0)],
}


@pytest.fixture(scope="module")
def folder(spark):
    return golden.write_sources(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_worked_result(spark, folder, name):
    got = getattr(jobs, name)(spark, folder).collect()
    assert rows_close(sorted_rows(got), sorted_rows(EXPECTED[name]))


@pytest.fixture(scope="module")
def series_folder(spark):
    return golden.write_sources(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), golden.SERIES)


@pytest.mark.parametrize("name", sorted(EXPECTED_OF_SERIES))
def test_worked_series(spark, series_folder, name):
    got = getattr(jobs, name)(spark, series_folder).collect()
    assert rows_close(sorted_rows(got), sorted_rows(EXPECTED_OF_SERIES[name]), rel=1e-6)
