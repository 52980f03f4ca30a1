"""Completed trade series and traced origins, against plain Python."""

import os
from collections import defaultdict

import numpy as np
import pytest

from shoal import jobs
from shoal.operators.origins import import_origins, traced_supply
from shoal.operators.series import fill_unreported_years, negligible_years

VALUES = "country_un_code string, commodity_fao_code string, trade_flow_code string, trade_year long, data_quality_flag string, value_usd double"


def test_years_between_known_ones_are_estimated(spark):
    # Made-up rows.
    staged = [("004", "C1", "E", y, flag, v) for y, flag, v in [(2000, "A", 10.0), (2003, "E", 40.0), (2001, "X", 999.0), (2008, "A", 6.0), (1975, "A", 1.0), (None, "A", 1.0)]]
    staged += [(None, "C1", "E", 2010, "A", 5.0), ("005", "C1", "E", 2010, "B", 5.0)]
    raw = [("E", "004", "C1", None, *r) for r in [("2005", "N", None), ("2005", "N", "3"), ("2003", "A", "0"), ("2010", None, "0.0"), ("1960", "N", None), ("2009", "n", "1"), ("x", "N", None)]]
    raw += [("E", "005", "C1", None, "2011", "N", "1"), ("E", None, "C1", None, "2012", "N", "1")]
    columns = ["TRADE_FLOW_CODE", "COUNTRY_UN_CODE", "COMMODITY_FAO_CODE", "MEASURE", "PERIOD", "STATUS", "VALUE"]
    negligible = negligible_years(spark.createDataFrame(raw, ", ".join(f"{c} string" for c in columns)))
    found = fill_unreported_years(spark.createDataFrame(staged, VALUES), negligible).collect()
    rows = {(r.country_un_code, r.trade_year): (round(r.value_usd, 9), r.estimated) for r in found}
    known = {2000: 10, 2003: 40, 2005: 0, 2008: 6, 2010: 0}
    guessed = {2001: 20, 2002: 30, 2004: 20, 2006: 2, 2007: 4, 2009: 3}
    expected = {("004", y): (v, False) for y, v in known.items()} | {("004", y): (v, True) for y, v in guessed.items()}
    expected |= {(None, 2010): (5, False), (None, 2011): (2.5, True), (None, 2012): (0, False)}
    assert rows == expected and len(found) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_completed_series_have_no_holes(spark, data_dir, folder):
    years = defaultdict(list)
    for r in jobs.fill_unreported_years(spark, os.path.join(data_dir, folder)).collect():
        years[r.country_un_code, r.commodity_fao_code, r.trade_flow_code].append((r.trade_year, r.estimated))
    assert years
    for found in years.values():
        found.sort()
        assert [y for y, _ in found] == list(range(found[0][0], found[-1][0] + 1))
        assert not found[0][1] and not found[-1][1]


def followed(own: np.ndarray, resold: np.ndarray, steps: int = 3000) -> np.ndarray:
    """Follow the goods back step by step; what is still on its way at the end has no known origin."""
    size = len(own)
    supply = own.sum(1) + resold.sum(1)
    found = np.zeros((size, size + 1))
    for buyer in range(size):
        waiting = np.eye(size)[buyer] * supply[buyer]
        for _ in range(steps):
            passed = np.zeros(size)
            for b in np.flatnonzero(waiting):
                part = waiting[b] / supply[b]
                found[buyer] += part * own[b]
                for s in np.flatnonzero(resold[b]):
                    if s < size and supply[s]:
                        passed[s] += part * resold[b, s]
                    else:
                        found[buyer, size] += part * resold[b, s]
            waiting = passed
            if waiting.sum() < 1e-9:
                break
        found[buyer, size] += waiting.sum()
    return found


@pytest.mark.parametrize("seed", range(6))
def test_traced_supply_equals_following_the_goods(seed):
    draw = np.random.default_rng(seed)
    own, resold = (draw.integers(1, 90, (6, 7)) * (draw.random((6, 7)) < 0.2) * 1.0 for _ in range(2))
    own[:2] = resold[:2] = 0
    resold[0, 1] = resold[1, 0] = 50  # two countries that only sell to each other
    assert np.allclose(traced_supply(own, resold), followed(own, resold), atol=1e-3)


def test_origins_of_resold_goods(spark):
    # Made-up flows: 001 sells to 002, which sells on to 003; 005 resells goods of unknown origin.
    rows = [("1", "002", "E", 80.0), ("009", "2", "E", 20.0), ("002", "003", "R", 50.0), ("001", "003", "E", 7.0), ("005", "003", "R", 3.0), ("003", None, "E", 9.0), ("001", "003", "I", 99.0), ("008", "003", "E", 0.5)]
    value = spark.createDataFrame([(s, b, f, v, "C1", 2010, "A") for s, b, f, v in rows], "country_un_code string, partner_un_code string, trade_flow_code string, value_usd double, commodity_fao_code string, trade_year long, data_quality_flag string")
    commodities = jobs._tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).commodities
    found = {(r.country_un_code, r.origin_un_code): (round(r.origin_value_usd, 9), r.direct_value_usd) for r in import_origins(value, commodities).collect()}
    assert found == {("002", "001"): (80, 80), ("002", "009"): (20, 20), ("003", "001"): (47, 7), ("003", "009"): (10, 0), ("003", None): (3, 0)}


def test_traced_origins_of_stored_flows(spark, data_dir):
    found = jobs.import_origins(spark, os.path.join(data_dir, "odd"))
    key = ["country_un_code", "origin_un_code", "isscaap_group", "trade_year"]
    assert found.count() == found.select(*key).distinct().count() > 0
    assert found.filter("origin_value_usd < direct_value_usd - 0.01").isEmpty()
