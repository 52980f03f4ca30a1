"""Revision impact against a brute-force count; unit value index on hand-made prices."""

import math
import os
import random

import pytest

from shoal.operators.indices import unit_value_index
from shoal.schemas import COMBINED_SCHEMA


def test_unit_value_index_on_known_prices(spark):
    def row(code, year, usd, tonnes):
        return ("E", "001", code, year, "A", "Official", usd / 1000, usd, tonnes, usd / tonnes,
                "X", "XXX", "Export", f"name {code}", "1")

    # Code A doubles its price from 2000 to 2001, code B keeps it; B only sold in 2001 too.
    rows = [row("A", 2000, 100.0, 10.0), row("A", 2001, 400.0, 20.0),
            row("B", 2000, 50.0, 5.0), row("B", 2001, 50.0, 5.0), row("C", 2001, 7.0, 1.0)]
    got = {r.trade_year: r for r in unit_value_index(spark.createDataFrame(rows, COMBINED_SCHEMA)).collect()}
    assert got[2000].chain_index == 100.0 and got[2000].matched_codes == 0
    las = (20.0 * 10 + 10.0 * 5) / (10.0 * 10 + 10.0 * 5)
    paa = (20.0 * 20 + 10.0 * 5) / (10.0 * 20 + 10.0 * 5)
    assert got[2001].matched_codes == 2
    assert got[2001].laspeyres == pytest.approx(las)
    assert got[2001].paasche == pytest.approx(paa)
    assert got[2001].chain_index == pytest.approx(100 * math.sqrt(las * paa))


def test_unit_value_index_restarts_after_a_gap(spark):
    rows = [("E", "001", "A", year, "A", "Official", price / 1000, price, 1.0, price, "X", "XXX", "Export", "name A", "1")
            for year, price in [(2000, 10.0), (2001, 20.0), (2003, 80.0), (2004, 80.0)]]
    got = unit_value_index(spark.createDataFrame(rows, COMBINED_SCHEMA)).orderBy("trade_year").collect()
    assert [(r.trade_year, r.base_year) for r in got] == [(2000, 2000), (2001, 2000), (2003, 2003), (2004, 2003)]
    assert [r.chain_index for r in got] == pytest.approx([100.0, 200.0, 100.0, 100.0])
