"""Taking in releases of facts that are kept by year, on made-up rows."""

import pytest

from shoal.plans.yearly_facts import CHANGES, read_facts, take_in_release
from shoal.schemas import RAW_FACT_SCHEMA
from shoal.sources import tables
from shoal.sources.tables import Warehouse
from tests.helpers import sorted_rows

ROW = lambda code, period, value, status="A": ("E", "001", code, "V", period, status, value)
OLD = [ROW("C1", "2020", "1"), ROW("C1", "2020", "1"), ROW("C2", "2020", "2"), ROW("C1", "2021", "3"), ROW("C1", None, "4"), ROW("C3", "1999", "5"), ROW("C1", "20 x/21", "6")]
NEW = [ROW("C2", "2020", "2"), ROW("C1", "2020", "1"), ROW("C1", "2021", "3"), ROW("C1", None, "4"), ROW("C9", None, None, None), ROW("C1", "2024", "7"), ROW("C1", "20 x/21", "6")]
REPORT = [("value", "2020", 0, 1, 0, 1), ("value", "2021", 0, 0, 0, 1), ("value", None, 1, 0, 0, 1), ("value", "1999", 0, 0, 1, 0), ("value", "2024", 1, 0, 0, 0), ("value", "20 x/21", 0, 0, 0, 1)]


@pytest.fixture
def warehouse(scratch):
    return Warehouse(f"{scratch}/wh")


def taken(spark, warehouse, rows):
    facts = spark.createDataFrame(rows, RAW_FACT_SCHEMA)
    report = sorted_rows(take_in_release(spark, warehouse, {"value": ("raw", facts)}).collect())
    assert sorted_rows(read_facts(warehouse.release(spark), "raw").collect()) == sorted_rows(rows)
    return report


def test_only_changed_years_are_replaced(spark, warehouse):
    first = taken(spark, warehouse, OLD)
    assert sum(r[2] for r in first) == 6 and not any(r[3] or r[4] or r[5] for r in first)
    before = warehouse.release(spark).tables
    assert taken(spark, warehouse, NEW) == sorted_rows(REPORT)
    release = warehouse.release(spark)
    same = {name for name in before if before[name] == release.tables.get(name)}
    assert same == {"raw@2021", "raw@20 x/21"}
    changes = {(r.COMMODITY_FAO_CODE, r.PERIOD, r.change) for r in release.read(CHANGES).collect()}
    assert changes == {("C1", "2020", "revised"), ("C9", None, "added"), ("C3", "1999", "withdrawn"), ("C1", "2024", "added")}
    assert sorted_rows(read_facts(release, "raw", ["2021", "1999"]).collect()) == [ROW("C1", "2021", "3")]
    again = taken(spark, warehouse, NEW)
    assert all(r[2:5] == (0, 0, 0) for r in again) and sum(r[5] for r in again) == 7


def test_a_stopped_release_changes_nothing(spark, warehouse, monkeypatch):
    taken(spark, warehouse, OLD)

    def stops(df, path):
        if CHANGES in path:
            raise RuntimeError("stopped")
        return write(df, path)

    write = tables.write_table
    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_table", stops)
        with pytest.raises(RuntimeError):
            taken(spark, warehouse, NEW)
    assert sorted_rows(read_facts(warehouse.release(spark), "raw").collect()) == sorted_rows(OLD)
    assert taken(spark, warehouse, NEW) == sorted_rows(REPORT)
    assert taken(spark, warehouse, [])[0][4] == 1
