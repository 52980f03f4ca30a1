"""Ad-hoc SQL guard and row bounds, and chart series choice."""

import pytest

from shoal.plans.adhoc import adhoc_sql, bounded_result, chart_series


@pytest.fixture
def marts(spark):
    df = spark.createDataFrame([(f"c{i}", float(i), i) for i in range(700)], "name string, v double, n long")
    df.createOrReplaceTempView("mart_demo")
    return df


def test_limits(spark, marts):
    assert adhoc_sql(spark, "SELECT * FROM mart_demo").count() == 100
    assert adhoc_sql(spark, "SELECT * FROM mart_demo", 1000).count() == 500
    assert adhoc_sql(spark, "WITH t AS (SELECT * FROM mart_demo) SELECT count(*) AS c FROM t;").first().c == 700
    assert bounded_result(marts, 7).count() == 7


def test_rejects_statements(spark, marts):
    with pytest.raises(Exception):
        adhoc_sql(spark, "WITH x AS (SELECT 1) INSERT INTO mart_demo SELECT 'a', 1.0, 1")
    with pytest.raises(Exception):
        adhoc_sql(spark, "DROP VIEW mart_demo")
    with pytest.raises(ValueError):
        adhoc_sql(spark, "SELECT 1; SELECT 2")
    assert spark.table("mart_demo").count() == 700


def test_chart_series(spark, marts):
    ordered = marts.select("n", "v", "name").orderBy("n")
    series = chart_series(ordered)
    assert series.columns == ["name", "n"]
    assert [r.name for r in series.collect()] == [f"c{i}" for i in range(20)]
    assert chart_series(marts.select("v", "n")) is None
