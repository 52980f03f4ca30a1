"""Physical plans: the shapes that matter when the tables are large."""

import contextlib
import io
import os
import re

import pytest

from shoal import jobs
from shoal.operators.audits import exact_duplicate_rows
from shoal.plans.inputs import TradeTables
from shoal.schemas import RAW_FACT_SCHEMA


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_fact_join_is_sort_merge_and_lookups_are_broadcast(spark, sample):
    text = plan_text(TradeTables.from_sources(spark, sample).combined())
    assert "SortMergeJoin" in text
    assert text.count("BroadcastHashJoin") == 2
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_no_python_in_any_question_plan(spark, sample):
    for job in (jobs.top_exporting_countries, jobs.price_history, jobs.export_market_share,
                jobs.price_quantiles, jobs.yearly_coverage, jobs.trade_balance):
        text = plan_text(job(spark, sample))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
            assert node not in text, (job.__name__, node)


def test_year_and_flow_reach_both_fact_scans(spark, sample):
    text = formatted(jobs.top_exporting_countries(spark, sample))
    filters = [part for part in text.split("\n\n") if part.lstrip("(0123456789) ").startswith("Filter")
               and "STATUS" in part]
    assert len(filters) == 2
    for f in filters:
        assert "2022" in f and "= E)" in f


def test_status_value_and_flow_are_pushed_to_both_fact_scans(spark, sample):
    text = formatted(jobs.top_commodities(spark, sample))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "STATUS" in line]
    assert len(pushed) == 2
    for line in pushed:
        assert "Not(EqualTo(STATUS,N))" in line and "IsNotNull(VALUE)" in line and "EqualTo(TRADE_FLOW_CODE,E)" in line


def test_scans_read_only_needed_columns(spark, sample):
    text = formatted(jobs.top_commodities(spark, sample))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("MEASURE" not in s for s in schemas)


def test_lookups_are_not_forced_into_a_broadcast(spark, sample):
    from tests.helpers import sorted_rows

    tables = TradeTables.from_sources(spark, sample)
    expected = sorted_rows(tables.combined().collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    tables = TradeTables.from_sources(spark, sample)
    try:
        text = plan_text(tables.combined())
        assert "BroadcastHashJoin" not in text
        assert sorted_rows(tables.combined().collect()) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [jobs.natural_key_duplicates, jobs.mixed_measure_keys])
def test_audits_by_key_shuffle_the_facts_once(spark, sample, job):
    assert plan_text(job(spark, sample)).count("Exchange ") == 1


def test_derived_columns_are_not_shuffled_by_the_fact_join(spark, sample):
    text = plan_text(TradeTables.from_sources(spark, sample).combined())
    assert "Official" not in text[text.index("SortMergeJoin"):]


def test_repeated_rows_travel_as_one_text_and_keep_their_fields(spark):
    rows = [("E", "03", "6é", None, "", "A", "1")] * 2 + [("E", "0", "36é", None, "", "A", "1"), ("E", "03", "6é", "", None, "A", "1")]
    value = spark.createDataFrame(rows, RAW_FACT_SCHEMA)
    found = exact_duplicate_rows(value, value.limit(1))
    assert [tuple(r) for r in found.collect()] == [("value", *rows[0], 2)]
    assert "hashpartitioning(source#" in plan_text(found) and "PERIOD" not in plan_text(found).split("hashpartitioning(source#")[1].split(")")[0]


def test_price_trends_shuffle_the_combined_rows_once(spark, scratch):
    from shoal.operators.marts import build_price_trends

    schema = """trade_year long, commodity_name string, isscaap_group string, trade_flow_label string, data_quality_flag string,
        country_un_code string, value_usd double, quantity_tonnes double"""
    rows = [(2020, "Salmon", "Fish", "Exports", "A", country, 6.0, 2.0) for country in ("004", "004", "008", None)]
    trends = build_price_trends(spark.createDataFrame(rows, schema))
    assert plan_text(trends).count("hashpartitioning(") == 1
    assert [tuple(row)[4:] for row in trends.collect()] == [(3.0, 24.0, 8.0, 2)]


def test_series_gaps_take_one_row_for_all_years_of_a_series(spark):
    from shoal.operators.audits import series_gaps

    years = {"a": [1919, 1920, 1983, 1985, 2047, 2048, 1985], "b": [-3, 0, 64, 2**40], "c": [2001, 2002], "d": [1984, 2020]}
    rows = [(series, "S1", "E", year) for series, those in years.items() for year in [*those, None]]
    staged = spark.createDataFrame(rows, "country_un_code string, commodity_fao_code string, trade_flow_code string, trade_year long")
    gaps = series_gaps(staged)
    found = {r["country_un_code"]: (r["first_year"], r["last_year"], r["years_present"], r["missing_years"]) for r in gaps.collect()}
    spans = {series: (min(those), max(those), len(set(those))) for series, those in years.items()}
    assert found == {s: (a, b, n, b - a + 1 - n) for s, (a, b, n) in spans.items() if b - a + 1 > n}
    groupings = re.findall(r"keys=\[([^\]]*)\]", plan_text(gaps))
    assert groupings and not any("trade_year#" in grouping for grouping in groupings)
