"""Streams: same final tables as the batch jobs, in several batches, across a restart."""

import os
import re

import pytest
from pyspark.sql import functions as F

from shoal.plans.inputs import TradeTables
from shoal.streaming.combined import BUCKET, CombinedStream, joined_where_dealt, key_bucket, read_stream_combined, read_stream_totals
from shoal.operators.marts import export_totals_by_country_year
from shoal.operators.staging import rejected_fact_rows
from tests.helpers import rows_close, sorted_rows


def split_into_files(spark, src, folder, parts, column="PERIOD"):
    """Write a source table as several files, each holding a band of years."""
    df = spark.read.parquet(src)
    year = F.coalesce(F.col(column).try_cast("long"), F.lit(0))
    bands = [(None, 1990), (1990, 2005), (2005, 2015), (2015, None)][:parts]
    paths = []
    for i, (lo, hi) in enumerate(bands):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (year >= lo)
        if hi is not None:
            cond = cond & (year < hi)
        path = os.path.join(folder, f"part{i}")
        df.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_in(paths, landing, upto):
    """Make the first ``upto`` files visible in the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"f{i}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_combined_stream_with_late_quantities(spark, sample, scratch):
    t = TradeTables.from_sources(spark, sample)
    vpaths = split_into_files(spark, f"{sample}/trade_value.parquet", os.path.join(scratch, "v"), 4)
    qpaths = split_into_files(spark, f"{sample}/trade_quantity.parquet", os.path.join(scratch, "q"), 4)
    vland, qland = os.path.join(scratch, "vland"), os.path.join(scratch, "qland")
    root = os.path.join(scratch, "stream")
    # All values arrive first, quantities only afterwards and across a restart.
    move_in(vpaths, vland, 4)
    move_in(qpaths, qland, 1)
    CombinedStream(spark, root, t.countries, t.commodities).start(vland, qland, max_files_per_trigger=2).awaitTermination()
    move_in(qpaths, qland, 4)
    CombinedStream(spark, root, t.countries, t.commodities).start(vland, qland, max_files_per_trigger=1).awaitTermination()
    got = read_stream_combined(spark, os.path.join(root, "mart_trade_combined"))
    assert rows_close(sorted_rows(got.collect()), sorted_rows(t.combined().collect()))
    totals = read_stream_totals(spark, os.path.join(root, "export_totals"))
    assert rows_close(sorted_rows(totals.collect()), sorted_rows(export_totals_by_country_year(t.combined()).collect()))


def test_merged_pieces_keep_all_rows(spark, sample, scratch, monkeypatch):
    t = TradeTables.from_sources(spark, sample)
    landings = {}
    for name in ("trade_value", "trade_quantity"):
        paths = split_into_files(spark, f"{sample}/{name}.parquet", os.path.join(scratch, name), 4)
        landings[name] = os.path.join(scratch, f"{name}-landing")
        move_in(paths, landings[name], 4 if name == "trade_value" else 2)
    root = os.path.join(scratch, "stream")
    run = lambda stream: stream.start(*landings.values(), max_files_per_trigger=1).awaitTermination()
    pieces = lambda: sorted(name for name in os.listdir(f"{root}/staged_facts") if name.startswith("batch_id="))
    stream = CombinedStream(spark, root, t.countries, t.commodities, merge_every=2)
    run(stream)
    stream.merge_pieces()
    assert len(pieces()) == 1 and len(os.listdir(f"{root}/merges")) == 1
    # A merge that stops before it is recorded is made again; late quantities still reach their values.
    move_in(paths, landings["trade_quantity"], 4)
    stream = CombinedStream(spark, root, t.countries, t.commodities)
    run(stream)
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", lambda *args, **options: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stream.merge_pieces()
    stream.merge_pieces()
    stream.merge_pieces()
    staged = stream.staged_facts()
    assert staged.count() == t.staged_value().count() + t.staged_quantity().count()
    got = read_stream_combined(spark, stream.paths.combined)
    assert rows_close(sorted_rows(got.collect()), sorted_rows(t.combined().collect()))


def test_a_batch_is_combined_and_laid_out_by_one_shuffle_of_each_side(spark, scratch):
    def stored(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, name))
        return spark.read.parquet(os.path.join(scratch, name))

    countries = stored("countries", [("004", "Aland", "ALA")], "UN_Code string, Name_En string, ISO3_Code string")
    commodities = stored("commodities", [("1", "Salmon", "Fish")], "fao_code string, commodity_name_en string, isscaap_group string")
    facts = [
        ("value", "E", "004", "1", 2020, "A", 3.0, None),
        ("quantity", "E", "004", "1", 2020, "A", None, 2.0),
        ("quantity", "E", "004", "1", 2020, "E", None, 4.0),
        ("value", "E", "004", "1", None, "A", 5.0, None),
        ("quantity", "E", "004", "1", None, "A", None, 5.0),
        ("quantity", "I", "004", "1", 2020, "A", None, 6.0),
    ]
    schema = """source string, trade_flow_code string, country_un_code string, commodity_fao_code string, trade_year long,
        data_quality_flag string, value_usd_thousands double, quantity_tonnes double"""
    stream = CombinedStream(spark, os.path.join(scratch, "stream"), countries, commodities, buckets=3)
    found = stream.combined_by_cell(spark.createDataFrame(facts, schema).withColumn(BUCKET, key_bucket(3)))
    with joined_where_dealt(spark):
        plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)) == ["trade_year, key_bucket"] * 2
    rows = found.select("trade_year", "value_usd", "quantity_tonnes", "commodity_name").collect()
    assert sorted(map(tuple, rows), key=str) == [(2020, 3000.0, 2.0, "Salmon"), (2020, 3000.0, 4.0, "Salmon"), (None, 5000.0, None, "Salmon")]
