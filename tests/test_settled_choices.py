"""Long name chains, number text, header rules and a stream's bucket count."""

import uuid

import pytest

from shoal.functions import number_or_null
from shoal.operators.families import commodity_name_families
from shoal.session import run_dir
from shoal.sources.loaders import HeaderRule, SourceHeaderError, pick_columns_by_header
from shoal.streaming.combined import CombinedStream


def test_a_long_chain_is_one_family(spark):
    # Code i shares its English name with i + 1 or its French one; the two smallest codes are at the ends.
    order = [0, *range(2, 200), 1]
    rows = [(f"{code:04d}", f"en{i // 2}", f"fr{(i + 1) // 2}") for i, code in enumerate(order)]
    families = commodity_name_families(spark.createDataFrame(rows, "Code string, Name_En string, Name_Fr string")).collect()
    assert {(r.family_id, r.family_size) for r in families} == {("0000", 200)}


def test_outer_white_space_does_not_part_a_family(spark):
    rows = [("1", "\tCod ", None), ("2", "cod", None), ("3", None, None)]
    families = commodity_name_families(spark.createDataFrame(rows, "Code string, Name_En string, Name_Fr string")).collect()
    assert sorted(map(tuple, families)) == [("1", "1", 2), ("2", "1", 2), ("3", "3", 1)]


def test_type_suffixes_are_not_numbers(spark):
    texts = ["12", "-1.5e3", "12d", "5f", "1.F ", "x", None]
    found = spark.createDataFrame([(t,) for t in texts], "v string").select(number_or_null("v")).collect()
    assert [r[0] for r in found] == [12.0, -1500.0, None, None, None, None, None]


def test_columns_are_picked_by_the_rules_given(spark):
    table = spark.createDataFrame([("a", "b")], "Label string, Key string")
    rules = (HeaderRule("key", ("Key",)), HeaderRule("other", ("nothing",)))
    assert pick_columns_by_header(table, rules).collect()[0].asDict() == {"key": "b", "other": "b"}
    with pytest.raises(SourceHeaderError):
        pick_columns_by_header(table.select("Key"), rules)


def test_a_restarted_stream_keeps_its_buckets(spark):
    root = f"{run_dir(spark, 'stream')}-{uuid.uuid4().hex}"
    lookup = spark.createDataFrame([("1",)], "code string")
    assert CombinedStream(spark, root, lookup, lookup, buckets=2).buckets == 2
    assert CombinedStream(spark, root, lookup, lookup, buckets=8).buckets == 2
