"""Results do not depend on how the work is partitioned."""

import os
from shoal.plans.inputs import TradeTables
from tests.helpers import rows_close, sorted_rows


def test_combined_and_marts_independent_of_shuffle_partitions(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            t = TradeTables.from_sources(spark, folder)
            results.append(
                (
                    sorted_rows(t.combined().collect()),
                    sorted_rows(t.top_exporters().collect()),
                    sorted_rows(t.price_trends().collect()),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(results[0], results[1]):
        assert rows_close(a, b)


def test_unique_keys_keep_staged_rows_and_value(spark, data_dir):
    from pyspark.sql import functions as F

    t = TradeTables.from_sources(spark, os.path.join(data_dir, "sf0.001"))
    # Keep one quantity row per key, so the join cannot multiply value rows.
    qty = t.staged_quantity().dropDuplicates(["trade_flow_code", "country_un_code", "commodity_fao_code", "trade_year"])
    from shoal.operators.marts import build_trade_combined

    combined = build_trade_combined(t.staged_value(), qty, t.countries, t.commodities)
    staged = t.staged_value()
    assert combined.count() == staged.count()
    total = combined.agg(F.sum("value_usd")).first()[0]
    assert abs(total - staged.agg(F.sum("value_usd")).first()[0]) <= 1e-6 * total
