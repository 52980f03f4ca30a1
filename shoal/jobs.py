"""Named jobs: one function per job, each taking (spark, source_dir).

``source_dir`` is a folder holding the four source tables as
``trade_value``, ``trade_quantity``, ``commodity_codes`` and
``country_groups`` (Parquet by default). Jobs that answer a question build
their inputs lazily from the source files, so Spark reads only the columns
and rows the answer needs. Jobs that store tables write under a fresh folder
inside the session's shared checkpoint folder and return the stored table
read back.

The parameters of the question jobs are their documented defaults; the
operators in ``shoal.operators`` take any parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoal.operators import audits as au
from shoal.operators import distributions as ds
from shoal.operators import markets as mk
from shoal.operators import prices as pr
from shoal.operators import questions as q
from shoal.operators.marts import sort_price_trends
from shoal.operators.quality import check_accepted_values, check_not_null
from shoal.operators.staging import rejected_fact_rows as _rejected
from shoal.plans.inputs import TradeTables
from shoal.schemas import (
    ACCEPTED_FLOWS,
    MART_COMBINED,
    MART_PRICE_TRENDS,
    MART_TOP_EXPORTERS,
    RAW_QUANTITY,
    RAW_VALUE,
    REF_COMMODITY,
    REF_COUNTRY,
)
from shoal.session import run_dir
from shoal.sources.tables import Warehouse


def _tables(spark: SparkSession, source_dir: str) -> TradeTables:
    return TradeTables.from_sources(spark, source_dir)


def _exports(spark: SparkSession, source_dir: str, **years) -> TradeTables:
    """Tables limited to flow E (and optionally years), for export questions."""
    return _tables(spark, source_dir).restrict(flows=["E"], **years)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(run_dir(spark, label))


def _store_and_read(spark: SparkSession, df: DataFrame, wh: Warehouse, table: str) -> DataFrame:
    return wh.store(df, table)


def _stored_combined(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    return _store_and_read(spark, _tables(spark, source_dir).combined(), wh, MART_COMBINED)


# ---------------------------------------------------------------- staging


def stage_trade_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged value rows: typed, in USD, labelled."""
    return _tables(spark, source_dir).staged_value()


def stage_trade_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged quantity rows: typed, read as tonnes."""
    return _tables(spark, source_dir).staged_quantity()


def rejected_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows staging drops, with the reason, stored as a table."""
    t = _tables(spark, source_dir)
    wh = _warehouse(spark, "rejected")
    return _store_and_read(spark, _rejected(t.raw_value, t.raw_quantity), wh, "rejected_fact_rows")


# ---------------------------------------------------------------- marts


def build_trade_combined(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined analysis table, stored whole."""
    return _stored_combined(spark, source_dir, _warehouse(spark, "combined"))


def build_top_exporters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exporter mart, built from the stored combined table and stored."""
    from shoal.operators.marts import build_top_exporters as build

    wh = _warehouse(spark, "top-exporters")
    combined = _stored_combined(spark, source_dir, wh)
    return _store_and_read(spark, build(combined), wh, MART_TOP_EXPORTERS)


def build_price_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price mart, built from the stored combined table, stored, read in order."""
    from shoal.operators.marts import build_price_trends as build

    wh = _warehouse(spark, "price-trends")
    combined = _stored_combined(spark, source_dir, wh)
    return sort_price_trends(_store_and_read(spark, build(combined), wh, MART_PRICE_TRENDS))


# ---------------------------------------------------------------- checks


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combined rows without a quantity (the not-null check on quantity_tonnes)."""
    return check_not_null(_tables(spark, source_dir).combined(), "quantity_tonnes")


def check_accepted_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flow codes of the combined table outside E, I and R, with row counts."""
    return check_accepted_values(_tables(spark, source_dir).combined(), "trade_flow_code", ACCEPTED_FLOWS)


# ---------------------------------------------------------------- questions


def top_exporting_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five largest shrimp exporters in 2022."""
    return q.top_exporting_countries(_exports(spark, source_dir, years=[2022]).combined(), "shrimp", 2022, 5)


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """World salmon export price by year since 2000."""
    return q.price_history(_exports(spark, source_dir, since=2000).combined(), "salmon", 2000, "E")


def imports_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading importing continent in 2020."""
    t = _tables(spark, source_dir).restrict(flows=["I"], years=[2020])
    return q.imports_by_continent(t.combined(), t.countries, 2020, 1)


def top_commodities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten largest export commodity names in 2023."""
    return q.top_commodities(_exports(spark, source_dir, years=[2023]).combined(), 2023, 10)


def export_increase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten countries with the largest gain in tuna exports, 2010 to 2022."""
    return q.export_increase(_exports(spark, source_dir, years=[2010, 2022]).combined(), "tuna", 2010, 2022, 10)


def top_commodity_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's leading export commodity by tonnes."""
    return q.top_commodity_by_volume(_exports(spark, source_dir).combined(), None, 1)


def _leader_names(combined: DataFrame, **kw) -> list[str]:
    # A bounded top-n list of names, used as parameters of the next query.
    return [r.country_name for r in q.leading_exporters(combined, **kw).collect()]


def compare_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salmon exports 2010-2023 of the two leading salmon exporters of that span, side by side."""
    combined = _exports(spark, source_dir, since=2010, until=2023).combined()
    names = _leader_names(combined, species="salmon", since=2010, until=2023, n=2)
    names += [None] * (2 - len(names))
    return q.compare_countries(combined, "salmon", names[0], names[1], 2010, 2023)


def export_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of world salmon exports since 2000 held by the two leading salmon exporters."""
    combined = _exports(spark, source_dir, since=2000).combined()
    names = _leader_names(combined, species="salmon", since=2000, n=2)
    return q.export_share(combined, "salmon", names, 2000)


def price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of the world shrimp export price, 2010 to 2022."""
    return q.price_change(_exports(spark, source_dir, years=[2010, 2022]).combined(), "shrimp", 2010, 2022, "E")


def export_growth_multiple(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth multiple 1990 to 2023 of the leading exporter's total export value."""
    # The leader is chosen over all years, then only the two years are compared.
    names = _leader_names(_exports(spark, source_dir).combined(), n=1)
    combined = _exports(spark, source_dir, years=[1990, 2023]).combined()
    return q.export_growth_multiple(combined, names[0] if names else None, 1990, 2023)


# ---------------------------------------------------------------- audits


def natural_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys held by more than one staged value or quantity row."""
    t = _tables(spark, source_dir)
    return au.natural_key_duplicates(t.staged_value(), t.staged_quantity())


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded fact rows repeated field for field."""
    t = _tables(spark, source_dir)
    return au.exact_duplicate_rows(t.raw_value, t.raw_quantity)


def unmatched_country_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporter codes missing from the country list."""
    t = _tables(spark, source_dir)
    return au.unmatched_country_codes(t.staged_value(), t.countries)


def unmatched_commodity_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commodity codes missing from the commodity list."""
    t = _tables(spark, source_dir)
    return au.unmatched_commodity_codes(t.staged_value(), t.commodities)


def orphan_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged quantity rows the combined table loses."""
    t = _tables(spark, source_dir)
    return au.orphan_quantities(t.staged_value(), t.staged_quantity())


def shared_commodity_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commodity names held by several codes."""
    return au.shared_commodity_names(_tables(spark, source_dir).commodities)


def status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded fact rows by source, flow code and status."""
    t = _tables(spark, source_dir)
    return au.status_profile(t.raw_value, t.raw_quantity)


def yearly_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combined rows, reporters, commodities and unmatched value per year and flow."""
    return au.yearly_coverage(_tables(spark, source_dir).combined())


def estimated_value_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of each reporter's yearly value by status flag."""
    return au.estimated_value_share(_tables(spark, source_dir).staged_value())


def series_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value series with missing years inside their span."""
    return au.series_gaps(_tables(spark, source_dir).staged_value())


def flag_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched value and quantity rows whose flags differ."""
    t = _tables(spark, source_dir)
    return au.flag_conflicts(t.staged_value(), t.staged_quantity())


def mixed_measure_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity keys reported in more than one unit."""
    return au.mixed_measure_keys(_tables(spark, source_dir).raw_quantity)


# ---------------------------------------------------------------- markets


def decade_top_exporters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five leading exporters per decade and commodity name."""
    return mk.decade_top_exporters(_exports(spark, source_dir).top_exporters(), 5)


def export_rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exporters ranked per commodity name and year."""
    return mk.export_rank_by_year(_exports(spark, source_dir).combined())


def leading_exporter_by_commodity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leading exporter and its world share per commodity name and year."""
    return mk.leading_exporter_by_commodity(_exports(spark, source_dir).combined())


def export_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every exporter's world share per commodity name and year."""
    return mk.export_market_share(_exports(spark, source_dir).combined())


def exporter_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exporters, Herfindahl index and top share per commodity name and year."""
    return mk.exporter_concentration(_exports(spark, source_dir).combined())


def trade_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports, re-exports, imports and balance per country and year."""
    return mk.trade_balance(_tables(spark, source_dir).combined())


def reexport_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-exports over imports per country and year."""
    return mk.reexport_ratio(_tables(spark, source_dir).combined())


def export_cagr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compound annual export growth per country, 2000 to 2020."""
    return mk.export_cagr(_exports(spark, source_dir, years=[2000, 2020]).combined(), 2000, 2020)


def cumulative_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running export totals per country."""
    return mk.cumulative_exports(_exports(spark, source_dir).combined())


def continent_trade_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted trade per continent, flow and year."""
    t = _tables(spark, source_dir)
    return mk.continent_trade_summary(t.combined(), t.countries)


def species_group_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted trade and weighted price per species group, flow and year."""
    return mk.species_group_summary(_tables(spark, source_dir).combined())


def country_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per reporter code."""
    return mk.country_profile(_tables(spark, source_dir).combined())


def new_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """First export year of each country and commodity name."""
    return mk.new_export_lines(_exports(spark, source_dir).combined())


def export_value_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export value per year with continent and country subtotals."""
    t = _exports(spark, source_dir)
    return mk.export_value_rollup(t.combined(), t.countries)


def export_jump_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tenfold year-on-year jumps or collapses of export series."""
    return mk.export_jump_anomalies(_exports(spark, source_dir).combined())


# ---------------------------------------------------------------- prices


def price_yoy_all_commodities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year world price change of every series."""
    return pr.price_yoy_all_commodities(_tables(spark, source_dir).price_trends())


def rolling_price_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-year rolling world price of every series."""
    return pr.rolling_price_average(_tables(spark, source_dir).price_trends(), 3)


def price_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of every series' yearly world prices."""
    return pr.price_volatility(_tables(spark, source_dir).price_trends())


def price_premium_by_exporter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exporter price against world export price."""
    return pr.price_premium_by_exporter(_exports(spark, source_dir).combined())


def top_price_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty largest world export price moves, 2010 to 2022."""
    return pr.top_price_movers(_exports(spark, source_dir, years=[2010, 2022]).price_trends(), 2010, 2022, 20)


def price_trend_slope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear price trend of every series with three or more years."""
    return pr.price_trend_slope(_tables(spark, source_dir).price_trends(), 3)


def price_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-year export price forecast from a log-linear trend."""
    return pr.price_forecast(_exports(spark, source_dir).price_trends(), 5)


# ---------------------------------------------------------------- distributions


def price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact 10th, 50th and 90th percentile export unit prices."""
    return ds.price_quantiles(_exports(spark, source_dir).combined())


def unit_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows priced tenfold away from their group median."""
    return ds.unit_price_outliers(_tables(spark, source_dir).combined())


def approx_price_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median export unit price."""
    return ds.approx_price_median(_exports(spark, source_dir).combined())


def approx_reporting_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct reporters per price-mart group."""
    return ds.approx_reporting_countries(_tables(spark, source_dir).combined())


def approx_distinct_commodities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct commodity codes per reporter, year and flow."""
    return ds.approx_distinct_commodities(_tables(spark, source_dir).staged_value())


# ---------------------------------------------------------------- loads and refresh


def _load_one(spark: SparkSession, source_dir: str, source: str, table: str) -> DataFrame:
    from shoal.plans.inputs import source_paths
    from shoal.sources import loaders

    wh = _warehouse(spark, f"load-{table}")
    path = source_paths(source_dir)[source]
    load = {
        RAW_VALUE: loaders.load_trade_value,
        RAW_QUANTITY: loaders.load_trade_quantity,
        REF_COMMODITY: loaders.load_commodities,
        REF_COUNTRY: loaders.load_countries,
    }[table]
    load(spark, path, wh)
    return wh.read(spark, table)


def load_trade_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw value table after a load, read back from storage."""
    return _load_one(spark, source_dir, "trade_value", RAW_VALUE)


def load_trade_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw quantity table after a load, read back from storage."""
    return _load_one(spark, source_dir, "trade_quantity", RAW_QUANTITY)


def load_commodity_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded commodity lookup, read back from storage."""
    return _load_one(spark, source_dir, "commodity_codes", REF_COMMODITY)


def load_country_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded country lookup, read back from storage."""
    return _load_one(spark, source_dir, "country_groups", REF_COUNTRY)


def load_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read and rows stored for each of the four loads."""
    from shoal.plans.inputs import source_paths
    from shoal.plans.pipeline import load_all
    from shoal.sources.loaders import load_row_counts as counts

    draft = _warehouse(spark, "loads").draft(spark)
    loads = load_all(draft, source_paths(source_dir))
    draft.publish()
    return counts(spark, loads)


def mart_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight declared checks, run on freshly built and stored marts."""
    from shoal.plans.inputs import source_paths
    from shoal.plans.pipeline import refresh

    return refresh(spark, source_paths(source_dir), _warehouse(spark, "quality")).report


def weekly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled refresh: load, build, check; returns the check report."""
    from shoal.plans.inputs import source_paths
    from shoal.plans.pipeline import refresh

    return refresh(spark, source_paths(source_dir), _warehouse(spark, "refresh")).report


def combined_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined table stored partitioned by year, read back whole."""
    from shoal.plans.incremental import read_combined_by_year, store_combined_by_year

    path = _warehouse(spark, "by-year").path("mart_trade_combined_by_year")
    store_combined_by_year(_tables(spark, source_dir).combined(), path)
    return read_combined_by_year(spark, path)


def latest_value_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw value table with late revisions merged: one row per natural key,
    the last in file order."""
    from shoal.operators.revisions import latest_value_per_key as merge

    return merge(_raw_value_in_file_order(spark, source_dir))


# An analyst's question as SQL over the stored marts: exporters by trusted value.
EXPORTERS_BY_VALUE_QUERY = """
SELECT country_name, SUM(value_usd) AS value_usd, SUM(quantity_tonnes) AS quantity_tonnes
FROM mart_trade_combined
WHERE trade_flow_code = 'E' AND data_quality_flag IN ('A', 'E') AND country_name IS NOT NULL
GROUP BY country_name
ORDER BY value_usd DESC, country_name
"""


def _adhoc(spark: SparkSession, source_dir: str) -> DataFrame:
    from shoal.plans.adhoc import adhoc_sql as run, publish_marts
    from shoal.plans.inputs import source_paths
    from shoal.plans.pipeline import refresh, stored_marts

    result = refresh(spark, source_paths(source_dir), _warehouse(spark, "adhoc"))
    publish_marts(stored_marts(result.release))
    return run(spark, EXPORTERS_BY_VALUE_QUERY, 100)


def adhoc_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """An analyst's SQL over the stored marts, bounded to 100 rows."""
    return _adhoc(spark, source_dir)


def chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chart series (first text and numeric columns, 20 rows) of the analyst query."""
    from shoal.plans.adhoc import chart_series as series

    return series(_adhoc(spark, source_dir))


# ---------------------------------------------------------------- graphs and models


def commodity_name_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commodity codes grouped into families sharing a name, transitively."""
    from pyspark.sql import functions as F

    from shoal.functions import null_tokens_to_null
    from shoal.operators.families import commodity_name_families as families
    from shoal.plans.inputs import source_paths
    from shoal.sources.files import read_source

    src = read_source(spark, source_paths(source_dir)["commodity_codes"], multi_line=True)
    codes = src.select(*[null_tokens_to_null(F.col(c)).alias(c) for c in ("Code", "Name_En", "Name_Fr")])
    return families(codes)


def quantity_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated tonnes for combined rows that have a value but no quantity."""
    from shoal.operators.imputation import impute_quantities

    return impute_quantities(_tables(spark, source_dir).combined())


def country_export_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporters clustered by the species-group mix of their exports."""
    from shoal.operators.clusters import country_export_clusters as clusters

    return clusters(_exports(spark, source_dir).combined())


# ---------------------------------------------------------------- streams


def _stream_sources(source_dir: str) -> dict[str, str]:
    from shoal.plans.inputs import source_paths

    return source_paths(source_dir)


def stream_value_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value rows staged by a stream over the value files, read back."""
    from shoal.streaming.ingest import stream_staged_facts

    wh = _warehouse(spark, "stream-value")
    out = wh.path("stg_trade_value")
    stream_staged_facts(spark, _stream_sources(source_dir)["trade_value"], "value", out, wh.path("_checkpoint")).awaitTermination()
    return spark.read.parquet(out)


def stream_quantity_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity rows staged by a stream over the quantity files, read back."""
    from shoal.streaming.ingest import stream_staged_facts

    wh = _warehouse(spark, "stream-quantity")
    out = wh.path("stg_trade_quantity")
    stream_staged_facts(
        spark, _stream_sources(source_dir)["trade_quantity"], "quantity", out, wh.path("_checkpoint")
    ).awaitTermination()
    return spark.read.parquet(out)


def stream_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dropped fact rows quarantined by a stream over both fact files."""
    from shoal.streaming.ingest import stream_rejected

    wh = _warehouse(spark, "stream-rejected")
    out = wh.path("rejected_fact_rows")
    src = _stream_sources(source_dir)
    stream_rejected(spark, src["trade_value"], src["trade_quantity"], out, wh.path("_checkpoint")).awaitTermination()
    return spark.read.parquet(out)


def _run_combined_stream(spark: SparkSession, source_dir: str, label: str):
    from shoal.streaming.combined import CombinedStream

    t = _tables(spark, source_dir)
    src = _stream_sources(source_dir)
    stream = CombinedStream(spark, run_dir(spark, label), t.countries, t.commodities)
    stream.start(src["trade_value"], src["trade_quantity"]).awaitTermination()
    return stream


def stream_combined_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined table kept current by a stream over both fact files."""
    from shoal.streaming.combined import read_stream_combined

    stream = _run_combined_stream(spark, source_dir, "stream-combined")
    return read_stream_combined(spark, stream.paths.combined)


def stream_export_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted export totals per country and year kept current by a stream."""
    from shoal.streaming.combined import read_stream_totals

    stream = _run_combined_stream(spark, source_dir, "stream-totals")
    return read_stream_totals(spark, stream.paths.totals)


def _raw_value_in_file_order(spark: SparkSession, source_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from shoal.functions import null_tokens_to_null
    from shoal.operators.revisions import with_file_order
    from shoal.plans.inputs import source_paths
    from shoal.schemas import FACT_COLUMNS

    src = with_file_order(spark.read.parquet(source_paths(source_dir)["trade_value"]))
    return src.select(*[null_tokens_to_null(F.col(c)).alias(c) for c in FACT_COLUMNS], "_order")


def revision_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: keys revised later in the value file and how much the totals move."""
    from shoal.operators.revisions import revision_impact as impact

    return impact(_raw_value_in_file_order(spark, source_dir))


def unit_value_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chain-linked Fisher export unit value index, one row per year."""
    from shoal.operators.indices import unit_value_index as index

    return index(_exports(spark, source_dir).combined(), "E")


# ---------------------------------------------------------------- repairs and relations


def _judged_facts(spark: SparkSession, source_dir: str, source: str, measures: list[str] | None = None) -> DataFrame:
    """All rows of a fact table with repaired codes and the reason why a row is left out."""
    from shoal.operators.repairs import with_removal_reason
    from shoal.operators.revisions import ORDER, with_file_position
    from shoal.plans.inputs import source_paths
    from shoal.session import stored_once
    from shoal.sources.loaders import conform_trade_facts

    rows = with_file_position(spark.read.parquet(source_paths(source_dir)[source]))
    return stored_once(with_removal_reason(conform_trade_facts(rows, dimensions=[ORDER]), ORDER, measures), source)


def repaired_trade_combined(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined table without repeated, revised and misread rows; what was left out is stored beside it."""
    from shoal.operators import repairs
    from shoal.operators.marts import build_trade_combined as combine
    from shoal.operators.staging import stage_trade_quantity as quantities, stage_trade_value as values

    value = _judged_facts(spark, source_dir, "trade_value")
    quantity = _judged_facts(spark, source_dir, "trade_quantity", [repairs.TONNES])
    lists = _tables(spark, source_dir)
    staged = values(repairs.kept_rows(value)), quantities(repairs.kept_rows(quantity))
    draft = _warehouse(spark, "repaired").draft(spark)
    draft.store(combine(*staged, lists.countries, lists.commodities), "repaired_trade_combined")
    draft.store(repairs.removed_rows(value, "value").unionByName(repairs.removed_rows(quantity, "quantity")), "removed_fact_rows")
    return draft.publish().read("repaired_trade_combined")


def fill_unreported_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trade series with estimates for the years that its country didn't report."""
    from shoal.operators.repairs import kept_rows
    from shoal.operators.series import fill_unreported_years as fill, negligible_years
    from shoal.operators.staging import stage_trade_value as stage

    value = _judged_facts(spark, source_dir, "trade_value")
    return fill(stage(kept_rows(value)), negligible_years(value))


def publish_relations(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh whose seven tables and two staging views can be queried by name in the current database."""
    from shoal.plans.inputs import source_paths
    from shoal.plans.pipeline import refresh
    from shoal.plans.relations import publish_relations as publish

    warehouse = Warehouse(run_dir(spark, "relations"), database=spark.catalog.currentDatabase())
    refresh(spark, source_paths(source_dir), warehouse)
    return publish(spark, warehouse)


# ---------------------------------------------------------------- partners and growth


def _partner_facts(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    from shoal.schemas import PARTNER_COLUMN
    from shoal.sources.files import read_source, source_path
    from shoal.sources.loaders import conform_trade_facts

    return conform_trade_facts(read_source(spark, source_path(source_dir, table)), dimensions=[PARTNER_COLUMN])


def _partner_values(spark: SparkSession, source_dir: str) -> DataFrame:
    from shoal.operators.staging import stage_trade_value as stage
    from shoal.schemas import PARTNER_COLUMN

    return stage(_partner_facts(spark, source_dir, "partner_value"), [PARTNER_COLUMN])


def partner_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each country sold to each partner per year, by value and tonnes."""
    from shoal.operators.partners import partner_flows as flows
    from shoal.operators.staging import stage_trade_quantity as stage
    from shoal.schemas import PARTNER_COLUMN

    quantity = stage(_partner_facts(spark, source_dir, "partner_quantity"), [PARTNER_COLUMN])
    return flows(_partner_values(spark, source_dir), quantity, _tables(spark, source_dir).countries)


def mirror_trade_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports as sellers report them beside imports as buyers do."""
    from shoal.operators.partners import mirror_trade_gaps as gaps

    return gaps(_partner_values(spark, source_dir))


def import_dependence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How concentrated each country's suppliers are, per species group and year."""
    from shoal.operators.partners import import_dependence as dependence

    return dependence(_partner_values(spark, source_dir), _tables(spark, source_dir).commodities)


def import_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each country's supply of a species group came from, traced back through countries that resold it."""
    from shoal.operators.origins import import_origins as origins

    return origins(_partner_values(spark, source_dir), _tables(spark, source_dir).commodities)


def reconciled_trade_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """One best figure for every flow between two countries."""
    from shoal.operators.partners import mirror_trade_gaps as gaps, reconciled_trade_matrix as reconciled
    from shoal.session import stored_once

    return reconciled(stored_once(gaps(_partner_values(spark, source_dir)), "mirrored"))


def export_growth_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's yearly export growth by price, volume, new and dropped commodities."""
    from shoal.operators.growth import export_growth_drivers as drivers

    return drivers(_exports(spark, source_dir).combined())


def export_specialisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revealed comparative advantage per country, commodity name and year."""
    from shoal.operators.growth import export_specialisation as specialisation

    return specialisation(_exports(spark, source_dir).combined())


def exports_by_flag_choice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exporting countries ranked under three choices of status flags."""
    from shoal.operators.growth import exports_by_flag_choice as by_choice

    return by_choice(_exports(spark, source_dir).combined())
