"""The four trade tables as DataFrames, from source files or a warehouse.

``TradeTables`` holds the raw value and quantity rows and the two loaded code
lists, and derives the staged rows and the combined table from them lazily,
so a question built on it reads only the columns and rows it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.marts import build_price_trends, build_top_exporters, build_trade_combined
from shoal.operators.staging import kept_by_status_and_value, stage_trade_quantity, stage_trade_value
from shoal.schemas import RAW_QUANTITY, RAW_VALUE, REF_COMMODITY, REF_COUNTRY
from shoal.sources.files import read_source, source_path
from shoal.sources.loaders import (
    apply_null_tokens,
    conform_commodities,
    conform_countries,
    fact_columns,
)
from shoal.sources.tables import Release, Warehouse

# Source table names inside a folder of source files.
SOURCE_VALUE = "trade_value"
SOURCE_QUANTITY = "trade_quantity"
SOURCE_COMMODITIES = "commodity_codes"
SOURCE_COUNTRIES = "country_groups"


def source_paths(source_dir: str, fmt: str = "parquet") -> dict[str, str]:
    return {
        name: source_path(source_dir, name, fmt)
        for name in (SOURCE_VALUE, SOURCE_QUANTITY, SOURCE_COMMODITIES, SOURCE_COUNTRIES)
    }


@dataclass
class TradeTables:
    raw_value: DataFrame
    raw_quantity: DataFrame
    commodities: DataFrame
    countries: DataFrame
    flows: tuple[str, ...] | None = None
    years: tuple[int, ...] | None = None
    since: int | None = None
    until: int | None = None
    # The fact rows as the source files hold them, where these are read directly.
    source_value: DataFrame | None = None
    source_quantity: DataFrame | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet") -> "TradeTables":
        """Source files conformed exactly as the loaders would store them."""
        p = source_paths(source_dir, fmt)
        value = fact_columns(read_source(spark, p[SOURCE_VALUE], fmt))
        quantity = fact_columns(read_source(spark, p[SOURCE_QUANTITY], fmt))
        return cls(
            source_value=value,
            source_quantity=quantity,
            raw_value=apply_null_tokens(value),
            raw_quantity=apply_null_tokens(quantity),
            commodities=conform_commodities(read_source(spark, p[SOURCE_COMMODITIES], fmt, multi_line=True)),
            countries=conform_countries(read_source(spark, p[SOURCE_COUNTRIES], fmt, multi_line=True)),
        )

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse: Warehouse) -> "TradeTables":
        """The stored raw tables and lookups of the current release."""
        return cls.from_release(warehouse.release(spark))

    @classmethod
    def from_release(cls, release: Release) -> "TradeTables":
        return cls(
            raw_value=release.read(RAW_VALUE),
            raw_quantity=release.read(RAW_QUANTITY),
            commodities=release.read(REF_COMMODITY),
            countries=release.read(REF_COUNTRY),
        )

    def _memo(self, key, make):
        if key not in self._cache:
            self._cache[key] = make()
        return self._cache[key]

    def restrict(
        self,
        *,
        flows: Sequence[str] | None = None,
        years: Sequence[int] | None = None,
        since: int | None = None,
        until: int | None = None,
    ) -> "TradeTables":
        """The same tables limited to some flow codes and years.

        Value and quantity rows match only on equal flow and year, so
        limiting both staged tables gives exactly the combined rows of those
        flows and years. Applying the limit to the quantity side explicitly
        matters: the optimizer cannot carry a filter on the combined table
        across the join, because it rewrites the NULL-token expressions of
        the key columns, so without it every quantity row would be staged
        and shuffled for a one-year question.
        """
        return replace(
            self,
            flows=tuple(flows) if flows is not None else self.flows,
            years=tuple(years) if years is not None else self.years,
            since=since if since is not None else self.since,
            until=until if until is not None else self.until,
            _cache={},
        )

    def _limit(self, staged: DataFrame) -> DataFrame:
        if self.flows is not None:
            staged = staged.filter(F.col("trade_flow_code").isin(*self.flows))
        if self.years is not None:
            staged = staged.filter(F.col("trade_year").isin(*self.years))
        if self.since is not None:
            staged = staged.filter(F.col("trade_year") >= self.since)
        if self.until is not None:
            staged = staged.filter(F.col("trade_year") <= self.until)
        return staged

    def _to_stage(self, raw: DataFrame, source: DataFrame | None) -> DataFrame:
        """The raw rows without those that staging or the flow limit would drop anyway.

        Source rows are filtered before their missing-value tokens become
        NULL, because only filters on plain columns reach the file scan.
        """
        rows = raw if source is None else source
        rows = rows.filter(kept_by_status_and_value(F.col("STATUS"), F.col("VALUE")))
        if self.flows is not None:
            rows = rows.filter(F.col("TRADE_FLOW_CODE").isin(*self.flows))
        return rows if source is None else apply_null_tokens(rows)

    def staged_value(self) -> DataFrame:
        return self._memo("sv", lambda: self._limit(stage_trade_value(self._to_stage(self.raw_value, self.source_value))))

    def staged_quantity(self) -> DataFrame:
        return self._memo("sq", lambda: self._limit(stage_trade_quantity(self._to_stage(self.raw_quantity, self.source_quantity))))

    def combined(self) -> DataFrame:
        return self._memo(
            "combined",
            lambda: build_trade_combined(
                self.staged_value(),
                self.staged_quantity(),
                self.countries,
                self.commodities,
            ),
        )

    def top_exporters(self) -> DataFrame:
        return self._memo("top", lambda: build_top_exporters(self.combined()))

    def price_trends(self) -> DataFrame:
        return self._memo("trends", lambda: build_price_trends(self.combined()))
