"""Loading the four source files into the raw tables.

Each load reads one source file, conforms its columns, turns missing-value
tokens into NULL and replaces its raw table. Loads drop no rows: the rows
read are counted during the write and the rows stored are counted from the
stored table, so a difference shows a failed load.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions import null_tokens_to_null
from shoal.schemas import (
    COUNTRY_COLUMNS,
    FACT_COLUMNS,
    FACT_HEADER_MAP,
    NULL_TOKENS,
    RAW_QUANTITY,
    RAW_VALUE,
    REF_COMMODITY,
    REF_COUNTRY,
)
from shoal.sources.files import read_source
from shoal.sources.tables import Draft, Warehouse, stored_rows


@dataclass(frozen=True)
class LoadResult:
    table: str
    path: str
    rows_read: int
    rows_stored: int


class SourceHeaderError(ValueError):
    """A source file lacks columns the load needs; nothing was written."""


def _q(name: str):
    return F.col(f"`{name}`")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source headers to clean names; names not present are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present) if present else df


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in order; a missing one (exact case) raises before any write."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SourceHeaderError(f"source lacks columns {missing}; has {df.columns}")
    return df.select(*[_q(c) for c in columns])


def keep_present_columns(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the wanted columns that exist (exact case), in the wanted order."""
    return df.select(*[_q(c) for c in wanted if c in df.columns])


@dataclass(frozen=True)
class HeaderRule:
    """Which source column fills a target column: one whose header has any of ``marks``."""

    target: str
    marks: tuple[str, ...]
    any_case: bool = False

    def fits(self, header: str) -> bool:
        text = header.lower() if self.any_case else header
        return any(mark in text for mark in self.marks)


#: How the commodity list's columns are recognised.
COMMODITY_RULES = (
    HeaderRule("fao_code", ("Code", "code")),
    HeaderRule("commodity_name_en", ("name",), any_case=True),
    HeaderRule("isscaap_group", ("ISSCAAP", "Group")),
)


def pick_columns_by_header(df: DataFrame, rules: Sequence[HeaderRule]) -> DataFrame:
    """One column for each rule: the first that fits it, else the one in the rule's own position.

    A column may fill several targets. A source with fewer columns than rules
    is an error, whatever its headers are.
    """
    if len(df.columns) < len(rules):
        raise SourceHeaderError(f"source needs at least {len(rules)} columns; has {df.columns}")
    chosen = []
    for rule, fallback in zip(rules, df.columns):
        fitting = [header for header in df.columns if rule.fits(header)]
        chosen.append(_q((fitting or [fallback])[0]).alias(rule.target))
    return df.select(chosen)


def apply_null_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Turn whole-field missing-value tokens into NULL in every text column."""
    tokens = list(tokens)
    return df.select(*[null_tokens_to_null(_q(c), tokens).alias(c) if kind == "string" else _q(c) for c, kind in df.dtypes])


def fact_columns(df: DataFrame, dimensions: Sequence[str] = ()) -> DataFrame:
    """Source fact rows -> the seven text columns and ``dimensions``, missing-value tokens still in place."""
    return require_columns(rename_columns(df, FACT_HEADER_MAP), [*FACT_COLUMNS, *dimensions])


def conform_trade_facts(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS, dimensions: Sequence[str] = ()) -> DataFrame:
    """Source fact rows -> the seven raw text columns and ``dimensions`` with NULL tokens applied."""
    return apply_null_tokens(fact_columns(df, dimensions), tokens)


def conform_commodities(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS, rules: Sequence[HeaderRule] = COMMODITY_RULES) -> DataFrame:
    return apply_null_tokens(pick_columns_by_header(df, rules), tokens)


def conform_countries(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    return apply_null_tokens(keep_present_columns(df, COUNTRY_COLUMNS), tokens)


def store_load(df: DataFrame, draft: Draft, table: str) -> LoadResult:
    """Write a loaded table to a draft release and count its rows there."""
    rows_read = draft.store(df, table)
    path = draft.folder(table)
    return LoadResult(table, path, rows_read, stored_rows(draft.spark, path))


def _store(spark: SparkSession, df: DataFrame, warehouse: Warehouse, table: str) -> LoadResult:
    draft = warehouse.draft(spark)
    result = store_load(df, draft, table)
    draft.publish()
    return result


def load_trade_facts(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    table: str,
    *,
    fmt: str | None = None,
    tokens: Iterable[str] = NULL_TOKENS,
) -> LoadResult:
    """Load a value or quantity file into its raw table, replacing it.

    The header check runs on the schema before any data moves, so a file
    missing one of the seven columns writes nothing.
    """
    conformed = conform_trade_facts(read_source(spark, source, fmt), tokens)
    return _store(spark, conformed, warehouse, table)


def load_trade_value(spark: SparkSession, source: str, warehouse: Warehouse, **kw) -> LoadResult:
    return load_trade_facts(spark, source, warehouse, RAW_VALUE, **kw)


def load_trade_quantity(spark: SparkSession, source: str, warehouse: Warehouse, **kw) -> LoadResult:
    return load_trade_facts(spark, source, warehouse, RAW_QUANTITY, **kw)


def load_commodities(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    *,
    fmt: str | None = None,
    tokens: Iterable[str] = NULL_TOKENS,
) -> LoadResult:
    """Load the commodity code list as fao_code, commodity_name_en, isscaap_group."""
    conformed = conform_commodities(read_source(spark, source, fmt, multi_line=True), tokens)
    return _store(spark, conformed, warehouse, REF_COMMODITY)


def load_countries(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    *,
    fmt: str | None = None,
    tokens: Iterable[str] = NULL_TOKENS,
) -> LoadResult:
    """Load the country code list, keeping those of the five wanted columns present."""
    conformed = conform_countries(read_source(spark, source, fmt, multi_line=True), tokens)
    return _store(spark, conformed, warehouse, REF_COUNTRY)


def load_row_counts(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    """One row per load: table_name, rows_read, rows_stored."""
    rows = [(r.table, int(r.rows_read), int(r.rows_stored)) for r in results]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_stored bigint")
