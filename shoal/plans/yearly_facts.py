"""Raw fact tables kept by year, so that a new release replaces only what changed.

Each year (the text of PERIOD, NULL included) of a table has its own folder, and
an index row with the number of its rows and keys and two sums of row hashes. A
new release is read once for its own index. Only years whose index rows differ
are read from the old release, compared key by key, and written anew; the others
stay where they are. The years, the index and the list of changed keys are
published together, as one release of the warehouse.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.revisions import RAW_KEY
from shoal.schemas import FACT_COLUMNS, RAW_FACT_SCHEMA
from shoal.sources.tables import Draft, Release, Warehouse

INDEX_SCHEMA = "PERIOD string, rows long, first decimal(38,0), second decimal(38,0), keys long"
REPORT_SCHEMA = "source string, PERIOD string, added_keys long, revised_keys long, withdrawn_keys long, unchanged_keys long"
CHANGES_SCHEMA = "source string, " + ", ".join(f"{name} string" for name in RAW_KEY) + ", change string"
CHANGES = "fact_changes"

Prints = dict[str | None, tuple]


def _year_name(table: str, period: str | None) -> str:
    return f"{table}@" if period is None else f"{table}@{period}"


def _hashes(columns: list[str]) -> tuple[Column, Column]:
    return F.xxhash64(*columns).cast("decimal(20,0)"), F.xxhash64(F.lit("second"), *columns).cast("decimal(20,0)")


def _any_of(periods: Iterable[str | None]) -> Column:
    periods = list(periods)
    named = F.col("PERIOD").isin([p for p in periods if p is not None])
    return F.coalesce(named, F.lit(None in periods))


def year_prints(facts: DataFrame) -> Prints:
    """Rows and hash sums of each year: equal for equal rows in any order. One small row per year reaches the driver."""
    first, second = _hashes(FACT_COLUMNS)
    sums = facts.groupBy("PERIOD").agg(F.count("*"), F.sum(first).cast("decimal(38,0)"), F.sum(second).cast("decimal(38,0)"))
    return {period: tuple(rest) for period, *rest in sums.collect()}


def read_facts(release: Release, table: str, periods: Iterable[str | None] | None = None) -> DataFrame:
    """The rows of a table kept by year, or those of some years only."""
    if periods is None:
        names = [name for name in release.tables if name.startswith(f"{table}@")]
    else:
        names = [name for name in (_year_name(table, p) for p in periods) if name in release.tables]
    if not names:
        return release.spark.createDataFrame([], RAW_FACT_SCHEMA)
    return release.spark.read.schema(RAW_FACT_SCHEMA).parquet(*[release.folder(name) for name in sorted(names)])


def compared_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each key (flow, reporter, commodity, PERIOD) of two releases with its ``change``:
    added, withdrawn, revised, or NULL if its rows are the same, repeats counted.

    Rows are reduced to hash sums per key before the shuffle.
    """
    first, second = _hashes([c for c in FACT_COLUMNS if c not in RAW_KEY])
    signed = lambda table, sign: table.select(*RAW_KEY, F.lit(sign).alias("sign"), (first * sign).alias("first"), (second * sign).alias("second"))
    sums = signed(old, -1).unionByName(signed(new, 1)).groupBy(*RAW_KEY).agg(
        F.count_if(F.col("sign") < 0).alias("before"), F.count_if(F.col("sign") > 0).alias("now"), F.sum("first").alias("first"), F.sum("second").alias("second")
    )
    same = (F.col("before") == F.col("now")) & (F.col("first") == 0) & (F.col("second") == 0)
    change = F.when(F.col("before") == 0, "added").when(F.col("now") == 0, "withdrawn").when(~same, "revised")
    return sums.select(*RAW_KEY, change.alias("change"))


def _store_years(draft: Draft, table: str, facts: DataFrame, periods: list[str | None]) -> None:
    """Write the rows of ``periods`` in one pass and let each year point to its part."""
    numbers = {period: number for number, period in enumerate(periods)}
    known = [F.lit(x) for period, number in numbers.items() if period is not None for x in (period, number)]
    part = F.lit(numbers.get(None, -1)) if not known else F.coalesce(F.element_at(F.create_map(*known), F.col("PERIOD")), F.lit(numbers.get(None, -1)))
    folder = draft.store_parts(facts.select(*FACT_COLUMNS, part.alias("part")), table, "part")
    for period, number in numbers.items():
        draft.tables[_year_name(table, period)] = f"{folder}/part={number}"


def take_in_release(spark: SparkSession, warehouse: Warehouse, facts: Mapping[str, tuple[str, DataFrame]]) -> DataFrame:
    """Replace the stored years that differ from a new release, and report what changed.

    ``facts`` maps a source's name to its table and all its raw rows. Returns, for
    each source and PERIOD in either release, how many keys were added, revised,
    withdrawn and left unchanged. The changed keys are stored as ``fact_changes``.
    """
    draft = warehouse.draft(spark)
    report: list[tuple] = []
    changes = spark.createDataFrame([], CHANGES_SCHEMA)
    for source, (table, new) in facts.items():
        index = f"{table}_index"
        stored = {r[0]: tuple(r)[1:] for r in draft.read(index).collect()} if index in draft.tables else {}
        prints = year_prints(new)
        changed = sorted((p for p in stored.keys() | prints.keys() if stored.get(p, ())[:3] != prints.get(p)), key=lambda p: p or "")
        keys = {period: known[3] for period, known in stored.items()}
        report += [(source, period, 0, 0, 0, keys[period]) for period in stored if period not in changed]
        if changed:
            rows = new.filter(_any_of(changed))
            compared = draft.kept(compared_keys(read_facts(draft, table, changed), rows), f"{table}_compared")
            of = lambda kind: F.count_if(F.col("change").eqNullSafe(F.lit(kind)))
            for period, *counts in compared.groupBy("PERIOD").agg(of("added"), of("revised"), of("withdrawn"), of(None)).collect():
                report.append((source, period, *counts))
                keys[period] = counts[0] + counts[1] + counts[3]
            changes = changes.unionByName(compared.filter("change IS NOT NULL").select(F.lit(source).alias("source"), "*"))
            for period in changed:
                draft.tables.pop(_year_name(table, period), None)
            if left := [period for period in changed if period in prints]:
                _store_years(draft, table, rows, left)
        draft.store(spark.createDataFrame([(p, *prints[p], keys[p]) for p in prints], INDEX_SCHEMA).coalesce(1), index)
    draft.store(changes, CHANGES)
    draft.publish()
    return spark.createDataFrame(report, REPORT_SCHEMA)
