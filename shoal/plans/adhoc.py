"""Ad-hoc analyst SQL over the stored marts, and chart series from results."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoal.sources.tables import publish_view

DEFAULT_ROWS = 100
MAX_ROWS = 500
CHART_ROWS = 20


def bounded_result(df: DataFrame, n: int = DEFAULT_ROWS) -> DataFrame:
    """At most ``n`` rows, and never more than 500."""
    return df.limit(max(0, min(int(n), MAX_ROWS)))


def publish_marts(marts: dict[str, DataFrame]) -> None:
    """Expose each mart to SQL under its name."""
    for name, df in marts.items():
        publish_view(df, name)


def adhoc_sql(spark: SparkSession, sql: str, n: int = DEFAULT_ROWS) -> DataFrame:
    """Run a read-only query and return at most ``n`` rows (500 at most).

    The text is wrapped as a subquery, so Spark's own parser rejects
    anything but a query (an INSERT, a DDL statement, a second statement)
    before it can run; a query with a WITH clause still works. This guards
    against accidents, not against a hostile caller.
    """
    text = sql.strip().rstrip(";").strip()
    if not text:
        raise ValueError("empty query")
    if ";" in re.sub(r"'(?:[^']|'')*'", "", text):
        raise ValueError("one query only")
    return bounded_result(spark.sql(f"SELECT * FROM (\n{text}\n) AS adhoc_query"), n)


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def chart_series(df: DataFrame, x: str | None = None, y: str | None = None, n: int = CHART_ROWS) -> DataFrame | None:
    """The first ``n`` rows of one text column and one numeric column, for a chart.

    By default the first text column and the first numeric column are used;
    without one of each there is no series and the result is None. Rows are
    not aggregated, and their order is the input's.
    """
    fields = df.schema.fields
    if x is None:
        x = next((f.name for f in fields if isinstance(f.dataType, T.StringType)), None)
    if y is None:
        y = next((f.name for f in fields if isinstance(f.dataType, _NUMERIC)), None)
    if x is None or y is None:
        return None
    return df.select(x, y).limit(n)
