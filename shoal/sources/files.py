"""Opening a source table, whatever its file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.sources.csv import read_csv_text


def source_format(path: str, fmt: str | None = None) -> str:
    if fmt:
        return fmt.lower()
    lower = path.lower().rstrip("/")
    if lower.endswith(".csv") or lower.endswith(".csv.gz") or lower.endswith(".txt"):
        return "csv"
    return "parquet"


def read_source(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Open a source table as text columns.

    CSV files go through the bad-line rule of :func:`read_csv_text`. Parquet
    and other columnar sources are read as they are, with any non-text column
    cast to text so every loader sees the same all-text shape.
    """
    kind = source_format(path, fmt)
    if kind == "csv":
        return read_csv_text(spark, path, multi_line=multi_line)
    df = spark.read.format(kind).load(path)
    casts = [
        F.col(f"`{f.name}`") if f.dataType.typeName() == "string" else F.col(f"`{f.name}`").cast("string").alias(f.name)
        for f in df.schema.fields
    ]
    return df.select(*casts)


def source_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Path of a named source table inside a folder of source files."""
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"
