"""Access to the corpus tables of a source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source_dir: str, name: str, *columns: str) -> DataFrame:
    """The table ``name`` of ``source_dir``, or only the named columns of it."""
    table = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table


def id_fold(key: str, folds: int) -> Column:
    """A stable fold from 0 to ``folds - 1`` of a record id, by the CRC-32 of its text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def input_parts(table: DataFrame, column: str, part_bytes: int) -> int:
    """How many parts of about ``part_bytes`` the whole text column fills (1 at least)."""
    total = table.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return total // part_bytes + 1
