"""Reading headed text CSV files with every column kept as text.

The source files are UTF-8 CSV with a header. Every field is read as text so
codes keep their leading zeros. A line with more fields than the header is a
bad line and is skipped; a line with fewer fields is kept and padded with NULL.

Spark's CSV modes do not give that rule directly (``DROPMALFORMED`` also drops
short lines, ``PERMISSIVE`` keeps long lines truncated). So the file is read
with the header's columns plus one overflow column and a corrupt-record
column. A line with one extra field fits that schema exactly; all others are
marked as corrupt and come with their text. Of these, a line with fewer commas
than the header has columns can't be too long. The few others (commas within
quotes, or several extra fields) are parsed once more with a marker as their
last field: the marker shows up within the overflow column only if the line
isn't too long. This needs CSV column pruning off, or a narrower projection
changes which lines count as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OVERFLOW_COLUMN = "_shoal_overflow"
CORRUPT_COLUMN = "_shoal_corrupt_record"
#: A field that no source file holds.
END_MARKER = "\u0001end"


def read_csv_header(spark: SparkSession, path: str, encoding: str = "UTF-8") -> list[str]:
    """Column names from the header line of a CSV file or folder."""
    return spark.read.csv(path, header=True, inferSchema=False, encoding=encoding, escape='"').columns


def has_at_most(line: Column, fields: int) -> Column:
    """Whether a CSV line has at most so many fields."""
    names = [f"f{i}" for i in range(fields + 1)]
    marked = F.from_csv(F.concat(line, F.lit("," + END_MARKER)), ", ".join(f"{n} string" for n in names), {"escape": '"'})
    ends_within = F.array_contains(F.array(*[F.coalesce(marked[n], F.lit("")) for n in names]), END_MARKER)
    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    return F.when(commas < fields, True).otherwise(ends_within)


def read_csv_text(
    spark: SparkSession,
    path: str,
    *,
    skip_bad_lines: bool = True,
    multi_line: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read a headed CSV with every column as nullable text.

    ``skip_bad_lines`` drops lines with too many fields and keeps short ones
    padded with NULL. ``multi_line`` allows quoted newlines inside a field; it
    stops a file from being split across tasks, so use it for small code lists
    and only where needed for the large fact files.
    """
    header = read_csv_header(spark, path, encoding)
    if not skip_bad_lines:
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("encoding", encoding)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .csv(path)
        )

    # The overflow rule depends on every column being parsed.
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in header]
        + [
            T.StructField(OVERFLOW_COLUMN, T.StringType(), True),
            T.StructField(CORRUPT_COLUMN, T.StringType(), True),
        ]
    )
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .csv(path)
    )
    corrupt = F.col(CORRUPT_COLUMN)
    good = raw.filter(F.col(OVERFLOW_COLUMN).isNull() & corrupt.isNotNull() & has_at_most(corrupt, len(header)))
    return good.select(*[F.col(f"`{c}`") for c in header])
