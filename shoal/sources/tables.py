"""Stored tables, published in releases.

A warehouse is a folder. Each write of a table goes to a new folder below it,
and a release says which folder holds each table. Publishing a release adds one
small file to the release log, which is moved into place at once. So readers see
all tables of a release change together, a refresh that stops before that point
changes nothing, and an earlier release can be published again without building
it. A refresh that fails removes the folders it has written, and a rerun starts
over with new ones.

Folders of earlier releases stay. How long they are kept is for the retention
rules of the storage to say. One refresh at a time writes to a warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RELEASE_LOG = "_releases"
#: ``tables`` maps the name of a table to its folder below the warehouse.
RELEASE_SCHEMA = "release long, writer string, tables map<string,string>"


@dataclass(frozen=True)
class Warehouse:
    """A folder holding the raw tables, lookups and marts by name.

    With ``database``, the tables are also SQL tables of that database, which
    point to the folders of the release published last.
    """

    root: str
    database: str | None = None

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def releases(self, spark: SparkSession) -> DataFrame:
        """All published releases: release (from 1), writer and tables."""
        try:
            return spark.read.schema(RELEASE_SCHEMA).parquet(self.path(RELEASE_LOG))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], RELEASE_SCHEMA)

    def release(self, spark: SparkSession, number: int | None = None) -> Release:
        """The tables of one release, of the last one by default; without any release there are none."""
        log = self.releases(spark)
        if number is not None:
            log = log.filter(F.col("release") == number)
        found = log.agg(F.max_by("tables", F.struct("release", "writer")), F.max("release")).first()
        if number is not None and found[1] is None:
            raise LookupError(f"{self.root} has no release {number}")
        return Release(spark, self, found[1] or 0, found[0] or {})

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self.release(spark).read(table)

    def draft(self, spark: SparkSession) -> Draft:
        """The next release, starting from the tables of the last one."""
        last = self.release(spark)
        return Draft(spark, self, last.number, dict(last.tables))

    def store(self, df: DataFrame, table: str) -> DataFrame:
        """Replace one table, as a release of its own, and read it back."""
        draft = self.draft(df.sparkSession)
        draft.store(df, table)
        return draft.publish().read(table)

    def restore(self, spark: SparkSession, number: int) -> Release:
        """Publish the tables of an earlier release again."""
        earlier = self.release(spark, number)
        return Draft(spark, self, self.release(spark).number, dict(earlier.tables), set(earlier.tables)).publish()


@dataclass(frozen=True)
class Release:
    """The tables of a warehouse as they were published together."""

    spark: SparkSession = field(repr=False)
    warehouse: Warehouse
    number: int
    tables: Mapping[str, str]

    def folder(self, table: str) -> str:
        if table not in self.tables:
            raise LookupError(f"{self.warehouse.root} has no table {table}")
        return self.warehouse.path(self.tables[table])

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.folder(table))


@dataclass(frozen=True)
class Draft(Release):
    """A release being written. ``number`` is that of the release before it."""

    written: set[str] = field(default_factory=set)
    #: Folders that this draft has begun to write.
    made: list[str] = field(default_factory=list)

    def _new_folder(self, name: str) -> str:
        folder = f"{name}{uuid.uuid4().hex}"
        self.made.append(self.warehouse.path(folder))
        return folder

    def store(self, df: DataFrame, table: str) -> int:
        """Write ``df`` as the new ``table`` and return its rows, counted during the write."""
        folder = self._new_folder(f"{table}/")
        rows = write_table(df, self.warehouse.path(folder))
        self.tables[table] = folder
        self.written.add(table)
        return rows

    def store_parts(self, df: DataFrame, table: str, column: str) -> str:
        """Write ``df`` in one part for each value of ``column``; returns the folder that holds them.

        No table points to it yet. Spark sizes the files: a large part is split,
        small ones are written by one task.
        """
        folder = self._new_folder(f"{table}/")
        df.hint("rebalance", column).write.partitionBy(column).parquet(self.warehouse.path(folder))
        return folder

    def kept(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` written once and read back, for a step that uses it several times; not a table of the release."""
        folder = self.warehouse.path(self._new_folder(f"_work/{label}-"))
        write_table(df, folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def discard(self) -> None:
        """Remove all that this draft has written. Only for a draft that was not published."""
        while self.made:
            remove_folder(self.spark, self.made.pop())

    def publish(self) -> Release:
        """Make all tables of the draft the current ones, at once."""
        tables = F.create_map(*[F.lit(text) for pair in sorted(self.tables.items()) for text in pair])
        row = self.spark.range(1, numPartitions=1).select(
            F.lit(self.number + 1).cast("long").alias("release"), F.lit(uuid.uuid4().hex).alias("writer"), tables.alias("tables")
        )
        row.write.mode("append").parquet(self.warehouse.path(RELEASE_LOG))
        release = Release(self.spark, self.warehouse, self.number + 1, dict(self.tables))
        if self.warehouse.database:
            for table in sorted(self.written):
                point_sql_table(release, table)
        return release


def point_sql_table(release: Release, table: str) -> None:
    """Let the SQL table ``table`` of the warehouse's database read the folder of a release."""
    spark, folder = release.spark, release.folder(table)
    name = f"`{release.warehouse.database}`.`{table}`"
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == release.read(table).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # the definition only; the folder isn't the table's own
    spark.catalog.createTable(name, path=folder, source="parquet")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder from whatever storage holds it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_table(df: DataFrame, path: str) -> int:
    """Write ``df`` to a new folder; returns its rows, counted during the write."""
    rows = Observation("rows_written")
    df.observe(rows, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(rows.get["rows"])


def overwrite_table(df: DataFrame, path: str, *, partition_by: Sequence[str]) -> None:
    """Replace the partitioned table at ``path`` with ``df``."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def stored_rows(spark: SparkSession, path: str) -> int:
    """Row count of a stored table, read from the table itself."""
    return spark.read.parquet(path).count()


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` for this session."""
    df.createOrReplaceTempView(name)
    return df
