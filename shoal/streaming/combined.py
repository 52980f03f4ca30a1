"""Keeping the combined table and export totals current as fact rows stream in.

A value row may arrive before or after its quantity rows, so an append-only
stream-to-stream join cannot produce the final table: a value row first
written without quantity would have to be withdrawn once its quantity
arrives. Instead each micro-batch:

1. stages its value and quantity rows and stores them under a folder named
   by the batch id (a retried batch overwrites its own folder, so it lands
   once), laid out by trade year and a hash bucket of the natural key;
2. recomputes the combined rows of the (year, bucket) cells the batch
   touched, from every staged row of those cells (a partition-pruned read),
   and replaces just those cells of the combined table;
3. recomputes the export totals of the years touched and replaces those
   years of the totals table;
4. after every ``merge_every`` batches, merges the folders of the batches before
   it into one. Readers of the combined table don't see that: its cells are
   replaced only by steps 2 and 3.

The state lives in ordinary tables under the shared folder and the stream's
progress in its checkpoint, so a stopped job resumes with the next batch and
the final tables equal a batch build over all rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoal.operators.marts import describe_facts, match_facts
from shoal.operators.marts import export_totals_by_country_year as export_totals
from shoal.operators.staging import stage_trade_quantity, stage_trade_value
from shoal.schemas import COMBINED_COLUMNS, COMBINED_SCHEMA, NATURAL_KEY
from shoal.sources.tables import overwrite_partitions, remove_folder
from shoal.streaming.ingest import read_fact_stream

BUCKET = "key_bucket"
YEAR = "trade_year"
ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
YEARS_SPANNED = 50  # about the number of distinct years the tables hold


def default_buckets(spark: SparkSession) -> int:
    """Key buckets per year: enough that (year, bucket) cells number about the
    shuffle partitions, so a batch touching a few years still spreads its work."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // YEARS_SPANNED)

_FACT_COLUMNS = [
    "source",
    *NATURAL_KEY,
    "data_quality_flag",
    "value_usd_thousands",
    "quantity_tonnes",
]


def _tagged(staged: DataFrame, source: str) -> DataFrame:
    cols = set(staged.columns)
    return staged.select(
        F.lit(source).alias("source"),
        *NATURAL_KEY,
        "data_quality_flag",
        *[(F.col(c) if c in cols else F.lit(None).cast("double")).alias(c) for c in ("value_usd_thousands", "quantity_tonnes")],
    )


def key_bucket(buckets: int) -> F.Column:
    """Hash bucket of the natural key; rows that can match share a bucket."""
    return F.pmod(F.xxhash64(*NATURAL_KEY), F.lit(buckets)).cast("int")


@contextmanager
def joined_where_dealt(spark: SparkSession) -> Iterator[None]:
    """Let joins use tables as they are dealt, also if that is by some of the join's columns only."""
    before = spark.conf.get(ALL_KEYS)
    spark.conf.set(ALL_KEYS, "false")
    try:
        yield
    finally:
        spark.conf.set(ALL_KEYS, before)


_STAGED_FIELDS = [
    T.StructField(name, {YEAR: T.LongType()}.get(name, T.DoubleType() if name.startswith(("value_", "quantity_")) else T.StringType()))
    for name in _FACT_COLUMNS
]


def _read_if_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass
class CombinedStreamPaths:
    root: str

    @property
    def staged(self) -> str:
        return f"{self.root}/staged_facts"

    @property
    def merged(self) -> str:
        return f"{self.root}/merged_facts"

    @property
    def merges(self) -> str:
        return f"{self.root}/merges"

    @property
    def combined(self) -> str:
        return f"{self.root}/mart_trade_combined"

    @property
    def totals(self) -> str:
        return f"{self.root}/export_totals"

    @property
    def settings(self) -> str:
        return f"{self.root}/settings"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


class CombinedStream:
    """Streams value and quantity files into the combined table and export totals."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        countries: DataFrame,
        commodities: DataFrame,
        *,
        buckets: int | None = None,
        merge_every: int = 50,
    ):
        self.spark = spark
        self.paths = CombinedStreamPaths(root.rstrip("/"))
        self.countries = countries
        self.commodities = commodities
        self.merge_every = merge_every
        self._made: dict[str, int] = {}  # folders that this object has written, with the last batch in each
        self.buckets = self._settled_buckets(buckets or default_buckets(spark))

    def _settled_buckets(self, wanted: int) -> int:
        """The bucket count of this stream's first start, so that late rows still meet
        those staged before, whatever the session's settings are by then."""
        stored = _read_if_stored(self.spark, self.paths.settings, "buckets int")
        settled = stored and stored.first()
        if settled:
            return settled["buckets"]
        # The folder may be there without a row, if the first start was stopped here.
        self.spark.createDataFrame([(wanted,)], "buckets int").coalesce(1).write.mode("append").parquet(self.paths.settings)
        return wanted

    def facts_stream(self, value_source: str, quantity_source: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
        value = _tagged(stage_trade_value(read_fact_stream(self.spark, value_source, fmt, max_files_per_trigger)), "value")
        qty = _tagged(
            stage_trade_quantity(read_fact_stream(self.spark, quantity_source, fmt, max_files_per_trigger)), "quantity"
        )
        return value.unionByName(qty).withColumn(BUCKET, key_bucket(self.buckets))

    def _last_merge(self) -> tuple[int, str | None]:
        """The last batch whose rows were merged, and the folder that holds all merged rows."""
        records = _read_if_stored(self.spark, self.paths.merges, "upto long, folder string")
        last = records and records.agg(F.max(F.struct("upto", "folder")).alias("last")).first()["last"]
        return (last["upto"], last["folder"]) if last else (-1, None)

    def staged_facts(self) -> DataFrame:
        """All staged rows with their batch_id, each once; merged ones have batch_id -1."""
        upto, folder = self._last_merge()
        layout = T.StructType([*_STAGED_FIELDS, T.StructField(BUCKET, T.IntegerType())])
        numbered = T.StructType([*layout, T.StructField("batch_id", T.LongType())])
        pieces = _read_if_stored(self.spark, self.paths.staged, numbered)
        if pieces is None:
            pieces = self.spark.createDataFrame([], numbered)
        # Pieces that were merged may still be there.
        pieces = pieces.filter(F.col("batch_id") > upto)
        if folder is None:
            return pieces
        return pieces.unionByName(self.spark.read.schema(layout).parquet(folder).withColumn("batch_id", F.lit(-1).cast("long")))

    def merge_pieces(self, upto: int | None = None) -> None:
        """Merge the stored rows of all batches up to ``upto`` into one folder.

        By default all but the last batch are merged, as that one may be retried.
        The merged rows count from the moment that a small record of them is
        stored; a merge that stops before is started anew by the next. Pieces that
        this object has written are then removed; those of an earlier run are no
        longer read, and left to the storage's retention rules.
        """
        facts = self.staged_facts()
        if upto is None:
            upto = (facts.agg(F.max("batch_id")).first()[0] or 0) - 1
        if upto <= self._last_merge()[0]:
            return
        name = uuid.uuid4().hex
        folder, record = f"{self.paths.merged}/{name}", f"{self.paths.merges}/merge={name}"
        rows = facts.filter(F.col("batch_id") <= upto).drop("batch_id")
        rows.repartition(YEAR, BUCKET).write.partitionBy(YEAR, BUCKET).parquet(folder)
        self.spark.createDataFrame([(upto, folder)], "upto long, folder string").coalesce(1).write.parquet(record)
        for path in [path for path, last in self._made.items() if last <= upto]:
            remove_folder(self.spark, path)
            del self._made[path]
        self._made |= {folder: upto, record: upto}

    def _staged_cells(self, cells: DataFrame, years: set[int | None], buckets: set[int]) -> DataFrame:
        """All staged rows of the cells; the plain filters let the scan skip other folders."""
        staged = self.staged_facts()
        in_years = F.col(YEAR).isin([y for y in years if y is not None])
        staged = staged.filter((in_years | F.col(YEAR).isNull()) if None in years else in_years).filter(F.col(BUCKET).isin(list(buckets)))
        return staged.join(F.broadcast(cells), [staged[YEAR].eqNullSafe(cells["_y"]), staged[BUCKET] == cells["_b"]], "left_semi")

    def combined_by_cell(self, staged: DataFrame) -> DataFrame:
        """The combined rows, and their bucket, of whole cells of staged rows.

        Rows that match share a cell. Both sides of the join are dealt by cell;
        with ``joined_where_dealt``, neither it nor the write shuffles them again.
        """
        key = [YEAR, BUCKET, "trade_flow_code", "commodity_fao_code", "country_un_code"]
        value = staged.filter(F.col("source") == "value").select(*key, "data_quality_flag", "value_usd_thousands")
        quantity = staged.filter(F.col("source") == "quantity").select(*key, "quantity_tonnes")
        facts = match_facts(value.repartition(YEAR, BUCKET), quantity.repartition(YEAR, BUCKET), key)
        return describe_facts(facts, self.countries, self.commodities, keep=[BUCKET])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch_path = f"{self.paths.staged}/batch_id={batch_id}"
        # Cluster by cell first so each cell is written as one file, not one per task.
        (
            batch.select(*_FACT_COLUMNS, BUCKET)
            .repartition(YEAR, BUCKET)
            .write.mode("overwrite")
            .partitionBy(YEAR, BUCKET)
            .parquet(batch_path)
        )
        self._made[batch_path] = batch_id
        if batch_id - self._last_merge()[0] > self.merge_every:
            self.merge_pieces(batch_id - 1)
        written = spark.read.parquet(batch_path)
        # At most (years x buckets) cells: a small, bounded list.
        cells = [
            (None if r[0] is None else int(r[0]), int(r[1]))
            for r in written.select(F.col(YEAR).cast("long"), F.col(BUCKET).cast("int")).distinct().collect()
        ]
        if not cells:
            return
        cells_df = spark.createDataFrame(cells, "_y bigint, _b int")
        rows = self._staged_cells(cells_df, {y for y, _ in cells}, {b for _, b in cells})
        with joined_where_dealt(spark):
            overwrite_partitions(self.combined_by_cell(rows), self.paths.combined, [YEAR, BUCKET])

        years = sorted({y for y, _ in cells}, key=lambda y: (y is not None, y))
        known = [y for y in years if y is not None]
        cond = F.col(YEAR).isin(*known) if known else F.lit(False)
        if None in years:
            cond = cond | F.col(YEAR).isNull()
        touched = read_stream_combined(spark, self.paths.combined).filter(cond)
        overwrite_partitions(export_totals(touched).repartition(YEAR), self.paths.totals, [YEAR])

    def start(self, value_source: str, quantity_source: str, *, fmt: str = "parquet",
              max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        stream = self.facts_stream(value_source, quantity_source, fmt, max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.paths.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def read_stream_combined(spark: SparkSession, path: str) -> DataFrame:
    """The combined table kept by :class:`CombinedStream`, in its declared columns."""
    schema = T.StructType(COMBINED_SCHEMA.fields + [T.StructField(BUCKET, T.IntegerType())])
    return spark.read.schema(schema).parquet(path).select(*COMBINED_COLUMNS)


def read_stream_totals(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(
        "country_name",
        F.col(YEAR).cast("long").alias(YEAR),
        "value_usd",
        "record_count",
        "quantity_tonnes",
    )
