"""Rendezvous hashing of record keys over weighted shards.

Every shard draws a score for a key from a hash of both, and the highest score
wins. A key's shard thus depends on the key and the set of shards alone: a new
shard takes over only the keys on which it outbids all others, and no record
moves between old shards. With weights w the score is -w / ln(u), u uniform in
(0, 1), which gives each shard keys in proportion to its weight.

Only column expressions are used. A null key is a key like any other; repeated
keys share a shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.llm.tables import read_table

SHARDS = 16


def shard_of(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a record key; shard i has the weight ``weights[i]``."""
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a positive weight")
    bids = []
    for shard, weight in enumerate(weights):
        drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (drawn + 0.5) / float(1 << 53)
        bids.append(F.struct((-weight / F.ln(uniform)).alias("bid"), F.lit(-shard).alias("minus_shard")))
    return -(F.greatest(*bids)["minus_shard"] if len(bids) > 1 else F.lit(0))


def with_slots(placed: DataFrame, shard: str, order: Sequence[str]) -> DataFrame:
    """Number the rows of each shard without gaps from 0, as column ``slot``.

    A shard is numbered in blocks, so that no task sorts a whole shard; the
    block counts, a few for each shard and task, give each block its first
    number. Rows that agree in all columns of ``order`` are interchangeable.
    """
    spark = placed.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    counts = placed.groupBy(shard, "_block").count()
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(shard, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(shard, "_block").orderBy(*order)
    numbered = placed.withColumn("_rank", F.row_number().over(within))
    return (
        numbered.join(firsts, [shard, "_block"])
        .withColumn("slot", F.col("_first") + F.col("_rank") - 1)
        .drop("_block", "_first", "_rank")
    )


def shard_documents(spark: SparkSession, source_dir: str, shards: int = SHARDS) -> DataFrame:
    """Place every document in one of ``shards`` equal shards by its doc_id.

    Returns doc_id, size (UTF-8 bytes of the text and 1), text_crc32, law
    (``key``: the id and the number of shards decide), shard, slot, and
    grown_shard, the document's place if there were one more shard. A null
    text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    placed = read_table(spark, source_dir, "documents", "doc_id", "text").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of("doc_id", [1.0] * shards).alias("shard"),
        shard_of("doc_id", [1.0] * (shards + 1)).alias("grown_shard"),
    )
    numbered = with_slots(placed, "shard", ["doc_id", "size", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
