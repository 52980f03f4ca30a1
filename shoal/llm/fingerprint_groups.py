"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint has 64 bits, in eight bytes. Two fingerprints that differ in at
most two bits share at least six bytes at the same positions. Pairs are found
by that count:

1. An inverted index lists the fingerprints by the bytes at their positions. One
   byte would list a 256th of all fingerprints, so an entry takes four. Of the
   four byte pairs of a fingerprint, two bits can spoil two at most, so each
   linked pair shares one of the six entries made of two byte pairs.
2. Within an entry, the shared positional bytes of a pair are tallied. Only
   pairs with six or more go on, and their differing bits are counted.
3. An entry that is too long for that is split by two more positional bytes.
   A linked pair still shares one of those parts, and no part can hold more than
   the 65,536 values of the bytes left.

Equal fingerprints are one entry of the index, however many documents have
them. A task writes no pairs but those that tie its fingerprints together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoal.llm.tables import read_table
from shoal.operators.components import connected_components
from shoal.session import run_dir

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Bits in which linked fingerprints may differ, and the bytes they share at least.
MOST_BITS = 2
LEAST_BYTES = 8 - MOST_BITS
#: Fingerprints of an index entry that are tallied together; longer entries are split.
ENTRY_LENGTH = 2048
#: Hashes whose bits are counted at once.
COUNTED_HASHES = 1 << 14


def simhash_of(text: bytes | None) -> int:
    """The fingerprint of a text, as an unsigned number.

    Its words are runs of anything but ASCII white space, with A-Z in lower
    case. A text of fewer words than a shingle is one shingle; a text without
    words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)  # one past the last word's space
    size = min(SHINGLE_WORDS, len(words))
    spans = zip(starts[:-size].tolist(), (starts[size:] - 1).tolist())
    hashes = np.fromiter((xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans), "<u8", len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_HASHES):
        part = hashes[at : at + COUNTED_HASHES]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column | str) -> Column:
    """The fingerprint of a text column, its 64 bits in a long."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash_of(t.as_py()) for t in texts], np.uint64).view(np.int64))

    return hashed((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _mask(positions: tuple[int, ...]) -> int:
    return int(np.array([sum(0xFF << 8 * p for p in positions)], np.uint64).view(np.int64)[0])


#: Byte positions of the six entries of a fingerprint.
ENTRY_BYTES = tuple((2 * a, 2 * a + 1, 2 * b, 2 * b + 1) for a, b in combinations(range(4), 2))


def index_entries(fingerprints: DataFrame) -> DataFrame:
    """The index over ``fingerprints`` (fingerprint, id): positions, bytes, fingerprint, id.

    Entries with one fingerprint are left out, longer ones than ENTRY_LENGTH split.
    """

    def listed(table: DataFrame, choices: Column) -> DataFrame:
        masks = table.withColumn("positions", F.explode(choices))
        return masks.select("positions", F.col("fingerprint").bitwiseAND(F.col("positions")).alias("bytes"), "fingerprint", "id")

    entries = listed(fingerprints, F.array(*[F.lit(_mask(p)) for p in ENTRY_BYTES]))
    lengths = entries.groupBy("positions", "bytes").agg(F.count("*").alias("length")).filter("length > 1")
    sized = entries.join(lengths, ["positions", "bytes"])
    further = F.create_map(*[
        F.lit(part)
        for own in ENTRY_BYTES
        for part in (_mask(own), [_mask((*own, *more)) for more in combinations(sorted(set(range(8)) - set(own)), 2)])
    ])
    split = listed(sized.filter(F.col("length") > ENTRY_LENGTH).select("fingerprint", "id", F.col("positions").alias("own")), further[F.col("own")])
    return sized.filter(F.col("length") <= ENTRY_LENGTH).drop("length").union(split.distinct())


def ties(fingerprints: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of one index entry that are linked there.

    A fingerprint that has been reached is compared with those that haven't.
    """
    left = np.arange(1, len(fingerprints))
    reached = [0]
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
            continue
        one = reached.pop()
        differing = fingerprints[left] ^ fingerprints[one]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        linked = np.flatnonzero(shared >= LEAST_BYTES)
        linked = linked[np.bitwise_count(differing[linked].view(np.uint64)) <= MOST_BITS]
        if len(linked):
            found = left[linked].tolist()
            reached += found
            left = np.delete(left, linked)
            yield from ((int(ids[one]), int(ids[other])) for other in found)


def links_in_entries(entries: DataFrame) -> DataFrame:
    """Links (hub, id) between the fingerprints that share an index entry."""
    kind = pa.schema([("hub", pa.int64()), ("id", pa.int64())])

    def tied(whole: pa.Table) -> pa.RecordBatch:
        positions, content, prints, ids = (whole.column(i).to_numpy() for i in range(4))
        new = np.flatnonzero((positions[1:] != positions[:-1]) | (content[1:] != content[:-1])) + 1
        edges = [0, *new.tolist(), len(ids)]
        found = [link for a, b in zip(edges, edges[1:]) for link in ties(prints[a:b], ids[a:b])]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 2, schema=kind)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # rows of the entry that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            positions, content = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            others = np.flatnonzero((positions != positions[-1]) | (content != content[-1]))
            last = int(others[-1]) + 1 if len(others) else 0
            before = waiting[-1] if waiting else None
            if before is not None and (last or before.column(0)[-1] != batch.column(0)[0] or before.column(1)[-1] != batch.column(1)[0]):
                yield tied(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            elif last:
                yield tied(pa.Table.from_batches([batch.slice(0, last)]))
            waiting.append(batch.slice(last))
        if waiting:
            yield tied(pa.Table.from_batches(waiting))

    keys = ["positions", "bytes"]
    return entries.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compared, "hub long, id long")


def group_by_fingerprint(documents: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (a long) and component_id, the smallest doc_id
    of the group, one row for each row of ``documents``. Null texts and texts
    without words have fingerprint 0 and are linked like any other. A null doc_id
    belongs to the group of its fingerprint. An empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "fingerprint-groups")
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), simhash("text").alias("fingerprint")).write.parquet(f"{folder}/fingerprints")
    hashed = spark.read.parquet(f"{folder}/fingerprints")
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    links_in_entries(index_entries(distinct.filter("id IS NOT NULL"))).distinct().write.parquet(f"{folder}/links")
    groups = connected_components(spark.read.parquet(f"{folder}/links"), "hub", "id").withColumnRenamed("node", "id")
    placed = distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return hashed.join(placed, "fingerprint").select("doc_id", "fingerprint", "component_id")


def grouped_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The groups of all documents; fingerprints as 16 hexadecimal digits."""
    groups = group_by_fingerprint(read_table(spark, source_dir, "documents", "doc_id", "text"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
