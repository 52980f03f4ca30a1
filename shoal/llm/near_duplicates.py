"""Groups of near-duplicate documents.

Two documents are linked if the sets of their word shingles have a Jaccard
similarity of at least 0.8, and a group is all that links connect. Pairs are
found without comparing all:

1. Each text gets a fast similarity sketch. In every round each shingle drops
   one hash into a random bin, and a bin keeps its earliest, then lowest hash;
   the rounds end when no bin is empty. Small sets fill the sketch too, and
   equal coordinates estimate the similarity with the concentration of
   independent hashing.
2. Texts that agree in all coordinates of a band meet in a bucket.
3. In a bucket, the smallest document is compared with the others, on full
   shingle sets. Most near copies are in one group by then.
4. Buckets that still hold several groups, with all buckets that share a
   document with them, form a family. Members outside the family's largest group
   are compared with all others, through an index of the shingles in a block of
   documents. So no pair of a bucket is left out, and none is written down that
   isn't a link.

Equal texts share a sketch and are compared as one. Sketch, buckets and links
are tables; no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shoal.llm.tables import read_table
from shoal.llm.words import mixed, run_codes, word_codes
from shoal.operators.components import connected_components
from shoal.session import run_dir, stored_once

#: At a similarity of 0.8 a pair shares none of 32 bands of 5 once in 300,000 times.
BANDS = 32
BAND_ROWS = 5
COORDINATES = BANDS * BAND_ROWS
#: Least similarity, in percent.
SIMILAR_PERCENT = 80
#: Documents that are indexed together.
BLOCK_DOCUMENTS = 4096


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted codes of the distinct shingles of ``words`` words, letters A-Z in lower case.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    codes = word_codes(text.lower().split()) if text else np.zeros(0, np.uint64)
    return np.unique(run_codes(codes, min(words, max(len(codes), 1))))


def sketch(items: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """The fast similarity sketch of a non-empty set of codes.

    A coordinate holds the round in its top 16 bits and the hash below.
    """
    found = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    per_step = max(1, 8 * size // len(items))
    for start in range(0, size, per_step):
        rounds = np.arange(start, min(start + per_step, size), dtype=np.uint64)[:, None]
        hashes = mixed(items + rounds * np.uint64(0xA0761D6478BD642F))
        np.minimum.at(found, (hashes % np.uint64(size)).ravel(), (rounds << np.uint64(48) | hashes >> np.uint64(16)).ravel())
        if found.max() >> np.uint64(48) < size:
            return found
    empty = np.flatnonzero(found >> np.uint64(48) >= size).astype(np.uint64)  # a round for each bin that is left
    hashes = mixed(items + (empty[:, None] + np.uint64(size)) * np.uint64(0xA0761D6478BD642F))
    found[empty] = (empty + np.uint64(size)) << np.uint64(48) | hashes.min(axis=1) >> np.uint64(16)
    return found


def sketch_texts(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, text_key (equal for equal word sequences), n_shingles and bands of each row."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts, bands = [], [], []
            for value in batch.column(1):
                text = value.as_py()
                items = shingles(text, words)
                counts.append(len(items))
                keys.append(xxh3_128_digest(b" ".join(text.lower().split())) if len(items) else None)
                if len(items):
                    rows = sketch(items).reshape(BANDS, BAND_ROWS)
                    mark = np.arange(BANDS, dtype=np.uint64)
                    for i in range(BAND_ROWS):
                        mark = mixed(mark + rows[:, i])
                    bands.append(mark.view(np.int64))
                else:
                    bands.append(None)
            columns = [batch.column(0), pa.array(keys, pa.binary()), pa.array(counts, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "bands"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(sketched, "doc_id long, text_key binary, n_shingles long, bands array<long>")


def similar(one: Column | str, other: Column | str) -> Column:
    """Whether two columns of shingle codes (sorted, distinct) reach the similarity."""

    @F.arrow_udf("boolean")
    def compared(ones: pa.Array, others: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(ones, others):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            shared = int((b[at] == a).sum())
            found.append(100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    return compared(one, other)


def shingle_sets(text: Column | str, words: int) -> Column:
    """The sorted codes of a text's shingles, packed."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array((shingles(t.as_py(), words).tobytes() for t in texts), pa.binary())

    return packed(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def links_in_block(asked: pa.Table, indexed: pa.Table) -> pa.Table:
    """Links from documents (id, component, items) to indexed ones of other components, one for each such component."""
    found: list[tuple[int, int]] = []
    if len(asked) and len(indexed):
        ids, components = indexed.column("id").to_numpy(), indexed.column("component").to_numpy()
        sets = [np.frombuffer(i.as_py(), np.uint64) for i in indexed.column("items")]
        sizes = np.array([len(s) for s in sets])
        codes, holders = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(codes, kind="stable")
        codes, holders = codes[order], holders[order]
        for own, component, items in zip(asked.column("id").to_pylist(), asked.column("component").to_pylist(), asked.column("items")):
            items = np.frombuffer(items.as_py(), np.uint64)
            first, last = np.searchsorted(codes, items), np.searchsorted(codes, items, side="right")
            shared = np.bincount(np.concatenate([holders[a:b] for a, b in zip(first.tolist(), last.tolist())]), minlength=len(sets))
            linked = np.flatnonzero((100 * shared >= SIMILAR_PERCENT * (len(items) + sizes - shared)) & (components != component))
            _, one_each = np.unique(components[linked], return_index=True)
            found += [(own, other) for other in ids[linked[one_each]].tolist()]
    columns = list(zip(*found)) or [[], []]
    return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], ["hub", "id"])


def links_in_families(waiting: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components that meet in a bucket of ``waiting`` (bucket, id, component)."""
    least = waiting.groupBy("bucket").agg(F.min("id").alias("least"))
    met = waiting.join(least, "bucket").select("id", "least").distinct()
    # A document is tied to one of its buckets' least documents, and those to one another.
    roots = met.groupBy("id").agg(F.min("least").alias("root"))
    ties = roots.select("id", "root").union(met.join(roots, "id").select("least", "root").distinct())
    families = connected_components(ties, "id", "root").select(F.col("node").alias("id"), F.col("component").alias("family"))
    members = waiting.select("id", "component").distinct().join(families, "id")
    bins = members.count() // BLOCK_DOCUMENTS + 1
    members = members.withColumn("bin", F.pmod(F.xxhash64("family"), F.lit(bins)))
    sizes = members.groupBy("family", "component").count().groupBy("family").agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    blocks = members.groupBy("bin").agg((F.floor(F.count("*") / BLOCK_DOCUMENTS) + 1).alias("blocks"))
    members = members.join(sizes, "family").join(blocks, "bin").join(sets, "id").withColumn("own_block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    again = [F.col(c).alias(c) for c in ("bin", "id", "component", "items")]  # new columns, not those of the other side
    asked = members.filter("component != largest").select(*again, F.col("own_block").alias("asked"), every.alias("indexed"))
    indexed = members.select("bin", every.alias("asked"), F.col("own_block").alias("indexed"), "id", "component", "items")
    keys = ["bin", "asked", "indexed"]
    return asked.groupBy(*keys).cogroup(indexed.groupBy(*keys)).applyInArrow(links_in_block, "hub long, id long")


def group_near_duplicates(documents: DataFrame, words: int = 5) -> DataFrame:
    """Group documents (doc_id, text) whose shingles of ``words`` words are similar.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (doc_id is component_id), one row for each row of ``documents``.
    Texts without words are alone in their group. Rows that share a doc_id count
    as one document; a null doc_id belongs to the group of its text.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near-duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(sketch_texts(documents, words), "sketches")
    texts = sketches.filter("text_key IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    firsts = sketches.join(texts.withColumnRenamed("first_id", "doc_id"), ["text_key", "doc_id"], "left_semi")
    members = firsts.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least != most")
    buckets = stored(members.join(shared.select("bucket"), "bucket", "left_semi").distinct(), "buckets")
    chosen = documents.join(buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = stored(chosen.select(F.col("doc_id").alias("id"), shingle_sets("text", words).alias("items")), "sets")

    pairs = buckets.join(shared.select("bucket", F.col("least").alias("hub")), "bucket").filter("hub < id").select("hub", "id").distinct()
    compared = pairs.join(sets, "id").join(sets.select(F.col("id").alias("hub"), F.col("items").alias("hub_items")), "hub")
    links = stored(compared.filter(similar("items", "hub_items")).select("hub", "id"), "links")
    groups = connected_components(links, "hub", "id").withColumnRenamed("node", "id")
    left = buckets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    left = left.join(shared.select("bucket", F.col("least").alias("id")), ["bucket", "id"], "left_anti")
    several = left.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last")).filter("first != last")
    waiting = stored(left.join(several.select("bucket"), "bucket", "left_semi"), "waiting")
    links = links.union(stored(links_in_families(waiting, sets), "family-links"))
    groups = connected_components(links, "hub", "id").withColumnRenamed("node", "first_id")

    placed = sketches.drop("bands").join(texts, "text_key", "left").join(groups, "first_id", "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return placed.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents by shingles of four words."""
    return group_near_duplicates(read_table(spark, source_dir, "documents", "doc_id", "text"), words=4)


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Every row is a document of its own, also if others share its doc_id or if it
    has none (it then comes after all others). So of repeated rows one stays, and
    different texts under one doc_id all stay. Texts without words have no near
    duplicates. All columns stay as they are.
    """
    numbered = stored_once(documents.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("document")), "numbered-documents")
    groups = group_near_duplicates(numbered.select(F.col("number").alias("doc_id"), "document.text"))
    members = numbered.select("number", F.col("document.doc_id").alias("id")).join(groups.withColumnRenamed("doc_id", "number"), "number")
    firsts = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "number"))["number"].alias("number"))
    return numbered.join(firsts, "number", "left_semi").select("document.*")
