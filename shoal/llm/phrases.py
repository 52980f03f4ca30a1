"""Phrases whose words stand together more often than their own frequency explains.

All runs of up to three words are counted without writing them down:

1. A task reads a group of documents and turns each word into a number. Prefix
   sums of a polynomial over these numbers give the Rabin-Karp fingerprint of any
   run with two subtractions and two products, for all runs at once in numpy.
   The task adds up equal fingerprints and keeps the document of one occurrence.
2. Fingerprints meet in buckets, by their value. There the counts of all groups
   are added, and only frequent ones are kept.
3. The documents that these point to are read again, and the run with the
   fingerprint is looked up in their text. So only frequent phrases ever become text.

A second, shorter hash travels with a fingerprint. Different phrases that share
a fingerprint differ in it, are counted apart, and are told apart in the text.

Counts are kept for each language. Texts are split into pieces at punctuation
and line ends, and no phrase reaches across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.llm.tables import input_parts, read_table
from shoal.llm.words import mixed, word_codes
from shoal.session import run_dir

MAX_WORDS = 3
LEAST_COUNT = 10
#: A phrase goes if a longer one around it has so many percent of its occurrences.
COVERED_PERCENT = 50
PHRASES_OF_A_LANGUAGE = 2000
#: Parts of a language that are ranked by themselves first.
RANKED_PARTS = 128
UNKNOWN_LANGUAGE = "und"
SCORE_UNIT = 1_000_000
#: Text bytes that a task counts together, and that share a bucket.
GROUP_BYTES = 6 << 20
BUCKET_BYTES = 8 << 20
#: Odd bases of the two polynomials.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

#: No byte of UTF-8 text; it stands where a piece ends.
END = b"\xff"
_ENDS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(_ENDS + bytes(range(65, 91)), END * len(_ENDS) + bytes(range(97, 123)))


def words_and_ends(text: bytes) -> list[bytes]:
    """The words of a text, A-Z in lower case, with END after each piece."""
    return [*text.translate(_PLAIN).replace(END, b" " + END + b" ").split(), END]


class Runs:
    """Fingerprints of all word runs of some texts that don't reach across an END."""

    def __init__(self, words: list[bytes], bits: int = 64) -> None:
        codes = word_codes(words)
        self.ends_before = np.cumsum([0, *(word == END for word in words)])
        self.sums = []
        for base, values in zip(BASES, (codes, mixed(codes))):
            powers = np.multiply.accumulate(np.full(len(codes), base, np.uint64))
            inverse = np.multiply.accumulate(np.full(len(codes), pow(base, -1, 1 << 64), np.uint64))
            self.sums.append((powers, np.append(np.uint64(0), np.cumsum(values * inverse))))
        self.unused = np.uint64(64 - bits)

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, fingerprint and second hash of each run of ``length`` words."""
        starts = np.flatnonzero(self.ends_before[length:] == self.ends_before[:-length])
        first, second = (mixed((sums[starts + length] - sums[starts]) * powers[starts + length - 1]) for powers, sums in self.sums)
        return starts, first >> self.unused << self.unused, (second >> np.uint64(48)).astype(np.uint16)


COUNTED = {"prints": np.uint64, "checks": np.uint16, "documents": np.uint32, "counts": np.uint32}


def count_group(texts: list[tuple[int, bytes]], buckets: int, bits: int) -> Iterator[dict]:
    """For each bucket, the distinct runs of some texts (document code, text), packed, and how many words these have."""
    tokens: list[bytes] = []
    sizes = []
    for _, text in texts:
        words = words_and_ends(text)
        tokens += words
        sizes.append(len(words))
    runs, owners = Runs(tokens, bits), np.repeat(np.array([code for code, _ in texts], np.uint32), sizes)
    found = [runs.of_length(n) for n in range(1, MAX_WORDS + 1) if n <= len(tokens)]
    single = np.repeat([True, False], [len(found[0][0]), sum(len(starts) for starts, *_ in found[1:])])
    starts, prints, checks = map(np.concatenate, zip(*found))
    if not len(starts):
        return
    order = np.argsort(prints)
    prints, checks, single = prints[order], checks[order], single[order]
    new = np.flatnonzero(np.append(True, (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])))
    counts = np.diff(np.append(new, len(prints)))
    words = np.add.reduceat(single, new, dtype=np.int64)
    columns = {"prints": prints[new], "checks": checks[new], "documents": owners[starts[order[new]]], "counts": counts}
    bucket = (columns["prints"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    edges = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
    for a, b in zip(edges.tolist(), edges[1:].tolist()):
        yield {"bucket": int(bucket[a]), "words": int(words[a:b].sum()), **{k: columns[k][a:b].astype(kind).tobytes() for k, kind in COUNTED.items()}}


FREQUENT = "language string, print long, check int, document long, count long"


def frequent_runs(texts: DataFrame, least: int, bits: int = 64) -> DataFrame:
    """The runs that occur at least ``least`` times in a language of ``texts`` (language, document, text).

    One row for each with its fingerprint, second hash, count and a document
    that holds it; and rows without a fingerprint whose counts add up to the
    number of words in the language.
    """
    buckets = input_parts(texts, "text", BUCKET_BYTES)
    packed = pa.schema([("language", pa.string()), ("bucket", pa.int64()), ("words", pa.int64()), *((k, pa.binary()) for k in COUNTED)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[str, list[tuple[int, bytes]]] = {}
        size = 0

        def flushed() -> pa.RecordBatch:
            rows = ({"language": language, **row} for language, group in groups.items() for row in count_group(group, buckets, bits))
            return pa.RecordBatch.from_pylist(list(rows), packed)

        for batch in batches:
            for language, code, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = value.as_py()
                groups.setdefault(language, []).append((code, text))
                size += len(text)
                if size >= GROUP_BYTES:
                    yield flushed()
                    groups, size = {}, 0
        if groups:
            yield flushed()

    def added(key: tuple, rows: pa.Table) -> pa.Table:
        prints, checks, documents, counts = (
            np.concatenate([np.frombuffer(v.as_py(), kind) for v in rows.column(name)]) for name, kind in COUNTED.items()
        )
        order = np.lexsort((checks, prints))
        prints, checks = prints[order], checks[order]
        new = np.flatnonzero(np.append(True, (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])))
        total = np.add.reduceat(counts[order], new, dtype=np.int64)
        kept = total >= least
        # The lowest code: so most phrases point to few documents.
        where = np.minimum.reduceat(documents[order], new)[kept].astype(np.int64)
        words = sum(rows.column("words").to_pylist())
        columns = [prints[new][kept].view(np.int64), checks[new][kept].astype(np.int32), where, total[kept]]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        filled = [pa.array([*c.tolist(), last], kind) for c, last, kind in zip(columns, (None, None, None, words), kinds)]
        return pa.Table.from_arrays([pa.array([key[0].as_py()] * len(filled[0]), pa.string()), *filled], ["language", "print", "check", "document", "count"])

    rows = texts.select("language", "document", F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL")
    shape = "language string, bucket long, words long, " + ", ".join(f"{k} binary" for k in COUNTED)
    return rows.mapInArrow(counted, shape).groupBy("language", "bucket").applyInArrow(added, FREQUENT)


def phrase_texts(texts: DataFrame, wanted: DataFrame, bits: int = 64) -> DataFrame:
    """The phrase (its words joined by a space) of each fingerprint in ``wanted``, from the text it points to."""

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, sought in zip(batch.column(0), batch.column(1)):
                keys = {(s["print"], s["check"]) for s in sought.as_py()}
                prints = np.array([p for p, _ in keys], np.int64).view(np.uint64)
                found = {}
                for text in own.as_py():
                    words = words_and_ends(text)
                    runs = Runs(words, bits)
                    for n in range(1, min(MAX_WORDS, len(words)) + 1):
                        starts, first, second = runs.of_length(n)
                        at = np.flatnonzero(np.isin(first, prints))
                        for start, *key in zip(starts[at].tolist(), first[at].view(np.int64).tolist(), second[at].tolist()):
                            if tuple(key) in keys:
                                found[*key, b" ".join(words[start : start + n])] = None
                columns = list(zip(*found)) or [(), (), ()]
                kinds = [pa.int64(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["print", "check", "phrase"])

    sought = wanted.groupBy("document").agg(F.collect_set(F.struct("print", "check")).alias("sought"))
    pointed = texts.join(wanted.select("document").distinct(), "document", "left_semi")
    # Copies of a text are looked up once.
    distinct = pointed.groupBy("document").agg(F.collect_set(F.col("text").cast("binary")).alias("texts"))
    rows = distinct.join(sought, "document").select("texts", "sought")
    return rows.mapInArrow(looked_up, "print long, check int, phrase binary").distinct().withColumn("phrase", F.col("phrase").cast("string"))


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """For each phrase of several words, the cut in two parts with the lowest score.

    ``phrases`` has language, phrase and count. The score is count^2 / (count of
    the first part * count of the rest), in millionths, rounded down; of equal
    scores the cut after fewer words is taken.
    """
    words = F.split("phrase", " ")
    longer = phrases.select("language", "phrase", F.col("count").alias("a"), words.alias("words")).filter("size(words) > 1")
    cut = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = cut.select("language", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    known = lambda name, count: phrases.select("language", F.col("phrase").alias(name), F.col("count").alias(count))
    cut = cut.join(known("first", "l"), ["language", "first"]).join(known("rest", "r"), ["language", "rest"])
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    cut = cut.withColumns({"gained": exact("a") * exact("a") * F.lit(SCORE_UNIT).cast("decimal(7,0)"), "expected": exact("l") * exact("r")})
    lowest = F.min(F.struct(F.expr("gained div expected").alias("score"), "k", "l", "r")).alias("cut")
    return cut.groupBy("language", "phrase", "a").agg(lowest).select("language", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered(phrases: DataFrame) -> DataFrame:
    """Phrases (language, phrase) within a longer one that has COVERED_PERCENT of their count or more."""
    words = F.split("phrase", " ")
    longer = phrases.select("language", F.col("a").alias("around"), words.alias("words")).filter("size(words) > 2")
    sizes = longer.withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    within = sizes.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    within = within.select("language", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase"), "around")
    most = within.groupBy("language", "phrase").agg(F.max("around").alias("around"))
    return phrases.join(most, ["language", "phrase"]).filter(F.col("around") * 100 >= F.col("a") * COVERED_PERCENT).select("language", "phrase")


def mine_phrases(documents: DataFrame, least: int = LEAST_COUNT, most: int = PHRASES_OF_A_LANGUAGE, bits: int = 64) -> DataFrame:
    """The ``most`` strongest phrases of two or three words in each language of ``documents`` (text, lang).

    A phrase occurs at least ``least`` times. Returns lang, rank (from 1), phrase,
    a (its count), l and r (the counts of its two parts), n (the words of the
    language) and score. Rows without a language count as ``und``; null and empty
    texts have no phrases, and repeated rows count each time. ``bits`` is the
    length of the fingerprints; results are the same with short ones, only
    more of them collide.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "phrases")
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(language.alias("language"), F.crc32(F.col("text").cast("binary")).alias("document"), "text")
    frequent_runs(texts, least, bits).write.parquet(f"{folder}/runs")
    runs = spark.read.schema(FREQUENT).parquet(f"{folder}/runs")
    frequent = runs.filter("print IS NOT NULL")
    named = phrase_texts(texts, frequent.select("document", "print", "check"), bits)
    frequent.join(named, ["print", "check"]).select("language", "phrase", "count").write.parquet(f"{folder}/phrases")
    phrases = spark.read.schema("language string, phrase string, count long").parquet(f"{folder}/phrases")

    scored = weakest_cuts(phrases)
    counted = phrases.withColumnRenamed("count", "a")
    left = scored.join(covered(counted), ["language", "phrase"], "left_anti")

    def ranked(rows: DataFrame, *part: Column) -> DataFrame:
        order = Window.partitionBy("language", *part).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    # The best of a language are among the best of each of its parts, so no task ranks a whole language.
    best = ranked(ranked(left, F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))))
    words = runs.filter("print IS NULL").groupBy("language").agg(F.sum("count").alias("n"))
    return best.join(words, "language").select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def strongest_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return mine_phrases(read_table(spark, source_dir, "documents", "text", "lang"))
