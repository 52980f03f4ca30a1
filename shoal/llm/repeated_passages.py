"""Removal of word passages that an earlier document already holds.

A window is 13 consecutive words. A word goes if a window over it also starts
in a document with a smaller doc_id. To find such windows without sending every
one of them through a shuffle, consecutive windows with the same minimiser (the
lowest hash among the short word runs in a window) travel together as one
packed string. Equal windows have equal minimisers, so they meet in the same
bucket, where sorting brings equal windows together.

Word runs that many documents hold are found in a sample first. They are a
window's minimiser only if it has no other run. So the windows at the edges of a
common passage, which also hold a document's own words, spread over the buckets
by those words. A window of common runs alone travels by itself, to a bucket
that all its words decide. The sample only decides how the work is spread.

A task first compares the documents it has read itself. Of texts that repeat
among them, only the smallest document's copy goes on to the bucket; a passage
in a third of all documents reaches it once for each group of documents read,
not once for each document. The number of buckets follows the size of the
texts.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.tables import input_parts, read_table
from shoal.llm.words import run_codes, word_codes

WINDOW = 13
#: Words in the runs whose lowest hash is a window's minimiser.
MINIMISER_WORDS = 3
#: Text bytes that share a bucket, and that a task compares by itself.
BUCKET_BYTES = 8 << 20
GROUP_BYTES = 4 << 20
#: A word run is common if so many documents hold it in a sample of one in SAMPLE_EVERY.
COMMON_DOCUMENTS = 10
SAMPLE_EVERY = 1000

SPAN_SCHEMA = "doc_id long, text_crc long, start int, stop int"
PACKED = ("words", "sizes", "docs", "crcs", "starts")


def common_runs(documents: DataFrame) -> np.ndarray:
    """The sorted codes of word runs that many documents (doc_id, text) hold."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                runs = np.unique(run_codes(word_codes(value.as_py().split()), MINIMISER_WORDS))
                yield pa.RecordBatch.from_pydict({"run": runs.view(np.int64)})

    sample = documents.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(SAMPLE_EVERY)) == 0)
    counted = sample.select("text").mapInArrow(held, "run long").groupBy("run").count()
    return np.sort(counted.filter(F.col("count") >= COMMON_DOCUMENTS).toArrow().column("run").to_numpy().view(np.uint64))


def packed_runs(codes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window (exclusive) of each run of windows with one minimiser, and the minimisers.

    A window whose word runs are all in ``common`` is alone, with its own code as minimiser.
    """
    runs = run_codes(codes, MINIMISER_WORDS)
    if len(common):
        known = common[np.minimum(np.searchsorted(common, runs), len(common) - 1)] == runs
        runs = runs >> np.uint64(1) | known.astype(np.uint64) << np.uint64(63)
    count = len(codes) - WINDOW + 1
    lowest = runs[:count].copy()
    for i in range(1, WINDOW - MINIMISER_WORDS + 1):
        np.minimum(lowest, runs[i : i + count], out=lowest)
    new = lowest[1:] != lowest[:-1]
    if len(common):
        alone = lowest >> np.uint64(63) == 1
        lowest[alone] = run_codes(codes, WINDOW)[alone]
        new |= alone[1:] | alone[:-1]
    starts = np.concatenate([[0], np.flatnonzero(new) + 1])
    return starts, np.append(starts[1:], count), lowest[starts]


def _pack(values: array) -> bytes:
    return zstandard.compress(np.diff(np.array(values, np.int64), prepend=0).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


def _merged(docs: np.ndarray, crcs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.RecordBatch:
    """Word spans, with those that touch in one document joined."""
    order = np.lexsort((starts, crcs, docs))
    docs, crcs, starts, stops = docs[order], crcs[order], starts[order], stops[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (crcs[1:] != crcs[:-1]) | (starts[1:] > stops[:-1])
    at = np.flatnonzero(new)
    ends = np.maximum.reduceat(stops, at) if len(at) else stops
    return pa.RecordBatch.from_pydict({"doc_id": docs[at], "text_crc": crcs[at], "start": starts[at].astype(np.int32), "stop": ends.astype(np.int32)})


def compare_group(documents: list[tuple[int, bytes]], buckets: int, common: np.ndarray) -> Iterator[dict]:
    """Rows for the buckets from documents in ascending doc_id, and one row of spans found here already."""
    owners: dict[bytes, int] = {}
    sent: dict[int, tuple] = defaultdict(lambda: ([], *(array("q") for _ in PACKED[1:])))
    found = tuple(array("q") for _ in PACKED[1:])
    for doc, text in documents:
        words, crc = text.split(), crc32(text)
        if len(words) < WINDOW:
            continue
        line = b" ".join(words)
        offsets = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
        first, last, minimisers = packed_runs(word_codes(words), common)
        cuts = zip(first.tolist(), last.tolist(), (minimisers % np.uint64(buckets)).tolist(), offsets[first].tolist(), (offsets[last + WINDOW - 1] - 1).tolist())
        for start, stop, bucket, begin, end in cuts:
            packed = line[begin:end]
            if owners.setdefault(packed, doc) < doc:
                for values, value in zip(found, (doc, crc, start, stop + WINDOW - 1)):
                    values.append(value)
            else:
                for values, value in zip(sent[bucket], (packed, stop - start, doc, crc, start)):
                    values.append(value)
    for bucket, (lines, *numbers) in sent.items():
        yield {"bucket": bucket, "words": zstandard.compress(b" ".join(lines)), **{k: _pack(v) for k, v in zip(PACKED[1:], numbers)}}
    if found[0]:
        docs, crcs, starts, stops = map(_pack, found)
        yield {"bucket": documents[0][0] % buckets, "words": None, "sizes": stops, "docs": docs, "crcs": crcs, "starts": starts}


def repeats_in_bucket(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Word spans of the windows in a bucket that a smaller document has too."""
    lines, runs = [], []
    for row in rows.select(PACKED).to_pylist():
        sizes, docs, crcs, starts = (_unpack(row[k]) for k in PACKED[1:])
        if row["words"] is None:
            yield _merged(docs, crcs, starts, sizes)
        else:
            lines.append(row["words"])
            runs.append((sizes, docs, crcs, starts))
    if not lines:
        return
    ends = np.cumsum([len(sizes) for sizes, *_ in runs])
    sizes, docs, crcs, starts = map(np.concatenate, zip(*runs))
    # A packed string has WINDOW - 1 words more than windows. Windows and words are numbered through the bucket.
    windows_before = np.cumsum(sizes) - sizes
    words_before = windows_before + np.arange(len(sizes)) * (WINDOW - 1)
    run = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    windows = np.empty(len(run), np.uint64)
    words = np.empty(len(run) + len(sizes) * (WINDOW - 1), np.uint64)
    done = filled = 0
    for line, end in zip(lines, ends.tolist()):
        own = word_codes(zstandard.decompress(line).split())
        words[done : done + len(own)] = own
        stop = int(windows_before[end - 1] + sizes[end - 1])
        windows[filled:stop] = run_codes(own, WINDOW)[np.arange(filled, stop) + run[filled:stop] * (WINDOW - 1) - done]
        done, filled = done + len(own), stop
    order = np.lexsort((docs[run], windows))
    windows, run = windows[order], run[order]
    new = np.append(True, windows[1:] != windows[:-1])
    del windows
    first = np.flatnonzero(new)[np.cumsum(new) - 1]  # the smallest document with this window
    later = np.flatnonzero(docs[run] > docs[run[first]])
    first = first[later]
    within, within_first = (order[i] - windows_before[run[i]] for i in (later, first))
    run, run_first = run[later], run[first]
    at, at_first = words_before[run] + within, words_before[run_first] + within_first
    same = np.ones(len(later), bool)
    for i in range(WINDOW):
        same &= words[at + i] == words[at_first + i]
    run, start = run[same], (starts[run] + within)[same]
    yield _merged(docs[run], crcs[run], start, start + WINDOW)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Word spans (start, stop) of windows that also start in a smaller doc_id.

    ``text_crc`` tells apart rows that share a doc_id. Spans of one document
    may overlap. A null doc_id comes before all others.
    """
    buckets = input_parts(documents, "text", BUCKET_BYTES)
    rows = documents.select(id_or_least("doc_id"), F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL")
    common = common_runs(rows)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), *((k, pa.binary()) for k in PACKED)])

        def flushed(group: list[tuple[int, bytes]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(list(compare_group(sorted(group), buckets, common)), schema)

        group, size = [], 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py()
                group.append((doc, text))
                size += len(text)
                if size >= GROUP_BYTES:
                    yield flushed(group)
                    group, size = [], 0
        if group:
            yield flushed(group)

    packed = rows.mapInArrow(compared, "bucket long, " + ", ".join(f"{k} binary" for k in PACKED))

    def repeats(rows: pa.Table) -> pa.Table:
        schema = pa.schema([("doc_id", pa.int64()), ("text_crc", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])
        return pa.Table.from_batches(repeats_in_bucket(rows), schema)

    return packed.groupBy("bucket").applyInArrow(repeats, SPAN_SCHEMA)


def id_or_least(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(-(1 << 63))).alias(name)


def without_spans(text: str, starts: Column, stops: Column) -> Column:
    """A struct of the text without the words in the given spans, n_words and n_removed.

    The white space before a removed word goes with it; all else stays as it is.
    """

    @F.arrow_udf("struct<text:string,n_words:long,n_removed:long>")
    def cut(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        kept, counts, removed = [], [], []
        for value, first, last in zip(texts, starts, stops):
            text = value.as_py()
            words = text.split() if text else []
            gone = 0
            if first.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, first.values.to_numpy(), 1)
                np.add.at(edges, last.values.to_numpy(), -1)
                drop = np.cumsum(edges)[:-1] > 0
                gone = int(drop.sum())
                text = _without(text, words, drop)
            kept.append(text)
            counts.append(len(words))
            removed.append(gone)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])

    return cut(F.col(text).cast("binary"), starts, stops)


def _without(text: bytes, words: list[bytes], drop: np.ndarray) -> bytes:
    parts, at = [], 0
    for word, gone in zip(words, drop.tolist()):
        end = text.index(word, at) + len(word)
        if not gone:
            parts.append(text[at:end])
        at = end
    return b"".join(parts) + text[at:]


def cut_documents(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` as the struct ``document``, and beside it the struct
    ``cut``: its text without repeated passages, n_words and n_removed.

    Windows are judged on the texts as given. A null text stays null and has no
    words. Repeated rows are all cut alike, as none of them has a smaller doc_id.
    """
    spans = repeated_spans(documents).groupBy("doc_id", "text_crc").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    keyed = documents.select(F.struct("*").alias("document"), id_or_least("doc_id"), F.crc32(F.col("text").cast("binary")).alias("text_crc"))
    return keyed.join(spans, ["doc_id", "text_crc"], "left").select("document", without_spans("document.text", F.col("starts"), F.col("stops")).alias("cut"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with repeated passages cut from ``text``."""
    cut = cut_documents(documents)
    return cut.select(*(F.col("cut.text" if name == "text" else f"document.`{name}`").alias(name) for name in documents.columns))


def deduplicate_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut repeated passages from all documents.

    Returns doc_id, n_words, n_removed and kept_sha256, the digest of the words
    that are left, joined by one space.
    """
    cut = cut_documents(read_table(spark, source_dir, "documents", "doc_id", "text")).select("document.doc_id", "cut.*")
    line = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(line.cast("binary"), 256).alias("kept_sha256"))
