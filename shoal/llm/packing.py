"""Training sequences filled with lexically related documents.

Documents are tokenised and put in a lexical order: each draws three of its
tokens, telling ones more likely, in such a way that similar documents tend to
draw the same. The order is cut into shards of about equal size, so related
documents share a shard however many there are, and a large group of them is
split by its next tokens. Each shard has a BM25 inverted index over token ids,
with the document frequencies and the mean length of all documents.

A sequence begins with a seed, the first document not yet placed; the index
ranks the unused documents by their match with all tokens of the seed, and they
fill the sequence in that order. A document that doesn't fit whole is cut, and
the rest of it seeds the next sequence. So all sequences of a shard but its last
are full, and the last is cut into pieces whose lengths are powers of two, which
need no padding.

Each document ends with the end token, also an empty or null one. Every token
lies in exactly one piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from io import BytesIO

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.tables import read_table
from shoal.llm.tokens import RANK_FILE, SPLIT_PATTERN
from shoal.llm.words import mixed
from shoal.session import stored_once

SEQUENCE_TOKENS = 1024
END_TOKEN = 0
#: Bytes of packed ids in a shard; a document counts as DOCUMENT_BYTES more.
SHARD_BYTES = 8 << 20
DOCUMENT_BYTES = 512
#: Documents of a shard that are read to find where it begins and ends.
SAMPLED_DOCUMENTS = 200
#: Tokens that give a document its place in the lexical order.
PLACE_TOKENS = 3
#: Tokens found in one of so many documents of a shard, or more, are common in it.
COMMON_SHARE = 16
K1, B = 1.2, 0.75

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


#: The split pattern with the same matches, found faster: the regex engine takes all
#: alternatives without a look-ahead in one pass if they are one group.
GROUPED_PATTERN = "(?:{})|{}|{}".format(*SPLIT_PATTERN.rsplit("|", 2))


@lru_cache(maxsize=2)
def tokenizer(rank_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file. Its one special token is never looked for, so all text is ordinary;
    without any, ``encode_to_numpy`` would look for an empty one at each character."""
    with open(rank_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("byte_bpe", pat_str=GROUPED_PATTERN, mergeable_ranks=ranks, special_tokens={"<|unused|>": max(ranks.values()) + 1})


def token_ids(text: Column | str, rank_path: str) -> Column:
    """The ids of a text and the end token, as packed little-endian 32-bit numbers."""

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        # The ids of a batch take more room than its texts, so they are written to one buffer, once.
        own, end = tokenizer(rank_path), np.array([END_TOKEN], "<u4")
        ids, stops = BytesIO(), [0]
        for text in texts:
            ids.write(own.encode_to_numpy(text.as_py() or "", disallowed_special=()).astype("<u4", copy=False))
            ids.write(end)
            stops.append(ids.tell())
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(np.array(stops, np.int32)), pa.py_buffer(ids.getbuffer())])

    return encoded(text)


def distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens of a document, ascending, and where each begins in its sorted ids."""
    ordered = np.sort(ids)
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
    return ordered[first], first


@dataclass
class TokenStatistics:
    """Of all documents: their number, their tokens, and how many documents hold each token."""

    documents: int
    tokens: int
    found_in: np.ndarray

    def __post_init__(self) -> None:
        self.rarity = np.maximum(0, np.log((self.documents - self.found_in + 0.5) / (self.found_in + 0.5)))
        drawn = mixed(np.arange(1, len(self.found_in) + 1, dtype=np.uint64)) >> np.uint64(11)
        self.draws = np.where(self.found_in > 1, -np.log((drawn + 0.5) / (1 << 53)), np.inf)

    def weights(self, tokens: np.ndarray, counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """BM25 weights of tokens that occur ``counts`` times in documents of the given lengths."""
        return self.rarity[tokens] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths * self.documents / self.tokens))

    def place(self, ids: np.ndarray, mark: int) -> int:
        """The place of a document in the lexical order; ``mark`` orders documents that draw the same tokens.

        The lowest of exponential draws, each divided by a token's weight,
        falls on the same token in two documents the more often, the more
        weight they share. Squared weights favour the most telling tokens.
        """
        tokens, first = distinct(ids)
        weights = self.weights(tokens, np.diff(first, append=len(ids)), len(ids))
        drawn = self.draws[tokens] / np.maximum(weights**2, 1e-300)
        first = tokens[np.argsort(drawn, kind="stable")[:PLACE_TOKENS]].tolist()
        place = 0
        for token in first + [0] * (PLACE_TOKENS - len(first)):
            place = place << 16 | token & 0xFFFF
        return (place << 16 | mark & 0xFFFF) - (1 << 63)


def count_tokens(tokens: DataFrame) -> TokenStatistics:
    """Count over all documents (ids). One number for each token of the vocabulary reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, length, found_in = 0, 0, np.zeros(0, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                ids = np.frombuffer(packed.as_buffer(), "<u4")
                tokens = distinct(ids)[0]
                if len(tokens) and tokens[-1] >= len(found_in):
                    found_in = np.pad(found_in, (0, int(tokens[-1]) + 1 - len(found_in)))
                found_in[tokens] += 1
                documents, length = documents + 1, length + len(ids)
        found = np.flatnonzero(found_in)
        yield pa.RecordBatch.from_pydict({"token": np.append(found, [-1, -2]), "n": np.append(found_in[found], [documents, length])})

    counted = tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    totals = dict(zip(counted.column("token").to_pylist(), counted.column("n").to_pylist()))
    documents, length = totals.pop(-1, 0), totals.pop(-2, 0)
    found_in = np.zeros(max(totals, default=0) + 1, np.int64)
    found_in[list(totals)] = list(totals.values())
    return TokenStatistics(documents, length, found_in)


class Bm25Index:
    """Postings of the tokens of a shard's documents, by token, with their BM25 weights.

    A token in at least one of COMMON_SHARE documents has a row of weights for
    all of them instead: such rows add up faster and take a bounded multiple of
    the postings' memory.
    """

    def __init__(self, documents: list[np.ndarray], statistics: TokenStatistics) -> None:
        self.size = len(documents)
        lengths = np.array([len(d) for d in documents])
        pairs = np.concatenate(documents, dtype=np.int64)
        pairs *= self.size
        pairs += np.repeat(np.arange(self.size, dtype=np.int32), lengths)
        pairs.sort()
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        counts = np.diff(np.append(first, len(pairs)))
        tokens, self.documents = np.divmod(pairs[first], self.size)
        self.weights = statistics.weights(tokens, counts, lengths[self.documents])
        telling = self.weights > 0
        tokens, self.documents, self.weights = tokens[telling], self.documents[telling], self.weights[telling]
        self.starts = np.searchsorted(tokens, np.arange(len(statistics.found_in) + 1))
        common = np.flatnonzero(np.diff(self.starts) * COMMON_SHARE >= self.size)
        self.row_of = np.full(len(statistics.found_in), -1)
        self.row_of[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.size), np.float32)
        at = self.row_of[tokens]
        self.rows[at[at >= 0], self.documents[at >= 0]] = self.weights[at >= 0]
        by_document = np.argsort(self.documents, kind="stable")
        self.queries = np.split(tokens[by_document], np.searchsorted(self.documents[by_document], np.arange(1, self.size)))

    def neighbours(self, seed: int, used: np.ndarray) -> Iterator[int]:
        """The unused documents that match a seed, best first."""
        tokens = self.queries[seed]
        if not len(tokens):
            return
        row = self.row_of[tokens]
        scores = self.rows[row[row >= 0]].sum(axis=0, dtype=np.float32)
        rare = tokens[row < 0]
        parts = [slice(a, b) for a, b in zip(self.starts[rare].tolist(), self.starts[rare + 1].tolist())]
        if parts:
            found = np.concatenate([self.documents[p] for p in parts])
            scores += np.bincount(found, weights=np.concatenate([self.weights[p] for p in parts]), minlength=self.size).astype(np.float32)
        scores[used] = 0
        while scores[best := int(scores.argmax())] > 0:
            scores[best] = 0
            yield best


def fill_sequences(documents: list[np.ndarray], statistics: TokenStatistics, size: int = SEQUENCE_TOKENS) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover all tokens of the documents."""
    index = Bm25Index(documents, statistics)
    used = np.zeros(len(documents), bool)
    sequence, rest, position, waiting = 0, -1, 0, iter(range(len(documents)))
    last: list[tuple[int, int, int]] = []
    while True:
        seed = rest if rest >= 0 else next((d for d in waiting if not used[d]), -1)
        if seed < 0:
            break
        used[seed] = True
        offset, document, start, neighbours = 0, seed, position if rest >= 0 else 0, None
        rest, last = -1, []
        while offset < size:
            length = min(len(documents[document]) - start, size - offset)
            last.append((document, start, length))
            offset += length
            if start + length < len(documents[document]):
                rest, position = document, start + length
                break
            if offset == size:
                break
            neighbours = neighbours or index.neighbours(seed, used)
            document, start = next(neighbours, -1), 0
            if document < 0:  # nothing else matches: go on with the next one in order
                document = next((d for d in waiting if not used[d]), -1)
                if document < 0:
                    break
            used[document] = True
        if offset < size:
            break
        at = 0
        for document, start, length in last:
            yield document, start, length, sequence, at
            at += length
        sequence, last = sequence + 1, []
    # The tokens that are left fill sequences of 512, 256, ... tokens.
    room = at = 0
    left = sum(length for _, _, length in last)
    for document, start, length in last:
        while length:
            if at == room:
                room, at, sequence = 1 << left.bit_length() - 1, 0, sequence + 1
                left -= room
            part = min(length, room - at)
            yield document, start, part, sequence, at
            start, length, at = start + part, length - part, at + part


def shard_edges(tokens: DataFrame, statistics: TokenStatistics) -> np.ndarray:
    """The places at which a new shard begins, from a sample that the rows' own hashes choose."""
    shards = (4 * statistics.tokens + DOCUMENT_BYTES * statistics.documents) // SHARD_BYTES + 1
    every = statistics.documents // (SAMPLED_DOCUMENTS * shards) + 1
    sample = tokens.filter(F.pmod(F.xxhash64("ids", "doc_id"), F.lit(every)) == 0)
    found = sample.select(lexical_place(statistics).alias("place"), F.octet_length("ids").alias("size")).toArrow()
    places, sizes = found.column("place").to_numpy(), found.column("size").to_numpy() + DOCUMENT_BYTES
    order = np.argsort(places)
    filled = np.cumsum(sizes[order])
    return places[order][np.searchsorted(filled, filled[-1] * np.arange(1, shards) / shards)] if len(places) else places


def lexical_place(statistics: TokenStatistics) -> Column:
    """The place of each document (doc_id, ids)."""

    @F.arrow_udf("long")
    def placed(ids: pa.Array, marks: pa.Array) -> pa.Array:
        return pa.array((statistics.place(np.frombuffer(i.as_py(), "<u4"), m) for i, m in zip(ids, marks.to_pylist())), pa.int64())

    return placed(F.col("ids"), F.xxhash64("doc_id", "ids"))


def pack_documents(documents: DataFrame, rank_path: str) -> DataFrame:
    """Cut documents (doc_id, text) into pieces of training sequences.

    Returns one row for each piece: doc_id, start (tokens of the document
    before it), length, doc_tokens, sequence_id, offset (in the sequence) and
    ids (packed little-endian 32-bit numbers).
    """
    tokens = stored_once(documents.select(F.col("doc_id").cast("long").alias("doc_id"), token_ids("text", rank_path).alias("ids")), "tokens")
    statistics = count_tokens(tokens)
    edges = shard_edges(tokens, statistics)

    @F.arrow_udf("long")
    def shard(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, places.to_numpy(), side="right"), pa.int64())

    def packed(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("place", "ascending"), ("doc_id", "ascending"), ("ids", "ascending")])
        names, data = rows.column("doc_id").to_pylist(), [i.as_py() for i in rows.column("ids")]
        lengths = [len(d) // 4 for d in data]
        pieces = list(fill_sequences([np.frombuffer(d, "<u4") for d in data], statistics))
        columns = zip(*((names[d], start, length, lengths[d], key[0].as_py() << 32 | sequence, offset, data[d][4 * start : 4 * (start + length)]) for d, start, length, sequence, offset in pieces))
        kinds = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
        return pa.Table.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)], schema=pa.schema(kinds))

    placed = tokens.withColumn("place", lexical_place(statistics))
    return placed.withColumn("shard", shard("place")).groupBy("shard").applyInArrow(packed, PIECE_SCHEMA)


def pack_corpus(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens.

    Returns doc_id, start, length, ids_crc32 (of the piece's packed ids),
    doc_tokens, sequence_id and offset. ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR.
    """
    rank_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    pieces = pack_documents(read_table(spark, source_dir, "documents", "doc_id", "text"), rank_path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
