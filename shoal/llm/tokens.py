"""Byte-level BPE encoding and decoding of text columns.

A text is cut by the tokenizer's split pattern into pre-tokens, and the bytes
of each pre-token are merged pair by pair, lowest merge rank first, leftmost
first among equal ranks. The next pairs come from a rank queue: one bucket of
positions per merge rank, and a two-level bitmap over the buckets in which
find-first-set gives the lowest rank in use. All new pre-tokens of many texts
share one queue, and the pairs of a bucket merge together in array operations.
Merged parts form a linked list; a queued position whose pair has changed since
is stale and skipped. The work grows with the merges however long a pre-token
is, so that a "word" of a megabyte is no special case.

Null texts encode to no ids, like empty ones. Texts are encoded whole.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The white space of the split pattern (Unicode's; Python's ``re`` adds \x1c to \x1f).
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No match of the pattern reaches from a non-space into white space, so texts
#: fall into these chunks first; most of them recur and are looked up.
CHUNK_PATTERN = f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+"
#: Each Python worker keeps the ids of about so many chunks and pre-tokens, and of none longer.
CACHED_PARTS = 400_000
CACHED_CHARS = 48
#: Texts are encoded together up to so many characters.
GROUP_CHARS = 1 << 23
#: The rank of a pair that doesn't merge; above all ranks.
NO_PAIR = (1 << 31) - 1


class RankQueue:
    """Positions of waiting pairs by merge rank: a bucket for each rank, and a
    two-level bitmap that shows the lowest rank in use."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.groups: dict[int, int] = {}
        self.used = 0

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = ranks.argsort(kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])[: len(ranks)])
        buckets, ends = self.buckets, [*starts[1:].tolist(), len(ranks)]
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), ends):
            if rank in buckets:
                buckets[rank].append(positions[start:end])
            else:
                buckets[rank] = [positions[start:end]]
                group = rank >> 8
                self.groups[group] = self.groups.get(group, 0) | 1 << (rank & 255)
                self.used |= 1 << group

    def take(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions, leftmost first."""
        group = (self.used & -self.used).bit_length() - 1
        ranks = self.groups[group]
        lowest = ranks & -ranks
        rank = group << 8 | lowest.bit_length() - 1
        self.groups[group] = ranks ^ lowest
        if ranks == lowest:
            self.used ^= 1 << group
        positions = np.concatenate(self.buckets.pop(rank))
        positions.sort()
        return rank, positions


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``values`` at ``starts`` of the given sizes, joined."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class Merges:
    """The merge rule of a rank file: which two tokens merge, and into which. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = max(ranks.values()) + 1
        found = {}
        #: Tokens that can merge on at a lower rank than their own.
        self.early = np.zeros(self.size, bool)
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    found[left * self.size + right] = rank
                    self.early[[t for t in (left, right) if t > rank]] = True
        self.pairs = np.array([*sorted(found), self.size**2])
        self.made = np.array([*map(found.__getitem__, self.pairs[:-1].tolist()), NO_PAIR], np.int32)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)

    def rank(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        pairs = np.multiply(left, self.size, dtype=np.int64) + right
        at = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[at] == pairs, self.made[at], np.int32(NO_PAIR))


def merge_bytes(pieces: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pre-tokens, joined, and how many each has.

    All of them share one queue; no pair reaches from one into the next. The
    waiting pairs of the lowest rank merge together, up to the first in each
    pre-token that makes a pair of a still lower rank.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    size = len(data)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
    first = np.ones(size + 1, bool)  # whether a pre-token starts here
    first[1:-1] = piece[1:] != piece[:-1]
    part = np.append(merges.bytes[data], np.int32(0))
    after = np.arange(1, size + 2, dtype=np.int32)  # start of the part behind the one at i
    before = np.arange(-1, size, dtype=np.int32)
    pair = np.where(first[1:], np.int32(NO_PAIR), merges.rank(part[:-1], part[1:]))
    alive = np.ones(size, bool)
    queue = RankQueue()
    waiting = np.flatnonzero(pair != NO_PAIR)
    queue.add(pair[waiting], waiting)
    while queue.used:
        rank, taken = queue.take()
        at = taken = taken[pair[taken] == rank]
        gone = after[at]
        if (gone[:-1] == at[1:]).any():  # of pairs that overlap, every other one
            order = np.arange(len(at))
            opens = np.append(True, gone[:-1] != at[1:])
            at = at[(order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 0]
            gone = after[at]
        end = after[gone]
        apart = np.append(True, end[:-1] != at[1:])[: len(at)]  # whether the part before doesn't merge now
        late = np.zeros(0, bool)
        if merges.early[rank]:
            right = np.where(first[end], NO_PAIR, merges.rank(rank, part[end]))
            left = np.where(first[at], NO_PAIR, merges.rank(np.where(apart, part[before[at]], rank), rank))
            lower = np.minimum(left, right) < rank
            if lower.any():
                passed = np.cumsum(lower) - lower
                own = piece[at]
                late = passed > passed[own.searchsorted(own)]
                at, gone, end, apart = at[~late], gone[~late], end[~late], apart[~late]
        part[at] = rank
        after[at] = end
        before[end] = at
        pair[gone] = NO_PAIR
        alive[gone] = False
        changed = np.concatenate([at, before[at[apart & ~first[at]]]])
        following = after[changed]
        pair[changed] = ranks = np.where(first[following], NO_PAIR, merges.rank(part[changed], part[following]))
        waiting = ranks != NO_PAIR
        queue.add(ranks[waiting], changed[waiting])
        if late.any():
            left_over = taken[pair[taken] == rank]
            queue.add(pair[left_over], left_over)
    return part[:-1][alive], np.bincount(piece[alive], minlength=len(pieces))


class Parts(dict[str, int]):
    """Numbers texts in the order in which they are first looked up."""

    def __missing__(self, part: str) -> int:
        number = self[part] = len(self)
        return number


class Codec:
    """Encoder and decoder for one rank file.

    The ids of chunks and pre-tokens lie in one array, those of a part at its
    number in ``starts`` and ``sizes``; the ids of a text are those of its
    chunks joined.
    """

    def __init__(self, rank_path: str) -> None:
        with open(rank_path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.merges = Merges(self.ranks)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.chunks = re.compile(CHUNK_PATTERN).findall
        self.parts = Parts()
        self.chars = 0
        self.ids = np.zeros(0, np.int32)
        self.starts = self.sizes = self.uses = np.zeros(0, np.int64)

    def store(self, numbers: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.starts[numbers] = len(self.ids) + np.cumsum(sizes) - sizes
        self.sizes[numbers] = sizes
        self.ids = np.concatenate([self.ids, ids])

    def cut(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """The pre-tokens of all chunks, and how many each chunk has."""
        # Chunks that begin with white space and end with something else are cut as one text.
        alone = [i for i, chunk in enumerate(chunks) if chunk[0] != " " or chunk.isspace()]
        pieces: list[str] = []
        for start, end in pairwise([-1, *alone, len(chunks)]):
            pieces += self.pieces("".join(chunks[start + 1 : end]))
            pieces += self.pieces("".join(chunks[end : end + 1]))
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        last = ends.searchsorted(np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks))))
        return pieces, np.diff(last, prepend=-1)

    def learn(self) -> None:
        """Find the ids of the chunks that were numbered last, and of their pre-tokens."""
        known = len(self.starts)
        chunks = list(islice(self.parts, known, None))
        pieces, counts = self.cut(chunks)
        pieces = np.fromiter(map(self.parts.__getitem__, pieces), np.int64, len(pieces))
        new = np.unique(pieces[pieces >= known])
        names = list(islice(self.parts, known, None))
        self.chars += sum(map(len, names))
        more = np.zeros(len(names), np.int64)
        self.starts, self.sizes, self.uses = (np.append(old, more) for old in (self.starts, self.sizes, self.uses))
        self.store(new, *merge_bytes([names[i].encode() for i in (new - known).tolist()], self.merges))
        several = counts > 1
        pieces = pieces[np.repeat(several, counts)]
        self.uses += np.bincount(pieces, minlength=len(self.uses))
        sizes = self.sizes[pieces]
        ends = np.append(0, np.cumsum(sizes))[np.cumsum(counts[several])]
        self.store(known + np.flatnonzero(several), gathered(self.ids, self.starts[pieces], sizes), np.diff(ends, prepend=0))

    def forget(self) -> None:
        """Keep only the short parts in most use, once there are too many."""
        if len(self.parts) > CACHED_PARTS or self.chars > CACHED_PARTS * CACHED_CHARS:
            names = list(self.parts)
            uses = np.where(np.fromiter(map(len, names), np.int64, len(names)) > CACHED_CHARS, 0, self.uses)
            kept = np.argsort(-uses, kind="stable")[: CACHED_PARTS // 2]
            kept = kept[uses[kept] > 0]
            self.parts = Parts((names[i], number) for number, i in enumerate(kept.tolist()))
            self.chars = sum(map(len, self.parts))
            sizes, self.uses = self.sizes[kept], np.zeros(len(kept), np.int64)
            self.ids = gathered(self.ids, self.starts[kept], sizes)
            self.starts, self.sizes = np.cumsum(sizes) - sizes, sizes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; the texts are held in memory together."""
        number, cut = self.parts.__getitem__, []
        for text in texts:
            chunks = self.chunks(text)
            cut.append(np.fromiter(map(number, chunks), np.int32, len(chunks)))
        self.learn()
        counts, chunks = [len(chunks) for chunks in cut], np.concatenate([*cut, np.zeros(0, np.int32)])
        self.uses += np.bincount(chunks, minlength=len(self.uses))
        sizes = self.sizes[chunks]
        ids = gathered(self.ids, self.starts[chunks], sizes)
        ends = np.append(0, np.cumsum(sizes))[np.cumsum(counts, dtype=np.int64)]
        self.forget()
        return np.split(ids, ends[:-1]) if texts else []

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(rank_path: str) -> Codec:
    """The codec of a rank file, loaded once in each Python process."""
    return Codec(rank_path)


def text_groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about GROUP_CHARS characters; null becomes empty."""
    group: list[str] = []
    chars = 0
    for value in texts:
        group.append(value.as_py() or "")
        chars += len(group[-1])
        if chars >= GROUP_CHARS:
            yield group
            group, chars = [], 0
    yield group


def encode(text: Column | str, rank_path: str) -> Column:
    """Token ids (array<int>) of a text column."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        own = codec(rank_path)
        found = [ids for group in text_groups(texts) for ids in own.encode(group)]
        ends = pa.array(accumulate(map(len, found), initial=0), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))

    return encoded(text)


def decode(ids: Column | str, rank_path: str) -> Column:
    """The bytes of a column of token ids; null for null."""

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        own = codec(rank_path)
        return pa.array((own.decode(i.values.to_numpy().tolist()) if i.is_valid else None for i in lists), pa.binary())

    return decoded(ids)


def encode_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256 (of the decoded bytes). ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR.
    """
    rank_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = read_table(spark, source_dir, "documents", "doc_id", "text").select("doc_id", encode("text", rank_path).alias("ids"))
    return encoded.select("doc_id", "ids", decode("ids", rank_path).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
