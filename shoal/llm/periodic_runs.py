"""Stretches of a text that repeat a few words over and over.

A run is a stretch of words in which words one period apart are equal, and
which can't be extended with that period. Every run has a Lyndon root: one of
its periods, seen as a word of words, that is smaller than all its own suffixes,
in the order of the alphabet or in the reverse order. So it is enough to take,
at each position, the longest Lyndon word of either order as a candidate period,
and to extend it in both directions as far as the text repeats.

How far two positions agree is the depth of the lowest common ancestor of their
leaves in a suffix tree: one tree of the text for the way forward, one of its
reversal for the way back. The Euler tour of a tree turns that ancestor into the
least depth between two leaves, which a table of minima answers in constant time.

Trees are built only where a run is possible. Within a run of at least four
periods each run of four words was seen one period before, so stretches without
such repeats, which is most of ordinary text, are left out beforehand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoal.llm.words import run_codes, word_codes

#: A run has at least so many words, and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words that are looked up together to find where runs are possible.
SEEN_WORDS = 4


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers from 1 up, closed by a 0."""

    def __init__(self, symbols: list[int]) -> None:
        text = [*symbols, 0]
        size = len(text)
        width = max(text) + 1
        start, stop, link = [0], [0], [0]
        children: dict[int, int] = {}  # by node * width + first symbol of the edge
        node = edge = length = waiting = 0
        leaves = []
        for at, symbol in enumerate(text):
            waiting += 1
            inner = 0  # the inner node that still lacks its suffix link
            while waiting:
                if not length:
                    edge = at
                key = node * width + text[edge]
                child = children.get(key)
                if child is None:
                    children[key] = len(start)
                    above = node
                else:
                    first = start[child]
                    span = min(stop[child], at + 1) - first
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    above = len(start)
                    start.append(first)
                    stop.append(first + length)
                    link.append(0)
                    children[key] = above
                    start[child] = first + length
                    children[above * width + text[first + length]] = child
                    children[above * width + symbol] = above + 1
                leaves.append(len(start))
                start.append(at)
                stop.append(size)
                link.append(0)
                if inner:
                    link[inner] = above
                inner = above
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self._tour(np.array(start), np.array(stop), children, width, leaves)

    def _tour(self, start: np.ndarray, stop: np.ndarray, children: dict[int, int], width: int, leaves: list[int]) -> None:
        """Order the leaves as the Euler tour meets them, with the depth of the branch before each."""
        keys, below = (np.fromiter(values, np.int64, len(children)) for values in (children.keys(), children.values()))
        order = np.argsort(keys)
        below, edges = below[order].tolist(), np.searchsorted(keys[order], np.arange(len(start) + 1) * width).tolist()
        spans = (stop - start).tolist()
        suffix = np.full(len(start), -1)
        suffix[leaves] = np.arange(len(leaves))
        suffix = suffix.tolist()
        met, branches = [], []
        waiting = [(0, 0, 0)]
        while waiting:
            node, depth, branch = waiting.pop()
            if suffix[node] >= 0:
                met.append(suffix[node])
                branches.append(branch)
                continue
            own = below[edges[node] : edges[node + 1]]
            waiting += [(child, depth + spans[child], depth) for child in own[:0:-1]]
            waiting.append((own[0], depth + spans[own[0]], branch))
        #: Place of each suffix in alphabetical order.
        self.rank = np.empty(len(met), np.int64)
        self.rank[met] = np.arange(len(met))
        self.minima = [np.array(branches, np.int32)]
        while 2 << len(self.minima) - 1 <= len(met):
            last, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def agreement(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols agree from two different positions on, for pairs of them."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        levels = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for level in np.unique(levels).tolist():
            at = np.flatnonzero(levels == level)
            minima = self.minima[level]
            found[at] = np.minimum(minima[low[at]], minima[high[at] - (1 << level)])
        return found


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each position: up to the next smaller suffix."""
    found = np.zeros(len(rank), np.int64)
    open_ends: list[int] = []
    ranks = rank.tolist()
    for at, own in enumerate(ranks):
        while open_ends and ranks[open_ends[-1]] > own:
            one = open_ends.pop()
            found[one] = at - one
        open_ends.append(at)
    return found


def runs_of(symbols: np.ndarray) -> np.ndarray:
    """All runs (start, length, period) of a sequence of numbers from 1 up."""
    size = len(symbols)
    forward = SuffixTree(symbols.tolist())
    rank = forward.rank
    periods = np.concatenate([lyndon_lengths(rank)[:size], lyndon_lengths(-rank)[:size]])
    starts = np.tile(np.arange(size), 2)
    # A root that a whole run can hold, with another period after it.
    fitting = np.flatnonzero((periods > 0) & (periods * LEAST_PERIODS <= size) & (starts + periods < size))
    starts, periods = starts[fitting], periods[fitting]
    ends = starts + periods + forward.agreement(starts, starts + periods)
    del forward
    inner = starts > 0
    before = np.zeros(len(starts), np.int64)
    backward = SuffixTree(symbols[::-1].tolist())
    before[inner] = backward.agreement(size - starts[inner], size - starts[inner] - periods[inner])
    starts = starts - before
    lengths = ends - starts
    long = (lengths >= LEAST_WORDS) & (lengths >= LEAST_PERIODS * periods)
    return np.unique(np.stack([starts, lengths, periods], axis=1)[long], axis=0)


def possible_stretches(codes: np.ndarray) -> list[tuple[int, int]]:
    """Separate stretches of words, one of which holds each run."""
    seen = run_codes(codes, SEEN_WORDS)
    order = np.argsort(seen, kind="stable")
    again = np.flatnonzero(seen[order][1:] == seen[order][:-1]) + 1
    if len(again) < 2:
        return []
    back = np.full(len(seen), len(codes))
    back[order[again]] = order[again] - order[again - 1]
    edges = np.zeros(len(codes) + 1, np.int64)
    reach = 1
    while reach < len(codes):
        # For periods above reach / 2 and up to reach.
        close = np.concatenate([[False], back <= reach, [False]])
        first, last = np.flatnonzero(close[1:] & ~close[:-1]), np.flatnonzero(~close[1:] & close[:-1])
        long = last - first >= max(LEAST_WORDS - SEEN_WORDS, reach // 2 * (LEAST_PERIODS - 1))
        np.add.at(edges, np.maximum(first[long] - reach, 0), 1)
        np.add.at(edges, last[long] + SEEN_WORDS - 1, -1)
        reach *= 2
    held = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    return list(zip(np.flatnonzero(held[1:] & ~held[:-1]).tolist(), np.flatnonzero(~held[1:] & held[:-1]).tolist()))


def find_runs(words: list[bytes]) -> np.ndarray:
    """The runs (start, length, period) of a list of words, by start and period."""
    if len(words) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    codes = word_codes(words)
    found = [np.zeros((0, 3), np.int64)]
    for start, stop in possible_stretches(codes):
        _, symbols = np.unique(codes[start:stop], return_inverse=True)
        found.append(runs_of(symbols + 1) + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(count: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``count`` words are in a run after its first period."""
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges)[:-1] > 0


def periodic_runs(text: Column | str) -> Column:
    """A struct for each text: ``runs`` (start, length, period) and ``collapsed``.

    Words are runs of anything but ASCII white space, numbered from 0. Runs have
    at least six words and four periods, and come by start, then period.
    ``collapsed`` has the words that are left when each run keeps its first
    period, joined by one space. Null and empty texts have no runs and
    collapse to an empty text.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def found(texts: pa.Array) -> pa.Array:
        counts, parts, collapsed = [0], [np.zeros((0, 3), np.int64)], []
        for value in texts:
            words = (value.as_py() or b"").split()
            runs = find_runs(words)
            if len(runs):
                words = [word for word, gone in zip(words, repeated_words(len(words), runs).tolist()) if not gone]
            counts.append(len(runs))
            parts.append(runs)
            collapsed.append(b" ".join(words))
        columns = np.concatenate(parts).T
        flat = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(run))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), flat)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return found((F.col(text) if isinstance(text, str) else text).cast("binary"))


def strongest_run(runs: Column) -> Column:
    """Of a list of runs, the one with most periods; of equals, the first, with the smallest period. Null for none."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.when(F.size(runs) > 0, F.reduce(runs, runs[0], lambda best, run: F.when(more(run, best), run).otherwise(best)))
