"""Fingerprint groups against brute force, on made-up texts and fingerprints."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shoal.llm import fingerprint_groups as fg

SCHEMA = "doc_id long, text string"


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {doc: doc for doc in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return group


def test_texts(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdEé", k=3))
    rows = [(i, " ".join(word() for _ in range(draw.randint(3, 400)))) for i in range(60)]
    for i in range(60, 120):
        words = rows[draw.randrange(60)][1].split()
        words[draw.randrange(len(words))] = word()
        rows.append((i, "\t".join(words)))
    rows += [(120, None), (121, ""), (122, " \n "), (123, "One two"), (124, "one TWO"), (125, "one\x1ctwo"), (126, rows[5][1]), (127, "long text " * 40_000)]
    prints = {doc: plain_simhash(text) for doc, text in rows}
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in fg.group_by_fingerprint(table).collect()}
    groups = plain_groups(prints)
    assert found == {doc: (prints[doc], groups[doc]) for doc in prints}
    assert sum(groups[d] != d for d in range(60, 120)) > 10


@pytest.mark.parametrize("length", [3, 2048])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, length):
    """Chains of fingerprints around a few centres, with whole index entries and with split ones."""
    monkeypatch.setattr(fg, "ENTRY_LENGTH", length)
    draw = random.Random(length)
    known = {draw.getrandbits(64) for _ in range(6)}
    while len(known) < 400:
        start = draw.choice(sorted(known))
        known.add(start ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(1, 4))}))
    prints = dict(enumerate(known))
    rows = [(doc, int(np.uint64(p).view(np.int64))) for doc, p in prints.items()]
    entries = fg.index_entries(spark.createDataFrame(rows, "id long, fingerprint long"))
    links = {(r.hub, r.id) for r in fg.links_in_entries(entries).collect()}
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in links)
    group = {doc: doc for doc in prints}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {d: low if g == high else g for d, g in group.items()}
    assert group == plain_groups(prints)


def test_odd_tables(spark):
    assert fg.group_by_fingerprint(spark.createDataFrame([], SCHEMA)).isEmpty()
    rows = [(None, "a b c d", "x"), (4, "a b c d", "y"), (4, "a b c d", "z"), (None, "quite another text", None)]
    found = fg.group_by_fingerprint(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 4), (4, 4), (4, 4)]
