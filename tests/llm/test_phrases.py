"""Phrases against brute force, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shoal.llm import phrases

SCHEMA = "text string, lang string"


def plain_phrases(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if a >= least and " " in p}
        scored = []
        for phrase, a in chosen.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {other} " and other != phrase and 100 * b >= 50 * a for other, b in chosen.items()):
                continue
            cuts = []
            for k in range(1, len(words)):
                l, r = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1_000_000 * a * a // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            scored.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(9)
    words = ["".join(draw.choices("aBcdeéß'", k=draw.randint(1, 3))) for _ in range(40)]
    fixed = ["New York city", "of the", "in\tspite of"]
    text = lambda: "".join(draw.choice([*words, *fixed]) + draw.choice([" ", "  ", " ", "\t", ", ", ".\n", "\r", " \x1c "]) for _ in range(120))
    made = [(text(), draw.choice(["en", "en", "de", None])) for _ in range(80)]
    return made + made[:3] + [(None, "en"), ("", "fr"), (" . ,\n", None), ("one", "es"), ("x y " * 30_000, "long")]


@pytest.mark.parametrize("bits", [64, 14])
def test_counts_scores_and_ranks(spark, rows, bits):
    """Fingerprints of 14 bits collide often."""
    found = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(4), least=6, most=50, bits=bits)
    assert sorted(tuple(r) for r in found.collect()) == plain_phrases(rows, 6, 50)


def test_small_groups_and_many_buckets(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 2000)
    odd = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA + ", language string")
    assert sorted(tuple(r) for r in phrases.mine_phrases(odd, least=6).collect()) == plain_phrases(rows, 6, 2000)


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert phrases.mine_phrases(spark.createDataFrame([(None, None), ("", "en")], SCHEMA)).isEmpty()


def test_scores_beyond_64_bits(spark):
    counts = [("l", p, c) for p, c in (("a", 9 * 10**12), ("b", 8 * 10**12), ("a b", 7 * 10**12 + 1))]
    row = phrases.weakest_cuts(spark.createDataFrame(counts, "language string, phrase string, count long")).first()
    assert row.score == 1_000_000 * (7 * 10**12 + 1) ** 2 // (72 * 10**24)
