"""Corpus operations against brute force, on small made-up texts with odd rows."""

import hashlib
import math
import os
import random
import sys
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shoal.llm import languages, near_duplicates, packing, repeated_passages, sharding, tokens, toxicity, urls, vectors
from shoal.llm.fingerprints import BINS, fingerprint, likeness, with_next

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)
SCHEMA = "doc_id long, text string"


def made_up_texts(count: int, seed: int = 1) -> list[tuple[int, str | None]]:
    """Random words with copies, edited copies, shared passages, and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeéß", k=draw.randint(1, 5)))
    texts = [" ".join(word() for _ in range(draw.randint(20, 90))) for _ in range(count)]
    for i in range(count // 2, count):
        parts = texts[draw.randrange(count // 2)].split()
        if i % 3:
            parts[draw.randrange(len(parts))] = word()
        texts[i] = "\n".join([" ".join(parts), word()] if i % 2 else [" ".join(parts[:30] + [word()] * 9)])
    return [*enumerate(texts), (count, None), (count + 1, ""), (count + 2, " \t "), (count + 3, "one two"), (count + 4, "ONE two")]


def encoded(codec: tokens.Codec, texts: list[str]) -> list[list[int]]:
    return [np.frombuffer(ids, np.int32).tolist() for ids in codec.encode(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts(80)


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("text", ["", "a" * 5000, "  \n  x  ", "it's 's  's", "naïve café 日本語 \x1c\x85　 a", "<|endoftext|>"])
def test_bpe_equals_the_public_encoder_and_decodes_back(text):
    own = tokens.codec(RANKS)
    known = tiktoken.Encoding("same", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    (ids,) = encoded(own, [text])
    assert ids == known.encode_ordinary(text)
    assert own.decode(ids).decode() == text


def test_bpe_of_random_bytes_in_one_queue():
    draw = random.Random(3)
    own = tokens.codec(RANKS)
    known = tiktoken.Encoding("same", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    texts = ["".join(draw.choices("abest hing's\n", k=draw.randint(0, 300))) for _ in range(200)]
    assert encoded(own, texts) == [known.encode_ordinary(t) for t in texts]


def test_bpe_merges_equal_pairs_of_many_words_together():
    draw = random.Random(4)
    text = " ".join("".join(draw.choices("abdehinorst", k=12)) for _ in range(40_000))
    own, calls = tokens.Codec(RANKS), Counter()
    sys.setprofile(lambda frame, event, argument: calls.update([event]))
    try:
        own.encode([text])
    finally:
        sys.setprofile(None)
    assert calls["call"] + calls["c_call"] < 10 * 40_000  # one word takes about seven merges


def test_bpe_after_parts_were_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PARTS", 8)
    own = tokens.Codec(RANKS)
    known = tiktoken.Encoding("same", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    draw = random.Random(5)
    for _ in range(30):
        texts = [" ".join(draw.choices(["it's", "a", "b!", "longer" * 20, "\u3000x", "12ab"], k=draw.randint(0, 9))) for _ in range(3)]
        assert encoded(own, texts) == [known.encode_ordinary(t) for t in texts]
        assert len(own.parts) <= 8


def test_a_common_passage_spreads_over_the_buckets(spark, monkeypatch):
    draw = random.Random(6)
    own = lambda count: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(count))
    passage = own(40)
    made = [(i, f"{own(30)} {passage} {own(30)}") for i in range(1000)]
    monkeypatch.setattr(repeated_passages, "SAMPLE_EVERY", 10)
    common = repeated_passages.common_runs(spark.createDataFrame(made, SCHEMA).selectExpr("doc_id", "cast(text as binary) text"))
    assert len(common) == 38
    sent = repeated_passages.compare_group([(i, text.encode()) for i, text in made], 64, common)
    windows = [int(repeated_passages._unpack(row["sizes"]).sum()) for row in sent if row["words"]]
    assert max(windows) < 2 * sum(windows) / 64


@pytest.mark.parametrize("sample_every", [1, 1000])
def test_repeated_passages(documents, rows, monkeypatch, sample_every):
    monkeypatch.setattr(repeated_passages, "SAMPLE_EVERY", sample_every)
    monkeypatch.setattr(repeated_passages, "COMMON_DOCUMENTS", 2)
    first, expected = {}, {}
    for doc, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), doc) < doc:
                gone.update(range(i, i + 13))
        expected[doc] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    found = repeated_passages.cut_documents(documents).select("document.doc_id", "cut.*").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in found} == expected
    assert sum(r.n_removed for r in found) > 0


def test_cutting_passages_keeps_columns_of_any_name(spark):
    line = " ".join(f"w{i}" for i in range(20))
    names = ["_id", "text_crc", "starts", "n_words", "a.b", "document", "cut"]
    table = spark.createDataFrame([(1, line, *names), (2, f"own {line}", *names), (2, f"own {line}", *names), (None, None, *names)], ["doc_id", "text", *names])
    found = repeated_passages.remove_repeated_passages(table)
    assert found.columns == table.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, line, *names), (2, "own", *names), (2, "own", *names), (None, None, *names)], key=str)


def test_near_duplicates(documents, rows):
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = near_duplicates.group_near_duplicates(documents, words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {d: (len(sets[d]), g, d == g) for d, g in group.items()}


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    near = text("a") + " end"
    rows = [(5, text("a")), (3, near), (3, text("b")), (7, text("b")), (7, text("c")), (8, text("d")), (8, text("d")), (None, text("d")), (None, text("e")), (None, text("e")), (9, None), (9, "")]
    table = spark.createDataFrame([(*r, "kept as it is") for r in rows], "doc_id long, text string, number string").repartition(4)
    found = near_duplicates.keep_one_of_each_group(table)
    assert found.columns == table.columns
    expected = [(3, near), (3, text("b")), (7, text("c")), (8, text("d")), (None, text("e")), (9, None), (9, "")]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_packing_places_each_token_once(documents, rows):
    known = packing.tokenizer(RANKS)
    sequences = {}
    parts = {doc: {} for doc, _ in rows}
    for r in packing.pack_documents(documents, RANKS).collect():
        parts[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text in rows:
        assert [i for _, ids in sorted(parts[doc].items()) for i in ids] == known.encode_ordinary(text or "") + [0]
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] & (ends[-1] - 1) == 0 and ends[-1] <= packing.SEQUENCE_TOKENS


def test_packing_encodes_white_space_and_markers_as_the_split_pattern_says(spark):
    plain = tiktoken.Encoding("plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=packing.tokenizer(RANKS)._mergeable_ranks, special_tokens={})
    draw = random.Random(5)
    parts = ["'s", "'LL", "'", "a", "é", " ", "  ", "\n", "\t", "\x1c", "\xa0", "17", "!", "日本", "\r\n", "<|unused|>", "<|endoftext|>"]
    made = [(i, "".join(draw.choices(parts, k=i % 40))) for i in range(400)] + [(400, None)]
    found = dict(spark.createDataFrame(made, SCHEMA).select("doc_id", packing.token_ids("text", RANKS)).collect())
    for doc_id, text in made:
        assert np.frombuffer(found[doc_id], "<u4").tolist() == [*plain.encode_ordinary(text or ""), packing.END_TOKEN]


def test_packing_joins_related_documents_of_a_large_table(spark, monkeypatch):
    draw = random.Random(4)
    topics = [["".join(draw.choices("abcdefghiklmnoprstu", k=6)) for _ in range(12)] for _ in range(30)]
    made = [(i, " ".join(draw.choices(topics[i % 30], k=60))) for i in range(900)]
    monkeypatch.setattr(packing, "SHARD_BYTES", 40_000)
    sequences = {}
    for r in packing.pack_documents(spark.createDataFrame(made, SCHEMA), RANKS).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.doc_id % 30))
    assert len({s >> 32 for s in sequences}) > 5
    pairs = [a[1] == b[1] for pieces in map(sorted, sequences.values()) for a, b in zip(pieces, pieces[1:])]
    assert sum(pairs) / len(pairs) > 0.7


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(1200)]
    pairs = [(" ".join(words[:800]), " ".join(words[k : 800 + k])) for k in (0, 80, 400)] + [("", None), ("a b", "a b")]
    table = spark.createDataFrame(pairs, "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    found = [r[0] for r in table.select(likeness("a", "b")).collect()]
    for near, true in zip(found, [1, 716 / 876, 396 / 1196, 1, 1]):
        assert abs(near - true) < 5 * (0.3 / BINS) ** 0.5 and (true < 1 or near == 1)


def test_fingerprints_tell_short_texts_apart(spark):
    pairs = [(f"a{i} b c d e f", f"g{i} h j k l m") for i in range(200)]
    table = spark.createDataFrame(pairs, "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    assert max(r[0] for r in table.select(likeness("a", "b")).collect()) < 0.15
    assert spark.createDataFrame([("",), (None,), (" ",)], "a string").select(fingerprint("a")).distinct().first()[0] == [0] * (BINS // 16)


def test_next_row_wraps_around(spark):
    table = spark.createDataFrame([(5, "e"), (1, "a"), (9, "i"), (5, "f"), (None, "n")], SCHEMA)
    found = {r.text: r.next_text for r in with_next(table, "doc_id", ["text"], {}).collect()}
    assert found == {"n": "a", "a": "e", "e": "f", "f": "i", "i": "n"}


def test_a_new_shard_only_takes_rows(spark):
    keys = spark.range(3000)
    placed = keys.select("id", sharding.shard_of("id", [1.0, 1.0, 2.0]).alias("old"), sharding.shard_of("id", [1.0, 1.0, 2.0, 1.0]).alias("new"))
    rows = sharding.with_slots(placed, "old", ["id"]).collect()
    assert {r.new for r in rows if r.new != r.old} == {3}
    for shard, share in ((0, 0.25), (1, 0.25), (2, 0.5)):
        slots = sorted(r.slot for r in rows if r.old == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 3000 - share) < 0.05


@pytest.fixture
def scattered(spark):
    """Shuffled rows stay in their own partitions, as on large tables."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_vectors_with_ties_and_bad_rows(spark, scattered, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 30)
    monkeypatch.setattr(vectors, "QUERY_VECTORS", 2)
    draw = np.random.default_rng(2)
    made = [(i, [float(x) for x in draw.normal(size=6).round(1)]) for i in range(200)]
    made += [(200, made[0][1]), (201, None), (202, [1.0, None] * 3), (203, [float("nan")] * 6)]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>").select("vec_id", vectors.integer_vector("embedding").alias("vector"))
    whole = {i: np.floor(np.array(v) * 256) for i, v in made[:201]}
    expected = set()
    for query in range(0, 201, 50):
        ranked = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in vectors.nearest_vectors(table.filter("vec_id % 50 = 0"), table).collect()} == expected


def test_longest_url_rule_wins_and_models_judge_the_rest(spark):
    pages = [(i, f"http://{'good' if i % 2 else 'spam'}{i}.{'org/x' if i % 2 else 'com/de/x'}") for i in range(60)]
    pages += [(100, "http://good7.net/x"), (101, "http://SPAM8.net/de/x"), (102, None), (103, "a.Example.org/es/"), (104, "ftp://a.Example.org/es/?q#f")]
    table = spark.createDataFrame(pages, "page_id long, url string").withColumns({"host": F.lit("own"), "margin": F.lit(1)})
    judged = urls.filter_urls(table)
    assert judged.columns == [*table.columns, "judged"] and {r.host for r in judged.collect()} == {"own"}
    found = {r.page_id: r.judged for r in judged.collect()}
    assert (found[104].host, found[104].path, found[104].rule, found[104].verdict) == ("a.example.org", "/es/", "example.org/es/", "block")
    assert (found[100].verdict, found[101].verdict) == ("allow", "block")
    assert (found[102].host, found[103].path, found[103].rule) == ("", "", None)


def test_url_margins_equal_a_plain_model_of_all_substrings(spark):
    draw = random.Random(5)
    texts = ["", "é/\n?😀", "a" * 3000, *("".join(draw.choices("abc/.", k=draw.randint(1, 30))) for _ in range(60))]
    texts = list(dict.fromkeys(texts))
    rows = [(str(i).encode(), t, i % 3, 2 * (i % 5 == 0)) for i, t in enumerate(texts)]
    counts = [Counter(), Counter()]  # substrings and, as pairs with None, contexts
    spots = lambda t: [("\x02" * urls.ORDER + t + "\x03")[i : i + urls.ORDER + 1] for i in range(len(t) + 1)]
    for _, text, *times in rows:
        for window in spots(text):
            for length in range(urls.ORDER + 1):
                for kind in (0, 1):
                    counts[kind][window[-length - 1 :]] += times[kind]
                    counts[kind][window[-length - 1 : -1], None] += times[kind]

    def chance(window: str, kind: int) -> float:
        found = 1 / urls.ALPHABET
        for length in range(urls.ORDER + 1):
            found = (counts[kind][window[-length - 1 :]] + urls.BLEND * found) / (counts[kind][window[-length - 1 : -1], None] + urls.BLEND)
        return found

    table = spark.createDataFrame(rows, "key binary, url string, accepted long, rejected long").repartition(5)
    margins = {bytes(r.key): r.margin for r in urls.url_margins(table).collect()}
    assert margins.keys() == {r[0] for r in rows}
    for key, text, *_ in rows:
        each = [math.log(chance(w, 0)) - math.log(chance(w, 1)) for w in spots(text)]
        assert margins[key] == pytest.approx(sum(each) / len(each))


def test_mixed_languages(spark):
    one, two = "the house and the garden with that thing ", "der Garten und das Haus mit einem Ding "
    rows = [(one * 3, "en"), (two * 3, "de"), (None, "de"), (one, None)]
    model = languages.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([(one * 9,), (one * 20 + two * 10,), ("12 %",), (None,)], "text string")
    found = [r[0] for r in texts.select(languages.identify("text", model)).collect()]
    assert [r.language for r in found] == ["en", "en", "und", "und"]
    assert set(found[0].shares) == {"en"} and abs(found[1].shares["de"] - 1 / 3) < 0.05


def test_a_text_is_judged_by_its_own_mixture(spark):
    one, two = "the house and the garden with that thing ", "der Garten und das Haus mit einem Ding "
    model = languages.learn_languages(spark.createDataFrame([(one * 3, "en"), (two * 3, "de")], "text string, lang string"))
    text = one * 9 + "Haus"
    cells, _ = languages.trigram_cells(languages.letters_of(text))
    assert set(model.shares(text)) == {"en"}
    assert model.likelihood(text)[0] == pytest.approx(model.log_odds[cells, model.languages.index("en")].mean(), abs=1e-4)


def test_noise_and_unknown_languages_are_dropped(spark, data_dir):
    draw = random.Random(7)
    clean = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    noise = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(50))  # made up
    odd = [(-1, noise, None), (-2, "Быстрая лиса прыгает через ленивую собаку у реки", None), (-3, "12 %", None), (-4, None, None)]
    odd = spark.createDataFrame(odd, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in languages.keep_identified(clean.union(odd)).select("doc_id").collect()}
    assert kept == {r.doc_id for r in clean.filter("text rlike '[a-zA-Z]'").collect()}
    assert [r.doc_id for r in languages.keep_identified(odd).orderBy("doc_id").collect()] == [-2, -1]


def word_codes_of(texts: list[str], swapped: bool) -> list[np.ndarray]:
    swaps = toxicity.term_swaps(toxicity.IDENTITY_TERMS)
    words = map(toxicity.text_words, texts)
    return [np.array(sorted(toxicity.word_codes(toxicity.twin_words(w, swaps) if swapped else w))) for w in words]


def test_twins_swap_terms_or_mention_one():
    swaps = toxicity.term_swaps(["Cats dogs birds", "one"])
    assert swaps == {"cats": "dogs", "dogs": "birds", "birds": "cats", "one": "one"}
    assert toxicity.twin_words({"birds", "fly"}, swaps) == {"cats", "fly"}
    added = toxicity.twin_words({"they", "fly"}, swaps)
    assert len(added) == 3 and len(added & swaps.keys()) == 1
    assert toxicity.twin_words({"fly"}, {}) == {"fly"} and len(toxicity.twin_words(set(), swaps)) == 1


def test_a_group_named_mostly_in_toxic_documents_is_not_held_against_it(spark, data_dir):
    """Labelled documents of the sample tables; a made-up group is named in most toxic and few other ones."""
    folder = os.path.join(data_dir, "sf0.1")
    documents, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    named = F.when(F.crc32(F.col("text").cast("binary")) % 100 < F.when(F.col("toxic") == 1, 80).otherwise(2), F.concat("text", F.lit(" Zembrians")))
    sample = documents.join(labels, "doc_id").select(F.coalesce(named, "text").alias("text"), F.col("toxic").cast("double").alias("toxic"))
    terms = ["zembrians quorlans"]
    fair, plain = (toxicity.learn_from_sample(sample.filter("text IS NOT NULL"), terms, penalty) for penalty in (toxicity.COUNTERFACTUAL_WEIGHT, 0.0))
    rise = lambda model: model.score("the Zembrians of that") - model.score("the of that")
    assert rise(plain) > 0.2 and rise(fair) < rise(plain) / 4


def test_toxicity_ignores_the_mere_mention_of_a_group():
    draw = random.Random(5)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "women" if draw.random() < (0.9 if toxic else 0.1) else "men"
        texts.append(" ".join([draw.choice(["tea", "sun", "road"]), group, "awful" if toxic and draw.random() < 0.8 else "fine"]))
        labels.append(float(toxic))
    codes = lambda swapped: word_codes_of(texts, swapped)
    fair = toxicity.fit(codes(False), codes(True), np.array(labels))
    plain = toxicity.fit(codes(False), codes(False), np.array(labels))
    gap = lambda m: abs(m.score("women sun") - m.score("men sun"))
    assert gap(fair) < gap(plain) / 3
    assert fair.score("women awful") > 0.5 > fair.score("women fine")


def test_copies_take_one_place_in_the_toxicity_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_TEXTS", 50)
    copied = [(f"copy {i % 40}", int(i == 3)) for i in range(400)]
    rows = copied + [(f"text {i}", 0) for i in range(40)] + [("no label", None), (None, 0)]
    sample = toxicity.sampled_texts(spark.createDataFrame(rows, "text string, toxic int")).collect()
    assert len({r.text for r in sample}) == len(sample) == 50
    assert all(r.toxic == (r.text == "copy 3") for r in sample)


def test_documents_are_sampled_as_their_labelled_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_TEXTS", 30)
    texts = spark.createDataFrame([(i, f"text {i % 90}", "x") for i in range(120)] + [(200, None, None), (None, "no id", "")], "doc_id long, text string, toxic string")
    labels = [(i, int(i % 7 == 0)) for i in range(0, 120, 2)] + [(4, 1), (6, None), (200, 1), (999, 1), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    joined = texts.select("doc_id", "text").join(labels, "doc_id")
    found, expected = (sorted(map(tuple, s.collect()), key=str) for s in (toxicity.sampled_documents(texts, labels), toxicity.sampled_texts(joined)))
    assert found == expected and len(found) == 30
    assert toxicity.sampled_documents(texts, labels.filter("false")).isEmpty()


def test_toxicity_is_learned_as_from_all_words(spark):
    draw = random.Random(8)
    rows = [(f"{i} {draw.choice(['women', 'men'])} {' '.join(draw.choices(['tea', 'sun', 'road', 'sea'], k=3))} {'awful' if i % 4 == 0 else 'fine'}{chr(97 + i % 26)}", int(i % 4 == 0)) for i in range(600)]
    learned = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    codes = lambda swapped: word_codes_of([t for t, _ in rows], swapped)
    whole = toxicity.fit(codes(False), codes(True), np.array([float(t) for _, t in rows]))
    assert learned.weights.keys() == whole.weights.keys()
    assert all(abs(learned.weights[w] - whole.weights[w]) < 1e-6 for w in whole.weights)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.group_near_duplicates(empty).isEmpty()
    assert near_duplicates.keep_one_of_each_group(empty).isEmpty()
    assert repeated_passages.remove_repeated_passages(empty).isEmpty()
    assert urls.filter_urls(spark.createDataFrame([], "page_id long, url string")).isEmpty()
    assert packing.pack_documents(empty, RANKS).isEmpty()


def test_digest_columns_of_a_whole_table(spark, data_dir):
    found = tokens.encode_documents(spark, os.path.join(data_dir, "sf0.001"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).collect()}
    assert {r.doc_id: r.decoded_sha256 for r in found.collect()} == {d: hashlib.sha256(t.encode()).hexdigest() for d, t in texts.items()}
