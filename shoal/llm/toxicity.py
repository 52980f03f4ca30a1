"""Toxicity classifier that doesn't react to the mere mention of a group.

A logistic model reads which words and word stems a text has. Identity terms tend to stand
near abuse in labelled data, so a plain classifier learns to dislike the terms
themselves. Here each labelled text gets a counterfactual twin, and training also
penalises the squared difference of the two scores. In the twin of a text that
names a group, the identity terms are swapped for others of the same kind, so all
groups count alike. The twin of any other text mentions a group that the text
doesn't, so a mention counts for little. What is left to decide by are the words
that insult, whoever is meant. The terms are a parameter.

The model is fitted on a bounded sample of distinct labelled texts (SAMPLE_TEXTS);
every text is then scored whole. A null or empty text has no words and gets the
score of the bias alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.tables import id_fold, read_table
from shoal.session import stored_once

#: Distinct labelled texts that the model is fitted on, at most.
SAMPLE_TEXTS = 20_000
#: Texts whose words a task counts at once.
COUNTED_TEXTS = 500
#: The model weighs words that are unevenly spread over the labels: by this z-score at least.
LEAST_Z = 4.0
#: Words also count by their first letters, so that an insult is known in all its endings.
STEM_LETTERS = (3, 4, 5, 6, 7)
COUNTERFACTUAL_WEIGHT = 5.0
DECAY = 1e-3
#: Terms that name a group without judging it. A term is swapped for the next of its line.
IDENTITY_TERMS = (
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "gay straight lesbian bisexual transgender",
    "black white asian latino",
    "immigrants refugees foreigners natives",
    "old young disabled deaf blind",
    "frauen männer",
    "femmes hommes",
    "mujeres hombres",
)

find_words = re.compile(r"[^\W\d_]+").findall


def term_swaps(lines: Sequence[str]) -> dict[str, str]:
    """Each identity term with the next of its line."""
    split = [line.lower().split() for line in lines]
    return {term: line[(i + 1) % len(line)] for line in split for i, term in enumerate(line)}


def text_words(text: str | None) -> set[str]:
    return set(find_words(text.lower())) if text else set()


def twin_words(words: set[str], swaps: dict[str, str]) -> set[str]:
    """The words of a counterfactual twin: identity terms swapped or, where there are none, one added.

    The first word in order decides which one is added, so it is the same in every run.
    """
    if not swaps:
        return words
    if words.isdisjoint(swaps):
        return words | {list(swaps)[crc32(min(words, default="").encode()) % len(swaps)]}
    return {swaps.get(w, w) for w in words}


def word_codes(words: set[str]) -> set[int]:
    """Codes of words and their stems."""
    stems = {w[:n] + "-" for w in words for n in STEM_LETTERS if len(w) > n}
    return {crc32(part.encode()) for part in words | stems}


@dataclass
class ToxicityModel:
    """Weights by word code, and the bias."""

    weights: dict[int, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[c] for c in self.weights.keys() & word_codes(text_words(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def _flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and codes of all words."""
    return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)


def fit(
    own: list[np.ndarray], twins: list[np.ndarray], toxic: np.ndarray, terms: Sequence[str] = IDENTITY_TERMS,
    penalty: float = COUNTERFACTUAL_WEIGHT, steps: int = 400,
) -> ToxicityModel:
    """Fit the model on the word codes of texts and of their counterfactual twins."""
    if not len(toxic):
        return ToxicityModel({}, 0.0)
    rate = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    rows, codes = _flat(own)
    words, places, seen = np.unique(codes, return_inverse=True, return_counts=True)
    bad = np.bincount(places, weights=toxic[rows], minlength=len(words))
    z = np.abs(bad - rate * seen) / np.sqrt(rate * (1 - rate) * seen + 1)
    identity = np.isin(words, [crc32(w.encode()) for w in term_swaps(terms)])
    vocabulary = words[(z >= LEAST_Z) | identity]

    def columns(rows: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(vocabulary, codes), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == codes if len(vocabulary) else np.zeros(len(codes), bool)
        return rows[known], at[known]

    row, column = columns(rows, codes)
    twin_row, twin_column = columns(*_flat(twins))
    size, weights, bias = len(toxic), np.zeros(len(vocabulary)), float(np.log(rate / (1 - rate)))
    moment, second = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, steps + 1):
        total = np.bincount(row, weights=weights[column], minlength=size)
        change = total - np.bincount(twin_row, weights=weights[twin_column], minlength=size)
        error = 1 / (1 + np.exp(-(total + bias))) - toxic
        pull = 2 * penalty * change
        slope = np.bincount(column, weights=(error + pull)[row], minlength=len(weights))
        slope -= np.bincount(twin_column, weights=pull[twin_row], minlength=len(weights))
        slope = np.append(slope / size + DECAY * weights, error.mean())
        moment, second = 0.9 * moment + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return ToxicityModel(dict(zip(vocabulary.tolist(), weights.tolist())), bias)


def last_sampled(marks: DataFrame) -> int | None:
    """The greatest ``mark`` (hash of a text) in the sample; a text is in it if its mark is among the lowest."""
    return marks.select("mark").distinct().orderBy("mark").limit(SAMPLE_TEXTS).agg(F.max("mark")).first()[0]


def sampled_texts(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> DataFrame:
    """Up to SAMPLE_TEXTS distinct texts that have a label, chosen by a hash of the text.

    Copies of a text count once, as toxic if one of their labels says so.
    """
    rows = labelled.filter(F.col(toxic).isNotNull()).select(F.col(text).alias("text"), F.col(toxic).cast("double").alias("toxic"))
    mark = F.xxhash64("text")
    return rows.filter(mark <= F.lit(last_sampled(rows.select(mark.alias("mark"))))).groupBy("text").agg(F.max("toxic").alias("toxic"))


def sampled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The sample of :func:`sampled_texts` from documents (doc_id, text) and their labels (doc_id, toxic).

    The labels are joined to hashes first, so only sampled texts are shuffled.
    """
    known = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    marked = documents.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    last = last_sampled(marked.select("doc_id", "mark").join(known, "doc_id"))
    texts = marked.filter(F.col("mark") <= F.lit(last)).join(known, "doc_id")
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def uneven_words(sample: DataFrame, terms: Sequence[str] = IDENTITY_TERMS) -> np.ndarray:
    """The sorted codes of the words that ``fit`` may weigh, counted over all texts of the sample."""
    rate = min(max(sample.agg(F.avg("toxic")).first()[0] or 0.0, 1e-3), 1 - 1e-3)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), COUNTED_TEXTS):
                part = batch.slice(start, COUNTED_TEXTS)
                rows, codes = _flat([np.fromiter(word_codes(text_words(t.as_py())), np.int64) for t in part.column(0)])
                words, places, seen = np.unique(codes, return_inverse=True, return_counts=True)
                toxic = np.bincount(places, weights=part.column(1).to_numpy()[rows], minlength=len(words))
                yield pa.RecordBatch.from_pydict({"word": words, "seen": seen, "toxic": toxic})

    counted = sample.select("text", "toxic").mapInArrow(count, "word long, seen long, toxic double")
    words = counted.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    z = F.abs(F.col("toxic") - rate * F.col("seen")) / F.sqrt(rate * (1 - rate) * F.col("seen") + 1)
    found = words.filter(z >= LEAST_Z - 1e-6).select("word").toArrow().column("word").to_numpy()
    return np.union1d(found, [crc32(w.encode()) for w in term_swaps(terms)]).astype(np.int64)


def learn_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", terms: Sequence[str] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the model on a sample of the rows that have a label."""
    return learn_from_sample(sampled_texts(labelled, text, toxic), terms)


def learn_from_sample(sample: DataFrame, terms: Sequence[str] = IDENTITY_TERMS, penalty: float = COUNTERFACTUAL_WEIGHT) -> ToxicityModel:
    """Fit the model on all texts of ``sample`` (text, toxic).

    Each line of ``terms`` holds identity terms that can stand for each other.
    Only words that the model may weigh reach the driver.
    """
    sample = stored_once(sample.repartition(SAMPLE_TEXTS // 200), "toxicity-sample")
    known, swaps = set(uneven_words(sample, terms).tolist()), term_swaps(terms)

    @F.arrow_udf("array<array<long>>")
    def both(texts: pa.Array) -> pa.Array:
        read = (text_words(t.as_py()) for t in texts)
        pairs = [[sorted(known & word_codes(w)), sorted(known & word_codes(twin_words(w, swaps)))] for w in read]
        return pa.array(pairs, pa.list_(pa.list_(pa.int64())))

    sample = sample.select("toxic", both("text").alias("codes"))
    found = sample.toArrow()
    codes = found.column("codes").combine_chunks()
    lists = codes.flatten()
    each = [lists[i].values.to_numpy(zero_copy_only=False) for i in range(len(lists))]
    return fit(each[::2], each[1::2], found.column("toxic").to_numpy(), terms, penalty)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The score of each text, 0 to 1."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return scored(text)


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity.

    Four of five folds of doc_id (by CRC-32) teach the model; fold 0 is held
    out. Returns doc_id, held_out, score and predicted (1 from a score of 0.5).
    """
    documents = read_table(spark, source_dir, "documents", "doc_id", "text")
    labels = read_table(spark, source_dir, "labels", "doc_id", "toxic")
    held_out = F.coalesce(id_fold("doc_id", 5) == 0, F.lit(False))
    model = learn_from_sample(sampled_documents(documents, labels.filter(~held_out)))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_civil(documents: DataFrame, labels: DataFrame, terms: Sequence[str] = IDENTITY_TERMS) -> DataFrame:
    """The documents that the classifier, taught by ``labels``, doesn't find toxic."""
    model = learn_from_sample(sampled_documents(documents, labels), terms)
    return documents.filter(toxicity("text", model) < 0.5)
