"""Language shares of documents, by mixture inference.

Each language has a table of letter-trigram frequencies, counted over all
labelled documents. A document is seen as a mixture: each of its words comes
from one language. Expectation-maximisation estimates the shares from the
words' likelihoods, for the likeliest language alone, then the likeliest two,
and so on; another language is accepted only if the likelihood gains more than
a penalty that grows with the logarithm of the number of words. The language
with the largest share is the document's language.

A text that is null or has no letter gets the language ``und`` and no shares.

``keep_identified`` also drops letter noise and texts in none of the languages:
the likelihood per letter of their own mixture falls far short of what labelled
documents have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.tables import id_fold, read_table

UNKNOWN = "und"
#: Trigrams are counted by hash; the table of a language has so many cells.
CELLS = 1 << 16
SPACE = 32
#: A further language must raise the log-likelihood by so many times log(words).
PENALTY = 4.0
STEPS = 12
SMOOTHING = 0.5
#: A text may fall short of the typical likelihood by so many times what 95 % of labelled documents do.
TOLERANCE = 6.0
#: Least such shortfall, where labelled documents are all alike.
LEAST_SHORTFALL = 4.0
#: Short texts vary more, by the root of their letters; beyond so many letters documents differ as much as before.
VARYING_LETTERS = 400


def _folded_letters() -> np.ndarray:
    """Lower-case letter for each code point of the basic plane; other characters become a space."""
    letters = (chr(i) if chr(i).isalpha() else " " for i in range(1 << 16))
    return np.array([ord(c.lower()[0]) for c in letters], dtype=np.uint32)


LETTERS = _folded_letters()


def letters_of(text: str) -> np.ndarray:
    """The code points of a text between two spaces, with all but letters as spaces."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    if points.max() < len(LETTERS):
        return LETTERS[points]
    far = points >= len(LETTERS)
    found = LETTERS[np.where(far, SPACE, points)]
    found[far] = [p if chr(p).isalpha() else SPACE for p in points[far]]
    return found


def trigram_cells(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of the trigram around each letter, and where each word begins among them."""
    at = np.flatnonzero(letters != SPACE)
    mixed = letters[at - 1] * np.uint32(0x9E3779B1) + letters[at] * np.uint32(0x85EBCA6B) + letters[at + 1] * np.uint32(0xC2B2AE35)
    return (mixed ^ mixed >> np.uint32(15)) >> np.uint32(4) & np.uint32(CELLS - 1), np.flatnonzero(letters[at - 1] == SPACE)


@dataclass
class LanguageModel:
    """``log_odds[cell, i]``: log frequency of a trigram cell in ``languages[i]``."""

    languages: list[str]
    log_odds: np.ndarray

    def inferred(self, text: str | None) -> tuple[dict[str, float], float, int]:
        """The mixture of a text: shares of its words by language, largest first, its log-likelihood, and the letters."""
        cells, starts = trigram_cells(letters_of(text)) if text else ((), ())
        if not len(cells) or not self.languages:
            return {}, 0.0, len(cells)
        words = np.add.reduceat(self.log_odds[cells], starts, axis=0)
        likeliest = words.max(axis=1, keepdims=True)
        likelihood = np.exp(words - likeliest).astype(np.float64) + 1e-12
        theta, _ = mixture(likelihood)
        order = np.argsort(-theta, kind="stable")
        first = order[0]
        best, chosen, found = np.log(likelihood[:, first]).sum(), order[:1], np.ones(1)
        for size in range(2, int((theta > 0.01).sum()) + 1):
            part, gained = mixture(likelihood[:, order[:size]])
            gained -= PENALTY * (size - 1) * np.log(len(words) + 1)
            if gained <= best:
                break
            best, chosen, found = gained, order[:size], part
        shares = {self.languages[i]: float(share) for share, i in sorted(zip(found, chosen), key=lambda x: (-x[0], x[1]))}
        return shares, float(likeliest.sum() + np.log(likelihood[:, chosen] @ found).sum()), len(cells)

    def shares(self, text: str | None) -> dict[str, float]:
        """Shares of a text's words by language, largest first; empty without letters."""
        return self.inferred(text)[0]

    def likelihood(self, text: str | None) -> tuple[float, float] | None:
        """Log-likelihood per letter of the text's mixture, and how much it counts; None without letters."""
        _, total, letters = self.inferred(text)
        return (total / letters, float(np.sqrt(min(letters, VARYING_LETTERS)))) if letters else None


def mixture(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares by expectation-maximisation, and their log-likelihood."""
    theta = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(STEPS):
        theta = theta * (likelihood.T @ (1 / (likelihood @ theta))) / len(likelihood)
    return theta, float(np.log(likelihood @ theta).sum())


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count the trigrams of all rows that have a text and a language.

    Tasks count for themselves first. What reaches the driver is one number for
    each language and cell.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for own, name in zip(batch.column(0), batch.column(1).to_pylist()):
                cells, _ = trigram_cells(letters_of(own.as_py()))
                table = counts.setdefault(name, np.zeros(CELLS, dtype=np.int64))
                table += np.bincount(cells, minlength=CELLS)
        for name, table in counts.items():
            used = np.flatnonzero(table)
            yield pa.RecordBatch.from_pydict({"language": [name] * len(used), "cell": used.astype(np.int32), "n": table[used]})

    rows = labelled.select(F.col(text), F.col(language)).dropna()
    counted = rows.mapInArrow(count, "language string, cell int, n long").groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counted["language"].unique())
    table = np.full((CELLS, len(names)), SMOOTHING)
    table[counted["cell"], np.searchsorted(names, counted["language"])] += counted["n"]
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify(text: Column | str, model: LanguageModel) -> Column:
    """A struct for each text: language, score (its share of the words) and the shares of all languages found."""

    @F.arrow_udf("struct<language:string,score:double,shares:map<string,double>>")
    def identified(texts: pa.Array) -> pa.Array:
        shares = [model.shares(t.as_py()) for t in texts]
        kind = pa.struct({"language": pa.string(), "score": pa.float64(), "shares": pa.map_(pa.string(), pa.float64())})
        first = (next(iter(found.items()), (UNKNOWN, 0.0)) for found in shares)
        return pa.array([(name, share, list(found.items())) for (name, share), found in zip(first, shares)], kind)

    return identified(text)


def identify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document.

    Three of four folds of doc_id (by CRC-32) teach the model; the held-out
    fold 2 shows its accuracy. Returns doc_id, held_out, lang_pred and score.
    """
    documents = read_table(spark, source_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(id_fold("doc_id", 4) == 2, F.lit(False))
    model = learn_languages(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def typical_likelihood(labelled: DataFrame, model: LanguageModel) -> tuple[float, float]:
    """The median log-likelihood per letter of texts, and how far a text may fall short of it.

    Tasks return a histogram, whose size doesn't depend on the number of texts.
    """

    @F.arrow_udf("struct<likelihood:double,root:double>")
    def measured(texts: pa.Array) -> pa.Array:
        found = (model.likelihood(t.as_py()) for t in texts)
        return pa.array([f and {"likelihood": round(f[0], 2), "root": round(f[1])} for f in found], pa.struct({"likelihood": pa.float64(), "root": pa.float64()}))

    found = labelled.select(measured("text").alias("m")).filter("m IS NOT NULL").groupBy("m.likelihood", "m.root").count().toArrow()
    likelihood, root, count = (found.column(i).to_numpy() for i in range(3))
    if not len(count) or not model.languages:
        return 0.0, float("inf")

    def quantile(values: np.ndarray, part: float) -> float:
        order = np.argsort(values)
        return float(values[order][np.searchsorted(np.cumsum(count[order]), part * count.sum())])

    typical = quantile(likelihood, 0.5)
    return typical, TOLERANCE * max(LEAST_SHORTFALL, quantile((typical - likelihood) * root, 0.95))


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents in a language that their own ``lang`` labels teach.

    What is typical is measured on a fourth of the labelled documents, with a
    model of the others. Without labels all documents with a letter stay.
    """
    labelled = documents.filter("lang IS NOT NULL")
    held_out = F.coalesce(id_fold("doc_id", 4) == 2, F.lit(False))
    typical, tolerated = typical_likelihood(labelled.filter(held_out), learn_languages(labelled.filter(~held_out)))
    model = learn_languages(labelled)

    @F.arrow_udf("boolean")
    def identified(texts: pa.Array) -> pa.Array:
        found = (model.likelihood(t.as_py()) for t in texts)
        return pa.array([f is not None and (typical - f[0]) * f[1] <= tolerated for f in found], pa.bool_())

    return documents.filter(identified("text"))
