"""Toxicity scores from two Kneser-Ney letter models, one of toxic and one of ordinary documents.

Each model gives the likelihood of a word's letters after the five before them.
Both back off to the same shorter histories, whose counts come from the words of
both classes. A rare spelling thus gets nearly equal likelihoods, unless its own
letters were seen in one class more than in the other. A text is judged by the log
ratio per letter of its most toxic word and of all its words. The more different
words a text has, the higher its strongest one scores by chance, so their number
counts as well. A small logistic regression turns the three into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.llm.common import documents, prepare_text_workers
from housegap.llm.token_memo import Remembered
from housegap.sources.tables import read_table

HISTORY = 5
DISCOUNT = 0.75
ALPHABET = 200
#: The classifier is fitted on at most so many labelled documents of each class, chosen by a hash of doc_id.
SAMPLE_DOCUMENTS = 5_000
#: Shorter words count as so many letters, as few letters show little.
LEAST_LETTERS = 6
#: Expected weights before any document is seen: bias, strongest word, all words, logarithm of different words.
PRIOR_WEIGHTS = (-6.0, 6.0, 0.0, 0.0)
REJECT_FROM = 0.3

#: Words whose scores a Python worker keeps at hand.
REMEMBERED_WORDS = 80_000

_WORD = re.compile(r"[^\W\d_]+")


def letter_counts(labelled: DataFrame) -> pd.DataFrame:
    """How often each letter follows each history in ordinary (``n0``) and toxic (``n1``) documents."""
    words = (labelled.select("toxic", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .filter("word <> ''").groupBy("word", "toxic").count())
    letters = words.select("toxic", "count", F.concat(F.lit("^"), "word", F.lit("$")).alias("word")).withColumn(
        "i", F.explode(F.sequence(F.lit(2), F.length("word"))))
    start = F.greatest(F.lit(1), F.col("i") - HISTORY)
    return (letters.groupBy(F.substr("word", start, F.col("i") - start).alias("history"),
                            F.substr("word", F.col("i"), F.lit(1)).alias("letter"))
            .agg(*(F.sum(F.when(F.col("toxic") == y, F.col("count")).otherwise(0)).alias(f"n{y}") for y in (0, 1)))
            .toPandas())


class _Backoff:
    """Kneser-Ney estimate for shortened histories: counts the different histories that a pair was cut from."""

    def __init__(self, pairs: set[tuple[str, str]]):
        self._ways: Counter = Counter()
        while pairs:
            cut = [(history[1:], letter) for history, letter in pairs if history]
            self._ways.update(cut)
            pairs = set(cut)
        self._total, self._kinds = Counter(), Counter()
        for (history, _), n in self._ways.items():
            self._total[history] += n
            self._kinds[history] += 1
        self._known = Remembered(self._estimate)

    def _estimate(self, pair: tuple[str, str]) -> float:
        history, letter = pair
        shorter = self._known[history[1:], letter] if history else 1 / ALPHABET
        if not self._total[history]:
            return shorter
        return (max(self._ways[pair] - DISCOUNT, 0) + DISCOUNT * self._kinds[history] * shorter) / self._total[history]

    def __getitem__(self, pair: tuple[str, str]) -> float:
        return self._known[pair]


def log_ratios(counts: pd.DataFrame) -> dict[str, float]:
    """Log of the toxic over the ordinary likelihood, by history and letter.

    For a letter that neither class has seen after a history, the shared backoff
    cancels out and the ratio depends on the history alone, kept under its own key.
    """
    pairs = list(zip(counts["history"], counts["letter"]))
    shared = _Backoff(set(pairs))
    logs, seen = [], set()
    for column in ("n0", "n1"):
        total, kinds = Counter(), Counter()
        for (history, _), n in zip(pairs, counts[column]):
            total[history] += n
            kinds[history] += n > 0
        spare = {h: DISCOUNT * kinds[h] / total[h] if total[h] else 1.0 for h in total}
        logs.append({f"{h}{c}": math.log((max(n - DISCOUNT, 0) / total[h] if total[h] else 0) + spare[h] * shared[h[1:], c])
                     for (h, c), n in zip(pairs, counts[column])}
                    | {f"{h} ": math.log(spare[h]) for h in spare})
    return {key: logs[1][key] - value for key, value in logs[0].items()}


def _word_score(ratios: dict[str, float], word: str) -> float:
    marked, score = f"^{word}$", 0.0
    for i in range(1, len(marked)):
        history = marked[max(0, i - HISTORY):i]
        ratio = ratios.get(history + marked[i])
        score += ratios.get(f"{history} ", 0.0) if ratio is None else ratio
    return score


def evidence(text: F.Column, ratios: dict[str, float], spark: SparkSession) -> F.Column:
    """Log ratios per letter of a text's most toxic word and of all its words, and the logarithm of its
    different words; zeros without words. A word's end counts as a letter."""
    shared = spark.sparkContext.broadcast(ratios)

    @F.pandas_udf("top double, mean double, variety double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = Remembered(lambda word: _word_score(shared.value, word), REMEMBERED_WORDS)
        for texts in batches:
            rows = []
            for text in texts:
                found = Counter(_WORD.findall((text or "").lower()))
                top = max((words[w] / max(len(w) + 1, LEAST_LETTERS) for w in found), default=0.0)
                letters = sum(n * (len(w) + 1) for w, n in found.items())
                rows.append((top, sum(n * words[w] for w, n in found.items()) / max(letters, 1), math.log1p(len(found))))
            yield pd.DataFrame(rows, columns=["top", "mean", "variety"])

    return weigh(text)


def fit_weights(found: np.ndarray, toxic: np.ndarray, shift: float) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards the prior weights.

    ``found`` has a row of evidence for each document.
    ``shift`` is the log odds by which toxic documents are rarer in the corpus than in the sample.
    """
    x = np.column_stack([np.ones(len(found)), found])
    prior = np.array(PRIOR_WEIGHTS)

    def loss(w: np.ndarray) -> float:
        odds = x @ w - shift
        return np.logaddexp(0, odds).sum() - toxic @ odds + ((w - prior) ** 2).sum() / 2

    weights = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights - shift, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(prior)), x.T @ (toxic - p) - (weights - prior))
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
    return weights


def toxicity_score(docs: DataFrame, labels: DataFrame) -> F.Column:
    """Fit a classifier and return its score of the column ``text``, from 0 to 1.

    ``labels`` (doc_id, toxic) marks documents of ``docs``; null labels are skipped.
    Two thirds of the chosen documents train the letter models, the rest the weights.
    Without labelled documents of both classes the prior weights decide.
    """
    spark = docs.sparkSession
    prepare_text_workers(spark)
    known = labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    draw = F.xxhash64("doc_id")
    chosen = [known.filter(F.col("toxic") == y).orderBy(draw).limit(SAMPLE_DOCUMENTS) for y in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))
    ratios = log_ratios(letter_counts(sample.filter(part > 0)))
    held = (sample.filter(part == 0).select("toxic", evidence(F.col("text"), ratios, spark).alias("e"))
            .select("toxic", "e.*").toPandas())
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    rarer = [max(1, sizes.get(y, 0)) / max(1, min(SAMPLE_DOCUMENTS, sizes.get(y, 0))) for y in (0, 1)]
    # The sample shows toxic documents more often than the corpus does; the weights are fitted for the corpus.
    weights = fit_weights(held[["top", "mean", "variety"]].to_numpy(), held["toxic"].to_numpy(),
                          math.log(rarer[1] / rarer[0]))
    e = evidence(F.col("text"), ratios, spark)
    bias, top, mean, variety = (float(w) for w in weights)
    return 1 / (1 + F.exp(-(F.lit(bias) + top * e["top"] + mean * e["mean"] + variety * e["variety"])))


def held_out(doc_id: F.Column) -> F.Column:
    """Documents whose labels are kept for measuring the classifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row (doc_id, held_out, score, predicted) per document; null texts count as empty."""
    score = toxicity_score(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= REJECT_FROM).cast("int"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of the whole documents table."""
    return score_documents(documents(spark, root), read_table(spark, root, "labels"))
