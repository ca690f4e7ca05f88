"""Toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic texts are used as examples; all others are unlabelled and
may be toxic too. The risk of a classifier is estimated from both sets with the
share of toxic texts, and the part that stands for harmless texts is kept from
turning negative, which is where such a fit would otherwise start to memorise.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.common import fold_of, read_table, stored

#: Bounds of the fit: toxic and unlabelled texts, and features.
TOXIC_TEXTS, UNLABELLED_TEXTS, FEATURES = 4_000, 12_000, 4_096
#: Letters of word parts. A feature must be so many times as common in toxic texts
#: as in all, and by so many standard deviations.
PART_LETTERS, LIFT, DEVIATIONS = (4, 5), 3, 4
WORDS = 250_000
WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> set[str]:
    """A word with its borders, and its parts of four and five letters."""
    marked = f"_{word}_"
    return {marked, *(marked[i:i + n] for n in PART_LETTERS for i in range(len(marked) - n + 1))}


class FeatureIndex:
    """Which known features a text holds."""

    def __init__(self, names: list[str]):
        self.names = {name: i for i, name in enumerate(names)}
        self.known: dict[str, tuple[int, ...]] = {}

    def _word(self, word: str) -> tuple[int, ...]:
        if len(self.known) > WORDS:
            self.known.clear()
        found = tuple(self.names[f] for f in word_features(word) if f in self.names)
        self.known[word] = found
        return found

    def of(self, text: str) -> list[int]:
        held: set[int] = set()
        for word in set(WORD.findall(text.lower())):
            found = self.known.get(word)
            held.update(self._word(word) if found is None else found)
        return sorted(held)


def fit_nnpu(toxic: list[np.ndarray], other: list[np.ndarray], size: int, prior: float,
             steps: int = 400, rate: float = 0.05, ridge: float = 1e-4) -> np.ndarray:
    """Weights (last: constant) of a linear classifier over present features.

    ``toxic`` and ``other`` hold each text's feature numbers; ``prior`` is the
    share of toxic texts among ``other``. Logistic loss, Adam steps."""
    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        flat = np.concatenate(rows).astype(np.int64) if rows else np.empty(0, np.int64)
        return flat, np.repeat(np.arange(len(rows)), [len(r) for r in rows]), len(rows)

    def score(m: tuple, w: np.ndarray) -> np.ndarray:
        return np.bincount(m[1], weights=w[m[0]], minlength=m[2]) + w[-1]

    def back(m: tuple, slope: np.ndarray) -> np.ndarray:
        out = np.bincount(m[0], weights=slope[m[1]], minlength=size + 1)
        out[-1] = slope.sum()
        return out / m[2]

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))

    p, u = matrix(toxic), matrix(other)
    w = np.zeros(size + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        of_p, of_u = score(p, w), score(u, w)
        harmless = np.logaddexp(0, of_u).mean() - prior * np.logaddexp(0, of_p).mean()
        down = back(u, sigmoid(of_u)) - prior * back(p, sigmoid(of_p))
        # below zero the harmless part is pushed back up and nothing else is learned
        slope = -down if harmless < 0 else prior * back(p, sigmoid(of_p) - 1) + down
        slope[:-1] += ridge * w[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    w[-1] -= least_risk_cut(score(p, w), score(u, w), prior)
    return w


def least_risk_cut(toxic: np.ndarray, other: np.ndarray, prior: float) -> float:
    """The score that parts the classes with the fewest errors, as estimated from
    toxic and unlabelled scores; of equal ones that in the widest gap."""
    scores = np.sort(np.concatenate([toxic, other]))
    cuts, gaps = (scores[1:] + scores[:-1]) / 2, np.diff(scores)
    found = 1 - np.searchsorted(np.sort(toxic), cuts) / len(toxic)
    flagged = 1 - np.searchsorted(np.sort(other), cuts) / len(other)
    risk = flagged - 2 * prior * found
    best = np.flatnonzero(risk <= risk.min() + 1e-9)
    return float(cuts[best[np.argmax(gaps[best])]])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, other = Counter(), Counter()
    for batch in batches:
        for is_toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = set(WORD.findall(text.as_py().lower()))
            (toxic if is_toxic else other).update(set().union(*map(word_features, words)))
    names = list(toxic.keys() | other.keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array([toxic[n] for n in names], pa.int64()),
         pa.array([other[n] for n in names], pa.int64())], ["feature", "toxic", "other"])


class ToxicityModel:
    """A fitted classifier: feature names, weights, and the share of toxic texts."""

    def __init__(self, names: list[str], weights: np.ndarray):
        self.index, self.weights = FeatureIndex(names), weights

    def score(self, text: str) -> float:
        total = self.weights[self.index.of(text)].sum() + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def fit_toxicity(texts: DataFrame, confirmed: DataFrame, prior: float, key: str = "doc_id",
                 text: str = "text") -> ToxicityModel:
    """Fit on at most ``TOXIC_TEXTS`` of the ``confirmed`` keys and
    ``UNLABELLED_TEXTS`` of all texts. Without confirmed texts every score is
    the ``prior``."""
    prior = float(np.clip(prior, 1e-3, 0.5))
    slim = texts.select(F.col(key).alias("id"), F.col(text).alias("text")).dropna()
    # both picks are ordered by a hash of the key, which says nothing about the text
    picked = (slim.select("id").join(confirmed.select(F.col(key).alias("id")).distinct(), "id")
              .orderBy(F.xxhash64("id")).limit(TOXIC_TEXTS).withColumn("toxic", F.lit(True)))
    others = (slim.select("id").orderBy(F.xxhash64("id", F.lit(1))).limit(UNLABELLED_TEXTS)
              .withColumn("toxic", F.lit(False)))
    # a stored list has a known size, so Spark sends it to the texts and not the reverse
    picks = stored(picked.union(others), "picks")
    chosen = stored(slim.join(picks, "id").select("toxic", "text")
                    .dropDuplicates().repartition(max(8, slim.sparkSession.sparkContext.defaultParallelism)), "chosen")
    sizes = {r["toxic"]: r["n"] for r in chosen.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(True):
        return ToxicityModel([], np.array([np.log(prior / (1 - prior))]))
    counts = (chosen.mapInArrow(_feature_counts, "feature string, toxic long, other long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    expected = F.col("other") * sizes[True] / max(1, sizes.get(False, 0))
    surplus = F.col("toxic") - expected
    telling = counts.where((F.col("toxic") >= LIFT * expected)
                           & (surplus > DEVIATIONS * F.sqrt(F.greatest(expected, F.lit(0.25)))))
    names = [r["feature"] for r in telling.orderBy(surplus.desc(), "feature").limit(FEATURES)
             .select("feature").collect()]
    index = FeatureIndex(names)

    @F.pandas_udf("array<int>")
    def held(found: pd.Series) -> pd.Series:
        return found.map(index.of)

    rows = chosen.select("toxic", held("text").alias("held")).toPandas()
    toxic = rows["toxic"].to_numpy(bool)
    features = rows["held"].to_numpy()
    return ToxicityModel(names, fit_nnpu(list(features[toxic]), list(features[~toxic]), len(names), prior))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from one half on). Null and
    empty texts are scored as texts without any feature; columns of these names
    are replaced."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score)

    return (docs.withColumn("score", scored(F.coalesce(F.col(text), F.lit(""))))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, tables_dir: str, folds: int = 5,
                      held: int = 0) -> DataFrame:
    """Toxicity of every document, learned from the folds that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold_of("doc_id", folds) == held, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
    share = labels.agg(F.avg("toxic")).first()[0]
    model = fit_toxicity(docs.where(~held_out), labels.where("toxic = 1"), share or 0.0)
    return with_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
