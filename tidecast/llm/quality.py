"""Document quality from the text and from the site it comes from.

A logistic classifier over surface signs of a text gives its own evidence.
Hierarchical empirical Bayes adds that of the site: a host's share of good
documents is shrunk towards the corpus, a path's share towards its host, each by
a strength estimated from how much hosts and paths really differ. Sparse sites
thus say little, and only grouped sums are exchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.common import fold_of, hashed_share, read_table, spread_join, stored

#: Labelled documents that the classifier is fitted on, about; all, if there are fewer.
LABELLED_ROWS = 20_000
SIGNS = ["marks", "capitals", "repeats", "variety", "bars", "word_length", "digits", "size"]
MARK = re.compile(r"[#&*$%!^~@<>{}\\=+]")
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 10_000.0


def signs(text: str) -> list[float]:
    """Surface signs of a text; an empty text has them all at 0."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(SIGNS)
    letters = len(text)
    upper = sum(map(str.isupper, words))
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [
        min(2.0, len(MARK.findall(text)) / n), upper / n, repeats / n,
        len(set(words)) / n ** 0.9, words.count("|") / n, min(3.0, letters / n / 10),
        min(1.0, sum(map(str.isdigit, words)) / n), np.log1p(n) / 10,
    ]


def with_signs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``signs``, the array of surface signs of each whole text."""
    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(signs)

    return docs.withColumn("signs", measured(F.coalesce(F.col(text), F.lit(""))))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights (last: constant) of a ridge logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - y) + penalty * weights
        curve = (x.T * np.maximum(p * (1 - p), 1e-6)) @ x + np.diag(penalty)
        step = np.linalg.solve(curve, gradient)
        weights -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _logit(p: Column) -> Column:
    inside = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(inside / (1 - inside))


def _strength(groups: DataFrame, share: str, n: str, prior: str) -> float:
    """How many documents the prior of a level is worth: the method of moments
    on the spread of group shares around their prior."""
    p, size = F.col(prior), F.col(n)
    sums = groups.agg(
        F.sum(size * (F.col(share) - p) ** 2).alias("spread"),
        F.sum(p * (1 - p)).alias("noise"), F.sum(size * p * (1 - p)).alias("total")).first()
    if not sums["total"]:
        return MOST_STRENGTH
    real = max(0.0, sums["spread"] - sums["noise"]) / sums["total"]
    return float(np.clip(1 / real - 1 if real else MOST_STRENGTH, LEAST_STRENGTH, MOST_STRENGTH))


def site_posteriors(scored: DataFrame) -> tuple[DataFrame, float]:
    """Per (host, path) the posterior share of good documents, and the corpus share."""
    paths = stored(scored.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("own").alias("good")), "paths")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = 0.5 if total is None else float(total)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    hosts = hosts.withColumn("overall", F.lit(overall))
    of_host = _strength(hosts.withColumn("share", F.col("host_good") / F.col("host_n")),
                        "share", "host_n", "overall")
    hosts = hosts.select("host", ((F.col("host_good") + of_host * overall)
                                  / (F.col("host_n") + of_host)).alias("host_share"))
    both = stored(paths.join(hosts, "host"), "hosts")
    of_path = _strength(both.withColumn("share", F.col("good") / F.col("n")),
                        "share", "n", "host_share")
    return both.select(
        F.concat_ws("\x1f", "host", "path").alias("site"), "host_share",
        ((F.col("good") + of_path * F.col("host_share")) / (F.col("n") + of_path))
        .alias("path_share")), overall


def quality_scores(docs: DataFrame, labelled: DataFrame, host: Column, path: Column,
                   key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Score documents: ``own`` (text alone), ``host_share``, ``path_share``,
    ``quality`` (0 to 1) and ``keep`` (at least one half).

    ``labelled`` has ``key`` and ``quality`` 0 or 1 for some documents; other
    values are ignored, and a repeated key teaches once. Null hosts and paths form a site of their own. Null and
    empty texts have no signs and are never kept. If the labels name no good or no bad
    document, texts tell nothing and every other document is kept. Columns named in
    ``carry`` are handed on with each row.
    """
    measured = stored(with_signs(docs.select(
        F.col(key).alias("id"), F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"), F.col(text).alias("text"), *carry), "text")
        .select("id", "host", "path", F.coalesce(F.trim("text") == "", F.lit(True)).alias("blank"), "signs", *carry), "signs")
    labels = labelled.where("quality in (0, 1)").select(F.col(key).alias("id"), "quality")
    picked = labels.where(hashed_share(LABELLED_ROWS / max(1, labels.count()), "id"))
    sample = (measured.where("not blank").join(picked, "id").groupBy("id")
              .agg(F.min("signs").alias("signs"), F.min("quality").alias("quality"))
              .toPandas().sort_values("id"))
    weights, base = np.zeros(len(SIGNS) + 1), 0.5
    if sample["quality"].nunique() == 2:
        y = sample["quality"].to_numpy(float)
        weights, base = fit_logistic(np.stack(sample["signs"].to_list()), y), float(y.mean())
    sum_ = sum((F.col("signs")[i] * float(w) for i, w in enumerate(weights[:-1])),
               F.lit(float(weights[-1])))
    scored = measured.select("id", "host", "path", "blank", *carry,
                             F.when(F.col("blank"), 0.0).otherwise(1 / (1 + F.exp(-sum_))).alias("own"))
    sites, overall = site_posteriors(scored)
    joined = spread_join(scored.withColumn("site", F.concat_ws("\x1f", "host", "path")),
                         sites, "site", "id", "left")
    # the text's evidence, with the site's share in place of the sample's
    evidence = _logit(F.col("own")) - _logit(F.lit(base)) + _logit(F.col("path_share"))
    quality = F.when(F.col("blank"), 0.0).otherwise(1 / (1 + F.exp(-evidence)))
    return joined.select(F.col("id").alias(key), "own", "host_share", "path_share",
                         quality.alias("quality"), ((quality >= 0.5) & ~F.col("blank")).alias("keep"), *carry)


def document_quality(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None,
                     folds: int = 5, held: int = 0, carry: Sequence[str] = ()) -> DataFrame:
    """Quality of every document; labels of one fold are left for measuring.

    A document's source is its host, and the source's part in one language the
    path."""
    docs = read_table(spark, tables_dir, "documents") if docs is None else docs
    labels = read_table(spark, tables_dir, "labels").where(fold_of("doc_id", folds) != held)
    return quality_scores(docs, labels, F.col("source"), F.col("lang"), carry=carry)
