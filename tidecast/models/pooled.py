"""One boosted-tree model pooled over a whole panel of series, with MLlib.

Series of different sizes share one model once their target and lags are
divided by the series' own mean absolute sales. The fit is MLlib's
``GBTRegressor`` (distributed over the training rows, which are persisted
for its iterations). For recursive forecasting the fitted ensemble is
compiled into a Column expression (nested ``CASE WHEN`` per tree, summed with
the tree weights), so forecasts evaluate it inside the recursion fold. The
model's size is bounded by ``max_iter * 2**(max_depth + 1)`` nodes, whatever
the data size, so compiling it on the driver is safe.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import numpy as np

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPLIT = re.compile(r"^If \(feature (\d+) <= (\S+)\)$")
_ELSE = re.compile(r"^Else \(feature (\d+) > (\S+)\)$")
_LEAF = re.compile(r"^Predict: (\S+)$")


def fit_pooled(train: DataFrame, inputs: Sequence[str], label: str, max_iter: int = 20,
               max_depth: int = 4, step_size: float = 0.2, seed: int = 7) -> GBTRegressionModel:
    """Fit one GBT model on ``train`` (the inputs as double columns)."""
    assembled = VectorAssembler(inputCols=list(inputs), outputCol="features",
                                handleInvalid="keep").transform(
        train.select(*[F.col(c).cast("double") for c in inputs],
                     F.col(label).cast("double").alias(label)))
    assembled = assembled.select("features", label).persist()
    try:
        model = GBTRegressor(featuresCol="features", labelCol=label, maxIter=max_iter,
                             maxDepth=max_depth, stepSize=step_size, seed=seed).fit(assembled)
    finally:
        assembled.unpersist()
    return model


def predict_pooled(model: GBTRegressionModel, df: DataFrame, inputs: Sequence[str],
                   out: str = "prediction") -> DataFrame:
    """Score ``df`` with MLlib's own ``transform``."""
    assembled = VectorAssembler(inputCols=list(inputs), outputCol="_features",
                                handleInvalid="keep").transform(
        df.withColumns({c: F.col(c).cast("double") for c in inputs}))
    return (model.setFeaturesCol("_features").setPredictionCol(out).transform(assembled)
            .drop("_features"))


def _parse_tree(lines: list[str], i: int):
    line = lines[i]
    m = _LEAF.match(line)
    if m:
        return ("leaf", float(m.group(1))), i + 1
    m = _SPLIT.match(line)
    if not m:
        raise ValueError(f"unexpected tree line: {line!r}")
    feature, threshold = int(m.group(1)), float(m.group(2))
    left, i = _parse_tree(lines, i + 1)
    if not _ELSE.match(lines[i]):
        raise ValueError(f"expected Else, got {lines[i]!r}")
    right, i = _parse_tree(lines, i + 1)
    return ("split", feature, threshold, left, right), i


def tree_structure(model: GBTRegressionModel) -> list[tuple[float, tuple]]:
    """``(weight, tree)`` per tree, read from the model's description."""
    text = model.toDebugString.splitlines()
    weights = list(model.treeWeights)
    trees, i = [], 0
    while i < len(text):
        if text[i].strip().startswith("Tree "):
            body = []
            j = i + 1
            while j < len(text) and not text[j].strip().startswith("Tree "):
                body.append(text[j].strip())
                j += 1
            tree, _ = _parse_tree([b for b in body if b], 0)
            trees.append(tree)
            i = j
        else:
            i += 1
    return list(zip(weights, trees))


def _tree_column(node, x: Sequence[Column]) -> Column:
    if node[0] == "leaf":
        return F.lit(node[1])
    _, f, t, left, right = node
    return F.when(x[f] <= F.lit(t), _tree_column(left, x)).otherwise(_tree_column(right, x))


def pooled_column(model: GBTRegressionModel, inputs: Mapping[str, Column],
                  names: Sequence[str]) -> Column:
    """The ensemble as one Column of the named input Columns."""
    x = [inputs[n].cast("double") for n in names]
    total = F.lit(0.0)
    for weight, tree in tree_structure(model):
        total = total + F.lit(float(weight)) * _tree_column(tree, x)
    return total


def tree_arrays(model: GBTRegressionModel) -> list[tuple[float, dict]]:
    """Each tree as flat node arrays (feature, threshold, left, right, value;
    ``left < 0`` marks a leaf), with its weight, for vectorized evaluation."""
    out = []
    for weight, tree in tree_structure(model):
        nodes: list[list] = []

        def add(node) -> int:
            i = len(nodes)
            nodes.append([0, 0.0, -1, -1, 0.0])
            if node[0] == "leaf":
                nodes[i][4] = node[1]
            else:
                _, f, t, left, right = node
                nodes[i][0], nodes[i][1] = f, t
                nodes[i][2] = add(left)
                nodes[i][3] = add(right)
            return i

        add(tree)
        arr = np.array(nodes, dtype=float)
        out.append((float(weight), {"feature": arr[:, 0].astype(np.int64), "threshold": arr[:, 1],
                                    "left": arr[:, 2].astype(np.int64),
                                    "right": arr[:, 3].astype(np.int64), "value": arr[:, 4]}))
    return out


def predict_arrays(trees: list[tuple[float, dict]], x: np.ndarray) -> np.ndarray:
    """The ensemble on every row of ``x`` at once (left when x <= threshold)."""
    rows = np.arange(x.shape[0])
    total = np.zeros(x.shape[0])
    for weight, t in trees:
        idx = np.zeros(x.shape[0], dtype=np.int64)
        while True:
            inner = t["left"][idx] >= 0
            if not inner.any():
                break
            go_right = x[rows, t["feature"][idx]] > t["threshold"][idx]
            nxt = np.where(go_right, t["right"][idx], t["left"][idx])
            idx = np.where(inner, nxt, idx)
        total += weight * t["value"][idx]
    return total


def sparse_inputs(df: DataFrame, inputs: Sequence[str], present: Mapping[str, Column],
                  out: str = "features") -> tuple[DataFrame, list[str]]:
    """Add ``out``, one vector of all inputs, for series that don't all have the same.

    An input in ``present`` takes two places: its value, and 1 where that condition says
    that the row's series has it. Both stay empty elsewhere, so a missing input differs
    from a zero. Returns the names of the places too; they belong to the model.
    """
    columns, names = {}, []
    for c in inputs:
        value = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        if c in present:
            columns[f"_has_{c}"] = present[c].cast("double")
            value = F.when(present[c], value).otherwise(0.0)
            names.append(f"has {c}")
        columns[f"_in_{c}"] = value
        names.append(c)
    assembled = VectorAssembler(inputCols=list(columns), outputCol=out).transform(df.withColumns(columns))
    return assembled.drop(*columns), names


def kept_rounds(errors: Sequence[float], patience: int) -> int:
    """Rounds to keep: the first with the least error, if rounds stop once ``patience``
    of them in a row brought no new least error."""
    best = 0
    for i, error in enumerate(errors):
        if error < errors[best]:
            best = i
        elif i - best >= patience:
            break
    return best + 1


def first_rounds(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model as it was after its first ``rounds`` trees."""
    whole, sc = model._java_obj, SparkSession.active().sparkContext
    kind = sc._jvm.org.apache.spark.ml.regression
    trees = sc._gateway.new_array(kind.DecisionTreeRegressionModel, rounds)
    weights = sc._gateway.new_array(sc._jvm.double, rounds)
    for i in range(rounds):
        trees[i], weights[i] = whole.trees()[i], whole.treeWeights()[i]
    return GBTRegressionModel(kind.GBTRegressionModel(
        whole.uid(), trees, weights, whole.numFeatures()))


def fit_until_flat(train: DataFrame, validation: DataFrame, label: str, rounds: int,
                   patience: int = 100, max_depth: int = 4, step_size: float = 0.01,
                   seed: int = 7) -> tuple[GBTRegressionModel, list[tuple[int, float, float]]]:
    """Fit boosted trees on ``train`` (``features`` and ``label``) and keep the round that
    does best on ``validation``.

    Returns the model up to that round, and per round its mean squared error on the
    training and the validation rows. ``rounds`` caps the trees; all of them are fitted
    in one run, since the errors of every round then take one pass over the rows each.
    """
    train, validation = (df.select("features", label).persist() for df in (train, validation))
    try:
        model = GBTRegressor(labelCol=label, maxIter=rounds, maxDepth=max_depth,
                             stepSize=step_size, seed=seed).fit(train)
        errors = [model.evaluateEachIteration(df, "squared") for df in (train, validation)]
    finally:
        train.unpersist()
        validation.unpersist()
    log = [(i, *both) for i, both in enumerate(zip(*errors), 1)]
    return first_rounds(model, kept_rounds(errors[1], patience)), log
