"""One model over uploads with different inputs, stopped by validation."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.models.pooled import first_rounds, fit_until_flat, kept_rounds, sparse_inputs
from tidecast.plans.pooled_uploads import pooled_upload_rows
from tidecast.plans.uploads import read_uploads, upload_split_labels


@pytest.mark.parametrize("errors, patience, kept", [
    ([3, 2, 1], 5, 3), ([3, 1, 1, 1], 5, 2), ([3, 2, 2.5, 2.4, 1], 2, 2), ([3, 2, 2.5, 1, 9], 3, 4), ([1], 1, 1)])
def test_patience(errors, patience, kept):
    assert kept_rounds(errors, patience) == kept


def test_a_missing_input_differs_from_zero(spark):
    rows = spark.createDataFrame([(1, 5.0, True), (2, 0.0, True), (3, 7.0, False), (4, None, True)],
                                 "id int, warm double, has boolean")
    found, names = sparse_inputs(rows, ["id", "warm"], {"warm": F.col("has")})
    assert names == ["id", "has warm", "warm"] and found.columns == [*rows.columns, "features"]
    assert [r.features.toArray().tolist() for r in found.orderBy("id").collect()] == [
        [1, 1, 5], [2, 1, 0], [3, 0, 0], [4, 1, 0]]


def test_the_kept_rounds_predict_as_they_did(spark):
    rng = random.Random(3)  # made-up series: half of them have a column that drives sales
    points = [(i % 2 == 0, rng.random(), rng.random()) for i in range(600)]
    rows = spark.createDataFrame([(h, x, 3 * (x > 0.5) * h + 0.1 * e, i % 3 == 0)
                                  for i, (h, x, e) in enumerate(points)],
                                 "has boolean, x double, label double, later boolean")
    ready, _ = sparse_inputs(rows, ["x"], {"x": F.col("has")})
    train, later = ready.where("not later"), ready.where("later")
    model, log = fit_until_flat(train, later, "label", rounds=6, patience=2, max_depth=3, step_size=0.3)
    kept = len(model.treeWeights)
    assert kept == kept_rounds([r[2] for r in log], 2) and len(log) == 6
    for rounds in {1, kept}:
        scored = first_rounds(model, rounds).transform(later).select("prediction", "label").toPandas()
        assert np.isclose(((scored["prediction"] - scored["label"]) ** 2).mean(), log[rounds - 1][2])
    assert log[kept - 1][2] < 0.05  # the mean alone would leave about 1.7


def test_rows_follow_the_split_labels(spark, small_dir):
    rows = pooled_upload_rows(read_uploads(spark, small_dir))
    labels = upload_split_labels(spark, small_dir).select("upload_id", "row_no", F.col("split").alias("label"))
    found = rows.join(labels, ["upload_id", "row_no"]).toPandas()
    assert len(found) == rows.count() > 0 and (found["split"] == found["label"]).all()
    for _, one in found.groupby("upload_id"):
        assert set(one["split"]) == {"train", "validation", "test"}
        mean = one.loc[one["split"] == "train", "sales"].abs().mean()
        assert np.allclose(one["scale"], mean or 1)
        assert one["has_promo"].iloc[0] or (one["promo"] == 0).all()
