"""Shards, fingerprints and nearest neighbours against plain Python."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tidecast.llm.fingerprints import deleted, inserted, likeness, printed, with_lanes, with_next_text
from tidecast.llm.neighbours import nearest
from tidecast.llm.shards import assign_shards


def test_shards_are_even_and_complete(spark, odd_docs, no_docs):
    rng = random.Random(4)
    texts = ["copy of a text"] * 700 + ["é" * rng.randint(0, 60) for _ in range(1300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = assign_shards(docs, 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * found["size"].max()
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard")["slot"])
    assert all(found.set_index("doc_id")["size"][i] == len(t.encode()) + 16 for i, t in enumerate(texts))
    assert assign_shards(odd_docs, 5).count() == odd_docs.count()
    assert assign_shards(no_docs, 5).count() == 0


def test_fingerprints_follow_their_parts(spark):
    rows = [("First one.\nSecond one.", "Second one.\nFirst one.", "Third."), ("", None, "x"),
            ("a\nb\nb", "b\na\nb", "a")]
    docs = spark.createDataFrame(rows, "a string, b string, c string").withColumn(
        "ac", F.concat_ws("\n", "a", "c"))
    for column in ("a", "b", "c", "ac"):
        docs = with_lanes(docs, column, f"of_{column}")
    for r in docs.select(
            (F.col("of_a") == F.col("of_b")).alias("same"), likeness("of_a", "of_b").alias("one"),
            likeness("of_a", "of_c").alias("less"), F.length(printed(F.col("of_a"))).alias("length"),
            (inserted(F.col("of_a"), F.col("of_c")) == F.col("of_ac")).alias("grown"),
            (deleted(F.col("of_ac"), F.col("of_c")) == F.col("of_a")).alias("shrunk")).collect():
        assert r["same"] and r["grown"] and r["shrunk"] and r["one"] == 1 and r["less"] < 0.6
        assert r["length"] == 15 * 89


def test_long_texts_without_common_parts_are_not_alike(spark):
    texts = spark.createDataFrame([(n,) for n in (5_000, 20_000, 100_000)], "n int").selectExpr(
        *(f"array_join(transform(sequence(1, n), i -> concat('{x} ', n, ' ', i, '.')), ' ') as {x}" for x in "ab"))
    lanes = with_lanes(with_lanes(texts, "a", "of_a"), "b", "of_b")
    assert max(r["near"] for r in lanes.select(likeness("of_a", "of_b").alias("near")).collect()) < 0.2


def test_every_document_meets_the_next(spark, no_docs):
    ids = random.Random(6).sample(range(10_000), 500)
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = {r["doc_id"]: r["next_text"] for r in with_next_text(docs, "doc_id", "text").collect()}
    order = sorted(ids, reverse=True)
    assert found == {a: f"t{b}" for a, b in zip(order, [*order[1:], order[0]])}
    assert with_next_text(no_docs, "doc_id", "text").count() == 0


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(9000, 16)).astype("float32")
    x[100:160] = x[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 16), (9100, [float("nan")] * 16), (9200, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<float>")
    found = nearest(table, F.col("vec_id") % 100 == 0).toPandas()
    assert found["query_id"].nunique() == 90 and len(found) == 900
    hits = 0
    for query, near in found.groupby("query_id"):
        distance = np.sqrt(((x.astype(float) - x[query]) ** 2).sum(1))
        assert np.allclose(near["score"], distance[near["vec_id"]], rtol=1e-12)
        distance[query] = np.inf
        hits += len(set(np.lexsort([np.arange(9000), distance])[:10]) & set(near["vec_id"]))
    assert hits / 900 >= 0.9
    assert found[found["query_id"] == 100].sort_values("rank")["vec_id"].tolist() == list(range(101, 111))
    assert nearest(table.limit(0), F.lit(True)).count() == 0
