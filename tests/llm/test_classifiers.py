"""Held-out accuracy of the language, quality and toxicity models, and odd rows."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tidecast.llm.language import WORD, count_languages, fit_languages, letter_runs, padded, split_words, with_language
from tidecast.llm.quality import document_quality, quality_scores
from tidecast.llm.toxicity import document_toxicity, fit_toxicity, with_toxicity


def sentence(rng: random.Random, syllables: str, n: int) -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def test_languages(spark, odd_docs, no_docs):
    rng = random.Random(2)
    tongues = {"xa": "the ing and er on", "xb": "ß sch ein ung der", "xc": "ción os la ar que"}
    rows = [(f"{lang}", sentence(rng, s, 30)) for lang, s in tongues.items() for _ in range(60)]
    model = fit_languages(spark.createDataFrame([*rows, (None, "x"), ("xa", None)], "lang string, text string"))
    asked = [(lang, sentence(rng, s, 12)) for lang, s in tongues.items() for _ in range(30)]
    found = with_language(spark.createDataFrame(asked, "lang string, text string"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and r["accepted"] and 0.5 < r["score"] <= 1 for r in found)
    odd = with_language(odd_docs, model).where("text is null or text in ('', '   ')").collect()
    assert {(r["lang_pred"], r["score"], r["accepted"]) for r in odd} == {("und", 0.0, False)}
    assert not with_language(spark.createDataFrame([("漢字仮名" * 20,)], "text string"), model).first()["accepted"]
    assert fit_languages(no_docs) is None
    assert with_language(odd_docs, None).where("lang_pred != 'und'").count() == 0


def test_rare_languages_reject_strange_texts(spark):
    """A language with one text among very many has a limit of its own."""
    many = spark.range(60_000).selectExpr("'xa' as lang", "concat('the ing and er on ', id) as text")
    rare = spark.createDataFrame([("xb", "ción os la ar que")], "lang string, text string")
    model = fit_languages(many.union(rare))
    asked = spark.createDataFrame([("ción la que",), ("漢字仮名" * 20,)], "text string")
    found = [(r["lang_pred"], r["accepted"]) for r in with_language(asked, model).collect()]
    assert found == [("xb", True), ("xb", False)]


def test_large_alphabets_keep_every_word(spark):
    """All words of three letters, each once: none may be dearer than another."""
    letters = [chr(0xAC00 + i) for i in range(60)]
    rows = [("xk", " ".join(a + b + c for b in letters for c in letters)) for a in letters]
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    asked = spark.createDataFrame([(x * 3,) for x in (letters[0], letters[30], letters[-1])], "text string")
    costs = [r["cross_entropy"] for r in with_language(asked, model).collect()]
    assert max(costs) - min(costs) < 1e-6


def test_quality_on_held_out_labels(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = document_quality(spark, sf_dir).join(labels.withColumnRenamed("quality", "label"), "doc_id")
    held = scored.where("crc32(cast(doc_id as string)) % 5 = 0")
    assert held.select(F.avg(F.expr("int(keep = (label = 1))"))).first()[0] > 0.95


def test_sparse_sites_shrink_to_their_prior(spark):
    """Texts are plain words (good) or marks (poor); one host is mostly poor."""
    rows, labels = [], []
    for i in range(400):
        host, good = ("bad", i % 10 == 0) if i < 200 else ("fine", i % 10 != 0)
        rows.append((i, "plain words here today" if good else "x### y$$$ z%%% w&&&", host, "p"))
        labels.append((i, int(good)))
    rows += [(1000, "plain words here today", "once", "p"), (1001, None, None, None)]
    found = {r["doc_id"]: r for r in quality_scores(
        spark.createDataFrame(rows, "doc_id long, text string, h string, p string"),
        spark.createDataFrame(labels, "doc_id long, quality int"), F.col("h"), F.col("p")).collect()}
    assert found[0]["path_share"] < 0.2 < 0.8 < found[399]["path_share"]
    assert 0.3 < found[1000]["path_share"] < 0.8
    assert found[1000]["keep"] and not found[1001]["keep"]


def test_toxicity(spark, sf_dir, odd_docs, no_docs):
    labels = spark.read.parquet(f"{sf_dir}/../sf0.1/labels.parquet")
    held = document_toxicity(spark, f"{sf_dir}/../sf0.1").where("held_out").join(labels, "doc_id")
    shares = {r["toxic"]: r["p"] for r in held.groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()}
    assert shares[1] > 0.75 and shares[0] < 0.02
    model = fit_toxicity(odd_docs, no_docs.select("doc_id"), 0.1)
    scores = with_toxicity(odd_docs, model).select("score", "predicted").distinct().collect()
    assert len(scores) == 1 and abs(scores[0]["score"] - 0.1) < 1e-6 and scores[0]["predicted"] == 0


def test_language_models_have_one_row_for_each_key(spark):
    rows = spark.createDataFrame([("en", "the tree"), ("de", "der tee"), ("fr", "le the")], "lang string, text string")
    entries = count_languages(rows).entries.toPandas()
    assert entries["key"].is_unique and entries["at"].map(len).max() == 3
    assert (entries["at"].map(len) == entries["value"].map(len)).all()


def test_texts_are_taken_apart_by_their_distinct_words():
    # made up for the test: capital sigmas, signs inside and around words, odd white space
    texts = ["ΟΔΟΣ ΣΑΣ, ΟΔΟΣ.", None, "", "it's x_1 a²b\u00a0É\u2003é\x85Z 漢字、仮名 12 ", "İstanbul ΑΣ\u200bΑ It's"]
    words, which, sizes = split_words(pa.array(texts))
    held = [words[i] for i in which]
    found = [WORD.findall((t or "").lower()) for t in texts]
    assert held == sum(found, []) and sizes.tolist() == list(map(len, found))
    assert len(set(words)) == len(words)
    runs, ends, lengths = letter_runs(["banana", "", "bananas", "𝔘na"])
    letters = ["".join(map(chr, run)) for run in runs[ends]]
    assert letters == [padded(w)[i:i + 4] for w in ("banana", "bananas", "𝔘na") for i in range(len(w) + 1)]
    assert lengths.tolist() == [7, 0, 8, 4] and len(runs) == len(set(letters)) < len(letters)
