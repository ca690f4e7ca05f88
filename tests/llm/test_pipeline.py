"""The corpus pipeline's stages on odd rows, repeated rows and an empty table."""

from __future__ import annotations

import corpus_pipeline as pipeline
from tidecast.llm.packing import pack

GOOD = ("The old library opens at nine and its quiet reading room fills with students before noon. "
        "Most of them bring their own notes and stay until the evening bell rings. ")


def test_stages_on_odd_rows(spark, sf_dir, odd_docs):
    """Made-up texts: a good one twice under one id, its copy, and rows without an id."""
    good = [(900, GOOD, "en", "a", 0)] * 2 + [(901, GOOD, "en", "a", 0), (None, GOOD, "en", "a", 0),
                                              (None, "", "en", "a", 0), (902, None, None, None, None)]
    docs = spark.createDataFrame(good, odd_docs.drop("length", "component").schema).selectExpr(
        "*", "1 as length", "2 as component").union(odd_docs)
    for name, stage in pipeline.STAGES[:-1]:
        kept = pipeline.stored(stage(spark, docs, sf_dir), name)
        assert kept.columns == docs.columns
        if name == "quality":
            assert kept.where("text is null or trim(text) = ''").isEmpty()
            assert kept.where("doc_id in (900, 901) or doc_id is null and text like 'The old%'").count() == 4
        docs = kept
    assert [r.doc_id for r in docs.where("doc_id >= 900").collect()] == [900]
    pieces = pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_on_an_empty_table(spark, sf_dir, no_docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, no_docs, sf_dir).count() == 0


def test_packing_with_clashing_columns(spark):
    names = ["parent", "shift", "fill", "grp", "bin", "_bin"]
    pieces = spark.range(50).selectExpr("id", "1000 + id as length", "id as offset", "id as sequence_id",
                                        *[f"id as {n}" for n in names])
    rows = pack(pieces).collect()
    assert len(rows) == 50 and all(r[n] == r["id"] for r in rows for n in names)
    assert rows[0].__fields__ == ["id", "length", *names, "sequence_id", "offset"]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    # any three pieces fit together
    assert max(ends.values()) <= 4096 and 13 <= len(ends) <= 17
