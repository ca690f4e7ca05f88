"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps; the
last returns the packed pieces. ``run`` writes every stage's result as Parquet and
reads it back, so that a stage can be looked at or repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.common import read_table, stored, tokenizer_path
from tidecast.llm.language import learned_languages
from tidecast.llm.near_duplicates import near_duplicates
from tidecast.llm.packing import pack_documents
from tidecast.llm.quality import document_quality


def _once(docs: DataFrame) -> DataFrame:
    """One row for each id; rows without an id stay."""
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"))
                      .where("n > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return docs
    return (docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
            .union(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that text and site mark as poor, and blank ones, with or without an id."""
    read = ["doc_id", "source", "lang", "text"]
    marks = {"_row": F.xxhash64(*read), "_check": F.hash(*read)}
    scored = document_quality(spark, sf_dir, docs.withColumns(marks), carry=list(marks))
    rejected = stored(scored.where("not keep").select(*marks).distinct(), "rejected")
    return docs.withColumns(marks).join(rejected, list(marks), "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return learned_languages(docs, F.lit(True), docs.columns).where("_found.accepted").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each id. Groups
    are named by ids, so documents without an id stay."""
    copies = stored(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "copies")
    return _once(docs.join(copies, "doc_id", "left_anti").select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
