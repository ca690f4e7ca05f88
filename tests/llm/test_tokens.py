"""Encoding, token counts and packing against the tokenizer library."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidecast.llm.bpe import decode_ids, encode_texts
from tidecast.llm.common import tokenizer_path
from tidecast.llm.packing import WordIds, best_fit, pack, pack_documents
from tidecast.llm.token_counts import count_tokens

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def library_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    found = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False)
    return [f.ids for f in found]


def test_encoding_equals_the_library_and_decodes_back(spark, odd_docs, odd_texts):
    path = tokenizer_path(BYTES)
    rows = {r["doc_id"]: r for r in decode_ids(encode_texts(odd_docs, path), path).collect()}
    for i, ids in enumerate(library_ids(BYTES, odd_texts)):
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids
        assert rows[i]["decoded"] == (odd_texts[i] or "")


def test_counts_equal_the_library(spark, odd_docs, odd_texts):
    rows = {r["doc_id"]: r["n_tokens"] for r in count_tokens(odd_docs, tokenizer_path(BYTES)).collect()}
    assert [rows[i] for i in range(len(odd_texts))] == [len(x) for x in library_ids(BYTES, odd_texts)]


def test_packed_documents_are_whole_and_gapless(spark, odd_docs, odd_texts):
    packed = pack_documents(odd_docs, tokenizer_path(WORDS)).toPandas()
    for i, ids in enumerate(library_ids(WORDS, odd_texts)):
        ids = [*ids, 1]
        mine = packed[packed["doc_id"] == i].sort_values("piece")
        assert mine["start"].tolist() == list(range(0, len(ids), 4096))
        assert mine["ids_crc32"].tolist() == [
            zlib.crc32(np.array(ids[at:at + 4096], "<u4").tobytes()) for at in range(0, len(ids), 4096)]
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= 4096
    assert packed["sequence_id"].nunique() <= packed["length"].sum() // 4096 + 2


def test_partitions_share_sequences(spark):
    lengths = [random.Random(3).randint(1, 900) for _ in range(400)]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id int, length long")
    packed = pack(rows.repartition(40), capacity=1000).toPandas()
    assert sorted(packed["id"]) == list(range(400))
    assert packed["sequence_id"].nunique() <= 1.08 * sum(lengths) / 1000 + 1


def test_every_letter_before_a_stop_or_comma():
    texts = [f"a{chr(c)}{end}" for c in range(0x110000) if chr(c).isalpha() for end in ".,"]
    assert len(texts) > 200_000
    with open(tokenizer_path(WORDS), encoding="utf-8") as file:
        encode = WordIds(file.read()).encode
    for at in range(0, len(texts), 20_000):
        part = texts[at:at + 20_000]
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encode(part, b"")]
        assert found == library_ids(WORDS, part)


def test_signs_after_a_word():
    texts = ["so!!", "SO,***", "don't.", "it's!", "rock'", "x'.", "3.", "a1;", "é$$$", "ß_", "<|endoftext|>", "a<|endoftext|>",
             "<|endoftext|>.", "!", "...", "", "a.b.", "q" * 60 + "?!", "q" * 30 + "#" * 60, "word\u0301!", "\u0130&&"]
    with open(tokenizer_path(WORDS), encoding="utf-8") as file:
        words = WordIds(file.read())
    for part in (texts, texts[::-1], [" ".join(texts)]):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(part, b"")] == library_ids(WORDS, part)
    # a word is looked up once, whatever signs follow it
    asked = []
    look_up, words._ids = words._ids, lambda new: asked.extend(new) or look_up(new)
    words.encode(["river river! river!? river,"], b"")
    assert asked.count("river") == 1 and not {"river!", "river!?", "river,"} & {*asked}


def test_long_and_short_pieces_from_different_partitions_meet(spark):
    rows = spark.range(0, 12_000, numPartitions=8).selectExpr("id", "if(id < 6000, 2500L, 1500L) as length")
    assert pack(rows).select("sequence_id").distinct().count() <= 6_200


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = best_fit(np.array([6, 7, 3, 4]), 10)
    assert bins[2] == bins[1] and bins[3] == bins[0]
    assert offsets.tolist() == [0, 0, 7, 6]


@pytest.mark.parametrize("job", [
    lambda d: encode_texts(d, tokenizer_path(BYTES)), lambda d: count_tokens(d, tokenizer_path(BYTES)),
    lambda d: pack_documents(d, tokenizer_path(WORDS))])
def test_empty_tables(no_docs, job):
    assert job(no_docs).count() == 0
