"""SentencePiece encoding and token alignment against the tokenizer libraries."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidecast.llm.alignment import align_tokens, with_link_counts
from tidecast.llm.bpe import byte_letters, packed_ids
from tidecast.llm.common import tokenizer_path
from tidecast.llm.sentence_pieces import PieceEncoder, PieceText, decode_pieces, encode_pieces

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECES))


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(tokenizer_path(PIECES), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def strange_texts(odd_texts) -> list[str | None]:
    """The odd texts, blanks in every number, and random characters (all invented)."""
    rng = random.Random(9)
    kinds = [(1, 0xD800), (0xE000, 0x10FFFF), (32, 900), (32, 33), (10, 11)]
    noise = ["".join(chr(rng.randrange(*rng.choice(kinds))) for _ in range(rng.randint(1, 30)))
             for _ in range(300)]
    return [*odd_texts, *(" " * a + "x" + " " * b for a in range(0, 36, 5) for b in (0, 1, 17, 33)),
            "<s>a</s><0x41>", "a▁b ▁", "); \r;\r", *noise]


def test_pieces_equal_the_library(spark, library, strange_texts, no_docs):
    docs = spark.createDataFrame(list(enumerate(strange_texts)), "doc_id long, text string")
    path = tokenizer_path(PIECES)
    found = decode_pieces(encode_pieces(docs, path, last_piece="</s>"), path)
    rows = {r["doc_id"]: r for r in found.collect()}
    for i, text in enumerate(strange_texts):
        ids = library.encode(text or "", add_eos=True)
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids
        assert rows[i]["decoded"] == library.decode(ids)
    assert encode_pieces(no_docs, path).count() == 0


def test_any_two_pieces_side_by_side(library, model):
    rng = random.Random(2)
    encoder = PieceEncoder(model)
    for _ in range(5000):
        text = "".join(library.id_to_piece(rng.randrange(259, 32000)) for _ in range(2))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text)


def test_any_ids_decode_like_the_library(library, model):
    rng = random.Random(3)
    decode = PieceText(model).decode
    for _ in range(3000):
        ids = [rng.randrange(rng.choice([259, 32000])) for _ in range(rng.randint(0, 9))]
        assert decode(packed_ids(ids)) == library.decode(ids)


def matched(text: str | None, first, second) -> tuple[str, list[tuple[int, int]]]:
    """Groups and links by comparing every token with every other."""
    letters = byte_letters()

    def spans(ids, data) -> list[tuple[int, int, int]]:
        ends = np.cumsum([len(d) for d in data]).tolist()
        return list(zip(ids, [0, *ends], ends))

    whole = (" " + text).encode() if text else b""
    found = first.encode(" " + (text or ""), add_special_tokens=False)
    a = spans(found.ids, [bytes(letters[c] for c in t) for t in found.tokens])
    ids = second.encode(text or "")
    b = spans(ids, [bytes([i - 3]) if second.is_byte(i)
                    else second.id_to_piece(i).replace("▁", " ").encode() for i in ids])
    if not whole or b[-1][2] != len(whole):
        return "", []
    cuts = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = ["|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b))
              for low, high in zip([0, *cuts], cuts)]
    return ";".join(groups), [(i, j) for i, p, q in a for j, r, s in b if max(p, r) < min(q, s)]


def test_alignment_equals_comparing_all_tokens(spark, library, strange_texts, no_docs):
    texts = [t for t in strange_texts if len(t or "") < 1000]
    first = Tokenizer.from_file(tokenizer_path(BYTES))
    first.encode_special_tokens = True
    expected = [matched(t, first, library) for t in texts]
    held: dict[tuple[int, int], int] = {}
    for _, links in expected:
        for pair in set(links):
            held[pair] = held.get(pair, 0) + 1
    highest: dict[int, int] = {}
    for (a, _), n in held.items():
        highest[a] = max(highest.get(a, 0), n)

    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 as pair")
    paths = tokenizer_path(BYTES), tokenizer_path(PIECES)
    found = {r["doc_id"]: r for r in with_link_counts(align_tokens(docs, *paths)).collect()}
    assert len(found) == len(texts)
    for i, (groups, links) in enumerate(expected):
        row = found[i]
        assert row["groups"] == groups, json.dumps(texts[i])
        assert row["n_links"] == len(links)
        assert row["n_groups"] == groups.count("|")
        assert row["n_a"] == sum(
            len(g.split("|")[0].split(",")) for g in groups.split(";") if g)
        assert row["n_b"] == sum(len(g.split("|")[1].split(",")) for g in groups.split(";") if g)
        assert row["count_sum"] == sum(held[pair] for pair in links)
        assert row["n_best"] == sum(held[pair] == highest[pair[0]] for pair in links)
    assert with_link_counts(align_tokens(no_docs, *paths)).count() == 0
    repeated = with_link_counts(align_tokens(docs.where("doc_id = 10").union(docs.where("doc_id = 10")), *paths))
    assert [r["count_sum"] for r in repeated.collect()] == [2 * len(expected[10][1])] * 2
