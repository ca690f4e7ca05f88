"""Line up the tokens of two tokenizers over the same text.

Both tokenizers say which span of the text each token covers. Those spans are
coarse where a character takes several bytes: a token may hold a part of one, or a
single byte of it. There the token's own bytes say where it ends. Where tokens of
both sides end together, a group of matching tokens ends.

Neither tokenizer joins what a blank parts, so a text is handled word by word, and
a task aligns each distinct word once: all new words of a batch as one text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidecast.llm.bpe import JoinedPieces, PieceBytes
from tidecast.llm.common import ModelFile, TokenizerFile, read_table, stored, tokenizer_path
from tidecast.llm.sentence_pieces import CUTS, PieceText, read_model

#: A word with the white space before it, or white space at the end of a text.
WORD = re.compile(r"\s*\S(?:[^ ]*\S)?(?= |\Z)|.+", re.DOTALL)
#: Texts whose new words are looked up together, and words aligned as one text.
TEXTS_AT_ONCE, WORDS_AT_ONCE = 256, 500
#: The longest word that is remembered, the memory for such words, and what one
#: takes besides its own text.
REMEMBERED_CHARS, MEMORY, WORD_BYTES = 40, 200 << 20, 300
RESULT = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
          "links array<struct<pair: long, times: long>>")


class Word(NamedTuple):
    """One word's tokens: groups as text, each closed by a semicolon; links as packed
    pairs (first id << 32 | second id); and the number of tokens of either side."""

    groups: str
    links: bytes
    n_a: int
    n_b: int


class Aligner:
    """Align a byte-level BPE vocabulary (first side) with a SentencePiece model."""

    def __init__(self, vocabulary: str, model: bytes):
        # Spark already uses every core
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_str(vocabulary)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        self.first_bytes = PieceBytes.of(vocabulary)
        self.second_bytes = PieceText(model)
        #: Every id as text before a comma, a bar or a semicolon.
        ids = range(max(len(self.first_bytes.offsets), len(self.second_bytes.offsets)))
        self.names = [f"{i}{mark}" for i in ids for mark in ",|;"]
        self.known: dict[str, Word | None] = {}
        self.known_bytes = 0

    @staticmethod
    def _ends(spans: np.ndarray, pieces: JoinedPieces, ids: np.ndarray) -> np.ndarray:
        """Where tokens end, in bytes: where their spans do, and inside characters by
        the bytes that the tokens stand for."""
        sizes = pieces.offsets[ids + 1] - pieces.offsets[ids]
        whole = spans[1::2] - spans[::2] == sizes
        return np.where(whole, spans[1::2], np.cumsum(sizes))

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and ends of both sides; None if a side doesn't give the text back."""
        data = text.encode()
        found = self.first.encode(text, add_special_tokens=False)
        a = np.array(found.ids, np.int64)
        # characters to bytes: a character ends where the next lead byte starts
        leads = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        a_spans = np.append(leads, len(data))[np.array([*chain.from_iterable(found.offsets)])]
        # the model itself puts a blank first
        pieces = self.second.encode(text[1:], return_type="proto").pieces
        b = np.array([p.id for p in pieces], np.int64)
        b_spans = 1 + np.array([x for p in pieces for x in (p.begin, p.end)], np.int64)
        if self.first_bytes.join(a) != data or self.second_bytes.join(b) != data:
            return None
        return a, self._ends(a_spans, self.first_bytes, a), b, self._ends(b_spans, self.second_bytes, b)

    def _align(self, words: list[str]) -> list[Word | None]:
        """Align words that follow one another in a text."""
        tokens = self._tokens("".join(words))
        if tokens is None:
            return [None] if len(words) == 1 else [self._align([w])[0] for w in words]
        a, a_ends, b, b_ends = tokens
        word_ends = np.cumsum([len(w.encode()) for w in words])
        # every stretch between two cuts of either side is one link
        cuts = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        shared = np.append(cuts[1:] == cuts[:-1], False)
        ends, cuts = cuts[shared], cuts[~shared]
        links = (a[np.searchsorted(a_ends, cuts)] << 32) | b[np.searchsorted(b_ends, cuts)]
        link_stops = np.searchsorted(cuts, word_ends, "right") * 8
        # tokens by group, the first side's before the second's
        group = 2 * np.searchsorted(ends, np.concatenate([a_ends, b_ends]))
        group[len(a):] += 1
        order = np.argsort(group, kind="stable")
        group = group[order]
        marks = np.where(np.append(group[1:] != group[:-1], True), 1 + (group & 1), 0)
        names = [self.names[i] for i in (3 * np.concatenate([a, b])[order] + marks).tolist()]
        a_stops = np.searchsorted(a_ends, word_ends, "right")
        b_stops = np.searchsorted(b_ends, word_ends, "right")
        packed = links.astype("<i8").tobytes()
        found, at, a_at, b_at = [], 0, 0, 0
        for stop, a_stop, b_stop in zip(link_stops.tolist(), a_stops.tolist(), b_stops.tolist()):
            found.append(Word("".join(names[a_at + b_at:a_stop + b_stop]), packed[at:stop],
                              a_stop - a_at, b_stop - b_at))
            at, a_at, b_at = stop, a_stop, b_stop
        return found

    def _learn(self, words: list[str]) -> None:
        # white space at a text's end would merge with the word after it
        solid = [w for w in words if not w[-1].isspace()]
        groups = [solid[at:at + WORDS_AT_ONCE] for at in range(0, len(solid), WORDS_AT_ONCE)]
        for group in groups + [[w] for w in words if w[-1].isspace()]:
            self.known.update(zip(group, self._align(group)))
        self.known_bytes += sum(WORD_BYTES + 20 * len(w) for w in words)

    @staticmethod
    def _words(text: str | None) -> list[str]:
        words = WORD.findall(" " + text) if text else []
        if len(words) > 1 and words[-1].isspace():
            words[-2:] = [words[-2] + words[-1]]
        return words

    def align(self, texts: list[str | None]) -> Iterator[Word]:
        """Each text's tokens. Texts that are null, empty, or not given back by a
        tokenizer have none."""
        known = self.known
        if self.known_bytes > MEMORY:
            known.clear()
            self.known_bytes = 0
        split = [self._words(t) for t in texts]
        new = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in known]
        self._learn(new)
        for words in split:
            parts = [known[w] for w in words]
            if None in parts:
                parts = []
            yield Word("".join([p.groups for p in parts])[:-1], b"".join([p.links for p in parts]),
                       sum([p.n_a for p in parts]), sum([p.n_b for p in parts]))
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del known[word]
                self.known_bytes -= WORD_BYTES + 20 * len(word)


@lru_cache(maxsize=1)
def aligner(vocabulary: TokenizerFile, model: ModelFile) -> Aligner:
    """The aligner of two tokenizers, built once per Python worker."""
    return Aligner(vocabulary.text, model.data)


def _as_arrow(words: list[Word]) -> dict[str, pa.Array]:
    """Columns of `RESULT`; each text's links once, with their number of times."""
    distinct = [np.unique(np.frombuffer(w.links, "<i8"), return_counts=True) for w in words]
    stops = np.cumsum([0] + [len(pairs) for pairs, _ in distinct]).astype(np.int32)
    links = pa.StructArray.from_arrays(
        [pa.array(np.concatenate([d[i] for d in distinct]).astype(np.int64)) for i in (0, 1)],
        ["pair", "times"])
    return {
        "n_a": pa.array([w.n_a for w in words], pa.int64()),
        "n_b": pa.array([w.n_b for w in words], pa.int64()),
        "n_groups": pa.array([w.groups.count("|") for w in words], pa.int64()),
        "n_links": pa.array([len(w.links) // 8 for w in words], pa.int64()),
        "groups": pa.array([w.groups for w in words], pa.string()),
        "links": pa.ListArray.from_arrays(pa.array(stops), links),
    }


def align_tokens(docs: DataFrame, vocabulary: str, model: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, and how the tokens of both tokenizers match.

    ``groups`` lists groups of ids that cover the same bytes, such as
    ``a1,a2|b1;a3|b2,b3``; ``links`` every pair of ids that overlap (first id << 32 |
    second id) and its number of times. ``vocabulary`` is a byte-level BPE file and
    reads each text with a blank before it; ``model`` is a SentencePiece file.

    Special tokens are never made; their strings are plain text. A text that is null,
    empty, or not given back in full by a tokenizer has no tokens: zeros, an empty
    string and an empty list. Repeated rows and null keys are ordinary rows.
    """
    files = TokenizerFile(vocabulary), ModelFile(model)
    pieces = read_model(files[1].data).pieces
    if not all(CUTS[1].fullmatch(p.piece.replace("▁", " ")) for p in pieces):
        raise ValueError("needs a model whose pieces hold no blank after another character")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(*files).align
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = _as_arrow(list(align(part.column(1).to_pylist())))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *found.values()], [key, *found])

    slim = docs.select(key, text)
    return slim.mapInArrow(aligned, f"`{key}` {slim.schema[key].dataType.simpleString()}, {RESULT}")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by what the whole table says of them.

    A pair's count is the number of rows that hold it linked. ``count_sum`` adds the
    counts of all links of a row; ``n_best`` is the number of links whose count is
    the highest of their first id. Rows without links have zeros.

    Distinct pairs are counted before they are exchanged, and links meet their counts in
    an exchange by pair, since the number of pairs has no useful bound. A row holds a
    pair once, so even the commonest one is a small part of all links.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.inline("links"))
    first_id = Window.partitionBy(F.shiftright("pair", 32))
    counts = stored(
        links.groupBy("pair").agg(F.count("*").alias("rows"))
        .withColumn("best", F.col("rows") == F.max("rows").over(first_id)), "link_counts")
    totals = links.join(counts.hint("merge"), "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("rows")).alias("count_sum"))
    return rows.join(totals, "_row", "left").select(
        *[c for c in aligned.columns if c != "links"],
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in every
    document, and how common their links are in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = align_tokens(docs, tokenizer_path("byte_bpe_50k.json"),
                           tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
