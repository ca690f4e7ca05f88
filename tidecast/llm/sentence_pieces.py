"""Exact SentencePiece encoding and decoding of whole texts.

A merge-type model joins the two neighbours whose joint piece scores best, over
and over. The encoder gets the same pieces without doing so: an Aho-Corasick
automaton finds the longest piece starting at every character, and a piece is
taken if merging its text together with the piece before it gives those two
pieces again. Otherwise the encoder backs up to a shorter piece. A bitfield marks
positions that led nowhere, so each is given up once and a text takes linear time.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from tidecast.llm.bpe import (
    MEMORY,
    PAIR_BYTES,
    REMEMBERED_CHARS,
    WORD_BYTES,
    JoinedPieces,
    packed_ids,
    round_trip,
)
from tidecast.llm.common import ModelFile, read_table, tokenizer_path

#: How models write a blank, and the types of pieces in a model file.
BLANK, NORMAL, UNKNOWN, CONTROL, BYTE = "▁", 1, 2, 3, 6
#: Ways to cut a text, finest first: before blanks and where letters meet other
#: characters, before blanks only, and nowhere.
OTHERS = "\\d_²³¹"
CUTS = [re.compile(cut) for cut in (
    f" *[^\\W{OTHERS}]+| *(?:[^\\w ]|[{OTHERS}])+| +", " *[^ ]+| +", "(?s:.+)")]
#: What the unknown piece decodes to.
UNKNOWN_TEXT = " ⁇ "

# every byte that is no UTF-8 becomes a U+FFFD of its own
codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


def read_model(data: bytes) -> model_format.ModelProto:
    """A model file's content. Models with a normaliser, without byte fallback or
    of another type than merges aren't encoded by this module: ``ValueError``."""
    model = model_format.ModelProto.FromString(data)
    form, trained = model.normalizer_spec, model.trainer_spec
    if (trained.model_type != trained.BPE or not trained.byte_fallback
            or form.precompiled_charsmap or form.remove_extra_whitespaces
            or not form.add_dummy_prefix or trained.treat_whitespace_as_suffix
            or {p.type for p in model.pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}):
        raise ValueError("needs a merge-type model with byte fallback and plain text")
    return model


class PieceText(JoinedPieces):
    """The decoder: each piece's bytes, found by an offset table."""

    def __init__(self, data: bytes):
        pieces = read_model(data).pieces
        super().__init__([self._bytes_of(p) for p in pieces])
        self.visible = np.array([p.type != CONTROL for p in pieces])
        self.blank_first = np.array([p.type == NORMAL and p.piece[:1] == BLANK for p in pieces])

    @staticmethod
    def _bytes_of(piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        text = {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}.get(piece.type, piece.piece)
        return text.replace(BLANK, " ").encode()

    def decode(self, packed: bytes) -> str:
        """The text of packed ids, without the blank that encoding puts first."""
        ids = np.frombuffer(packed, dtype="<u4")
        first = ids[self.visible[ids]][:1]
        text = self.join(ids).decode("utf-8", errors="each_byte")
        return text[1:] if self.blank_first[first].any() else text


class PieceEncoder:
    """Encode with a merge-type model file. Blanks stand for themselves here."""

    def __init__(self, data: bytes, last_piece: str | None = None):
        model = read_model(data)
        self.byte_ids = [0] * 256
        self.score: dict[str, float] = {}
        names: dict[str, int] = {}
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
            elif p.type == NORMAL:
                names[p.piece.replace(BLANK, " ")] = i
                self.score[p.piece.replace(BLANK, " ")] = p.score
            elif p.piece == last_piece:
                self.last = [i]
        if last_piece is None:
            self.last = []
        #: Numbers from here on are characters that no piece stands for.
        self.size = len(model.pieces)
        # a piece that merges don't lead to never comes out
        reached = {w: i for w, i in names.items() if self.merged(w) == [w]}
        self.words = [""] * self.size
        #: The longest shorter piece that starts a piece, at last its first
        #: character; -1: none.
        self.shorter = [-1] * self.size
        self.automaton = ahocorasick.Automaton()
        for word, i in reached.items():
            self.words[i] = word
            self.automaton.add_word(word, i)
            if len(word) > 1:
                self.shorter[i] = next((reached[word[:n]] for n in range(len(word) - 1, 0, -1)
                                        if word[:n] in reached), self.size + ord(word[0]))
        self.automaton.make_automaton()
        self.lengths = [len(w) for w in self.words]
        # merges never cross a cut that leaves all pieces whole
        self.parts = next(cut for cut in CUTS if all(cut.fullmatch(w) for w in names))
        self.fits: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def merged(self, text: str) -> list[str]:
        """The pieces that merging leaves: the best score first, ties from the left."""
        score = self.score
        parts = list(text)
        joint = [score.get(a + b, -inf) for a, b in zip(parts, parts[1:])]
        while joint and (best := max(joint)) > -inf:
            i = joint.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joint[i]
            if i:
                joint[i - 1] = score.get(parts[i - 1] + parts[i], -inf)
            if i < len(joint):
                joint[i] = score.get(parts[i] + parts[i + 1], -inf)
        return parts

    def _text(self, piece: int) -> str:
        return self.words[piece] if piece < self.size else chr(piece - self.size)

    def _fit(self, left: int, right: int) -> bool:
        """Whether the two pieces' joint text merges into just these two."""
        a, b = self._text(left), self._text(right)
        return self.merged(a + b) == [a, b]

    def pieces(self, word: str) -> list[int]:
        """The pieces of a text that merges never leave."""
        size, lengths, shorter, fits = self.size, self.lengths, self.shorter, self.fits
        if len(fits) * PAIR_BYTES > MEMORY:
            fits.clear()
        longest = [0] * len(word)
        for end, piece in self.automaton.iter(word):
            longest[end - lengths[piece] + 1] = piece
        if 0 in longest:  # no piece starts there: the character itself
            longest = [piece or size + ord(c) for piece, c in zip(longest, word)]
        out: list[int] = []
        failed = bytearray(len(word) // 8 + 1)
        last, at, piece = -1, 0, longest[0]
        while at < len(word):
            while piece >= 0:
                end = at + (lengths[piece] if piece < size else 1)
                if not failed[end >> 3] >> (end & 7) & 1:
                    if last < 0:
                        break
                    pair = last << 32 | piece
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self._fit(last, piece)
                    if fit:
                        break
                piece = shorter[piece] if piece < size else -1
            if piece >= 0:
                out.append(piece)
                last, at = piece, end
                piece = longest[at] if at < len(word) else -1
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= lengths[last] if last < size else 1
                piece = shorter[last] if last < size else -1
                out.pop()
                last = out[-1] if out else -1
        return out

    def _packed(self, word: str) -> bytes:
        ids = self.pieces(word)
        if max(ids) >= self.size:
            ids = [i for piece in ids for i in (
                [piece] if piece < self.size
                else [self.byte_ids[b] for b in chr(piece - self.size).encode()])]
        packed = packed_ids(ids)
        if len(word) <= REMEMBERED_CHARS:
            if self.known_bytes > MEMORY:
                self.known.clear()
                self.known_bytes = 0
            self.known[word] = packed
            self.known_bytes += WORD_BYTES + len(word) + len(packed)
        return packed

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, the last piece included."""
        known, packed = self.known, self._packed
        body = " " + text.replace(BLANK, " ") if text else ""
        return b"".join([*[known.get(w) or packed(w) for w in self.parts.findall(body)],
                         packed_ids(self.last)])


@lru_cache(maxsize=2)
def piece_encoder(file: ModelFile, last_piece: str | None) -> PieceEncoder:
    """The encoder of a model, built once per Python worker."""
    return PieceEncoder(file.data, last_piece)


@lru_cache(maxsize=2)
def piece_text(file: ModelFile) -> PieceText:
    return PieceText(file.data)


def decimal_ids(packed: bytes) -> bytes:
    """Packed ids as decimal numbers with a blank between."""
    return " ".join(map(str, np.frombuffer(packed, "<u4").tolist())).encode()


def encode_pieces(docs: DataFrame, model: str, text: str = "text", ids: str = "ids",
                  last_piece: str | None = None) -> DataFrame:
    """Add ``ids``: each text's piece ids, packed as little-endian unsigned 32-bit
    integers, then the id of ``last_piece`` (such as ``</s>``) if one is named.

    A null text counts as empty; empty texts have no other id. An existing column
    of that name is replaced. No row moves between tasks.
    """
    file = ModelFile(model)
    read_model(file.data)  # an unfit model fails here, not in the tasks

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = piece_encoder(file, last_piece).encode
        for texts in batches:
            yield texts.map(encode)

    return docs.withColumn(ids, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode_pieces(docs: DataFrame, model: str, ids: str = "ids",
                  text: str = "decoded") -> DataFrame:
    """Add ``text``: what packed piece ids stand for. Control pieces give nothing;
    bytes that are no UTF-8 become U+FFFD each; null ids count as empty."""
    file = ModelFile(model)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = piece_text(file).decode
        for packed in batches:
            yield packed.map(decode)

    return docs.withColumn(text, decoded(F.coalesce(F.col(ids), F.lit(b""))))


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with an end piece and decode it again; digests of both."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    file = ModelFile(tokenizer_path("piece_bpe_32k.model"))
    return round_trip(docs, lambda: piece_encoder(file, "</s>").encode,
                      lambda: piece_text(file).decode, decimal_ids
                      ).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
