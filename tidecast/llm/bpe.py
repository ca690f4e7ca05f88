"""Exact byte-pair encoding and decoding of whole texts.

The encoder never runs the merge loop. An Aho-Corasick automaton finds the
longest vocabulary piece starting at every byte; a piece is taken only if the
merge rules could leave it next to the piece before it (the pair table), and
otherwise the encoder backs up to a shorter piece. Each position is given up at
most once, so a text takes linear time. The decoder copies piece bytes out of
one buffer by an offset table.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tidecast.llm.common import TokenizerFile, read_table, tokenizer_path

#: Letters, numbers and white space up to U+024F.
LETTERS, NUMBERS, BLANKS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\\t-\\r \\x85\\xa0"
#: The split of byte-level vocabularies for Latin text: English contractions,
#: letters, numbers, other signs, each with one blank before it, and white space.
LATIN_PRE_TOKEN = re.compile(
    f"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{BLANKS}{LETTERS}{NUMBERS}]+"
    f"|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")
#: Anything but Latin letters, general punctuation and currency signs.
NOT_LATIN = re.compile("[^\x00-ɏ\u2010-\u2027\u2030-\u205e\u20a0-\u20bf]")
ANY_SCRIPT = pre_tokenizers.ByteLevel(add_prefix_space=False)
#: Distinct pre-tokens a task remembers, and the longest that it remembers.
REMEMBERED, REMEMBERED_CHARS = 600_000, 40
#: Bytes that remembered ids may take, and the pair table, and what an entry of
#: each takes besides its text. A full memory starts anew.
MEMORY, WORD_BYTES, PAIR_BYTES = 96 << 20, 200, 100
#: Tokens decoded at once.
DECODED_AT_ONCE = 1 << 16


def pre_tokens(text: str) -> list[str]:
    """Cut a text into the pieces that merges never cross. Other scripts than
    Latin are cut by the tokenizer library, whose character tables decide."""
    if NOT_LATIN.search(text):
        return [text[a:b] for _, (a, b) in ANY_SCRIPT.pre_tokenize_str(text)]
    return LATIN_PRE_TOKEN.findall(text)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself where
    printable, else the next free letter from code point 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def packed_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class JoinedPieces:
    """The bytes of every piece in one buffer with an offset table."""

    def __init__(self, pieces: list[bytes]):
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
        self.buffer = np.frombuffer(b"".join(pieces), dtype=np.uint8)

    def _part(self, ids: np.ndarray) -> bytes:
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        source = np.arange(int(ends[-1])) + np.repeat(starts - (ends - sizes), sizes)
        return self.buffer[source].tobytes()

    def join(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join([self._part(ids[at:at + DECODED_AT_ONCE])
                         for at in range(0, len(ids), DECODED_AT_ONCE)])


class PieceBytes(JoinedPieces):
    """The pieces of a byte-level BPE vocabulary."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocab = spec["model"]["vocab"]
        self.pieces = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for word, i in vocab.items():
            self.pieces[i] = bytes(letters[c] for c in word)
        whole = list(self.pieces)
        for content, i in self.special.items():
            whole[i] = content.encode()
        super().__init__(whole)

    @classmethod
    def of(cls, text: str) -> PieceBytes:
        """From the text of a vocabulary file."""
        return cls(json.loads(text))

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        return self.join(np.frombuffer(packed, dtype="<u4")).decode("utf-8", errors="replace")


class BytePairEncoder:
    """Encode with a byte-level BPE vocabulary file (JSON)."""

    def __init__(self, text: str):
        spec = json.loads(text)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        table = PieceBytes(spec)
        self.special, pieces = table.special, table.pieces
        size = len(pieces)
        #: (left, right) -> merged piece, and each piece's own last merge.
        self.merged: dict[tuple[int, int], int] = {}
        self.parts = [(i, i) for i in range(size)]
        #: A piece's place in merge order; single bytes come first.
        self.rank = [0] * size
        for order, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, piece = (vocab[left], vocab[right]), vocab[left + right]
            self.merged[pair] = piece
            self.parts[piece] = pair
            self.rank[piece] = order + 1
        self.lengths = [len(p) for p in pieces]
        ids = {p: i for i, p in enumerate(pieces) if p}
        #: The longest piece that starts a piece and is shorter; -1: none.
        self.shorter = [next((ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in ids), -1)
                        for p in pieces]
        self.automaton = ahocorasick.Automaton()
        for piece, i in ids.items():
            self.automaton.add_word(piece.decode("latin-1"), i)
        self.automaton.make_automaton()
        #: The pair table, filled as pairs turn up: left << 32 | right.
        self.fits: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.splits = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether the merge rules leave ``left`` and ``right`` side by side: no
        merge across their border comes before one that made either of them."""
        a, b, before = left, right, len(self.parts)
        while True:
            across = self.merged.get((a, b))
            if across is not None and self.rank[across] < before:
                return False
            # undo the later of the two last merges; the border moves inwards
            if self.rank[a] > self.rank[b]:
                before, a = self.rank[a], self.parts[a][1]
            elif self.rank[b]:
                before, b = self.rank[b] + 1, self.parts[b][0]
            else:
                return True

    def encode_piece(self, word: str) -> list[int]:
        """Ids of one pre-token."""
        data = word.encode().decode("latin-1")
        lengths, shorter, fits = self.lengths, self.shorter, self.fits
        longest = [0] * len(data)
        for end, piece in self.automaton.iter(data):
            longest[end - lengths[piece] + 1] = piece
        out: list[int] = []
        open_at = bytearray(b"\x01") * (len(data) + 1)
        at, piece = 0, longest[0] if data else -1
        while at < len(data):
            last = out[-1] if out else -1
            while piece >= 0:
                end = at + lengths[piece]
                if open_at[end]:
                    if last < 0:
                        break
                    fit = fits.get(last << 32 | piece)
                    if fit is None:
                        fit = fits[last << 32 | piece] = self._may_follow(last, piece)
                    if fit:
                        break
                piece = shorter[piece]
            if piece >= 0:
                out.append(piece)
                at = end
                piece = longest[at] if at < len(data) else -1
            else:
                open_at[at] = 0
                piece = out.pop()
                at -= lengths[piece]
        return out

    def _packed(self, word: str) -> bytes:
        ids = packed_ids(self.encode_piece(word))
        if len(self.fits) * PAIR_BYTES > MEMORY:
            self.fits.clear()
        if len(word) <= REMEMBERED_CHARS:
            if self.known_bytes > MEMORY:
                self.known.clear()
                self.known_bytes = 0
            self.known[word] = ids
            self.known_bytes += WORD_BYTES + len(word) + len(ids)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers. A special
        token's string inside the text becomes that token."""
        known, packed = self.known, self._packed
        out = []
        for part in self.splits.split(text) if self.splits else [text]:
            if part in self.special:
                out.append(packed_ids([self.special[part]]))
            else:
                out += [known.get(w) or packed(w) for w in pre_tokens(part)]
        return b"".join(out)


@lru_cache(maxsize=2)
def encoder(file: TokenizerFile) -> BytePairEncoder:
    """The encoder of a vocabulary, built once per Python worker."""
    return BytePairEncoder(file.text)


@lru_cache(maxsize=2)
def piece_bytes(file: TokenizerFile) -> PieceBytes:
    """The decoder's tables, far smaller than the encoder's."""
    return PieceBytes.of(file.text)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text",
                 ids: str = "ids") -> DataFrame:
    """Add ``ids``: each text's token ids, packed as little-endian unsigned
    32-bit integers. A null text counts as empty; empty texts have empty ids;
    an existing column of that name is replaced. No row moves between tasks."""
    file = TokenizerFile(tokenizer)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(file).encode
        for texts in batches:
            yield texts.map(encode)

    return docs.withColumn(ids, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids",
               text: str = "decoded") -> DataFrame:
    """Add ``text``: the string that packed token ids stand for, special tokens
    included. Null ids count as empty."""
    file = TokenizerFile(tokenizer)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = piece_bytes(file).decode
        for packed in batches:
            yield packed.map(decode)

    return docs.withColumn(text, decoded(F.coalesce(F.col(ids), F.lit(b""))))


def round_trip(docs: DataFrame, encode: Callable[[], Callable[[str], bytes]],
               decode: Callable[[], Callable[[bytes], str]],
               ids_form: Callable[[bytes], bytes] = bytes, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and the SHA-256 digests ``ids_sha256`` and ``decoded_sha256``
    of each text's ids and of the text decoded from them.

    Ids and decoded texts stay inside the task: one Python worker encodes, decodes
    and hashes, and only the digests come back. ``encode`` and ``decode`` give the
    functions where they are needed; ``ids_form`` turns packed ids into the bytes
    to hash. A null text counts as empty.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        to_ids, to_text = encode(), decode()

        def row(one: str) -> tuple[int, str, str]:
            ids = to_ids(one)
            return (len(ids) // 4, hashlib.sha256(ids_form(ids)).hexdigest(),
                    hashlib.sha256(to_text(ids).encode()).hexdigest())

        for texts in batches:
            yield pd.DataFrame([row(t) for t in texts],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    found = digests(F.coalesce(F.col(text), F.lit("")))
    return docs.withColumn("_trip", found).select(
        *[c for c in docs.columns if c not in ("n_tokens", "ids_sha256", "decoded_sha256")], "_trip.*")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both sides of the round trip."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    file = TokenizerFile(tokenizer_path("byte_bpe_50k.json"))
    return round_trip(docs, lambda: encoder(file).encode, lambda: piece_bytes(file).decode
                      ).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
