"""Token counts of whole texts without their token ids.

A text is cut into pre-tokens and each distinct one is counted once per text.
Within a task the distinct pre-tokens that are new get their piece counts from
the tokenizer in one batch; joining those to the texts' pre-token frequencies
and summing gives the token counts. Nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidecast.llm.bpe import REMEMBERED, REMEMBERED_CHARS, pre_tokens
from tidecast.llm.common import TokenizerFile, read_table, tokenizer_path

#: Texts whose distinct pre-tokens are looked up together.
TEXTS_AT_ONCE = 64


class PieceCounts:
    """Piece counts per distinct pre-token of a byte-level BPE tokenizer."""

    def __init__(self, text: str):
        # Spark already uses every core
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.starts_blank = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_blank[[i for piece, i in vocabulary.items() if piece[0] == "Ġ"]] = True
        self.known: dict[str, int] = {}

    def pieces(self, words: list[str]) -> dict[str, int]:
        """Pieces of each pre-token. Those of a blank and letters are encoded as one
        text, which is much faster, and parted where a piece starts with a blank."""
        plain = [w for w in words if w[0] == " " and w[1:].isalpha()]
        found: dict[str, int] = {}
        if plain:
            whole = self.tokenizer.encode_batch_fast(["".join(plain)], add_special_tokens=False)
            ids = whole[0].ids
            starts = np.flatnonzero(self.starts_blank[ids])
            if len(starts) == len(plain):  # else some pre-token has several parts
                found = dict(zip(plain, np.diff(starts, append=len(ids)).tolist()))
        rest = [w for w in words if w not in found]
        sizes = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        return found | dict(zip(rest, map(len, sizes)))

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """How often each pre-token occurs, and the number of special tokens."""
        if self.special is None or not self.special.search(text):
            return Counter(pre_tokens(text)), 0
        parts, found = self.special.split(text), Counter()
        for part in parts:
            found.update(pre_tokens(part))
        return found, len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        tables = [self.frequencies(t) for t in texts]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        new = list({w for words, _ in tables for w in words if w not in known})
        known.update(self.pieces(new))
        counts = [special + sum(known[w] * n for w, n in words.items())
                  for words, special in tables]
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del known[word]
        return counts


@lru_cache(maxsize=2)
def piece_counts(file: TokenizerFile) -> PieceCounts:
    return PieceCounts(file.text)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text",
                 count: str = "n_tokens") -> DataFrame:
    """Add ``count``: the number of tokens of each whole text, special tokens
    only where their strings stand in the text. Null and empty texts: 0; an
    existing column of that name is replaced."""
    file = TokenizerFile(tokenizer)

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = piece_counts(file)
        for texts in batches:
            yield pd.Series([n for at in range(0, len(texts), TEXTS_AT_ONCE)
                             for n in table.count(list(texts[at:at + TEXTS_AT_ONCE]))],
                            dtype="int64")

    return docs.withColumn(count, counted(F.coalesce(F.col(text), F.lit(""))))


def document_token_counts(spark: SparkSession, tables_dir: str,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
