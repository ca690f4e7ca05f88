"""Pack tokenised documents into training sequences of a fixed capacity.

Packing is hierarchical. Every partition packs its own pieces best-fit, longest
first. Nearly full sequences are final; the others go up a tree as items, where
groups of partitions merge them by best fit again until one group is left. Only
underfull sequences move, so the shuffled data is a small part of the pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse
from string import punctuation
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tidecast.llm.bpe import packed_ids
from tidecast.llm.common import TokenizerFile, read_table, shuffle_partitions, stored, tokenizer_path

CAPACITY, END_OF_DOCUMENT = 4096, 1
#: Pieces that a task packs at once, groups merged into one per round, and the
#: emptiest sequences that a group passes on; the rest stay as they are.
BLOCK, FAN_IN, PASSED_ON = 200_000, 32, 20_000
#: A sequence filled to this share is final.
NEARLY_FULL = 0.99
WORDS, WORD_CHARS, TEXTS_AT_ONCE = 700_000, 40, 64


class WordIds:
    """Packed ids per distinct word, for tokenizers that drop white space and
    never look past it."""

    def __init__(self, text: str):
        # Spark already uses every core
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True

    def _joined(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters only, encoded as one text, which is much faster, and
        parted after the pieces that end a word. Words that have several parts are left out."""
        if not words:
            return {}
        whole = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(whole[0].ids, "<u4")
        stops = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(stops) == len(words):
            data = ids.tobytes()
            return {w: data[a:b] for w, a, b in zip(words, [0, *stops.tolist()], stops.tolist())}
        if len(words) == 1:
            return {}
        half = len(words) // 2
        return self._joined(words[:half]) | self._joined(words[half:])

    def _ids(self, words: list[str]) -> list[bytes]:
        found = self._joined([w for w in words if w.isalpha()])
        rest = [w for w in words if w not in found]
        for word, one in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            found[word] = packed_ids(one.ids)
        return [found[w] for w in words]

    @staticmethod
    def _ends_in_letter(word: str) -> bool:
        """Whether a word still ends in a letter once the tokenizer has normalised it:
        some letters become a letter and a mark."""
        last = word[-1:]
        return last.isalpha() and (last.isascii() or normalize("NFC", last).lower()[-1].isalpha())

    def _stem(self, word: str) -> str:
        """A word without the signs at its end, if only letters stand before them: those
        signs are always tokens of their own."""
        stem = word.rstrip(punctuation)
        return stem if len(stem) < len(word) and stem.isalpha() and self._ends_in_letter(stem) else word

    def _learn(self, words: list[str]) -> None:
        """Look up new words, and the signs after them apart."""
        known = self.known
        stems = [w if w.isalpha() else self._stem(w) for w in words]
        ends = [w[len(s):] for w, s in zip(words, stems)]
        new = [w for w in {*stems, *ends} if w not in known]
        known.update(zip(new, self._ids(new)))
        for word, stem, end in zip(words, stems, ends):
            if end:
                known[word] = known[stem] + known[end]

    def encode(self, texts: list[str], last: bytes) -> list[bytes]:
        known = self.known
        if len(known) > WORDS:
            known.clear()
        split = [t.replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
        new = list(set(filterfalse(known.__contains__, chain.from_iterable(split))))
        self._learn(new)
        packed = [b"".join([*map(known.__getitem__, words), last]) for words in split]
        for word in new:
            if len(word) > WORD_CHARS:
                stem = self._stem(word)
                for part in (word, stem, word[len(stem):]):
                    if len(part) > WORD_CHARS:
                        known.pop(part, None)
        return packed


@lru_cache(maxsize=2)
def word_ids(file: TokenizerFile) -> WordIds:
    return WordIds(file.text)


def tokenized(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids",
              last_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Add ``ids``: each text's token ids and then ``last_id``, packed as
    little-endian unsigned 32-bit integers. A null text counts as empty."""
    file, last = TokenizerFile(tokenizer), np.array([last_id], dtype="<u4").tobytes()

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = word_ids(file).encode
        for texts in batches:
            yield pd.Series([p for at in range(0, len(texts), TEXTS_AT_ONCE)
                             for p in encode(list(texts[at:at + TEXTS_AT_ONCE]), last)],
                            dtype=object)

    return docs.withColumn(ids, encoded(F.coalesce(F.col(text), F.lit(""))))


def cut_pieces(docs: DataFrame, key: str = "doc_id", ids: str = "ids",
               capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: the document's key,
    ``piece``, ``start``, ``length`` and ``ids_crc32``. Documents without ids
    give no piece."""
    # slices of an empty list stay empty, so no filter makes Spark tokenise twice
    parts = F.expr(f"""transform(
        slice(sequence(0, cast(octet_length({ids}) div {4 * capacity} as int)), 1,
              cast(ceil(octet_length({ids}) / {4 * capacity}) as int)),
        i -> named_struct('piece', i, 'cut', substring({ids}, i * {4 * capacity} + 1, {4 * capacity})))""")
    return (
        docs.select(F.col(key), F.inline(parts))
        .select(
            key, "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            F.expr("cast(octet_length(cut) div 4 as bigint)").alias("length"),
            F.crc32("cut").alias("ids_crc32"),
        )
    )


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best fit, longest first: each item's bin number and its offset there.

    A bit mask says which amounts of free space some bin has, so the tightest
    bin that fits is found without searching the bins.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    some, made = 0, 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = some >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = free[space].pop()
            if not free[space]:
                some ^= 1 << space
        else:
            space, chosen, made = capacity, made, made + 1
        bins[item], offsets[item] = chosen, capacity - space
        left = space - length
        if left:
            free[left].append(chosen)
            some |= 1 << left
    return bins, offsets


def _pack_partition(capacity: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, first = TaskContext.get().partitionId(), 0

        def placed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal first
            table = pa.Table.from_batches(held)
            bins, offsets = best_fit(table["length"].to_numpy(), capacity)
            columns = [(group << 40) + first + bins, offsets, np.full(len(bins), group)]
            first += int(bins.max()) + 1
            for name, values in zip(("_bin", "_offset", "_group"), columns):
                table = table.append_column(name, pa.array(values, pa.int64()))
            yield from table.to_batches()

        held, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= BLOCK:
                yield from placed(held)
                held, rows = [], 0
        if held:
            yield from placed(held)

    return packed


def _merge(capacity: int):
    def merged(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values(["fill", "bin"]).head(PASSED_ON)
        into, offsets = best_fit(bins["fill"].to_numpy(), capacity)
        fills = np.bincount(into, weights=bins["fill"]).astype(np.int64)
        # a merged sequence keeps the name of the item at its start
        heads = np.empty(len(fills), np.int64)
        heads[into[offsets == 0]] = bins["bin"].to_numpy()[offsets == 0]
        return pd.DataFrame({
            "bin": bins["bin"], "parent": heads[into], "shift": offsets,
            "fill": fills[into], "grp": bins["grp"],
        })
    return merged


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign every row to a sequence: adds ``sequence_id`` and ``offset``, in place of
    columns that already have these names.

    ``pieces`` has a ``length`` column of 1 to ``capacity``; other columns pass
    through untouched, and repeated rows are separate pieces. Rows in a sequence
    fill it from 0 without gaps. No piece is cut or dropped; an empty table
    gives an empty result.
    """
    spark = pieces.sparkSession
    extra = T.StructType.fromDDL("_bin long, _offset long, _group long")
    # dealt out first, so that every task has long and short pieces to match
    # and held as one column each, whose names inside can clash with nothing
    dealt = pieces.select(F.struct(*pieces.columns).alias("_piece"), F.col("length").cast("long").alias("length")
                          ).repartition(shuffle_partitions(spark))
    packed = stored(dealt.mapInArrow(
        _pack_partition(capacity), T.StructType([*dealt.schema, *extra])), "packed")
    under = (
        packed.groupBy(F.col("_bin").alias("bin"), F.col("_group").alias("grp"))
        .agg(F.sum("length").alias("fill")).where(F.col("fill") < NEARLY_FULL * capacity)
    )
    top = packed.agg(F.max("_group")).first()[0] or 0
    moves: DataFrame | None = None
    while True:
        top //= FAN_IN
        merged = stored(
            under.withColumn("grp", F.expr(f"grp div {FAN_IN}")).groupBy("grp")
            .applyInPandas(_merge(capacity),
                           "bin long, parent long, shift long, fill long, grp long"), "merged")
        step = merged.select(F.col("bin").alias("parent"), F.col("parent").alias("next"),
                             F.col("shift").alias("more"))
        moves = merged.select("bin", "parent", "shift") if moves is None else (
            moves.join(step, "parent", "left").select(
                "bin", F.coalesce("next", "parent").alias("parent"),
                (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")))
        if top == 0:
            break
        under = merged.where(
            (F.col("shift") == 0) & (F.col("fill") < NEARLY_FULL * capacity)
        ).select("bin", "grp", "fill")
    placed = packed.join(moves.withColumnRenamed("bin", "_bin"), "_bin", "left")
    return placed.select(
        *[F.col("_piece")[c].alias(c) for c in pieces.columns if c.lower() not in ("sequence_id", "offset")],
        F.coalesce("parent", "_bin").alias("sequence_id"),
        (F.col("_offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Tokenise documents, cut those beyond the capacity, and pack all pieces."""
    slim = docs.select(key, text)
    # written first, so that a task never holds two Python workers
    return pack(stored(cut_pieces(tokenized(slim, tokenizer, text), key), "pieces"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
