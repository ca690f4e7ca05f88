"""Language identification with one character language model per language.

Each language gets an interpolated Kneser-Ney model over the letters of its
words, counted over all training texts. The models are one table of n-gram hashes
that no process holds as a whole: texts are dealt into chunks, and each chunk is
joined to the part of the table that its own words need. A text belongs to the
language with the lowest cross-entropy per letter, and is rejected where even that
is far above what known texts of the language have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidecast.llm.common import fold_of, read_table, shuffle_partitions, stored

ORDER = 4
#: Bytes of text that are scored together, about.
CHUNK_BYTES = 16 << 20
#: Rejection: so far above the highest known cross-entropy, and more for few letters.
SLACK, SHORT_SLACK = 1.5, 6.0
#: Letters that count in the confidence.
LETTERS_WEIGHED = 40
#: Distinct words that a task remembers, and the words and texts it takes apart at a time.
WORDS, WORDS_TOGETHER, TEXTS_TOGETHER = 250_000, 50_000, 4_096
UNKNOWN = "und"

WORD = re.compile(r"[^\W\d_]+")
BEFORE, AFTER = "\x02", "\x03"
FACTORS = np.random.default_rng(71).integers(0, 1 << 63, ORDER + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def padded(word: str) -> str:
    """A word's letters between the marks that stand for its borders; empty for
    number signs without a letter."""
    letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
    return BEFORE * (ORDER - 1) + letters + AFTER if letters else ""


def gram_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hashes of all runs of ``order`` code points in the last axis."""
    n = codes.shape[-1] - order + 1
    return sum(codes[..., i:n + i] * FACTORS[order - 1 - i] for i in range(order)) * FACTORS[ORDER] \
        if order else np.zeros((*codes.shape[:-1], n), np.uint64)


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of the texts in lower case, which of them follow one another in
    all texts, and how many of these each text has.

    No word spans white space, so only the distinct pieces between it are looked into.
    """
    pieces = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    coded = pieces.flatten().dictionary_encode()
    words: dict[str, int] = {}
    held, sizes = [], []
    for piece in coded.dictionary.to_numpy(zero_copy_only=False):
        piece = piece.lower()
        found = [piece] if piece.isalpha() else WORD.findall(piece)
        held += [words.setdefault(w, len(words)) for w in found]
        sizes.append(len(found))
    piece, sizes = coded.indices.to_numpy(), np.array(sizes, np.int32)
    many = sizes[piece]
    after = np.concatenate([[0], np.cumsum(many)])
    place = np.repeat(np.cumsum(sizes)[piece] - after[1:], many)
    place += np.arange(len(place))
    which = np.array(held, np.int32)[place]
    ends = np.cumsum(pc.list_value_length(pieces).to_numpy(), dtype=np.int64)
    return list(words), which, np.diff(after[ends], prepend=0)


def words_by_group(group: pa.Array, texts: pa.Array) -> tuple[list, np.ndarray, list[str], np.ndarray]:
    """How often each group of texts has each of its words: the groups, and for each pair
    which group it is, the word and the number. Pairs of a group follow one another."""
    words, which, sizes = split_words(texts)
    coded = group.dictionary_encode()
    pair, n = np.unique(np.repeat(coded.indices.to_numpy().astype(np.int64), sizes) * len(words) + which,
                        return_counts=True)
    of, word = np.divmod(pair, max(len(words), 1))
    return coded.dictionary.to_pylist(), of, [words[i] for i in word.tolist()], n


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and which of them each one is."""
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.int64)


def letter_runs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of ``ORDER`` (four) code points in the padded words, which of them
    each letter ends, and the words' letters. What a model says of a letter depends on its
    run only, and words share most of them."""
    marked = [padded(w) for w in words]
    sizes = np.array([len(m) for m in marked], np.int64)
    lengths = np.maximum(sizes - ORDER + 1, 0)
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.int64)
    at = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    # a code point has 21 bits, so three fit into a number, and its place and the fourth into another
    firsts, first = distinct(codes[at] << 42 | codes[at + 1] << 21 | codes[at + 2])
    runs, which = distinct(first << 21 | codes[at + 3])
    first, last = firsts[runs >> 21], (1 << 21) - 1
    return np.stack([first >> 42, first >> 21 & last, first & last, runs & last], axis=1), which, lengths


def run_keys(runs: np.ndarray) -> np.ndarray:
    """Keys of the model's entries for the last letter of each run: from the shortest
    order, that of the n-gram which it ends and that of the letters before it, which is
    inverted."""
    codes, keys = runs.astype(np.uint64), np.empty((len(runs), 2 * ORDER), np.uint64)
    for order in range(1, ORDER + 1):
        keys[:, 2 * order - 2] = gram_hashes(codes[:, ORDER - order:], order)[:, 0]
        keys[:, 2 * order - 1] = ~gram_hashes(codes[:, ORDER - order:-1], order - 1)[:, 0]
    return keys.view(np.int64)


@F.pandas_udf(LongType())
def _entry_key(grams: pd.Series, before: pd.Series) -> pd.Series:
    """The key of an n-gram of any order, as ``run_keys`` has it."""
    text = "".join(g.rjust(ORDER, "\0") for g in grams)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64).reshape(-1, ORDER)
    hashes = gram_hashes(codes, ORDER)[:, 0]
    return pd.Series(np.where(before, ~hashes, hashes).view(np.int64))


class ModelPart:
    """The entries of all languages' models that some words need."""

    def __init__(self, languages: list[str], letters: int, key: np.ndarray, lang: np.ndarray, value: np.ndarray):
        self.languages, self.letters = languages, letters
        self.keys, rows = np.unique(key, return_inverse=True)
        self.table = np.full((len(self.keys) + 1, len(languages)), np.nan)
        self.table[rows, lang] = value

    def _find(self, keys: np.ndarray, missing: float) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        found = self.table[np.where(self.keys[at] == keys, at, len(self.keys))] if len(self.keys) \
            else self.table[np.zeros(len(keys), int)]
        return np.where(np.isnan(found), missing, found)

    def word_costs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Negative log-likelihood of each word per language, and its letters."""
        costs, lengths = np.zeros((len(words), len(self.languages))), np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORDS_TOGETHER):
            part = slice(start, start + WORDS_TOGETHER)
            runs, which, lengths[part] = letter_runs(words[part])
            keys = run_keys(runs)
            chance = np.full((len(keys), len(self.languages)), 1 / self.letters)
            for at in range(0, 2 * ORDER, 2):
                chance = self._find(keys[:, at], 0.0) + self._find(keys[:, at + 1], 1.0) * chance
            some = np.flatnonzero(lengths[part])
            if len(some):
                costs[start + some] = np.add.reduceat(
                    -np.log(chance)[which], np.cumsum(lengths[part])[some] - lengths[part][some])
        return costs, lengths

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter and language, and the letters of each text."""
        words, which, sizes = split_words(texts)
        costs, lengths = self.word_costs(words)
        ends = np.cumsum(sizes)
        totals = np.zeros((len(texts), len(self.languages)))
        for total, start, end in zip(totals, (ends - sizes).tolist(), ends.tolist()):
            costs[which[start:end]].sum(0, out=total)
        letters = np.diff(np.concatenate([[0], np.cumsum(lengths[which])])[ends], prepend=0).astype(float)
        return totals / np.maximum(letters, 1)[:, None], letters

    def identify(self, texts: pa.Array) -> pd.DataFrame:
        entropy, letters = self.entropies(texts)
        best = entropy.argmin(1)
        lowest = entropy.min(1)
        weight = np.minimum(letters, LETTERS_WEIGHED)[:, None]
        score = 1 / np.exp((lowest[:, None] - entropy) * weight).sum(1)
        names = np.array(self.languages, object)[best]
        return pd.DataFrame({
            "lang_pred": np.where(letters > 0, names, UNKNOWN),
            "score": np.where(letters > 0, score, 0.0),
            "cross_entropy": np.where(letters > 0, lowest, np.nan),
            "letters": letters,
        })


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TEXTS_TOGETHER) for batch in batches for at in range(0, len(batch), TEXTS_TOGETHER))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _portions(batches):
        languages, of, words, n = words_by_group(batch.column(0), batch.column(1))
        for start in range(0, len(words), WORDS_TOGETHER):
            part = slice(start, start + WORDS_TOGETHER)
            runs, which, lengths = letter_runs(words[part])
            pair, place = distinct(np.repeat(of[part], lengths) * len(runs) + which)
            lang, run = np.divmod(pair, max(len(runs), 1))
            letters = runs[run].astype(np.uint32).tobytes().decode("utf-32-le")
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages, pa.string()).take(pa.array(lang)),
                 pa.array([letters[i:i + ORDER] for i in range(0, len(letters), ORDER)], pa.string()),
                 pa.array(np.bincount(place, np.repeat(n[part], lengths), len(pair)).astype(np.int64))],
                ["lang", "gram", "n"])


@dataclass
class LanguageModels:
    """All languages' models: ``entries`` has one row for each key, with the places in
    ``languages`` of those that have it (``at``) and their values (``value``);
    ``ceiling`` the highest usual cross-entropy."""

    languages: list[str]
    letters: int
    entries: DataFrame
    ceiling: dict[str, float] = field(default_factory=dict)


def count_languages(rows: DataFrame) -> LanguageModels | None:
    """The models of all rows (lang, text), without ceilings; None without any word."""
    level = stored(rows.dropna().mapInArrow(_count_grams, "lang string, gram string, n long")
                   .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")
    levels = level
    for _ in range(ORDER - 1):  # lower orders count the distinct letters before
        level = level.groupBy("lang", F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
        levels = levels.union(level)
    levels = stored(levels.withColumn("size", F.length("gram")), "levels")
    few = levels.groupBy("lang", "size").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
    few = few.collect()  # one row for each language and order
    if not few:
        return None
    languages = sorted({r["lang"] for r in few})
    cuts = rows.sparkSession.createDataFrame(
        [(r["lang"], r["size"], languages.index(r["lang"]),
          min(0.9, max(0.1, (r["once"] + 0.5) / (r["once"] + 2 * r["twice"] + 1)))) for r in few],
        "lang string, size int, at int, cut double")
    # the letters that can follow a context are at most an alphabet
    follow = levels.join(F.broadcast(cuts), ["lang", "size"]).groupBy(
        "at", "cut", F.expr("left(gram, size - 1)").alias("context"), "size").agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("gram", "n")).alias("next"))
    entries = follow.select("at", F.expr("""inline(concat(
        array(struct(context as gram, true as before, cut * size(next) / total as value)),
        transform(next, x -> struct(x.gram as gram, false as before, (x.n - cut) / total as value))))"""))
    letters = levels.where("size = 1").select("gram").distinct().count() + 1  # and the mark before words
    # one row a key, so that a chunk of texts is sent each key once and not once a language
    entries = entries.select(_entry_key("gram", "before").alias("key"), F.struct("at", "value").alias("entry")
                             ).groupBy("key").agg(F.collect_list("entry").alias("entry"))
    return LanguageModels(languages, letters, stored(
        entries.select("key", F.col("entry.at").alias("at"), F.col("entry.value").alias("value")), "entries"))


def _needed_keys(at: int, text: int):
    """Keys of the entries that each chunk's words need; some may come again."""
    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[int, set] = {}

        def keys() -> Iterator[pa.RecordBatch]:
            for chunk, found in words.items():
                found = list(found)
                several = [np.unique(run_keys(letter_runs(found[i:i + WORDS_TOGETHER])[0]))
                           for i in range(0, len(found), WORDS_TOGETHER)]
                key = np.unique(np.concatenate([np.empty(0, np.int64), *several]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), chunk)), pa.array(key)],
                                                 ["_chunk", "key"])
            words.clear()

        for batch in _portions(batches):
            chunks, of, found, _ = words_by_group(batch.column(at), batch.column(text))
            ends = np.searchsorted(of, np.arange(len(chunks)), side="right").tolist()
            for chunk, start, end in zip(chunks, [0, *ends], ends):
                words.setdefault(chunk, set()).update(found[start:end])
            if sum(map(len, words.values())) > WORDS:
                yield from keys()
        yield from keys()
    return needed


def _scored(docs: DataFrame, models: LanguageModels, text: str) -> DataFrame:
    """Add ``_found``: the nearest language, its score and cross-entropy, and the letters."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # by whole rows, so that copies of a text are dealt out too
    hashed = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    chunks = size // CHUNK_BYTES + 1
    dealt = docs.withColumn("_chunk", F.pmod(F.xxhash64(*hashed), F.lit(chunks))).repartition(
        max(chunks, shuffle_partitions(docs.sparkSession)), "_chunk")
    needed = dealt.mapInArrow(_needed_keys(dealt.columns.index("_chunk"), dealt.columns.index(text)),
                              "_chunk long, key long").join(models.entries, "key")
    languages, letters = models.languages, models.letters
    kinds = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()),
                       ("cross_entropy", pa.float64()), ("letters", pa.float64())])

    def scored(texts: pa.Table, entries: pa.Table) -> pa.Table:
        key = np.repeat(entries["key"].to_numpy(), pc.list_value_length(entries["at"]).to_numpy())
        part = ModelPart(languages, letters, key, *(pc.list_flatten(entries[c]).to_numpy() for c in ("at", "value")))
        found = []
        for at in range(0, len(texts), TEXTS_TOGETHER):
            named = part.identify(texts[text].slice(at, TEXTS_TOGETHER).combine_chunks())
            found.append(pa.StructArray.from_arrays(
                [pa.array(named[f.name], f.type, from_pandas=False) for f in kinds], fields=list(kinds)))
        return texts.drop_columns("_chunk").append_column("_found", pa.chunked_array(found, kinds))

    schema = docs.withColumn("_found", F.expr(
        "cast(null as struct<lang_pred string, score double, cross_entropy double, letters double>)")).schema
    return dealt.groupBy("_chunk").cogroup(needed.groupBy("_chunk")).applyInArrow(scored, schema)


def _ceilings(known: DataFrame, lang: str, languages: list[str]) -> dict[str, float]:
    """The 99th percentile of each language's correctly named texts; a language
    without any gets that of all languages."""
    highest = {r["lang"]: r["high"] for r in known.where(F.col(lang) == F.col("_found.lang_pred")).rollup(
        F.col(lang).alias("lang")).agg(F.percentile_approx("_found.cross_entropy", 0.99).alias("high")).collect()}
    return {name: highest.get(name, highest.get(None) or 0.0) for name in languages}


def _accepted(ceiling: dict[str, float]) -> Column:
    limits = F.create_map(*(F.lit(x) for pair in ceiling.items() for x in pair))
    letters = F.col("_found.letters")
    limit = limits[F.col("_found.lang_pred")] * SLACK + SHORT_SLACK / F.sqrt(F.greatest(letters, F.lit(1.0)))
    return F.coalesce((letters > 0) & (F.col("_found.cross_entropy") <= limit), F.lit(False))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels | None:
    """Fit the models on every row with a text and a language; None without any."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    models = count_languages(rows)
    if models:
        models.ceiling = _ceilings(_scored(rows, models, "text"), "lang", models.languages)
    return models


def with_language(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``accepted`` and ``cross_entropy``.

    Texts that are null or hold no letter get ``und``, score 0 and are not
    accepted; so do all texts without a fitted model. Columns of these names are
    replaced.
    """
    names = ["lang_pred", "score", "accepted", "cross_entropy"]
    kept = [c for c in docs.columns if c not in names or c == text]
    if models is None:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("accepted"), F.lit(None).cast("double").alias("cross_entropy"))
    return _scored(docs, models, text).select(
        *kept, "_found.lang_pred", "_found.score", _accepted(models.ceiling).alias("accepted"),
        "_found.cross_entropy")


def learned_languages(docs: DataFrame, known: Column, kept: list[str]) -> DataFrame:
    """Learn from the rows of ``docs`` (text, lang) that are ``known``, and name the
    language of all. Each text is scored once, for the ceilings and the result.

    Gives the columns ``kept`` and ``_found`` with ``lang_pred``, ``score`` and ``accepted``.
    """
    models = count_languages(docs.where(known).select("lang", "text"))
    if models is None:
        return docs.select(*kept, F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                                           F.lit(False).alias("accepted")).alias("_found"))
    found = stored(_scored(docs, models, "text").select(
        *dict.fromkeys([*kept, "lang"]), "_found", known.alias("_known")), "languages")
    ceiling = _ceilings(found.where("_known"), "lang", models.languages)
    return found.select(*kept, F.struct("_found.lang_pred", "_found.score",
                                        _accepted(ceiling).alias("accepted")).alias("_found"))


def document_languages(spark: SparkSession, tables_dir: str, folds: int = 4,
                       held: int = 2) -> DataFrame:
    """Language of every document, learned from the folds that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(fold_of("doc_id", folds) == held, F.lit(False)).alias("held_out"))
    found = learned_languages(docs, ~F.col("held_out"), ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "_found.lang_pred", "_found.score", "_found.accepted")
