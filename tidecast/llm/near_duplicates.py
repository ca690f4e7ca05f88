"""Near-duplicate documents by MinHash.

A text is the set of its distinct runs of five words. One permutation fills a
whole signature: the hashed set is cut into equal ranges and each keeps its
smallest hash; empty ranges borrow from a full one that a fixed pseudo-random
order picks (optimal densification). Bands of the signature are bucket keys.

Texts with equal sets are one class from the start. In a bucket only the star of
its most connected class is compared, so pairs grow with the members and not
with their square. Where a bucket still holds several components after that, a
prefix join finds the links that the star missed. Every link is confirmed on the
full sets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast.llm.common import read_table, spread_join, stored
from tidecast.llm.components import connected_components

WORDS_IN_SHINGLE, SIMILARITY_PERCENT = 5, 75
#: With 64 bands of 6, a pair at the threshold is missed 4 times in a million.
BANDS, BAND_ROWS = 64, 6
RANGES = BANDS * BAND_ROWS
#: Text bytes that are hashed together.
BLOCK_BYTES = 1 << 20

BLANK = re.compile(rb"[\x20\x09-\x0D]")
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_random = np.random.default_rng(20240229)
LETTER_HASH = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
FACTORS = _random.integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
POWER_BASE = FACTORS[15]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Each word's 64-bit hash and the place of its first byte."""
    letters = np.frombuffer(data, np.uint8)
    places = np.flatnonzero(IS_WORD[letters])
    if not len(places):
        return np.empty(0, np.uint64), places
    first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    lengths = np.diff(first, append=len(places))
    inside = np.arange(len(places)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), POWER_BASE))
    sums = np.add.reduceat(LETTER_HASH[letters[places]] * powers[inside], first)
    return mix(sums + lengths.astype(np.uint64)), places[first]


def _blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _long_text_words(text: bytes) -> np.ndarray:
    """Word hashes of a very long text, cut at white space to bound memory."""
    found, at = [], 0
    while at < len(text):
        cut = BLANK.search(text, at + 8 * BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        found.append(word_hashes(text[at:end])[0])
        at = end
    return np.concatenate(found)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A-Z are lower-cased; only blank, tab, line and page breaks part words. A text
    of one to four words has its whole sequence as one shingle, others have none.
    """
    for block in _blocks([t.lower() for t in texts]):
        if len(block) == 1 and len(block[0]) > 8 * BLOCK_BYTES:
            words, bounds = _long_text_words(block[0]), [0]
        else:
            words, places = word_hashes(b"\n".join(block))
            starts = np.cumsum([0, *(len(t) + 1 for t in block[:-1])])
            bounds = np.searchsorted(places, starts).tolist()
        runs = sum(words[i:len(words) - WORDS_IN_SHINGLE + 1 + i] * FACTORS[i]
                   for i in range(WORDS_IN_SHINGLE)) if len(words) >= WORDS_IN_SHINGLE else words
        runs = mix(np.asarray(runs))
        for start, end in zip(bounds, [*bounds[1:], len(words)]):
            count = end - start
            if count >= WORDS_IN_SHINGLE:
                yield np.unique(runs[start:end - WORDS_IN_SHINGLE + 1])
            else:
                short = words[start:end] * FACTORS[5:5 + count]
                yield mix(short.sum(keepdims=True) + np.uint64(count)) if count else short


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One-permutation MinHash signatures of non-empty sets, densified."""
    table = np.zeros((len(sets), RANGES), np.uint64)
    full = np.zeros((len(sets), RANGES), bool)
    for row, hashes in enumerate(sets):
        ranges = ((hashes >> np.uint64(32)) * np.uint64(RANGES) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(ranges, prepend=-1))
        table[row, ranges[first]] = hashes[first]
        full[row, ranges[first]] = True
    rows, empty = np.nonzero(~full)
    attempt = 0
    while len(rows):
        attempt += 1
        seed = empty.astype(np.uint64) * FACTORS[10] + np.full(1, attempt, np.uint64) * FACTORS[11]
        source = (mix(seed) % np.uint64(RANGES)).astype(np.int64)
        found = full[rows, source]
        table[rows[found], empty[found]] = table[rows[found], source[found]]
        rows, empty = rows[~found], empty[~found]
    return table


def band_keys(table: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per signature and band."""
    banded = table.reshape(len(table), BANDS, BAND_ROWS)
    keys = sum(banded[:, :, i] * FACTORS[i] for i in range(BAND_ROWS))
    return mix(keys + np.arange(BANDS, dtype=np.uint64) * FACTORS[12]).view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values) if values else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(offsets, pa.array(flat.view(np.int64)))


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in (whole.slice(at, 512) for at in range(0, whole.num_rows, 512)):
            sets = list(shingle_sets(_texts(batch)))
            filled = [i for i, s in enumerate(sets) if len(s)]
            keys: list[np.ndarray] = [np.empty(0, np.uint64)] * len(sets)
            if filled:
                for i, row in zip(filled, band_keys(signatures([sets[i] for i in filled]))):
                    keys[i] = row.view(np.uint64)
            digests = [(mix(s * FACTORS[13]).sum().tobytes() + mix(s * FACTORS[14]).sum().tobytes())
                       if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.binary()), _lists(keys)],
                ["id", "n_shingles", "digest", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in (whole.slice(at, 512) for at in range(0, whole.num_rows, 512)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(list(shingle_sets(_texts(batch))))], ["class", "shingles"])


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (``a``, ``b``) whose full sets are similar enough."""
    sides = spread_join(pairs, sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a")),
                        "a", "b")
    sides = spread_join(sides.select("a", "b", "of_a"),
                        sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b")),
                        "b", "a")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return sides.where(100 * both >= SIMILARITY_PERCENT * (F.size("of_a") + F.size("of_b") - both)
                       ).select("a", "b")


def star_pairs(buckets: DataFrame) -> DataFrame:
    """In each bucket, every class beside the one whose buckets hold most classes."""
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("members"))
    weight = (buckets.join(sizes, "bucket").groupBy("class")
              .agg(F.sum("members").alias("weight")))
    centres = (buckets.join(weight, "class").groupBy("bucket")
               .agg(F.max(F.struct("weight", "class"))["class"].alias("centre")))
    return (buckets.join(centres, "bucket").where(F.col("class") != F.col("centre"))
            .select(F.col("centre").alias("a"), F.col("class").alias("b")).distinct())


def missed_pairs(buckets: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Possible links between different components that share a bucket.

    Two sets this similar share a shingle among the rarest quarter of either,
    whatever order is used; with the rarest first, that quarter of an edited copy
    holds mostly what is its own. What a set shares with nobody also bounds what two
    sets can have in common, so a large family of copies gives few pairs.
    """
    labelled = buckets.join(labels, F.col("class") == F.col("node"), "left").select(
        "bucket", "class", F.coalesce("component", "class").alias("component"))
    mixed = (labelled.groupBy("bucket")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("bucket"))
    unsettled = labelled.join(mixed, "bucket", "left_semi").select("class", "component").distinct()
    own = stored(sets.join(unsettled, "class").select(
        "class", "component", F.size("shingles").alias("n"), "shingles"), "unsettled")
    single = own.select("class", "component", "n", F.explode("shingles").alias("shingle"))
    shared = single.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    common = single.join(shared, "shingle")
    # shingles held by one class alone come first and pair with nothing
    room = F.expr(f"n - (n * {SIMILARITY_PERCENT} + 99) div 100 + 1 - alone").cast("int")
    kept = (common.groupBy("class", "component", "n")
            .agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("known"))
            .withColumn("alone", F.col("n") - F.size("known")).withColumn("room", room)
            .where("room > 0")
            .select("class", "component", "n", (F.col("n") - F.col("alone")).alias("shared"), "alone",
                    F.posexplode(F.expr("slice(known, 1, room)")).alias("nth", "k"))
            .select("class", "component", "n", "shared", (F.col("alone") + F.col("nth") + 1).alias("nth"),
                    F.col("k.shingle").alias("shingle")))
    kept = stored(kept, "prefixes")
    # the smaller set of a pair must show a common shingle even earlier
    whole = 100 + SIMILARITY_PERCENT
    early = F.expr(f"nth <= n - (n * {2 * SIMILARITY_PERCENT} + {whole - 1}) div {whole} + 1")
    smaller = kept.where(early).select(
        "shingle", *(F.col(c).alias(f"{c}_b") for c in ("class", "component", "n", "shared", "nth")))
    most = F.least("shared", "shared_b")  # shingles that the two can have in common
    # both sets are in one order, so after the first common shingle only what
    # follows it in both can be common too; later ones needn't find the pair again
    following = F.least(F.col("n") - F.col("nth"), F.col("n_b") - F.col("nth_b"))
    return (kept.join(smaller, "shingle")
            .where(whole * (following + 1) >= SIMILARITY_PERCENT * (F.col("n") + F.col("n_b")))
            .where("component != component_b and (n_b < n or n_b = n and class_b < class)")
            .where(100 * F.col("n_b") >= SIMILARITY_PERCENT * F.col("n"))
            .where(100 * most >= SIMILARITY_PERCENT * (F.col("n") + F.col("n_b") - most))
            .select(F.col("class").alias("a"), F.col("class_b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``n_shingles``, ``component_id`` (the smallest
    key that links of similar texts reach, its own included) and ``kept``
    (whether that is its own key), so that each group keeps one document.

    Null and empty texts link with nothing. Rows with a null key keep their
    count, get a null component and are kept. Repeated rows get equal results.
    """
    slim = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(slim.mapInArrow(
        _sketch, "id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    classes = (sketches.where("digest is not null and id is not null")
               .groupBy("digest").agg(F.min("id").alias("class"), F.count("*").alias("copies")))
    classes = stored(classes, "classes")
    one_each = (sketches.join(classes, (sketches["id"] == classes["class"])
                              & (sketches["digest"] == classes["digest"]), "left_semi")
                .dropDuplicates(["id"]).select(F.col("id").alias("class"), "bands"))
    members = one_each.select("class", F.explode("bands").alias("bucket"))
    full = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = stored(members.join(full, "bucket"), "buckets")
    candidates = buckets.select(F.col("class").alias("id")).distinct()
    sets = stored(slim.join(candidates, "id").dropDuplicates(["id"]).select("id", "text")
                  .mapInArrow(_full_sets, T.StructType.fromDDL("class long, shingles array<long>")),
                  "shingles")
    links = stored(confirmed(star_pairs(buckets), sets), "links")
    labels = stored(connected_components(links, "a", "b"), "labels")
    missed = confirmed(missed_pairs(buckets, labels, sets), sets)
    tied = missed.union(labels.select(F.col("node").alias("a"), F.col("component").alias("b")))
    labels = connected_components(tied, "a", "b")
    # only classes of several rows or with links need a lookup
    named = (classes.join(labels, F.col("class") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "class").alias("component")))
    rows = sketches.select(F.col("id"), "n_shingles", "digest")
    found = spread_join(rows, named, "digest", "id", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
