"""Order-independent document fingerprints that can be updated in place.

A text is a multiset of its paragraphs, long ones parted at sentence ends. Each
part is hashed to a wide vector, and a fingerprint is the sum of those vectors,
every lane modulo a power of two. Texts with the same parts in any order thus
have equal fingerprints, and a part is inserted or deleted by adding or
subtracting its vector, without reading the rest of the text.

Wide lanes, to which every part adds, decide equality. To the narrow lanes each
part adds once, so the number of narrow lanes that differ tells how many parts
do. All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.common import read_table, shuffle_partitions

#: Lanes modulo 2**60: the number of parts, and sums of hashes.
WIDE_LANES, WIDE_MASK = 8, (1 << 60) - 1
#: Narrow lanes modulo 2**16, three to a number with 4 free bits above each. There
#: are as many per level. Each level has an eighth of the parts of the one before, so
#: that the last can tell apart two texts of 2**30 parts, the most that a row can hold.
LEVELS, NARROW_LANES, STEP = 10, 24, 20
WORDS = NARROW_LANES // 3
NARROW_MASK = sum(0xFFFF << STEP * i for i in range(3))
LEVEL_SHARE = [7 / 8 ** (level + 1) for level in range(LEVELS - 1)] + [1 / 8 ** (LEVELS - 1)]
#: Ends of parts: line breaks, and blanks after a sentence.
PART_END = r"[\n\r]+|(?<=[.!?]) +"


def text_parts(text: Column) -> Column:
    """The paragraphs and sentences of a text; none if it is null or empty."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), PART_END), lambda p: p != "")


def _narrow(part: Column) -> Column:
    """The one narrow lane that a part changes: its number's place, and the summand."""
    h = F.xxhash64(F.lit(-1), part)
    level = F.lit(LEVELS - 1)
    for i in reversed(range(LEVELS - 1)):
        level = F.when(h.bitwiseAND(F.lit(7 << 3 * i)) != 0, i).otherwise(level)
    lane = F.pmod(F.shiftright(h, 3 * (LEVELS - 1)), F.lit(NARROW_LANES)).cast("int")
    value = F.shiftrightunsigned(h, 48).bitwiseOR(F.lit(1))
    third = lane % 3
    summand = (F.when(third == 0, value).when(third == 1, F.shiftleft(value, STEP))
               .otherwise(F.shiftleft(value, 2 * STEP)))
    return F.struct((level * WORDS + F.floor(lane / 3)).cast("int").alias("word"),
                    summand.alias("add"))


def _total(parts: Column, summand, mask: int) -> Column:
    return F.aggregate(parts, F.lit(0).cast("long"),
                       lambda total, p: (total + summand(p)).bitwiseAND(F.lit(mask)))


def with_lanes(docs: DataFrame, text: str, lanes: str) -> DataFrame:
    """Add ``lanes``: the fingerprint of ``text`` as an array of numbers. Texts
    without parts have all lanes at 0."""
    staged = (docs.withColumn("_parts", text_parts(F.col(text)))
              .withColumn("_narrow", F.transform("_parts", _narrow)))
    wide = [_total(F.col("_parts"),
                   lambda p, i=i: F.xxhash64(F.lit(i), p).bitwiseAND(F.lit(WIDE_MASK)), WIDE_MASK)
            for i in range(WIDE_LANES)]
    for level in range(LEVELS):  # parted first, so that each level's sums pass only its own parts
        end = (level + 1) * WORDS
        staged = staged.withColumns({
            f"_level{level}": F.filter("_narrow", lambda p: p["word"] < end),
            "_narrow": F.filter("_narrow", lambda p: p["word"] >= end)})
    narrow = [_total(F.col(f"_level{i // WORDS}"), lambda p, i=i: F.when(p["word"] == i, p["add"]).otherwise(0),
                     NARROW_MASK) for i in range(LEVELS * WORDS)]
    count = F.size("_parts").cast("long")
    return staged.withColumn(lanes, F.array(count, *wide, *narrow)).drop(
        "_parts", "_narrow", *(f"_level{level}" for level in range(LEVELS)))


def _masked(total: Column, place: Column) -> Column:
    mask = F.when(place <= WIDE_LANES, F.lit(WIDE_MASK)).otherwise(F.lit(NARROW_MASK))
    return total.bitwiseAND(mask)


def inserted(lanes: Column, more: Column) -> Column:
    """The lanes of a text after inserting the parts whose lanes are ``more``."""
    return F.transform(F.arrays_zip(lanes.alias("a"), more.alias("b")),
                       lambda x, i: _masked(x["a"] + x["b"], i))


def deleted(lanes: Column, less: Column) -> Column:
    """The lanes of a text after deleting the parts whose lanes are ``less``."""
    # a free bit above every lane lends what a lane lacks
    lend = F.lit(sum(1 << STEP * i + 16 for i in range(3)))
    return F.transform(
        F.arrays_zip(lanes.alias("a"), less.alias("b")),
        lambda x, i: _masked(x["a"] + F.when(i <= WIDE_LANES, F.lit(WIDE_MASK + 1)).otherwise(lend)
                             - x["b"], i))


def printed(lanes: Column) -> Column:
    """Lanes as text of fixed length, 15 hexadecimal digits a number."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.lpad(F.hex(x), 15, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """Estimated share of parts that two fingerprints have in common, 0 to 1.

    The differing narrow lanes of the first level that is not full of them give
    the number of differing parts. Equal fingerprints give exactly 1.
    """
    x, y = F.col(a), F.col(b)

    def differing(level: int) -> Column:
        first = 2 + WIDE_LANES + level * WORDS
        return F.aggregate(
            F.zip_with(F.slice(x, first, WORDS), F.slice(y, first, WORDS), lambda a, b: a.bitwiseXOR(b)),
            F.lit(0), lambda lanes, both: lanes + sum(
                (both.bitwiseAND(F.lit(0xFFFF << STEP * i)) != 0).cast("int") for i in range(3)))

    def parts(level: int) -> Column:
        lanes = F.least(differing(level), F.lit(NARROW_LANES - 0.5))
        return -NARROW_LANES * F.log(1 - lanes / NARROW_LANES) / LEVEL_SHARE[level]

    estimate = parts(LEVELS - 1)
    for level in reversed(range(LEVELS - 1)):
        estimate = F.when(differing(level) <= NARROW_LANES - 3, parts(level)).otherwise(estimate)
    total = x[0] + y[0]
    # the sizes alone already say how many parts differ at least
    apart = F.greatest(F.abs(x[0] - y[0]).cast("double"), F.least(estimate, total.cast("double")))
    return F.when(x == y, 1.0).when(total == 0, 0.0).otherwise((total - apart) / (total + apart))


def with_next_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``next_text``: the text of the document that follows by descending key;
    after the last comes the first.

    Keys are cut into ranges of nearly equal counts and texts are exchanged once,
    by range. Only the first document of each range is looked up from another.
    """
    blocks = 2 * shuffle_partitions(docs.sparkSession)
    lowest = F.lit(-(1 << 63)).cast("long")
    rows = docs.select(F.coalesce(F.col(key).cast("long"), lowest).alias("_id"),
                       F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    cuts = rows.agg(F.percentile_approx(
        "_id", [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0]
    cuts = sorted(set(cuts or []))
    block = F.lit(0)
    if cuts:  # binary search: how many cuts are below the key
        bounds = F.array(*map(F.lit, cuts))
        steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
        block = F.aggregate(
            F.array(*map(F.lit, steps)), F.lit(0),
            lambda at, step: F.when((at + step <= len(cuts))
                                    & (F.get(bounds, at + step - 1) < F.col("_id")),
                                    at + step).otherwise(at))
    rows = rows.withColumn("_block", block)
    heads = rows.groupBy("_block").agg(F.max("_id").alias("_id"))  # one row per range
    firsts = (rows.join(F.broadcast(heads), ["_block", "_id"])
              .groupBy("_block").agg(F.min("text").alias("head")))
    around = Window.orderBy(F.desc("_block"))
    everything = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nexts = firsts.select("_block", F.coalesce(F.lead("head").over(around),
                                               F.first("head").over(everything)).alias("head"))
    within = Window.partitionBy("_block").orderBy(F.desc("_id"), "text")
    followed = rows.withColumn("_follows", F.lead("text").over(within))
    return followed.join(F.broadcast(nexts), "_block").select(
        key, "text", F.coalesce("_follows", "head").alias("next_text"))


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and a copy whose second half comes from the next
    document; and how alike the fingerprints of text, copy and next document are."""
    docs = with_next_text(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long")).withColumn(
        "edited", F.concat(F.expr("substring(text, 1, cast(n_chars as int) - cast(n_chars div 2 as int))"),
                           F.substring("next_text", F.lit(1), half)))
    for source, lanes in (("text", "own"), ("edited", "changed"), ("next_text", "following")):
        docs = with_lanes(docs, source, lanes)
    return docs.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        printed(F.col("own")).alias("fingerprint"), printed(F.col("changed")).alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "following").alias("near_next"))
