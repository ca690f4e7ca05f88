"""Feature and sequence windows for series of any size, by one plan.

A window partitioned by the series key runs each series in one task; if one
series holds a large share of all rows, that task does that share alone.
Here a series is cut into contiguous chunks of about ``C`` rows, which spread
over all tasks. An ordinary series is one chunk, a huge one many:

1. rows are counted per series, day and block of ``C`` tie numbers, and the
   running totals of those counts say in which chunk each such group falls;
2. chunk-local windows give each row its local position, local lags and the
   last non-null target so far in the chunk;
3. one small summary row per chunk (row count, last non-null target, its last
   eight rows) is windowed per series, giving each chunk its position offset,
   the value carried in from earlier chunks, and a *halo*: the eight rows
   just before the chunk with their carried values;
4. the summaries are joined back on the chunk key (the big side is already
   partitioned by it), and values that reach before the chunk start are read
   from the halo.

Only the counts and the summaries are windowed per series.
:func:`chunked_features` equals the plain per-series windows of the
upload-variant feature table, with ``position`` (1-based, in day then ``tie``
order) and ``n`` added; :func:`chunked_windows` equals a ``collect_list`` over
the preceding rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import calendar_columns
from tidecast.functions.numeric import finite_or_null, sign_int
from tidecast.session import fit_partitions

HALO = 8


def _pct(cur: Column, prev: Column) -> Column:
    ratio = F.when(prev.isNotNull() & cur.isNotNull() & (prev != 0),
                   (cur / prev - 1.0) * 100.0)
    return F.coalesce(finite_or_null(ratio), F.lit(0.0))


def _move(cur: Column, prev: Column) -> Column:
    return F.when(cur.isNull(), F.lit(0)).otherwise(
        sign_int(cur - F.coalesce(prev, F.lit(0.0))))


def with_chunks(rows: DataFrame, keys: Sequence[str], day: str, tie: str,
                chunk_rows: int) -> DataFrame:
    """Add ``_chunk``, the number of the contiguous piece of its series (in day,
    then ``tie`` order) that a row is in, and partition the rows by it. A piece
    has fewer than twice ``chunk_rows`` rows."""
    group = [*keys, day, "_block"]
    blocked = rows.withColumn("_block", F.floor(F.col(tie) / F.lit(chunk_rows)).cast("bigint"))
    before = Window.partitionBy(*keys).orderBy(day, "_block").rowsBetween(
        Window.unboundedPreceding, -1)
    rows_before = F.coalesce(F.sum("_rows").over(before), F.lit(0))
    chunks = blocked.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows")).select(
        *group, F.floor(rows_before / F.lit(chunk_rows)).cast("bigint").alias("_chunk"))
    # explicit, as rows that come partitioned by series would stay so; and with a number, as
    # adaptive execution packs rows of few bytes into one task, whatever the windows cost
    return blocked.join(chunks, group).drop("_block").repartition(
        fit_partitions(rows.sparkSession), *keys, "_chunk")


def chunk_summaries(local: DataFrame, keys: Sequence[str], chunk: Sequence[str], y: str,
                    day: str, tie: str) -> DataFrame:
    """One row per chunk: ``_offset`` (rows before it), ``_carry`` (last
    non-null target before it), ``n`` and ``_halo`` (the HALO rows before it,
    newest first, as ``(y, f)`` with ``f`` the carried-forward value)."""
    place = F.struct(day, tie)
    tail = F.when(F.col("_r_desc") <= HALO, F.struct(
        place.alias("t"), F.col(y).cast("double").alias("y"),
        F.col("_f_local").cast("double").alias("f_local")))
    s = local.groupBy(*chunk).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.max_by(F.col(y), F.when(F.col(y).isNotNull(), place)).alias("_lnn"),
        F.sort_array(F.collect_list(tail)).alias("_tail"))
    ws = Window.partitionBy(*keys).orderBy("_chunk")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumns({
        "_offset": F.coalesce(F.sum("_cnt").over(before), F.lit(0)),
        "_carry": F.last("_lnn", ignorenulls=True).over(before),
        "n": F.sum("_cnt").over(Window.partitionBy(*keys)),
    })
    s = s.withColumn("_tail", F.transform("_tail", lambda e: F.struct(
        e["y"].alias("y"), F.coalesce(e["f_local"], F.col("_carry")).alias("f"))))
    s = s.withColumn("_prev", F.flatten(F.collect_list("_tail").over(ws.rowsBetween(-HALO, -1))))
    start = F.greatest(F.size("_prev") - HALO + 1, F.lit(1))
    s = s.withColumn("_halo", F.reverse(F.slice("_prev", start, HALO)))
    return s.select(*chunk, "_offset", "_carry", "n", "_halo")


def chunked_features(rows: DataFrame, keys: Sequence[str], y: str = "sales",
                     day: str = "date", tie: str = "row_no", chunk_rows: int = 100_000,
                     lags: int = 7) -> DataFrame:
    """Upload-variant feature columns (raw, before zero-filling) plus
    ``position`` and ``n``, computed in chunks of about ``chunk_rows`` rows.
    ``tie`` must be unique within a series and order rows within a day."""
    keys = list(keys)
    chunk = [*keys, "_chunk"]
    base = with_chunks(rows, keys, day, tie, chunk_rows)
    wl = Window.partitionBy(*chunk).orderBy(day, tie)
    newest = Window.partitionBy(*chunk).orderBy(F.col(day).desc(), F.col(tie).desc())
    local = base.withColumns({
        "_r": F.row_number().over(wl),
        "_f_local": F.last(F.col(y), ignorenulls=True).over(
            wl.rowsBetween(Window.unboundedPreceding, 0)),
        "_r_desc": F.row_number().over(newest),
    })
    # the rows must stay where they are: were they broadcast to the summaries, which are few,
    # the windows below would run in the one or two tasks that those take
    summaries = chunk_summaries(local, keys, chunk, y, day, tie).hint("shuffle_hash")
    out = local.join(summaries, chunk)
    r, halo = F.col("_r"), F.col("_halo")

    def h(k) -> Column:
        return F.try_element_at(halo, k if isinstance(k, Column) else F.lit(k))

    out = out.withColumns({"_f": F.coalesce(F.col("_f_local"), F.col("_carry")),
                           "position": (F.col("_offset") + r).cast("bigint")})
    out = out.withColumns({
        f"lag_{k}": F.when(r > k, F.lag(F.col(y), k).over(wl)).otherwise(h(F.lit(k) - r + 1)["y"])
        for k in range(1, lags + 1)})
    f_prev = F.when(r > 1, F.lag("_f", 1).over(wl)).otherwise(F.col("_carry"))
    out = out.withColumns({
        "prev_sales": F.col("lag_1").cast("double"),
        "pct_change": _pct(F.col("_f"), f_prev),
        "movement": _move(F.col(y), F.col("lag_1")),
    })
    out = out.withColumns({
        "prev_pct_change": F.when(r > 1, F.lag("pct_change", 1).over(wl))
        .otherwise(_pct(h(1)["f"], h(2)["f"])).cast("double"),
        "prev_movement": F.when(r > 1, F.lag("movement", 1).over(wl))
        .otherwise(_move(h(1)["y"], h(2)["y"])).cast("int"),
    })
    out = out.withColumns(calendar_columns(day))
    return out.withColumn("n", F.col("n").cast("bigint")).drop(
        "_chunk", "_r", "_r_desc", "_f_local", "_offset", "_carry", "_halo", "_f")


def chunked_windows(rows: DataFrame, part: Sequence[str], vector: Column, length: int,
                    position: str = "position", chunk_rows: int = 100_000) -> DataFrame:
    """Add ``window``: the ``vector`` values (an array of doubles) of the
    ``length`` rows before each row within its ``part`` (oldest first; fewer
    at the part's start), computed in chunks of at most ``chunk_rows`` rows with
    a halo of the ``length`` rows before each chunk taken from per-chunk
    summaries. ``position`` numbers the rows of a series in order."""
    part = list(part)
    chunk = [*part, "_chunk"]
    base = rows.withColumns({
        "_chunk": F.floor(F.col(position) / F.lit(chunk_rows)).cast("bigint"),
        "_vec": vector}).repartition(*chunk)
    wl = Window.partitionBy(*chunk).orderBy(position)
    local = base.withColumns({
        "_r": F.row_number().over(wl),
        "_local": F.collect_list("_vec").over(wl.rowsBetween(-length, -1)),
        "_r_desc": F.row_number().over(Window.partitionBy(*chunk).orderBy(F.col(position).desc())),
    })
    tail = F.when(F.col("_r_desc") <= length, F.struct(F.col(position).alias("t"),
                                                        F.col("_vec").alias("v")))
    s = local.groupBy(*chunk).agg(F.sort_array(F.collect_list(tail)).alias("_tail"))
    ws = Window.partitionBy(*part).orderBy("_chunk")
    s = s.withColumn("_prev", F.flatten(F.collect_list(
        F.transform("_tail", lambda e: e["v"])).over(ws.rowsBetween(-length, -1))))
    start = F.greatest(F.size("_prev") - length + 1, F.lit(1))
    s = s.select(*chunk, F.slice("_prev", start, length).alias("_halo"))
    out = local.join(s, chunk)
    # the rows before this one inside the chunk are _local (at most r - 1);
    # the rest of the window comes from the newest halo rows
    need = F.greatest(F.lit(length) - F.size("_local"), F.lit(0))
    from_halo = F.when(need > 0, F.slice("_halo", F.greatest(F.size("_halo") - need + 1,
                                                               F.lit(1)),
                                         F.least(need, F.size("_halo")))).otherwise(
        F.array().cast("array<array<double>>"))
    return out.withColumn("window", F.concat(from_halo, F.col("_local"))).drop(
        "_chunk", "_vec", "_r", "_local", "_r_desc", "_halo")
