"""A Merkle manifest of a table: one digest that vouches for every row.

Rows are leaves. Within a group, runs of neighbours are hashed into parents, level
by level, until one node is left; the groups' last nodes form a tree of their own,
which ends in the root. Whoever holds a row, its siblings on the way up and the root
can tell whether the row was changed.

On every level the siblings of a node are columns: the rows before and after it at
fixed distances, as far as its run reaches. The first row of a run hashes the parent.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.common import fold_of, read_table, shuffle_partitions, stored

#: Neighbours that share a parent.
RUN = 16


def digest(*parts: Column | str) -> Column:
    """Lowercase hexadecimal SHA-256 of texts put one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value as text that can't be mistaken for its neighbours: its length in
    bytes, a colon and itself, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """The leaf of a row that holds ``values``."""
    return digest(*map(field, values))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Store ``rows`` with ``nth``, the place in its group (column ``name``) from 0, and
    ``nodes``, the size of the group.

    Rows are exchanged by range, so a group of any size is spread over many tasks, and
    each task's part of a group starts at the sum of the parts before it.
    """
    ranged = stored(rows.repartitionByRange(shuffle_partitions(rows.sparkSession), "name", *order)
                    .withColumn("part", F.spark_partition_id()), "ranged")
    group = Window.partitionBy("name")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("name", "part").agg(F.count("*").alias("size")).select(
        "name", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"),
        F.sum("size").over(group).alias("nodes"))
    within = Window.partitionBy("name", "part").orderBy(*order)
    placed = ranged.withColumn("nth", F.row_number().over(within) - 1).join(starts, ["name", "part"])
    return stored(placed.withColumn("nth", F.col("nth") + F.col("start")).drop("part", "start"),
                  "numbered")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``run``, the parent's place in the next level, and ``before`` and ``after``:
    the digests of the node's siblings on either side, joined. A node that is alone in
    its run has none."""
    slot = F.pmod("nth", F.lit(RUN))
    length = F.least(F.lit(RUN), F.col("nodes") - F.col("nth") + slot)
    along = Window.partitionBy("name", "run").orderBy("nth")
    earlier = [F.when(slot >= step, F.lag("node", step).over(along)).otherwise("")
               for step in range(RUN - 1, 0, -1)]
    later = [F.when(slot + step < length, F.lead("node", step).over(along)).otherwise("")
             for step in range(1, RUN)]
    return nodes.withColumn("run", F.expr(f"nth div {RUN}")).withColumns(
        {"before": F.concat(*earlier), "after": F.concat(*later)})


def hashed_levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all groups' trees, from the leaves up. Each is stored and holds a
    sixteenth of the one below; a group ends where one node is left."""
    levels = [leaves.select("name", "nth", "nodes", "node")]
    largest = leaves.agg(F.max("nodes")).first()[0] or 0
    while largest > 1:
        firsts = with_siblings(levels[-1].where("nodes > 1")).where(f"nth % {RUN} = 0")
        levels.append(stored(firsts.select(
            "name", F.col("run").alias("nth"), F.expr(f"(nodes + {RUN - 1}) div {RUN}").alias("nodes"),
            digest("node", "after").alias("node")), "level"))
        largest = -(-largest // RUN)
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """``name`` and ``node``: each group's last node."""
    ends = [level.where("nodes = 1").select("name", "node") for level in levels]
    return reduce(DataFrame.union, ends)


def with_paths(leaves: DataFrame, levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """Add ``path`` to every leaf: the siblings ``before`` and ``after`` per level on the
    way up, followed by the path in ``ends`` (one row per group, with ``name``).

    Paths are handed down from level to level. Rows and paths meet by run, so a large
    group is joined in many tasks.
    """
    above = None
    for depth, level in reversed(list(enumerate(levels))):
        nodes = level if depth else leaves
        found = nodes.where("nodes = 1").join(ends, "name")
        if above is not None:
            inner = with_siblings(nodes.where("nodes > 1")).join(above, ["name", "run"])
            found = found.unionByName(inner.withColumn(
                "path", F.concat(F.array(F.struct("before", "after")), "path")
            ).drop("run", "before", "after"))
        if depth:
            above = stored(found.select("name", F.col("nth").alias("run"), "path",
                                        *[c for c in ends.columns if c not in ("name", "path")]), "paths")
    return found


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path of siblings."""
    return F.aggregate(path, node, lambda own, level: digest(level["before"], own, level["after"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf's level upwards."""
    return digest(F.array_join(F.transform(path, lambda x: F.concat(x["before"], x["after"])), ""))


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """All columns of ``rows`` (its digests in column ``leaf``) in the struct ``row``, and
    ``subroot``, the last node of the row's group; ``root``, that of all groups; and
    ``path``, the siblings per level from the leaf to the root.

    Groups stand in the order of their names' UTF-8 bytes, null first; rows in a group by
    ``order``, null first, and then by digest, so repeated rows have a fixed order too. An
    empty table gives no row and no root.
    """
    # a first character keeps null apart from every name, and before it
    name = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaves = numbered(rows.select(name.alias("name"), F.col(order).alias("key"),
                                  F.col(leaf).alias("node"), F.struct("*").alias("row")), "key", "node")
    levels = hashed_levels(leaves)
    groups = numbered(tops(levels).select(F.lit("").alias("name"), F.col("name").alias("group"), "node"),
                      "group")
    group_levels = hashed_levels(groups)
    root = tops(group_levels).select("name", F.col("node").alias("root"), F.array().cast(
        "array<struct<before: string, after: string>>").alias("path"))
    ends = stored(with_paths(groups, group_levels, root).select(
        F.col("group").alias("name"), F.col("node").alias("subroot"), "root", "path"), "groups")
    return with_paths(leaves, levels, ends).select("row", "subroot", "root", "path")


def documents_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents by source, and a check of it: capitals of every fifth
    document, by the CRC-32 of its id, are made small, and its proof must then fail."""
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.translate("text", ascii_uppercase, ascii_lowercase)
    rows = manifest(docs.select(
        "doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"),
        F.when(fold_of("doc_id", 5) == 0, row_digest(*fields, changed)).alias("tampered")),
        "source", "doc_id")
    return rows.select(
        "row.doc_id", "row.leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        folded(F.coalesce("row.tampered", "row.leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
