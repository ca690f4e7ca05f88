"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree parts space by planes between two random vectors, cut at the median of
a sample. All vectors are filed under their leaf in each tree. A query walks all
trees through one queue, nearest plane first, until it has seen enough leaves;
the vectors in those are then ranked by their exact distance. Vectors meet
queries leaf by leaf, in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.common import hashed_share, read_table, stored

#: The forest, about how many vectors it is fitted on, and rows of a block.
TREES, SAMPLE, BLOCK = 8, 20_000, 4_096
#: Queries that meet a block in one group, if they spread evenly over the leaves.
ASKED = 16_384
#: Leaves that a query sees, as a share of one tree: 1.3 times all vectors, many of
#: them more than once. Vectors without clusters need as much for 90 % recall.
SEEN = 1.3


class Forest:
    """Planes of all trees, as heaps: node ``n`` has children ``2n`` and ``2n+1``."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.depth, self.trees = depth, trees
        self.planes = np.zeros((trees, 1 << depth, sample.shape[1]))
        self.cuts = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            at = np.ones(len(sample), np.int64)
            for node in range(1, 1 << depth):
                inside = np.flatnonzero(at == node)
                if not len(inside):
                    continue
                a, b = sample[rng.choice(inside, 2)]
                plane = a - b
                plane /= np.linalg.norm(plane) or 1.0
                along = sample[inside] @ plane
                self.planes[tree, node], self.cuts[tree, node] = plane, np.median(along)
                at[inside] = 2 * node + (along > self.cuts[tree, node])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        found = np.ones((self.trees, len(vectors)), np.int64)
        for tree, at in enumerate(found):
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.planes[tree, at]) > self.cuts[tree, at]
                at[:] = 2 * at + side
        return found

    def search(self, vector: np.ndarray, seen: float) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs nearest to a vector, by the farthest plane
        crossed on the way, over all trees at once."""
        margins = self.planes @ vector - self.cuts
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        found: list[tuple[int, int]] = []
        while queue and len(found) < seen * (1 << self.depth):
            far, tree, node = heapq.heappop(queue)
            if node >> self.depth:
                found.append((tree, node))
                continue
            margin = margins[tree, node]
            near = 2 * node + int(margin > 0)
            heapq.heappush(queue, (far, tree, near))
            heapq.heappush(queue, (max(far, abs(margin)), tree, near ^ 1))
        return found


def usable(vector: Column, size: int) -> Column:
    """Vectors of the common size with finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _filed(forest: Forest, blocks: int):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column(0)
                block = pa.array(ids.to_numpy() // 7 % blocks, pa.int64())
                for tree, leaf in enumerate(forest.leaves(_matrix(batch.column(1)))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(leaf), tree)), pa.array(leaf), block, ids,
                         batch.column(1)], ["tree", "leaf", "block", "id", "vector"])
    return file


def _asked(forest: Forest, seen: float):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, vector in enumerate(_matrix(batch.column(1)) if batch.num_rows else []):
                places = np.array(forest.search(vector, seen))
                same = batch.slice(row, 1).take(pa.array(np.zeros(len(places), np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places[:, 0]), pa.array(places[:, 1]), same.column(0), same.column(1)],
                    ["tree", "leaf", "id", "vector"])
    return ask


def _ranked(k: int):
    def rank(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(vectors) and len(queries):
            vectors = vectors.sort_values("id")
            ids, x = vectors["id"].to_numpy(), np.stack(vectors["vector"]).astype(float)
            norms = (x ** 2).sum(1)
            for query, vector in zip(queries["id"], queries["vector"]):
                q = np.asarray(vector, float)
                # a quick form of the distance picks, the exact one ranks
                quick = norms - 2 * (x @ q)
                quick[ids == query] = np.inf
                last = np.partition(quick, k - 1)[k - 1] if len(quick) > k else np.inf
                near = np.flatnonzero((quick <= last + 1e-9 * (1 + norms.max())) & (quick < np.inf))
                exact = np.sqrt(((x[near] - q) ** 2).sum(1))
                best = np.lexsort([ids[near], exact])[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best],
                                         "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame(
            {"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"),
             "score": pd.Series(dtype="float64")})
    return rank


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
            vector: str = "embedding", trees: int = TREES, seen: float = SEEN) -> DataFrame:
    """The ``k`` nearest found for every query row, by Euclidean distance:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller key.

    A row is never its own neighbour. Rows without a key, and vectors that are
    null, all zero, of an unusual size or with null or non-finite components take
    no part; repeated rows count once. Tables of up to one block are searched
    exactly.
    """
    sized = (vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull())
             .groupBy(F.size(vector).alias("size")).agg(F.count("*").alias("n"), F.count_if(is_query).alias("asks"))
             .orderBy(F.desc("n"), "size").first())
    size = sized["size"] if sized else 0
    rows = (vectors.where(F.col(key).isNotNull() & usable(F.col(vector), size))
            .select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"),
                    is_query.alias("asks")))
    # of equal vectors only the k+1 smallest keys can be among anyone's nearest
    copies = Window.partitionBy("vector").orderBy("id")
    held = stored(rows.select("id", "vector").withColumn("copy", F.dense_rank().over(copies))
                  .where(F.col("copy") <= k + 1).dropDuplicates(["id"]).select("id", "vector"), "vectors")
    total = held.count()
    sample = held.where(hashed_share(SAMPLE / max(1, total), "id")).toPandas().sort_values("id")["vector"]
    # a leaf holds about a block, and at least 16 vectors of the sample
    depth = max(0, min(int(np.ceil(np.log2(max(1, total) / BLOCK))),
                       int(np.log2(max(1, len(sample) / 16)))))
    forest = Forest(np.stack(sample).astype(float) if len(sample) else np.zeros((0, max(1, size))),
                    depth, trees if depth else 1)
    blocks = -(-total // (BLOCK << depth)) or 1
    filed = held.mapInArrow(
        _filed(forest, blocks),
        f"tree long, leaf long, block long, id long, vector {held.schema['vector'].dataType.simpleString()}")
    asked = (rows.where("asks").dropDuplicates(["id"]).select("id", "vector").mapInArrow(
        _asked(forest, seen),
        f"tree long, leaf long, id long, vector {held.schema['vector'].dataType.simpleString()}")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    # queries of a leaf are dealt to as many groups as keep each of bounded size
    groups = int(np.ceil(sized["asks"] * seen / forest.trees / ASKED)) if total else 1
    groups = max(1, groups)
    place = ["tree", "leaf", "block", "part"]
    filed = filed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    found = filed.groupBy(*place).cogroup(asked.groupBy(*place)).applyInPandas(
        _ranked(k), "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all of them."""
    table = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(table, F.col("vec_id") % 100 == 0)
