"""Exact top-k inner-product search with quantised bounds.

Vectors are searched in blocks, each block of queries against each block of
candidates. A vector-approximation table has, for each component of a
candidate, a small cell number. The edges of the cells bound its inner product
with a query from below and above. Only candidates whose upper bound reaches
the k-th best lower bound can be among the best; their exact vectors are read in
the order of their bounds until the k-th result is certain. The best of each
block then meet for the final ranking.

Components are taken as floor(256 * x), which makes scores exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.llm.tables import read_table

NEIGHBOURS = 5
SCALE = 256
#: Cells for each component.
CELLS = 32
#: Vectors in a block of candidates, and of queries.
BLOCK_VECTORS = 16_384
QUERY_VECTORS = 2_048


def integer_vector(vector: str) -> Column:
    """Components as integers; null where the vector or a component is null or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    numbers = F.transform(vector, lambda x: x.cast("double"))
    return F.when(F.size(vector) > 0, F.when(~F.exists(numbers, bad), F.transform(numbers, lambda x: F.floor(x * SCALE))))


class ApproximationFile:
    """Cells of the components of a block of vectors, and the exact vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        width = np.maximum(1, -(-(high - low + 1) // CELLS))
        self.cells = ((vectors - low) // width).astype(np.uint8)
        self.low, self.width = low.astype(np.float64), width.astype(np.float64)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of each vector with a query.

        A cell spans the integers from its lower edge to ``width - 1`` above.
        """
        query = query.astype(np.float64)
        at_edges = self.cells @ (query * self.width) + query @ self.low
        span = query * (self.width - 1)
        slack = 1e-9 * np.abs(query) @ (np.abs(self.low) + CELLS * self.width)  # rounding
        return at_edges + np.minimum(span, 0).sum() - slack, at_edges + np.maximum(span, 0).sum() + slack

    def best(self, query: np.ndarray, ids: np.ndarray, own: int, count: int) -> list[tuple[int, int]]:
        """The ``count`` best (score, id), smaller ids first among equal scores, without ``own``."""
        lower, upper = self.bounds(query)
        others = np.flatnonzero(ids != own)
        if len(others) > count:
            least = np.partition(lower[others], -count)[-count]
            others = others[upper[others] >= least]
        others = others[np.argsort(-upper[others], kind="stable")]
        found: list[tuple[int, int]] = []
        for start in range(0, len(others), 64):
            part = others[start : start + 64]
            if len(found) == count and upper[part[0]] < -found[-1][0]:
                break  # no vector further on can reach the last result
            scores = self.vectors[part] @ query
            found = sorted([*found, *zip((-scores).tolist(), ids[part].tolist())])[:count]
        return [(-score, name) for score, name in found]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def nearest_vectors(queries: DataFrame, candidates: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` candidates with the highest inner product for each query.

    Both tables have vec_id and vector (array<long>). Returns query_id, rank,
    vec_id and score. A query isn't its own result; vectors of another length
    or null ones take no part. Ties go to the smaller vec_id.
    """

    def in_blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        vectors = vectors.filter("vector IS NOT NULL AND vec_id IS NOT NULL")
        blocks = vectors.count() // size + 1
        return vectors.withColumns({name: F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("long")), "length": F.size("vector")}), blocks

    def every(blocks: int) -> Column:
        """All block numbers, of the type that ``in_blocks`` gives: both sides of a cogroup are dealt by a hash that depends on it."""
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    asked, query_blocks = in_blocks(queries, QUERY_VECTORS, "query_block")
    searched, blocks = in_blocks(candidates, BLOCK_VECTORS, "block")
    asked = asked.withColumn("block", every(blocks))
    searched = searched.withColumn("query_block", every(query_blocks))

    def best(asked: pa.Table, searched: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(asked) and len(searched):
            table, ids = ApproximationFile(_matrix(searched.column("vector"))), searched.column("vec_id").to_numpy()
            for own, query in zip(asked.column("vec_id").to_pylist(), _matrix(asked.column("vector"))):
                found += [(own, name, score) for score, name in table.best(query, ids, own, count)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["length", "query_block", "block"]
    met = asked.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str, every: int = 50) -> DataFrame:
    """The five best matches, among all embeddings, of each whose vec_id is divisible by ``every``."""
    vectors = read_table(spark, source_dir, "embeddings", "vec_id", "embedding").select(F.col("vec_id").cast("long").alias("vec_id"), integer_vector("embedding").alias("vector"))
    return nearest_vectors(vectors.filter(F.col("vec_id") % every == 0), vectors)
