"""Exact search for the vectors with the highest inner products.

Candidates are dealt out in blocks, and each block is indexed as an M-tree:
pages of vectors around a routing vector, with a covering radius, and the
distance of every vector to its page's routing vector.  A search opens pages
in the order of their bounds and stops when the next one can't reach the
scores found.  Within a page, the triangle inequality over stored distances
rules vectors out before their products are computed.  Distances bound inner
products by 2 <q, x> = |q|^2 + |x|^2 - d(q, x)^2.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashframe.session import stored

BLOCK = 8192
QUERIES = 1024
PAGE = 128
#: Query blocks up to this size in all are sent to every task.  Beyond it, queries and
#: candidates are dealt into parts of about this size, and every two parts meet in one cell.
PART_BYTES = 64 << 20
BLOCKED = "dimensions int, ids binary, vectors binary"
HIT = "query_id long, vec_id long, score long"


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
    vec_id: str = "vec_id", embedding: str = "embedding",
) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` highest integer inner products of each query.

    Components become floor(scale * x).  Rows that meet ``is_query`` are the
    queries, and all rows with another id the candidates; ties go to the smaller
    id.  Vectors that are NULL or hold NULL or a non-finite component take no
    part, nor do rows without an id; only vectors of one length are compared.
    Rows repeated under one id count once.  Scores beyond 64 bits are held at
    the largest or smallest number.
    """
    chosen = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).where("vec_id is not null and embedding is not null")

    def blocks(rows: int):
        return lambda batches: _blocks(batches, rows, scale)

    queries = stored(chosen.where("asks").coalesce(64).mapInArrow(blocks(QUERIES), BLOCKED), "query-blocks")
    candidates = chosen.mapInArrow(blocks(BLOCK), BLOCKED)
    asked = queries.toDF("dimensions", "query_ids", "queries")
    size, number = queries.agg(F.sum(F.length("vectors")), F.sum(F.length("ids") / 8)).first()
    if (size or 0) <= PART_BYTES:
        pairs = candidates.join(F.broadcast(asked), "dimensions")
    else:
        query_parts = -(-size // PART_BYTES)
        parts = math.ceil(chosen.count() * size / number / PART_BYTES)
        pairs = _dealt(candidates, "ids", "part", parts, "query_part", query_parts).join(
            _dealt(asked, "query_ids", "query_part", query_parts, "part", parts), ["dimensions", "part", "query_part"]
        ).drop("part", "query_part")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search(batches, k)

    hits = pairs.mapInArrow(search, HIT).distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def _dealt(blocks: DataFrame, ids: str, own: str, parts: int, other: str, others: int) -> DataFrame:
    """Every block in one part of its ``own`` side, once for each part of the ``other`` side."""
    return blocks.withColumns(
        {own: F.pmod(F.xxhash64(ids), F.lit(parts)), other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))}
    )


def _blocks(batches: Iterable[pa.RecordBatch], rows: int, scale: float) -> Iterator[pa.RecordBatch]:
    """Quantized vectors of one length, packed in rows of up to ``rows`` vectors."""
    held: dict[int, list[tuple[int, np.ndarray]]] = {}

    def packed(length: int) -> pa.RecordBatch:
        block = held.pop(length)
        ids, vectors = np.array([b[0] for b in block], np.int64), np.array([b[1] for b in block], np.float64)
        return pa.record_batch(
            [pa.array([length], pa.int32()), pa.array([ids.tobytes()], pa.binary()), pa.array([vectors.tobytes()], pa.binary())],
            ["dimensions", "ids", "vectors"],
        )

    for batch in batches:
        for key, vector in zip(batch.column("vec_id").to_numpy(), batch.column("embedding"), strict=True):
            values = vector.values
            if values.null_count:
                continue
            numbers = np.floor(scale * values.to_numpy())
            if np.isfinite(numbers).all():
                block = held.setdefault(len(numbers), [])
                block.append((key, numbers))
                if len(block) == rows:
                    yield packed(len(numbers))
    for length in list(held):
        yield packed(length)


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles."""
    most = np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * max(1, len(query))
    if most < 2**53:
        return (vectors @ query).astype(np.int64)
    whole = [int(x) for x in query]
    sums = [sum(int(a) * b for a, b in zip(row, whole, strict=True)) for row in vectors]
    return np.array([min(max(s, -(2**63)), 2**63 - 1) for s in sums], np.int64)


class MTree:
    """One level of pages over a block; ``ids`` and ``vectors`` are in page order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        count = max(1, len(ids) // PAGE)
        # Every count-th vector routes; the others join the nearest.
        self.routes = vectors[:: max(1, len(ids) // count)][:count]
        near = np.empty(len(ids), int)
        for begin in range(0, len(ids), 1024):
            part = vectors[begin : begin + 1024]
            near[begin : begin + 1024] = ((self.routes**2).sum(1) - 2 * part @ self.routes.T).argmin(1)
        order = np.lexsort((ids, near))
        self.ids, self.vectors, near = ids[order], vectors[order], near[order]
        self.edges = np.searchsorted(near, np.arange(len(self.routes) + 1))
        self.squares = (self.vectors**2).sum(1)
        self.to_route = np.sqrt(((self.vectors - self.routes[near]) ** 2).sum(1))
        pages = [slice(a, b) for a, b in zip(self.edges[:-1], self.edges[1:], strict=True)]
        self.radius = np.array([self.to_route[p].max(initial=0) for p in pages])
        self.longest = np.array([self.squares[p].max(initial=0) for p in pages])

    def search(self, key: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, -id), without the query's own id."""
        square = query @ query
        distance = np.sqrt(((self.routes - query) ** 2).sum(1))
        bounds = (square + self.longest - np.maximum(0, distance - self.radius) ** 2) / 2
        queue = [(-bound, page) for page, bound in enumerate(bounds)]
        heapq.heapify(queue)
        best: list[tuple[int, int]] = []
        slack = 1 + 1e-9 * (square + self.longest.max(initial=0))
        while queue:
            bound, page = heapq.heappop(queue)
            least = best[0][0] - slack if len(best) == k else -np.inf
            if -bound < least:
                break
            rows = np.arange(self.edges[page], self.edges[page + 1])
            nearest = np.abs(self.to_route[rows] - distance[page])
            rows = rows[(square + self.squares[rows] - nearest**2) / 2 >= least]
            rows = rows[self.ids[rows] != key]
            scores = products(self.vectors[rows], query)
            if len(best) == k:
                rows, scores = rows[scores >= best[0][0]], scores[scores >= best[0][0]]
            for hit in zip(scores.tolist(), (-self.ids[rows]).tolist(), strict=True):
                if hit in best:
                    continue
                if len(best) < k:
                    heapq.heappush(best, hit)
                elif hit > best[0]:
                    heapq.heapreplace(best, hit)
        return best


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Best hits of each pair of blocks.  Pairs with one candidate block follow each other and share its tree."""
    indexed, tree = None, None
    for batch in batches:
        for row in range(batch.num_rows):
            width, ids, vectors, query_ids, queries = (c[row] for c in batch.columns)
            if tree is None or indexed != (ids, vectors):
                keys = np.frombuffer(ids.as_buffer(), np.int64)
                tree = MTree(keys, np.frombuffer(vectors.as_buffer(), np.float64).reshape(len(keys), width.as_py()))
                indexed = ids, vectors
            asked = np.frombuffer(query_ids.as_buffer(), np.int64)
            hits = []
            for key, query in zip(asked, np.frombuffer(queries.as_buffer(), np.float64).reshape(len(asked), width.as_py()), strict=True):
                hits += [(key, -negative, score) for score, negative in tree.search(key, query, k)]
            columns = list(zip(*hits, strict=True)) or [(), (), ()]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
