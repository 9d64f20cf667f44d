"""Exact top-k inner products through a distributed M-tree.

Vectors are lifted by one coordinate so that the largest inner product is the
smallest distance, which makes the triangle inequality usable. Routing vectors
split the space into nodes; each node's vectors are stored in pages with their
distances to the routing vector. A query first searches the node nearest to it.
Its k-th best distance then bounds the rest: nodes, pages and single vectors
whose stored distances prove them farther away are skipped uncomputed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.tables import stored

_SLACK = 1e-6  # distances are rounded, so bounds are widened by this


def quantised(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id, vector of floor(scale * x); vectors with null or non-finite components are left out.

    An id that repeats keeps its smallest vector, and vectors of another
    length than most are left out, as is a null id.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (size[0] if size else 0))


def _matrix(column: pa.Array, n: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1).astype(np.int64)


def _lift(vectors: np.ndarray, reach: float) -> np.ndarray:
    norm = (vectors.astype(float) ** 2).sum(1)
    return np.column_stack([vectors, np.sqrt(np.maximum(0.0, reach - norm))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a ** 2).sum(1)[:, None] + (b ** 2).sum(1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(0.0, square))


def _pack(*arrays: np.ndarray) -> list[bytes]:
    return [np.ascontiguousarray(a).tobytes() for a in arrays]


def build_tree(vectors: DataFrame, *, fanout: int = 64, page_rows: int = 256) -> tuple[DataFrame, np.ndarray, float]:
    """Pages of the tree, its routing vectors and the reach (largest squared length).

    The routing vectors are ``fanout`` vectors drawn by hash; every vector is
    indexed. Rows are range-partitioned by node and distance, so a node that
    holds most of the vectors spreads over many tasks and pages.
    """
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    reach = float(vectors.agg(F.max(norm)).first()[0] or 0.0)
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(fanout).collect()
    routes = _lift(np.array([r["vector"] for r in drawn], np.int64).reshape(len(drawn), -1), reach)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                away = _distances(_lift(_matrix(b.column("vector"), b.num_rows), reach), routes)
                yield pa.RecordBatch.from_arrays(
                    [*b.columns, pa.array(away.argmin(1).astype(np.int32)), pa.array(away.min(1))],
                    ["vec_id", "vector", "node", "away"])

    def page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            node, away = (b.column(c).to_numpy() for c in ("node", "away"))
            ids, matrix = b.column("vec_id").to_numpy(), _matrix(b.column("vector"), b.num_rows) if b.num_rows else None
            starts = [s for a, z in _runs(node) for s in range(a, z, page_rows)] + [b.num_rows]
            rows = [(int(node[a]), float(away[a]), float(away[z - 1]), *_pack(ids[a:z], away[a:z], matrix[a:z]))
                    for a, z in zip(starts, starts[1:])]
            if rows:
                yield pa.RecordBatch.from_arrays([
                    pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 3))],
                    ["node", "near", "far", "ids", "away", "vectors"])

    placed = vectors.mapInArrow(assign, "vec_id bigint, vector array<bigint>, node int, away double")
    pages = (placed.repartitionByRange("node", "away", "vec_id").sortWithinPartitions("node", "away", "vec_id")
             .mapInArrow(page, "node int, near double, far double, ids binary, away binary, vectors binary"))
    return stored(pages), routes, reach


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    edges = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return [(a, z) for a, z in zip(edges, edges[1:]) if z > a]


def _search(pages: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """The k best of every page for the queries that visit its node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for r in b.to_pylist():
                query_ids = np.frombuffer(r["query_ids"], np.int64)
                queries = np.frombuffer(r["queries"], np.int64).reshape(len(query_ids), -1)
                to_route, bound = np.frombuffer(r["to_route"]), np.frombuffer(r["bound"])
                open_ = (to_route - bound <= r["far"] + _SLACK) & (to_route + bound >= r["near"] - _SLACK)
                if not open_.any():
                    continue
                query_ids, queries, to_route, bound = (x[open_] for x in (query_ids, queries, to_route, bound))
                ids, away = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["away"])
                # stored distances are sorted: only this stretch can hold a better one
                a = np.searchsorted(away, (to_route - bound).min() - _SLACK)
                z = np.searchsorted(away, (to_route + bound).max() + _SLACK, side="right")
                ids = ids[a:z]
                score = queries @ np.frombuffer(r["vectors"], np.int64).reshape(len(away), -1)[a:z].T
                for q, s in zip(query_ids, score):
                    other = ids != q
                    best = np.lexsort((ids[other], -s[other]))[:k]
                    found.append((np.full(len(best), q), ids[other][best], s[other][best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["query_id", "vec_id", "score"])

    return _best(pages.join(visits, "node").mapInArrow(run, "query_id bigint, vec_id bigint, score bigint"), k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, queries: DataFrame, *, k: int = 10, fanout: int = 64,
                       pack: int = 64) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k largest inner products of each query, ties to smaller vec_id.

    A query's own id is no candidate. Queries with fewer than k others get all
    of them; without vectors the result is empty.
    """
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    pages, routes, reach = build_tree(vectors, fanout=fanout)
    ends = pages.groupBy("node").agg(F.max("far")).collect()  # ``fanout`` rows at most
    radius = np.full(len(routes), -np.inf)
    for node, far in ends:
        radius[node] = far
    lifted_norm = reach

    def visit(first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, pack):
                    b = whole.slice(at, pack)
                    ids, q = b.column("vec_id").to_numpy(), _matrix(b.column("vector"), b.num_rows)
                    to_route = _distances(np.column_stack([q, np.zeros(len(q))]), routes)
                    nearest = to_route.argmin(1)[:, None] == np.arange(len(routes))
                    if first:
                        bound, goes = np.full(len(q), np.inf), nearest
                    else:
                        worst = b.column("kth").to_numpy(zero_copy_only=False).astype(float)
                        square = (q.astype(float) ** 2).sum(1) + lifted_norm - 2 * worst
                        bound = np.where(np.isnan(worst), np.inf, np.sqrt(np.maximum(0.0, square)) + _SLACK)
                        goes = ~nearest & (to_route - bound[:, None] <= radius + _SLACK) & np.isfinite(radius)
                    rows = [(n, *_pack(ids[g], q[g], to_route[g, n], bound[g])) for n, g in enumerate(goes.T) if g.any()]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                            zip(*rows), (pa.int32(), *[pa.binary()] * 4))], ["node", "query_ids", "queries", "to_route", "bound"])
        return run

    schema = "node int, query_ids binary, queries binary, to_route binary, bound binary"
    near = stored(_search(pages, queries.mapInArrow(visit(True), schema), k))
    kth = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("kth"))
    rest = _search(pages, queries.join(kth, "vec_id", "left").mapInArrow(visit(False), schema), k)
    return _best(near.drop("rank").unionByName(rest.drop("rank")), k).select("query_id", "rank", "vec_id", "score")
