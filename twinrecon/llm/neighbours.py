"""Approximate nearest neighbours by counting collisions in single-projection hashes.

Vectors are projected on random directions, each kept as a sorted array.  A query
opens a window around its own projection in every array and widens all windows
together until enough vectors fall into half of them or more.  These collide
with the query often enough to be worth an exact comparison.

The table is dealt into blocks of vectors, each searched by itself; every block
returns its nearest few, and the best of these are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .._compat import quote
from .arrow import prepare_workers

PROJECTIONS = 64
# Share of windows that a vector must fall into to be compared.
COLLISIONS = 0.5
# Windows stop widening when this share of a block collides.
ENOUGH = 0.3
WIDENING = 1.12
BLOCK_ROWS = 4096
LEAST_BLOCK_ROWS = 256
QUERY_ROWS = 2048


def _is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components throughout, not all zero."""
    limit = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _vectors(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


def _directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Random directions, orthogonal to each other as far as the dimensions allow."""
    rng, parts = np.random.default_rng(seed), []
    while sum(p.shape[1] for p in parts) < count:
        parts.append(np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0])
    return np.concatenate(parts, axis=1)[:, :count]


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors times powers of two that bring their largest component near 1: exact, and squares neither vanish nor overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1))[1][:, None])


def search_block(vectors: np.ndarray, queries: np.ndarray, k: int, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, rows of the ``k`` best vectors found and more if tied, with their cosines."""
    vectors, queries = _scaled(vectors), _scaled(queries)
    norms = np.sqrt((vectors * vectors).sum(1))
    lengths = np.sqrt((queries * queries).sum(1))
    axes = _directions(vectors.shape[1], PROJECTIONS, seed)
    places = (vectors / norms[:, None]) @ axes
    order = np.ascontiguousarray(np.argsort(places, axis=0).T)
    arrays = np.take_along_axis(places.T, order, 1)
    wanted = min(len(vectors), max(20 * k, int(ENOUGH * len(vectors))))
    centres = (queries / lengths[:, None]) @ axes
    results: list = [None] * len(queries)
    open_queries, width = np.arange(len(queries)), 0.5 / np.sqrt(vectors.shape[1])
    while len(open_queries):
        lower = np.array([np.searchsorted(a, c - width) for a, c in zip(arrays, centres[open_queries].T)]).T.tolist()
        upper = np.array([np.searchsorted(a, c + width, "right") for a, c in zip(arrays, centres[open_queries].T)]).T.tolist()
        waiting = []
        for q, lows, highs in zip(open_queries.tolist(), lower, upper):
            inside = np.concatenate([o[a:b] for o, a, b in zip(order, lows, highs)])
            close = np.flatnonzero(np.bincount(inside, minlength=len(vectors)) >= COLLISIONS * PROJECTIONS)
            if len(close) < wanted:
                waiting.append(q)
                continue
            # Each row is summed by itself, so equal vectors get equal cosines.
            cosines = (vectors[close] * queries[q]).sum(1) / (norms[close] * lengths[q])
            results[q] = (close, cosines)
        open_queries, width = np.array(waiting, int), width * WIDENING
    return results


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 0
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest other vectors found for each query, by cosine.

    Queries are the rows of ``vectors`` for which ``is_query`` holds; every other row
    is a candidate.  Scores are exact; ties go to the smaller id.  Vectors that are
    NULL, zero or hold a component that is NULL or not finite take no part, nor do those
    without id or of another length than most.  Rows of equal id count as one vector.
    A query with fewer candidates gets them all.
    """
    prepare_workers(vectors.sparkSession)
    column = F.col(quote(vector_col))
    usable = vectors.where(_is_usable(column) & F.col(quote(id_col)).isNotNull())
    rows = usable.select(F.col(quote(id_col)).alias("id"), column.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    n, n_queries, length = rows.agg(F.count("*"), F.count_if("asks"), F.mode(F.size("vector"))).first()
    rows = rows.where(F.size("vector") == (length or 0))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-n // BLOCK_ROWS), min(partitions, -(-n // LEAST_BLOCK_ROWS)), 1)
    parts = max(-(-n_queries // QUERY_ROWS), 1)

    def number(of: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    # Every block of vectors meets every part of the queries once.
    blocked = rows.select("id", "vector", number(blocks).alias("block"), every(parts).alias("part"))
    asked = rows.where("asks").select("id", "vector", number(parts).alias("part"), every(blocks).alias("block"))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        ids = block.column("id").to_numpy()
        found = []
        if block.num_rows and queries.num_rows:
            for query, (rows_, scores) in zip(
                queries.column("id").to_pylist(), search_block(_vectors(block), _vectors(queries), k, seed)
            ):
                near = ids[rows_]
                best = [i for i in np.lexsort((near, -scores)) if near[i] != query]
                seen: dict = {}
                for i in best:
                    seen.setdefault(near[i], scores[i])
                    if len(seen) == k:
                        break
                found += [(query, int(i), float(s)) for i, s in seen.items()]
        columns = list(zip(*found)) or [[], [], []]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "id", "score"])

    found = (
        blocked.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
        .applyInArrow(search, "query_id long, id long, score double")
        .groupBy("query_id", "id").agg(F.max("score").alias("score"))
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
