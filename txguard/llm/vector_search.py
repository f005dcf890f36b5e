"""Exact top-k search by inner product with a columnar branch and bound.

Vectors are compared as integers, so scores are exact and ties are real.
Queries and candidates meet in blocks of bounded size. Within a block the
candidates lie dimension by dimension. Scores are accumulated for a few
dimensions at a time; what the remaining dimensions can still add is bounded
by the norms of the rest (Cauchy-Schwarz), and candidates that can no longer
reach the k-th best are dropped before the next dimensions are read.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txguard.session import materialize

_FOUND = "row long, query_id long, vec_id long, score long"


def top_candidates(queries: np.ndarray, columns: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, step: int = 8):
    """For each query the positions and scores of its best ``k`` candidates.

    ``columns`` holds the candidates by dimension (dims x candidates),
    ``own[q]`` the position of the query among them or -1. Ties go to the
    smaller id.
    """
    dims, count = columns.shape
    edges = [*range(0, dims, step), dims]
    squares = np.cumsum(columns[::-1].astype(np.float64) ** 2, axis=0)[::-1] if dims else np.zeros((0, count))
    rest = [np.sqrt(squares[e]) if e < dims else np.zeros(count) for e in edges]
    for q, vector in enumerate(queries):
        left = np.arange(count)
        if own[q] >= 0:
            left = np.delete(left, own[q])
        score = np.zeros(len(left), dtype=np.int64)
        for n, (a, b) in enumerate(zip(edges, edges[1:]), start=1):
            block = columns[a:b] if len(left) == count else columns[a:b, left]
            score += vector[a:b] @ block
            if b < dims and len(left) > k:
                # One more than the bound covers the rounding of the norms.
                most = np.sqrt(float((vector[b:].astype(np.float64) ** 2).sum())) * rest[n][left] * (1 + 1e-9) + 1
                reached = np.partition(score - most, len(left) - k)[len(left) - k]
                alive = score + most >= reached
                left, score = left[alive], score[alive]
        best = np.lexsort((ids[left], -score))[:k]
        yield left[best], score[best]


def _searcher(k: int) -> Callable:
    def search(key: tuple, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({"row": [], "query_id": [], "vec_id": [], "score": []}, pa.schema([(n, pa.int64()) for n in ("row", "query_id", "vec_id", "score")]))
        dims = key[0].as_py()

        def matrix(table: pa.Table) -> np.ndarray:
            return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, dims)

        rows, ids = candidates.column("row").to_numpy(), candidates.column("vec_id").to_numpy()
        place = {r: n for n, r in enumerate(rows.tolist())}
        asked, names = queries.column("row").to_numpy(), queries.column("vec_id").to_numpy()
        own = np.array([place.get(r, -1) for r in asked.tolist()])
        columns = np.ascontiguousarray(matrix(candidates).T)
        found = list(top_candidates(matrix(queries), columns, own, ids, k))
        sizes = [len(best) for best, _ in found]
        return pa.table(
            {
                "row": np.repeat(asked, sizes),
                "query_id": np.repeat(names, sizes),
                "vec_id": ids[np.concatenate([best for best, _ in found])],
                "score": np.concatenate([score for _, score in found]),
            }
        )

    return search


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(scale * x).

    Vectors that are null or empty, or hold a null or a component that is not
    finite, are left out, and so are rows without an id.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad).select("vec_id", whole.alias("vector"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, block: int = 16_384, query_block: int = 2_048) -> DataFrame:
    """The ``k`` best other rows for every row where ``is_query``: ``query_id``,
    ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and an array of longs ``vector``; only vectors
    of the same length are compared, and scores must fit in a long. A row is
    never its own answer, but a repeated row is another row. Each task holds
    one block of candidates and one of queries.
    """
    stored = materialize(vectors.select("vec_id", "vector", F.monotonically_increasing_id().alias("row")), "vectors")
    rows = stored.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    blocks, query_blocks = max(1, -(-rows[0] // block)), max(1, -(-rows[1] // query_block))

    def side(own: str, count: int, other: str, others: int) -> tuple[Column, ...]:
        mine = F.pmod(F.xxhash64("row"), F.lit(count)).cast("int").alias(own)
        return F.size("vector").alias("dims"), mine, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)

    keys = ("dims", "block", "query_block")
    asked = stored.filter(is_query).select("*", *side("query_block", query_blocks, "block", blocks))
    # New columns, so that Spark tells the two sides of one table apart.
    own = stored.select(*[F.col(c).alias(c) for c in stored.columns])
    held = own.select("*", *side("block", blocks, "query_block", query_blocks))
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(_searcher(k), _FOUND)
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
