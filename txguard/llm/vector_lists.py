"""Approximate nearest neighbours by inner product from balanced posting lists.

Vectors get one more component that brings all to the same length, so that the
largest inner product is the nearest point. Lists are the cells of centroids
that are fitted on a bounded sample; in each step a centroid with few points
moves into the largest cell, which keeps lists near one size. Every vector goes
to the list of its nearest centroid, and to those of others that are almost as
near, so that neighbours on both sides of a border share a list.

The centroids are linked to their neighbours in a graph that every task holds
in memory. A search walks it towards the query and keeps the lists whose
centroids are not much farther than the nearest. A list that holds more than a
block of rows is searched in several tasks.

How well lists divide vectors depends on the data. Some queries are therefore
compared with every row first. Their true neighbours tell how much farther a list
may be to be searched, and whether the lists are too small: then there are fewer
and larger ones, down to so few that every query searches all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txguard.session import materialize

SAMPLE_ROWS = 50_000  # that centroids are fitted on
MOST_LISTS = 8_192
COPY_RATIO, MOST_COPIES = 1.15, 4
LEAST_SEARCH_RATIO = 1.15
TRIED_QUERIES, RECALL = 256, 0.95  # the share of their true neighbours to find
_SCORES = "query_row long, query_id long, row long, vec_id long, score double"


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, points by centroids."""
    squares = (points**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1)
    return np.maximum(squares - 2 * points @ centroids.T, 0)


def balanced_centroids(points: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    """Centroids of ``count`` cells of similar size."""
    rng = np.random.default_rng(5)
    centroids = points[rng.choice(len(points), count, replace=False)]
    for step in range(steps):
        cell = np.concatenate([distances(p, centroids).argmin(axis=1) for p in np.array_split(points, len(points) // 4096 + 1)])
        sizes = np.bincount(cell, minlength=count)
        order = np.argsort(cell, kind="stable")
        starts = np.concatenate([[0], np.cumsum(sizes)])
        filled = np.flatnonzero(sizes)
        centroids[filled] = np.add.reduceat(points[order], starts[filled]) / sizes[filled, None]
        if step < steps - 1:
            uneven = min((sizes * 4 < sizes.mean()).sum(), (sizes > 2 * sizes.mean()).sum())
            for small, large in zip(np.argsort(sizes)[:uneven], np.argsort(-sizes)[:uneven]):
                centroids[small] = points[order[rng.integers(starts[large], starts[large + 1])]]
    return centroids


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones and to some far ones."""

    centroids: np.ndarray
    links: np.ndarray
    length: float  # of all points

    @classmethod
    def build(cls, centroids: np.ndarray, length: float, near: int = 16, far: int = 4) -> CentroidGraph:
        count, rng = len(centroids), np.random.default_rng(6)
        nearest = [np.argsort(distances(c, centroids), axis=1)[:, : near + 1] for c in np.array_split(centroids, count // 1024 + 1)]
        return cls(centroids, np.hstack([np.concatenate(nearest), rng.integers(0, count, (count, far))]), length)

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` near centroids of each point, nearest first, and their
        distances (infinite for places that are not filled)."""
        rows = np.arange(len(points))[:, None]
        if width >= len(self.centroids):
            far = distances(points, self.centroids)
            found = np.argsort(far, axis=1, kind="stable")
            return found, np.sqrt(far[rows, found])
        seen = np.zeros((len(points), len(self.centroids)), dtype=bool)
        start = np.linspace(0, len(self.centroids) - 1, min(8, len(self.centroids))).astype(int)
        seen[:, start] = True
        found = np.broadcast_to(start, (len(points), len(start)))
        far = distances(points, self.centroids[start])
        fresh = np.ones(found.shape, dtype=bool)
        while fresh.any():
            # Each point goes on from its nearest centroids that it didn't leave yet.
            turn = np.argsort(np.where(fresh, far, np.inf), axis=1)[:, :4]
            leaving = fresh[rows, turn]
            fresh[rows, turn] = False
            after = np.where(leaving[:, :, None], self.links[found[rows, turn]], -1).reshape(len(points), -1)
            after = np.sort(after, axis=1)
            new = (after >= 0) & ~seen[rows, after]
            new[:, 1:] &= after[:, 1:] != after[:, :-1]
            row, place = np.nonzero(new)
            seen[row, after[row, place]] = True
            reached = np.full(after.shape, np.inf)
            reached[row, place] = ((points[row] - self.centroids[after[row, place]]) ** 2).sum(axis=1)
            found, far = np.hstack([found, after]), np.hstack([far, reached])
            fresh = np.hstack([fresh, new])
            best = np.argsort(far, axis=1, kind="stable")[:, :width]
            found, far, fresh = found[rows, best], far[rows, best], fresh[rows, best] & np.isfinite(far[rows, best])
        return found, np.sqrt(far)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """The lists that each point belongs to, that of its nearest centroid
        first; -1 for places that are not filled."""
        near, far = self.search(points, 4 * MOST_COPIES)
        return np.where(far <= far[:, :1] * COPY_RATIO, near, -1)[:, :MOST_COPIES]

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        """The points whose nearest points have the largest inner products with ``vectors``."""
        return np.hstack([vectors * (self.length / np.linalg.norm(vectors, axis=1))[:, None], np.zeros((len(vectors), 1))])

    def within(self, far: np.ndarray, ratio: float) -> np.ndarray:
        """Which of the lists at distances ``far``, nearest first, to search."""
        return far <= ratio * np.maximum(far[..., :1], 1e-6 * self.length)

    def needed_ratio(self, vectors: np.ndarray, neighbours: np.ndarray, width: int) -> float:
        """How many times as far as the nearest a searched list may be, so that
        ``RECALL`` of the ``neighbours`` are found, each by the query in the same
        row of ``vectors``. Infinite if ``width`` lists don't hold so many."""
        near, far = self.search(self.queries(vectors), width)
        met = (near[:, :, None] == self.homes(_points(neighbours, self.length))[:, None]).any(axis=2)
        reached = np.where(met, far, np.inf).min(axis=1) / np.maximum(far[:, 0], 1e-6 * self.length)
        return max(LEAST_SEARCH_RATIO, float(np.sort(reached)[int(np.ceil(RECALL * len(reached))) - 1]) * (1 + 1e-9))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _points(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors of at most ``length`` with a last component that brings them to it."""
    return np.hstack([vectors, np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))[:, None]])


def _lists(graph):
    """The lists that each row belongs to, that of its nearest centroid first."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                homes = graph.value.homes(_points(_matrix(part.column("vector")), graph.value.length))
                lists = [h[h >= 0].tolist() for h in homes]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(lists, pa.list_(pa.int32()))], [*part.schema.names, "lists"])

    return assign


def _searched_lists(graph, ratio: float, sizes: np.ndarray, k: int, width: int):
    """The lists to search for each query: those near enough, and more of them
    until they hold ``k`` other rows."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                points = graph.value.queries(_matrix(part.column("vector")))
                chosen = []
                for point, near, far in zip(points, *graph.value.search(points, width)):
                    near, far = near[np.isfinite(far)], far[np.isfinite(far)]
                    if sizes[near].sum() <= k:
                        far = np.sqrt(distances(point[None], graph.value.centroids)[0])
                        near = np.argsort(far)
                        far = far[near]
                    held = np.cumsum(sizes[near]) - sizes[near]
                    chosen.append(near[graph.value.within(far, ratio) | (held <= k)].tolist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chosen, pa.list_(pa.int32()))], [*part.schema.names, "lists"])

    return choose


def _best(k: int):
    """The ``k`` best rows of a block of a list for each query that searches it."""

    def search(key: tuple, queries: pa.Table, held: pa.Table) -> pa.Table:
        columns = [[], [], [], [], []]
        if queries.num_rows and held.num_rows:
            vectors, ids, rows = _matrix(held.column("vector").combine_chunks()), held.column("vec_id").to_numpy(), held.column("row").to_numpy()
            asked, names = queries.column("row").to_numpy(), queries.column("vec_id").to_numpy()
            wanted = _matrix(queries.column("vector").combine_chunks())
            lengths = np.linalg.norm(vectors, axis=1).max() * np.linalg.norm(wanted, axis=1)
            for start in range(0, len(wanted), 256):
                rough = wanted[start : start + 256] @ vectors.T
                for q, scores in enumerate(rough, start=start):
                    scores[rows == asked[q]] = -np.inf
                    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                    may = np.flatnonzero((scores >= least - 1e-12 * lengths[q]) & (scores > -np.inf))
                    # Summed row by row, equal vectors have equal scores.
                    exact = (vectors[may] * wanted[q]).sum(axis=1)
                    order = np.lexsort((ids[may], -exact))[:k]
                    best = may[order]
                    for column, values in zip(columns, (np.full(len(best), asked[q]), np.full(len(best), names[q]), rows[best], ids[best], exact[order])):
                        column.append(values)
        kinds = [pa.int64()] * 4 + [pa.float64()]
        names = [c.split()[0] for c in _SCORES.split(", ")]
        return pa.table([pa.array(np.concatenate(c) if c else [], t) for c, t in zip(columns, kinds)], names)

    return search


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, with their ``rank``."""
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _true_neighbours(stored: DataFrame, is_query: Column, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Some queries, and for each of them its ``k`` best other rows among all: two
    matrices with a row for each pair."""
    asked = stored.filter(is_query).orderBy(F.xxhash64("row")).limit(TRIED_QUERIES).toArrow()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _best(k)((), asked, pa.Table.from_batches([batch])).to_batches()

    pairs = _ranked(stored.mapInArrow(compare, _SCORES), k).select("query_row", "row")
    pairs = stored.join(F.broadcast(pairs), "row").select("query_row", "vector").toArrow()
    if not pairs.num_rows:
        return np.empty((0, 0)), np.empty((0, 0))
    place = {row: n for n, row in enumerate(asked.column("row").to_pylist())}
    vectors = _matrix(asked.column("vector").combine_chunks())
    return vectors[[place[row] for row in pairs.column("query_row").to_pylist()]], _matrix(pairs.column("vector").combine_chunks())


def fitted_lists(sample: np.ndarray, length: float, count: int, asked: np.ndarray, neighbours: np.ndarray, width: int) -> tuple[CentroidGraph, float]:
    """The lists, at most ``count``, in which queries find their neighbours by
    searching up to ``width`` of them, and the ratio of distances to search with."""
    while True:
        graph = CentroidGraph.build(balanced_centroids(_points(sample, length), count), length)
        ratio = graph.needed_ratio(asked, neighbours, width) if len(asked) else np.inf
        if count <= width or np.isfinite(ratio):
            return graph, ratio
        count = max(width, count // 2)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, the ``embedding`` in double precision.

    Vectors that are null, empty or zero, or hold a null or a component that is
    not finite, are left out, and so are rows without an id.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & ~bad & some).select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vector"))


def nearest_found(vectors: DataFrame, is_query: Column, k: int = 20, list_rows: int = 256, block: int = 8_192, width: int = 32) -> DataFrame:
    """Near the ``k`` best other rows for every row where ``is_query``:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``, arrays of doubles of one length.
    Scores are exact, ties go to the smaller id. A row is never its own answer,
    but a repeated row is another row. With fewer than ``k`` other rows all are
    returned. No query searches more than ``width`` lists, unless they hold too
    few rows; lists have about ``list_rows`` rows, or more where ``width`` such lists
    would miss too many neighbours.
    """
    context = vectors.sparkSession.sparkContext
    stored = materialize(vectors.select("vec_id", "vector", F.monotonically_increasing_id().alias("row")), "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    rows, length = stored.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not rows:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = stored.orderBy(F.xxhash64("row")).limit(SAMPLE_ROWS).select("vector").toArrow()
    sample = _matrix(sample.column("vector").combine_chunks())
    count = max(1, min(rows // list_rows, MOST_LISTS, len(sample) // 4))
    graph, ratio = fitted_lists(sample, length, count, *_true_neighbours(stored, is_query, k), width)
    graph, count = context.broadcast(graph), len(graph.centroids)

    fields = "vec_id long, vector array<double>, row long, lists array<int>"
    held = materialize(stored.mapInArrow(_lists(graph), fields), "posting_lists")
    sizes, copies = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64)
    each = held.select(F.posexplode("lists").alias("place", "list"))
    for r in each.groupBy("list").agg(F.count(F.when(F.col("place") == 0, 1)).alias("own"), F.count("*").alias("all")).collect():
        sizes[r["list"]], copies[r["list"]] = r["own"], r["all"]
    blocks = F.array(*[F.lit(int(n)) for n in np.maximum(1, -(-copies // block))]) if copies.max() > block else None
    number = (lambda: F.element_at(blocks, F.col("list") + 1)) if blocks is not None else (lambda: F.lit(1))

    asked = stored.filter(is_query).mapInArrow(_searched_lists(graph, ratio, sizes, k, width), fields)
    asked = asked.select("vec_id", "vector", "row", F.explode("lists").alias("list"))
    asked = asked.select("*", F.explode(F.sequence(F.lit(0), number() - 1)).alias("block"))
    held = held.select("vec_id", "vector", "row", F.explode("lists").alias("list"))
    held = held.withColumn("block", F.pmod(F.xxhash64("row"), number()).cast("int"))
    found = asked.groupBy("list", "block").cogroup(held.groupBy("list", "block")).applyInArrow(_best(k), _SCORES)
    return _ranked(found.dropDuplicates(["query_row", "row"]), k).select("query_id", "rank", "vec_id", "score")
