"""A uniform random shuffle of a table into shards of equal size.

The law of the shards is exact: with ``n`` rows and ``s`` shards every shard
gets ``n // s`` or ``n // s + 1`` rows, and every assignment of rows to
(shard, slot) places is equally likely. It is reached with one exchange:

1. The rows are stored once with their origin (partition, position).
2. A communication matrix is drawn on the driver: entry (p, s) is how many
   rows partition ``p`` sends to shard ``s``. Row by row it follows the
   multivariate hypergeometric law, so that its margins are exact.
3. Each partition deals its rows to the shards in a random order with those
   counts, rows move, and each shard is permuted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txguard.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the position in the lower 33 bits


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good ones among ``draws`` without replacement, for populations of any size."""
    if good + bad < 1_000_000_000:  # numpy's own limit
        return int(rng.hypergeometric(good, bad, draws))
    low, high = max(0, draws - bad), min(good, draws)
    mean = draws * (good / (good + bad))
    mode = min(high, max(low, round(mean)))
    reach = int(12 * mean**0.5 + 50)  # beyond it less probability is left than a double resolves
    k = np.arange(max(low, mode - reach), min(high, mode + reach), dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    below = np.cumsum(np.exp(weight - weight.max()))
    return int(k[0] + np.searchsorted(below, rng.random() * below[-1], side="right")) if len(k) else mode


def communication_matrix(rows: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, for ``rows[p]`` rows in
    partition ``p``: sums are ``rows`` one way and equal shares the other."""
    total = int(rows.sum())
    room = np.full(shards, total // shards, dtype=np.int64)
    room[: total % shards] += 1
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(rows), shards), dtype=np.int64)
    for p, n in enumerate(rows):
        left = int(n)
        rest = int(room.sum())
        for s in range(shards):  # one univariate draw per cell: exact at any size
            rest -= int(room[s])
            if left and room[s]:
                matrix[p, s] = _hypergeometric(rng, int(room[s]), rest, left)
            left -= int(matrix[p, s])
        room -= matrix[p]
    return matrix


def _dealer(matrix: dict[int, np.ndarray], seed: int):
    """A function that adds each stored row's shard, from its origin alone."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt: dict[int, np.ndarray] = {}
        for batch in batches:
            origin = batch.column("_origin").to_numpy()
            part, position = origin >> _POSITION_BITS, origin & ((1 << _POSITION_BITS) - 1)
            shard = np.empty(len(origin), dtype=np.int32)
            for p in np.unique(part).tolist():
                if p not in dealt:
                    order = np.repeat(np.arange(len(matrix[p]), dtype=np.int32), matrix[p])
                    np.random.default_rng([seed, p]).shuffle(order)
                    dealt = {p: order}
                here = part == p
                shard[here] = dealt[p][position[here]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)], [*batch.schema.names, "shard"])

    return deal


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 17, block_rows: int = 200_000) -> DataFrame:
    """All columns of ``docs`` plus ``shard`` (int, from 0) and ``slot`` (long,
    gapless from 0 within the shard).

    ``block_rows`` bounds how many rows of a shard one task orders: a shard
    is permuted in blocks of a random key, so no shard is ever whole in one
    task. The driver holds one number per partition and shard. Rows need no
    key: nulls, repeated rows and any texts are dealt alike, and an empty
    table gives an empty result. Input columns named ``shard`` or ``slot``
    are replaced.
    """
    docs = docs.drop("shard", "slot", "_origin")
    stored = materialize(docs.withColumn("_origin", F.monotonically_increasing_id()), "shards")
    counts = {
        r["part"]: r["count"]
        for r in stored.groupBy(F.shiftright("_origin", _POSITION_BITS).alias("part")).count().collect()
    }
    parts = sorted(counts)
    drawn = communication_matrix(np.array([counts[p] for p in parts], dtype=np.int64), shards, seed)
    deal = _dealer(dict(zip(parts, drawn)), seed)

    blocks = max(1, -(-sum(counts.values()) // (shards * block_rows)))
    key = F.xxhash64(F.lit(seed), "_origin")
    block = F.pmod(key, F.lit(blocks)).cast("int")
    # Where each block of a shard starts; from the stored origins alone.
    sizes = (
        stored.select("_origin")
        .mapInArrow(deal, "_origin long, shard int")
        .groupBy("shard", block.alias("_block"))
        .count()
    )
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))

    schema = stored.select("*", F.lit(0).alias("shard")).schema
    placed = stored.mapInArrow(deal, schema).withColumn("_block", block)
    in_block = Window.partitionBy("shard", "_block").orderBy(key, "_origin")
    return (
        placed.withColumn("_rank", F.row_number().over(in_block))
        .join(starts, ["shard", "_block"])
        .select(*docs.columns, "shard", (F.col("_start") + F.col("_rank") - 1).alias("slot"))
    )
