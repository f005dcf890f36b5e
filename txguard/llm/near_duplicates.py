"""Classes of near-duplicate texts by probability Jaccard similarity.

A text is the multiset of its five-word shingles, weighted by how often they
occur. The steps:

1. *Signatures* (ProbMinHash): every shingle's points arrive as a Poisson
   process whose rate is its weight, each at a random slot; a slot keeps the
   shingle that arrives first. A shingle stops as soon as its next point comes
   after the latest slot. Two texts agree in a slot with the probability that
   is their similarity.
2. *Banding*: texts with equal slots in a band share a bucket.
3. *Verification*: the exact similarity of pairs from a bucket, and classes as
   the connected components of the pairs that reach the threshold.

A bucket of thousands of copies is not expanded into pairs. Texts with too many
shingles of their own to be near any other are left out, and every member meets
one pivot first, the least edited one. Where a bucket still holds several
classes afterwards, the members outside its largest class meet all members of
other classes. Two things rule most pairs of distant texts out before: how much
of each text is in shingles that no other text has, and outlines of the rest, a
parity bit for each of 512 bins of shingles. So no link between classes is lost,
and links inside a class, which cannot change the result, are never looked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.llm.columns import unused_column
from txguard.session import drop_stage, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, SLOTS_PER_BAND = 24, 5  # misses fewer than 1 in 10,000 pairs at 0.8
_TASK_TESTS = 1 << 22  # pairs of outlines that one task compares for a bucket
_PARITIES = tuple(f"parity_{n}" for n in range(8))  # 64 bits each
_OUTLINE = ("size", "total", *_PARITIES)
_BOUNDS = ("own", *_OUTLINE)  # what bounds a text's similarity to others


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weighted_shingles(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, shingle hash and weight, for the runs of ``words`` words in
    lower case. A text of fewer words is one shingle, one without words none."""
    lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    flat, row = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    filled = pc.not_equal(flat, "")
    coded, row = flat.filter(filled).dictionary_encode(), row[filled.to_numpy(zero_copy_only=False)]
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    hashes = known[coded.indices.to_numpy()] if len(known) else np.zeros(0, dtype=np.uint64)
    ends = np.searchsorted(row, row, side="right")
    starts = np.searchsorted(row, row, side="left")
    at = np.arange(len(row))
    first = (at + words <= ends) | ((at == starts) & (ends - starts < words))
    at, ends = at[first], ends[first]
    shingle = np.zeros(len(at), dtype=np.uint64)
    for n in range(words):
        inside = at + n < ends
        shingle[inside] = _mix(shingle[inside] * np.uint64(3) + hashes[at[inside] + n])
    order = np.lexsort((shingle, row[at]))
    text, shingle = row[at][order], shingle[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    place = np.flatnonzero(new)
    return text[place], shingle[place], np.diff(np.append(place, len(order)))


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, count: int, slots: int) -> np.ndarray:
    """ProbMinHash signatures of ``count`` texts, from their weighted shingles."""
    arrival = np.full((count, slots), np.inf)
    winner = np.zeros((count, slots), dtype=np.uint64)
    clock = np.zeros(len(text))
    active = np.arange(len(text))
    seed = shingle.copy()
    while len(active):
        seed = _mix(seed + np.uint64(0x9E3779B97F4A7C15))
        uniform = ((seed >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52
        clock[active] -= np.log(uniform) / weight[active]
        slot = (_mix(seed) % np.uint64(slots)).astype(np.int64)
        place = text[active] * slots + slot
        now = clock[active]
        early = now < arrival.ravel()[place]
        np.minimum.at(arrival.ravel(), place[early], now[early])
        won = early & (arrival.ravel()[place] == now)
        winner.ravel()[place[won]] = shingle[active[won]]
        live = np.unique(text[active])
        latest = np.zeros(count)
        latest[live] = arrival[live].max(axis=1)
        going = now < latest[text[active]]
        active, seed = active[going], seed[going]
    return winner


def _parts(batch: pa.RecordBatch, chars: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` of about ``chars`` characters, one row at least."""
    size = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy())
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + chars, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bucket of each band for texts that have a word."""
    for batch in (part for whole in batches for part in _parts(whole)):
        text, shingle, weight = weighted_shingles(batch.column("text"))
        signature = signatures(text, shingle, weight, batch.num_rows, BANDS * SLOTS_PER_BAND)
        bands = signature.reshape(batch.num_rows, BANDS, SLOTS_PER_BAND)
        bucket = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
        for n in range(SLOTS_PER_BAND):
            bucket = _mix(bucket * np.uint64(3) + bands[:, :, n])
        worded = np.zeros(batch.num_rows, dtype=bool)
        worded[text] = True
        values = _list_array(bucket[worded].astype(np.int64).ravel(), np.full(worded.sum(), BANDS))
        yield pa.RecordBatch.from_arrays([batch.column("key").filter(pa.array(worded)), values], ["key", "buckets"])


def _parities(text: np.ndarray, shingle: np.ndarray, count: int) -> np.ndarray:
    """For each text the parity of its number of shingles in each of the bins
    that the first 9 bits of their hashes deal them to, as bits."""
    bins = len(_PARITIES) * 64
    place = text * bins + (shingle >> np.uint64(55)).astype(np.int64)
    odd = np.bincount(place, minlength=count * bins) % 2
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64).reshape(count, len(_PARITIES))


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in _parts(whole)):
        text, shingle, weight = weighted_shingles(batch.column("text"))
        sizes = np.bincount(text, minlength=batch.num_rows)
        total = np.bincount(text, weight, minlength=batch.num_rows).astype(np.int64)
        outline = [sizes, total, *_parities(text, shingle, batch.num_rows).T]
        lists = [_list_array(shingle.astype(np.int64), sizes), _list_array(weight.astype(np.int32), sizes)]
        yield pa.RecordBatch.from_arrays([batch.column("key"), *lists, *map(pa.array, outline)], ["key", "shingles", "weights", *_OUTLINE])


def similarity(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """Probability Jaccard similarity of two weighted sets without repeats:
    the sum over common x of 1 / sum over y of max(wa[y] / wa[x], wb[y] / wb[x])."""
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = len(at_a)
    if not common:
        return 0.0
    if wa.max() == wb.max() == 1:
        return common / (len(a) + len(b) - common)
    x, y = wa[at_a].astype(float), wb[at_b].astype(float)
    only_a, only_b = wa.sum() - x.sum(), wb.sum() - y.sum()
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    ratio = x / y
    # The larger quotient is that of a from the first equal ratio on, of b before.
    first = np.searchsorted(ratio, ratio, side="left")
    from_a = x.sum() - np.concatenate([[0], np.cumsum(x)])[first] + only_a
    from_b = np.concatenate([[0], np.cumsum(y)])[first] + only_b
    return float((1 / (from_a / x + from_b / y)).sum())


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = []
        for name in ("a_shingles", "a_weights", "b_shingles", "b_weights"):
            column = batch.column(name)
            offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
            sides.append([values[i:j] for i, j in zip(offsets, offsets[1:])])
        near = pa.array([similarity(*pair) >= SIMILARITY for pair in zip(*sides)], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column("a").filter(near), batch.column("b").filter(near)], ["a", "b"])


def _verified(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts reach the threshold."""

    def side(name: str) -> DataFrame:
        return shingles.select(F.col("key").alias(name), F.col("shingles").alias(f"{name}_shingles"), F.col("weights").alias(f"{name}_weights"))

    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(_linked, "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``root``, the least key of its connected component, for
    every key of ``links`` (a, b) but the roots.

    Links are turned towards smaller keys from both sides in turn until every
    component is a star; the number of turns grows with the logarithm of the
    component's size. All of it stays distributed.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct()
    stage = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        ends = F.array(F.col("u"), F.col("v"))
        small = large.join(least, "u").select(F.explode(ends).alias("u"), F.col("least").alias("v"))
        edges = materialize(small.filter("u != v").distinct(), "components")
        if stage is not None:
            drop_stage(stage)
        stage = edges
        # In stars every key has one root, and no root has one itself.
        roots = edges.select(F.col("v").alias("u"), F.lit(1).alias("n")).distinct()
        if edges.select("u", F.lit(1).alias("n")).union(roots).groupBy("u").agg(F.sum("n").alias("n")).filter("n > 1").isEmpty():
            return edges.select(F.col("u").alias("key"), F.col("v").alias("root"))


def _may_link(own: Column | None = None, pivot_own: Column | None = None) -> Column:
    """Whether a text and its pivot can reach the threshold, by their outlines.

    The parities differ in at most as many bits as there are shingles that only
    one of the texts has. With shares ``p`` and ``q`` of their weight in such
    shingles, two texts have a similarity of at most (1 - p)(1 - q) / (1 - pq),
    which is largest where both have as many of them. ``own`` and ``pivot_own``
    are shares known to be in such shingles, which the outlines then leave out.
    """
    own, pivot_own = (F.lit(0.0) if c is None else c for c in (own, pivot_own))
    bits = [F.bit_count(F.col(c).bitwiseXOR(F.col(f"pivot_{c}"))) for c in _PARITIES]
    larger = F.col("size") - F.col("pivot_size")
    differ = F.greatest(sum(bits[1:], bits[0]), F.abs(larger))
    lone = own * F.col("total") + pivot_own * F.col("pivot_total")
    quick = (differ + lone) * (1 + SIMILARITY) <= F.greatest("total", "pivot_total") * (2 * (1 - SIMILARITY)) + 1e-6
    p, q = own + (differ + larger) / 2 / F.col("total"), pivot_own + (differ - larger) / 2 / F.col("pivot_total")
    return quick & ((1 - p) * (1 - q) >= (SIMILARITY - 1e-9) * (1 - p * q))  # few pairs get to the second part


def _open_buckets(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of ``shared`` in buckets that hold several components, with
    ``root``, the ``largest`` component of the bucket, and in how many
    ``slices`` its pairs are compared."""
    rooted = shared.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    held = rooted.groupBy("bucket", "root").agg(F.count("*").alias("held"))
    mixed = held.groupBy("bucket").agg(F.max(F.struct("held", "root")).alias("top"), F.sum("held").alias("all")).filter("all > top.held")
    slices = F.ceil(F.col("all") * (F.col("all") - F.col("top.held")) / _TASK_TESTS).cast("int")
    return rooted.join(mixed.select("bucket", F.col("top.root").alias("largest"), slices.alias("slices")), "bucket")


def _pairs_between(open_: DataFrame) -> DataFrame:
    """Pairs of different components within a bucket that may be near.

    Members outside the largest component meet all others, so the work grows
    with their number times the bucket's. Texts that share several buckets meet
    in that of the first band only. Slices deal a large bucket to many tasks.
    """
    carried = [F.col(c).alias(f"pivot_{c}") for c in ("key", "root", "buckets", *_BOUNDS)]
    slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    outer = open_.filter("root != largest").select("bucket", slices, *carried)
    dealt = open_.withColumn("slice", F.pmod(F.xxhash64("key"), F.col("slices")).cast("int"))
    once = (F.col("root") == F.col("largest")) | (F.col("key") < F.col("pivot_key"))
    here = F.get(F.array_intersect("buckets", "pivot_buckets"), F.lit(0)) == F.col("bucket")
    near = _may_link(F.col("own"), F.col("pivot_own"))
    pairs = dealt.join(outer, ["bucket", "slice"]).filter((F.col("root") != F.col("pivot_root")) & once & near & here)
    return pairs.select(F.least("key", "pivot_key").alias("a"), F.greatest("key", "pivot_key").alias("b"))


def _own_shares(shingles: DataFrame) -> DataFrame:
    """``key``, ``own``, the share of a text's weight in shingles that no other
    text has, and the outline of its other shingles (``total`` is of all).

    The share bounds the similarity to any other text by 1 - ``own``. And it
    finds the centre of a group of copies: each copy has shingles of its own
    where it was edited, the text that they come from has none.
    """
    each = shingles.select(F.xxhash64("key").alias("owner"), F.explode(F.arrays_zip("shingles", "weights")).alias("s"))
    lone = each.groupBy("s.shingles").agg(F.count("*").alias("n"), F.min("owner").alias("owner"), F.min("s.weights").alias("weight"))
    # The bits of _parities: 3 bits of the hash choose the number, 6 its bit.
    bit = "shiftleft(1L, CAST(shiftrightunsigned(shingles, 55) & 63 AS INT))"
    odd = [F.expr(f"bit_xor(IF(shiftrightunsigned(shingles, 61) = {n}, {bit}, 0L))").alias(f"lone_{c}") for n, c in enumerate(_PARITIES)]
    lone = lone.filter("n = 1").groupBy("owner").agg(F.sum("weight").alias("lone_total"), F.count("*").alias("lone_size"), *odd)
    sized = shingles.select("key", F.xxhash64("key").alias("owner"), *_OUTLINE).join(lone, "owner", "left").fillna(0)
    others = [F.col(c).bitwiseXOR(F.col(f"lone_{c}")).alias(c) for c in _PARITIES]
    return sized.select("key", (F.col("size") - F.col("lone_size")).alias("size"), "total", *others, (F.col("lone_total") / F.col("total")).alias("own"))


def _distinct_buckets(able: DataFrame) -> DataFrame:
    """``bucket``, its number of ``members`` and the least edited one as
    ``pivot``. Of buckets with the same members only that of the first band
    stays, and none with a single member."""
    marks = [F.bit_xor(F.xxhash64("key", F.lit(n))).alias(f"mark_{n}") for n in range(2)]
    pivot = F.min(F.struct("own", "key", *_OUTLINE)).alias("pivot")
    buckets = able.groupBy("band", "bucket").agg(F.count("*").alias("members"), pivot, *marks).filter("members > 1")
    same = buckets.groupBy("members", "mark_0", "mark_1").agg(F.min(F.struct("band", "bucket")).alias("first"), F.min("pivot").alias("pivot"))
    return same.select("first.bucket", "members", "pivot")


def text_classes(texts: DataFrame) -> DataFrame:
    """``key`` and ``root`` for texts that are near another one: all with one
    root are a class. ``texts`` has ``key`` (binary), the same for equal texts
    only, and ``text``; rows may repeat. Roots themselves have no row."""
    found = texts.mapInArrow(_buckets, "key binary, buckets array<long>")
    signed = materialize(found.dropDuplicates(["key"]), "signatures")
    members = signed.select("key", F.posexplode("buckets").alias("band", "bucket"))
    buckets = members.groupBy("bucket").count().filter("count > 1").select("bucket")
    shared = materialize(members.join(buckets, "bucket"), "shared_buckets")
    similar = texts.join(shared.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    schema = ", ".join(["key binary, shingles array<long>, weights array<int>", *[f"{c} long" for c in _OUTLINE]])
    shingles = materialize(similar.mapInArrow(_shingle_lists, schema), "shingles")

    able = shared.join(_own_shares(shingles).filter(F.col("own") <= 1 - SIMILARITY + 1e-9), "key")
    shared = able.drop("band").join(_distinct_buckets(able), "bucket").join(signed, "key")
    shared = materialize(shared, "compared_buckets")
    pivot = [F.col(f"pivot.{c}").alias(f"pivot_{c}") for c in _BOUNDS]
    pairs = shared.select("*", *pivot).filter((F.col("key") != F.col("pivot.key")) & _may_link(F.col("own"), F.col("pivot_own")))
    pairs = pairs.select(F.least("pivot.key", "key").alias("a"), F.greatest("pivot.key", "key").alias("b")).distinct()
    roots = components(_verified(materialize(pairs, "pairs"), shingles))
    open_ = materialize(_open_buckets(shared.drop("pivot"), roots), "open_buckets")
    if open_.isEmpty():
        return roots
    links = materialize(_verified(materialize(_pairs_between(open_), "pairs"), shingles), "links")
    return components(links.union(roots.select(F.col("key").alias("a"), F.col("root").alias("b"))))


def _key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _classed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``class_id`` and ``_root`` (or the next unused name), which
    tells classes apart even where ids are null or repeat (null for a null text)."""
    key, root = unused_column(docs, "_key"), unused_column(docs, "_root")
    keyed = docs.withColumn(key, _key(F.col("text")))
    texts = keyed.filter("text IS NOT NULL").select(F.col(key).alias("_key"), "text", "doc_id")
    roots = text_classes(texts.select(F.col("_key").alias("key"), "text")).withColumnRenamed("key", "_key")
    ids = texts.groupBy("_key").agg(F.min("doc_id").alias("id"))
    rooted = ids.join(roots, "_key", "left").withColumn("_root", F.coalesce("root", "_key")).drop("root")
    rooted = materialize(rooted, "classes")
    classes = rooted.join(rooted.groupBy("_root").agg(F.min("id").alias("class_id")), "_root").drop("id")
    classes = classes.withColumnsRenamed({"_key": key, "_root": root})
    class_id = F.when(F.col("text").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return keyed.join(classes, key, "left").withColumn("class_id", class_id).drop(key)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``class_id``, the least ``doc_id`` of its class.

    A class holds equal texts and, linked directly or through others, texts of
    probability Jaccard similarity 0.8 or more. Texts without a word are only
    grouped with their equals; a null text is a class of its own row. Null ids
    are passed over, so that ``class_id`` is null only where a whole class has
    none. Repeated rows stay. An input column ``class_id`` is replaced.
    """
    return _classed(docs.drop("class_id")).select(*[f"`{c}`" for c in docs.columns if c != "class_id"], "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of ``near_duplicate_classes``: the one with
    the least ``doc_id``. Null texts stay; of repeated rows one stays."""
    own = [f"`{c}`" for c in docs.columns]
    root = unused_column(docs, "_root")
    first = F.col("doc_id").eqNullSafe(F.col("class_id")) & F.col(root).isNotNull()
    kept = _classed(docs.drop("class_id")).filter(first).dropDuplicates([root])
    return kept.select(*own).union(docs.filter("text IS NULL").select(*own))
