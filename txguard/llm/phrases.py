"""Phrases whose words come together more often than their counts explain.

Texts are folded to bytes (A-Z in lower case, one separator between words) and
cut into pieces at punctuation and line ends; phrases don't cross a piece's end.
Counting goes from candidates, as in the Apriori method:

1. Every run of two or three words is dealt to one of ``BUCKETS`` buckets, and
   the buckets are totalled over the corpus. A run can only be frequent if its
   bucket is, and those of the runs inside it.
2. The runs that pass, and all words, are counted in each block of text. All
   occurrences of a run have the same buckets, so either all pass or none.
3. Counts travel in packs, one for each stretch of buckets, and the packs of a
   stretch are added up together.

So the texts are read twice, however many phrases are frequent. Memory is
bounded by the sizes of a block, a stretch and the bit per bucket. The more
distinct runs share a bucket, the more rare ones are counted too, with the same
result; raise ``buckets`` for corpora of far more than a billion words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txguard.session import materialize

BUCKETS = 1 << 27
LONGEST = 3  # words of a phrase
_CHUNK = 1 << 16  # buckets that are totalled together
_BLOCK_BYTES = 4_000_000
_SPACE, _BREAK = 32, 10
_FOLD = bytes.maketrans(
    (string.ascii_uppercase + "\t" + ".,;:!?\v\f\r").encode(),
    (string.ascii_lowercase + " " + "\n" * 9).encode(),
)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)  # of a little-endian integer


class Words:
    """A block of folded text: ``data`` holds its words, each followed by one
    separator, a line end where a piece ends and a space elsewhere."""

    def __init__(self, folded: bytes):
        raw = np.frombuffer(b"\n" + folded + b"\n", dtype=np.uint8)
        word = (raw != _SPACE) & (raw != _BREAK)
        turns = np.flatnonzero(word[1:] != word[:-1]) + 1
        first, after = turns[::2], turns[1::2]
        self.ends = np.cumsum(after - first + 1) - 1
        self.starts = self.ends - (after - first)
        word[after] = True
        self.data = raw[word]
        between = np.searchsorted(after, np.flatnonzero(raw == _BREAK), side="right") - 1
        self.data[self.ends] = _SPACE
        self.data[self.ends[between[between >= 0]]] = _BREAK

    def runs(self, words: int) -> np.ndarray:
        """Numbers of the words that start a run of ``words`` within a piece."""
        count = max(0, len(self.ends) - words + 1)
        inside = np.ones(count, dtype=bool)
        for n in range(words - 1):
            inside &= self.data[self.ends[n : n + count]] == _SPACE
        return np.flatnonzero(inside)

    def hashes(self, seed: int) -> np.ndarray:
        """A hash of each word, from eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, dtype=np.uint8))
        eights = np.ndarray(len(self.data), dtype=np.uint64, buffer=padded, strides=(1,))
        left, size = np.arange(len(self.starts)), self.ends - self.starts
        found, start = np.full(len(left), seed, dtype=np.uint64), self.starts
        while len(left):
            found[left] = _mix(found[left] * np.uint64(3) + (eights[start] & _FIRST_BYTES[np.minimum(size, 8)]))
            longer = size > 8
            left, start, size = left[longer], start[longer] + 8, size[longer] - 8
        return found

    def phrases(self, first: np.ndarray, words: int) -> pa.Array:
        """The runs of ``words`` words that start with the words ``first``."""
        start, end = self.starts[first], self.ends[first + words - 1]
        offsets = np.concatenate([[0], np.cumsum(end - start)])
        place = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data[place]))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _blocks(texts: pa.Array) -> Iterator[Words]:
    """The words of ``texts`` in blocks of bounded size, cut where pieces end."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(size, (size[row - 1] if row else 0) + _BLOCK_BYTES, side="right")))
        folded = b"\n".join(t or b"" for t in texts.slice(row, last - row).cast(pa.binary()).to_pylist()).translate(_FOLD)
        row, start = last, 0
        while start < len(folded):
            end = folded.find(b"\n", start + _BLOCK_BYTES) if len(folded) - start > 2 * _BLOCK_BYTES else -1
            end = len(folded) if end < 0 else end
            yield Words(folded[start:end])
            start = end + 1


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            for words in _blocks(batch.column("text").filter(pc.equal(langs, lang))):
                yield lang, words


def _buckets(lang: str, words: Words, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of two words, then of three: where they start and their bucket."""
    word = words.hashes(int.from_bytes(lang.encode()[-7:], "big"))
    found, run = [], word
    for n in range(2, LONGEST + 1):
        count = max(0, len(word) - n + 1)
        run = _mix(run[:count] * np.uint64(3) + word[n - 1 :][:count])
        first = words.runs(n)
        found.append((first, (run[first] % np.uint64(buckets)).astype(np.int64)))
    return found


def _count_buckets(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            bucket = np.sort(np.concatenate([b for _, b in _buckets(lang, words, buckets)]).astype(np.uint32))
            if not len(bucket):
                continue
            new = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            times = np.minimum(np.diff(np.append(new, len(bucket))), 255).astype(np.uint8)
            bucket = bucket[new]
            edges = np.flatnonzero(np.append(True, bucket[1:] // _CHUNK != bucket[:-1] // _CHUNK))
            sizes = np.diff(np.append(edges, len(bucket)))
            place = pa.py_buffer((bucket % _CHUNK).astype(np.uint16))
            chunks = pa.array((bucket[edges] // _CHUNK).astype(np.int32))
            offsets = np.append(edges, len(bucket)).astype(np.int32)
            columns = [
                chunks,
                pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets * np.int32(2)), place]),
                pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(times)]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "places", "times"])

    return count


def _total_buckets(least: int):
    """A bit for each bucket that holds ``least`` runs or more; rows of a chunk
    come one after another."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            bits = np.packbits(sums >= least).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([bits], pa.binary())], ["chunk", "bits"])

        chunk, sums = None, np.zeros(_CHUNK, dtype=np.int64)
        for batch in batches:
            for number, places, times in zip(*[batch.column(n).to_pylist() for n in ("chunk", "places", "times")]):
                if number != chunk:
                    if chunk is not None:
                        yield finished()
                    chunk, sums = number, np.zeros(_CHUNK, dtype=np.int64)
                sums[np.frombuffer(places, dtype=np.uint16)] += np.frombuffer(times, dtype=np.uint8)
        if chunk is not None:
            yield finished()

    return total


def _frequent_buckets(docs: DataFrame, least: int, buckets: int) -> np.ndarray:
    """One bit per bucket, packed: whether it may hold a frequent run."""
    counted = docs.mapInArrow(_count_buckets(buckets), "chunk int, places binary, times binary")
    totals = counted.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_total_buckets(least), "chunk int, bits binary")
    bits = np.zeros((max(1, buckets // _CHUNK), _CHUNK // 8), dtype=np.uint8)
    for row in totals.toLocalIterator():
        bits[row["chunk"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.ravel()


def _count_runs(bits, buckets: int):
    """Packs of the words of a block, and of its runs whose buckets, and those
    inside them, are frequent, with how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = bits.value
        for lang, words in _by_language(batches):
            if not len(words.ends):
                continue
            word = (words.hashes(0) % np.uint64(buckets)).astype(np.int64)
            yield _packs(lang, words.phrases(np.arange(len(word)), 1), word, 1)
            inner = np.ones(len(words.ends) + 1, dtype=bool)
            for n, (first, bucket) in enumerate(_buckets(lang, words, buckets), start=2):
                may = (frequent[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8)) & 1 == 1
                may &= inner[first] & inner[first + 1]
                first, bucket = first[may], bucket[may]
                inner = np.zeros(len(words.ends) + 1, dtype=bool)
                inner[first] = True
                if len(first):
                    yield _packs(lang, words.phrases(first, n), bucket, n)

    return count


def _packs(lang: str, phrases: pa.Array, bucket: np.ndarray, words: int) -> pa.RecordBatch:
    """Distinct phrases and their counts, a row for each chunk of buckets."""
    coded = phrases.dictionary_encode()
    numbers = coded.indices.to_numpy()
    times = np.bincount(numbers)
    chunk = np.zeros(len(times), dtype=np.int32)
    chunk[numbers] = bucket // _CHUNK
    order = np.argsort(chunk, kind="stable")
    chunk = chunk[order]
    edges = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))
    offsets = pa.array(np.append(edges, len(chunk)).astype(np.int32))
    columns = [
        pa.array(chunk[edges]),
        pa.array([lang] * len(edges), pa.string()),
        pa.array(np.full(len(edges), words, dtype=np.int32)),
        pa.ListArray.from_arrays(offsets, coded.dictionary.take(pa.array(order))),
        pa.ListArray.from_arrays(offsets, pa.array(times[order])),
    ]
    return pa.RecordBatch.from_arrays(columns, ["chunk", "lang", "words", "phrases", "times"])


def _total_runs(least: int):
    """Phrases that occur ``least`` times or more, and for each language how many
    words there were; packs of a chunk, language and length come one after another."""

    def summed(packs: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(packs).group_by("phrase").aggregate([("count", "sum")]).rename_columns(["phrase", "count"])

    def finished(key: tuple, packs: list[pa.Table]) -> pa.RecordBatch:
        _, lang, words = key
        found = summed(packs)
        often = found.filter(pc.greater_equal(found.column("count"), least)).combine_chunks()
        phrases, counts = often.column("phrase").to_pylist(), often.column("count").to_pylist()
        if words == 1:
            phrases.append(None)
            counts.append(pc.sum(found.column("count")).as_py())
        columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "count"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, packs, held, distinct = None, [], 0, 0
        for batch in batches:
            keys = list(zip(*[batch.column(n).to_pylist() for n in ("chunk", "lang", "words")]))
            edges = [n for n in range(len(keys)) if not n or keys[n] != keys[n - 1]]
            for start, end in zip(edges, [*edges[1:], len(keys)]):
                if keys[start] != now:
                    if packs:
                        yield finished(now, packs)
                    now, packs, held, distinct = keys[start], [], 0, 0
                part = batch.slice(start, end - start)
                packs.append(pa.table([part.column("phrases").flatten(), part.column("times").flatten()], ["phrase", "count"]))
                held += packs[-1].num_rows
                if held > 2 * distinct + 1_000_000:
                    packs = [summed(packs)]
                    held = distinct = packs[0].num_rows
        if packs:
            yield finished(now, packs)

    return total


class Trie:
    """A double-array trie of distinct byte strings in ascending order.

    The child of state ``s`` by byte ``c`` is ``base[s] + c`` if ``check`` there
    says ``s``. ``accepts`` gives the number of the string that ends in a state.
    Children of a state take a range of their own, from the least byte to the
    largest.
    """

    def __init__(self, strings: pa.Array):
        strings = strings.cast(pa.binary())
        offsets = np.frombuffer(strings.buffers()[1], dtype=np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
        data = np.frombuffer(strings.buffers()[2] or b"", dtype=np.uint8)
        lengths = np.diff(offsets)
        state, left = np.zeros(len(lengths), dtype=np.int64), np.arange(len(lengths))
        levels, size, depth = [], 256, 0
        accepting = []
        while True:
            done = lengths[left] == depth
            accepting.append((state[done], left[done]))
            state, left = state[~done], left[~done]
            if not len(left):
                break
            byte = data[offsets[left] + depth].astype(np.int64)
            parent = np.flatnonzero(np.append(True, state[1:] != state[:-1]))
            low, high = np.minimum.reduceat(byte, parent), np.maximum.reduceat(byte, parent)
            room = high - low + 1
            base = size + np.cumsum(room) - room - low
            size += int(room.sum())
            child = np.repeat(base, np.diff(np.append(parent, len(state)))) + byte
            levels.append((state[parent], base, child, state))
            state, depth = child, depth + 1
        self.base = np.zeros(size, dtype=np.int32)
        self.check = np.full(size + 256, -1, dtype=np.int32)
        self.accepts = np.full(size, -1, dtype=np.int32)
        for parent, base, child, of in levels:
            self.base[parent], self.check[child] = base, of
        for at, number in accepting:
            self.accepts[at] = number

    def found(self, words: Words) -> np.ndarray:
        """Numbers of the strings met from all word starts, which go on together."""
        separator = np.zeros(len(words.data) + 1, dtype=bool)
        separator[words.ends] = True
        place, state = words.starts, np.zeros(len(words.starts), dtype=np.int32)
        met = [state[:0]]
        while len(place):
            after = self.base[state] + words.data[place]
            alive = np.flatnonzero(self.check[after] == state)
            place, state = place[alive] + 1, after[alive]
            whole = state[separator[place]]
            number = self.accepts[whole]
            met.append(number[number >= 0])
        return np.concatenate(met)


def phrase_counts(docs: DataFrame, least: int = 10, buckets: int = BUCKETS) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of every phrase of up to three words
    that occurs ``least`` times or more. The counts without a phrase add up to
    all words of their language.

    ``docs`` has ``lang`` and ``text``; a null language is ``und``, a null text
    is empty.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    bits = context.broadcast(_frequent_buckets(docs, least, buckets))
    packs = docs.mapInArrow(_count_runs(bits, buckets), "chunk int, lang string, words int, phrases array<string>, times array<long>")
    together = packs.repartition("chunk").sortWithinPartitions("chunk", "lang", "words")
    counts = materialize(together.mapInArrow(_total_runs(least), "lang string, phrase string, count long"), "phrase_counts")
    bits.destroy()
    return counts


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, buckets: int = BUCKETS, trie_phrases: int | None = None) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how much
    more often they occur than their parts would suggest.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r``
    times, has the score a * a / (l * r) in millionths, rounded down; its weakest
    cut counts. A phrase of which half the occurrences or more lie within one
    and the same longer phrase is left out. Ties go to the larger ``a``, then to
    the phrase that is first in byte order. Columns: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language), ``score``.

    ``docs`` has ``lang`` and ``text``; null texts have no words, null languages
    are ``und``, repeated rows count again and other columns are not looked at.
    ``trie_phrases`` has no effect any more; it is taken for older callers.
    """
    counts = phrase_counts(docs, least, buckets)
    words = F.split("phrase", " ")
    known = counts.filter("phrase IS NOT NULL").select("lang", "phrase", F.col("count").alias("a"), words.alias("w"))
    frequent = known.filter((F.size("w") > 1) & (F.col("a") >= least))

    def joined(start: int, length: Column | int) -> Column:
        return F.array_join(F.slice("w", start, length), " ")

    cuts = [F.struct(F.lit(k).alias("k"), joined(1, k).alias("left"), joined(k + 1, F.size("w") - k).alias("right")) for k in range(1, LONGEST)]
    cut = frequent.select("lang", "phrase", "a", F.explode(F.filter(F.array(*cuts), lambda c: c["k"] < F.size("w"))).alias("cut"))
    for side, count in (("left", "l"), ("right", "r")):
        part = known.select("lang", F.col("phrase").alias("part"), F.col("a").alias(count))
        cut = cut.withColumn("part", F.col(f"cut.{side}")).join(part, ["lang", "part"]).drop("part")
    score = F.expr("CAST(1000000 * CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0)) AS DECIMAL(38, 0)) DIV (CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0)))")
    weakest = F.min(F.struct(score.alias("score"), F.col("cut.k").alias("k"), "l", "r")).alias("weakest")
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.*")

    inner = F.array(joined(1, F.size("w") - 1), joined(2, F.size("w") - 1))
    longer = frequent.filter(F.size("w") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter("longer IS NULL OR 100 * longer < 50 * a")
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of each part of a language first, so that no task ranks all its phrases.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    leading = kept.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
    best = Window.partitionBy("lang").orderBy(*order)
    ranked = leading.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    sizes = counts.filter("phrase IS NULL").groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
