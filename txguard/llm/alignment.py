"""Which tokens of two vocabularies cover the same text.

Two tokenizers cut a text at different places. Where both end a token is a
shared cut; between neighbouring shared cuts lies a group, the smallest stretch
that both encode in whole tokens. A token of one side is linked to every token
of the other that it overlaps, and how often two ids are linked over a whole
corpus tells which ids stand for the same text.

Shared cuts are found by divide and conquer: one near the middle is looked up by
bisection and splits the text, and so on in both halves until a stretch has
none. Spaces before words are shared cuts that are known beforehand, so the
search runs within words, once for each distinct word of a block of texts.
Words are found, encoded and put together again as whole columns.

The corpus-wide link counts are broadcast. They are bounded by the pairs of ids
that can overlap, not by the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.llm.near_duplicates import _parts
from txguard.llm.token_totals import _encoding

# Byte-level vocabularies may join white space to what follows, so a word only
# ends before a space or line end that comes after none.
_WHITE_SPACE = " \n\t\v\f\r\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_RUN_WORDS = 64  # that are encoded as one string
_OPEN_PAIRS = 2_000_000  # link counts that a task holds before it adds them up

RESULTS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the values that ``b`` has too; both ascend.

    All open stretches of ``a`` are searched at once: the middle of each, then
    its neighbours on both sides in turn, until one is in ``b`` and splits the
    stretch, or none is left.
    """
    found = [np.zeros(0, dtype=np.int64)]
    low, high, step = np.array([0]), np.array([len(a)]), np.array([0])
    while len(low):
        probe = (low + high) // 2 + (step + 1) // 2 * np.where(step % 2, 1, -1)
        inside = (probe >= low) & (probe < high)
        value = a[np.where(inside, probe, 0)] if len(a) else probe
        at = np.searchsorted(b, value)
        hit = inside & (at < len(b))
        hit[hit] = b[at[hit]] == value[hit]
        found.append(probe[hit])
        on = ~hit & (step < high - low)
        low, high, step = (
            np.concatenate([low[on], low[hit], probe[hit] + 1]),
            np.concatenate([high[on], probe[hit], high[hit]]),
            np.concatenate([step[on] + 1, np.zeros(2 * hit.sum(), dtype=np.int64)]),
        )
        some = low < high
        low, high, step = low[some], high[some], step[some]
    return np.sort(np.concatenate(found))


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two encodings of one text of the tokens that overlap, from
    the ends of all tokens: every end starts the next such pair."""
    in_a, in_b = np.bincount(a), np.bincount(b)  # equally long, as both end with the text
    ends = np.flatnonzero(in_a | in_b)
    return (np.cumsum(in_a) - in_a)[ends], (np.cumsum(in_b) - in_b)[ends]


def _strings(data: np.ndarray, edges: np.ndarray) -> pa.StringArray:
    """The strings between neighbouring ``edges`` of UTF-8 ``data``."""
    return pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data))


def _content(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``strings`` together and the edges between them."""
    edges = np.append(0, np.cumsum(pc.binary_length(strings), dtype=np.int64))
    return np.frombuffer(strings.buffers()[2] or b"", dtype=np.uint8)[: edges[-1]], edges


def _joined(strings: pa.Array, edges: np.ndarray, separator: str) -> pa.Array:
    """The ``strings`` between neighbouring ``edges`` as one string each."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), strings), separator)


def _after_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place ``at`` in UTF-8 is white space."""
    found, last = np.zeros(len(at), dtype=bool), np.zeros(len(at), dtype=np.int32)
    for size in (1, 2, 3):
        last |= data.take(at - size, mode="clip").astype(np.int32) << 8 * (size - 1)
        found |= np.isin(last, [int.from_bytes(c.encode()) for c in _WHITE_SPACE if len(c.encode()) == size])
    return found


def distinct_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, the number of each word in text order
    and the edges between texts in these. The words of a text together are the
    text with a space before it."""
    data, edges = _content(pc.binary_join_element_wise("", texts, " "))
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    border = np.zeros(len(data) + 1, dtype=bool)
    border[spaces[~_after_space(data, spaces)]] = True
    border[edges] = True
    borders = np.flatnonzero(border)
    words = _strings(data, borders).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), np.searchsorted(borders, edges)


class Aligner:
    """Encodes words by two vocabularies, many at a time."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece

        self.a = _encoding(ranks)
        self.a_size = np.array([len(self.a.decode_single_token_bytes(n)) for n in range(self.a.n_vocab)])
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [self._bytes(n) for n in range(self.b.get_piece_size())]
        self.b_size = np.array([len(p) for p in self.b_bytes])
        self.names = pa.array(range(max(len(self.a_size), len(self.b_size)))).cast(pa.string())

    def _bytes(self, n: int) -> bytes:
        if self.b.is_byte(n):
            return bytes([int(self.b.id_to_piece(n)[3:5], 16)])
        return self.b.id_to_piece(n).replace("▁", " ").encode()

    def _pieces(self, strings: list[str]) -> tuple[list[list[int]], np.ndarray]:
        """The ids by B of each string, and whether they give it back."""
        # The model puts a space before each text; the line end keeps it apart.
        pieces = [ids[2:] for ids in self.b.encode(["\n" + s for s in strings], num_threads=1)]
        back = (b"".join(map(self.b_bytes.__getitem__, ids)) for ids in pieces)
        return pieces, np.array([x == s.encode() for x, s in zip(back, strings)], dtype=bool)

    def encode(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all ``words`` together by A and by B, and which words B
        gives back. Others are encoded as if they were as many spaces."""
        data, edges = _content(words)
        # White space at a word's end would join to the next word.
        last = _after_space(data, edges[1:])
        last[_RUN_WORDS - 1 :: _RUN_WORDS] = True
        last[-1:] = True
        first = np.append(0, np.flatnonzero(last) + 1)
        runs = _strings(data, edges[first]).to_pylist()
        tokens = [self.a.encode_ordinary(r) for r in runs]
        pieces, whole = self._pieces(runs)
        same = np.ones(len(words), dtype=bool)
        for n in np.flatnonzero(~whole):
            single = words[first[n] : first[n + 1]].to_pylist()
            same[first[n] : first[n + 1]] = found = self._pieces(single)[1]
            single = [w if x else " " * len(w.encode()) for w, x in zip(single, found)]
            tokens[n] = chain.from_iterable(map(self.a.encode_ordinary, single))
            pieces[n] = chain.from_iterable(self._pieces(single)[0])
        return *(np.fromiter(chain.from_iterable(ids), dtype=np.int64) for ids in (tokens, pieces)), same


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, pieces: bytes) -> Aligner:
    """One per Python worker, which Spark reuses for many tasks."""
    return Aligner(ranks, pieces)


class Block:
    """The aligned words of some texts: ``texts`` are the rows that have tokens,
    ``codes`` the numbers of their words among the distinct ones and ``starts``
    the edges between texts in these. ``links`` are those of all distinct words,
    with ``link_edges`` between words."""

    def __init__(self, aligner: Aligner, texts: pa.Array):
        rows = np.flatnonzero(pc.fill_null(pc.greater(pc.binary_length(texts), 0), False))
        words, codes, starts = distinct_words(texts.take(pa.array(rows)))
        a, b, same = aligner.encode(words)
        owner = np.repeat(np.arange(len(rows)), np.diff(starts))
        whole = np.bincount(owner[~same[codes]], minlength=len(rows)) == 0
        self.texts, self.codes = rows[whole], codes[whole[owner]]
        self.starts = np.append(0, np.cumsum(np.diff(starts)[whole]))
        # Words are aligned as one text, in which their borders are shared cuts.
        self.a, self.b, self.names = a, b, aligner.names
        self.a_ends, self.b_ends = np.cumsum(aligner.a_size[a]), np.cumsum(aligner.b_size[b])
        self.a_edges, self.b_edges = (np.searchsorted(e, _content(words)[1], side="right") for e in (self.a_ends, self.b_ends))
        of_a, of_b = overlaps(self.a_ends, self.b_ends)
        self.links = (b[of_b] << 32) + a[of_a]
        self.link_edges = np.searchsorted(of_a, self.a_edges)

    def total(self, of_words: np.ndarray) -> np.ndarray:
        """For each text the sum of a value that each distinct word has."""
        return _sums(of_words[self.codes], self.starts)

    def groups(self) -> tuple[pa.Array, np.ndarray]:
        """The groups of each text, and how many each distinct word has."""
        a_last = shared_cuts(self.a_ends, self.b_ends)
        b_last = np.searchsorted(self.b_ends, self.a_ends[a_last])
        sides = (_joined(self.names.take(pa.array(ids)), np.append(0, last + 1), ",") for ids, last in ((self.a, a_last), (self.b, b_last)))
        edges = np.searchsorted(a_last, self.a_edges)
        of_words = _joined(pc.binary_join_element_wise(*sides, "|"), edges, ";")
        return _joined(of_words.take(pa.array(self.codes)), self.starts, ";"), np.diff(edges)


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Exact sums of the ``values`` between neighbouring ``edges``."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[edges])


_NO_LINKS = np.zeros(0, dtype=np.int64)


def _summed(links: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    links, place = np.unique(links, return_inverse=True)
    return links, np.bincount(place, counts, minlength=len(links)).astype(np.int64)


def _count_links(ranks: bytes, pieces: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(links: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "count"])

        links, counts = _NO_LINKS, _NO_LINKS
        for part in (p for batch in batches for p in _parts(batch)):
            block = Block(_aligner(ranks, pieces), part.column("text"))
            sizes = np.diff(block.link_edges)
            times = np.repeat(np.bincount(block.codes, minlength=len(sizes)), sizes)
            links, counts = _summed(np.append(links, block.links[times > 0]), np.append(counts, times[times > 0]))
            if len(links) > _OPEN_PAIRS:
                yield rows(links, counts)
                links, counts = _NO_LINKS, _NO_LINKS
        yield rows(links, counts)

    return count


def _align_texts(ranks: bytes, pieces: bytes, totals, names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = totals.value
        for part in (p for batch in batches for p in _parts(batch)):
            block = Block(_aligner(ranks, pieces), part.column("text"))
            groups, n_groups = block.groups()
            place = np.searchsorted(links, block.links)
            per_word = [np.diff(block.a_edges), np.diff(block.b_edges), n_groups, np.diff(block.link_edges)]
            per_word += [_sums(v[place], block.link_edges) for v in (best, counts)]
            row = np.full(part.num_rows, -1)
            row[block.texts] = np.arange(len(block.texts))
            row = pa.array(row, mask=row < 0)
            columns = [pa.array(block.total(v)).take(row).fill_null(0) for v in per_word]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns, groups.take(row).fill_null("")], names)

    return rows


def link_counts(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """``link``, (b << 32) + a for the ids a and b, and ``count``, how many
    token pairs of all texts have these ids and overlap."""
    return docs.select("text").mapInArrow(_count_links(ranks, pieces), "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))


def align_tokenizers(docs: DataFrame, ranks_file: str, piece_model_file: str) -> DataFrame:
    """``docs`` with the alignment of two encodings of each ``text``.

    A is the byte-level vocabulary of ``ranks_file``, B the SentencePiece model.
    Both encode the text with a space before it. New columns: the numbers of
    tokens ``n_a`` and ``n_b``, of ``n_groups`` and of overlapping token pairs
    ``n_links``; ``n_best``, those of them whose ids are linked most often in the
    whole corpus among all pairs with that id of B, ties included; ``count_sum``,
    the sum of these corpus counts over the links; and ``groups``, the ids of
    each group as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, or one that the pieces don't give back exactly (it
    holds the sign U+2581), has no tokens: zeros and empty groups. Repeated rows
    each count. Input columns with the names of new ones are replaced.
    """
    with open(ranks_file, "rb") as a, open(piece_model_file, "rb") as b:
        ranks, pieces = a.read(), b.read()
    new = [c.split()[0] for c in RESULTS.split(", ")]
    docs = docs.drop(*new)
    counted = link_counts(docs, ranks, pieces).toArrow()
    order = np.argsort(counted.column("link").to_numpy())
    links, counts = (counted.column(c).to_numpy()[order] for c in ("link", "count"))
    first = np.flatnonzero(np.append(True, links[1:] >> 32 != links[:-1] >> 32)) if len(links) else order
    most = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(links)))) if len(links) else counts
    # The last link stands for unknown ones, which only texts without tokens have.
    known = np.append(links, np.iinfo(np.int64).max), np.append(counts, 0), np.append(counts == most, False)
    totals = docs.sparkSession.sparkContext.broadcast(known)
    schema = docs.select("*", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in RESULTS.split(", ")]).schema
    return docs.mapInArrow(_align_texts(ranks, pieces, totals, schema.names), schema)
