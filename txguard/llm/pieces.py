"""SentencePiece encoding of texts of any length, and decoding.

No piece of such a vocabulary goes on after a word's end, so a text is encoded
word by word and the result is that of encoding it whole; words that recur are
encoded once per task.

A giant text is cut at fixed places into chunks that separate tasks encode.
Which token lies across a cut isn't known to either side, so the tokens that
could are the states of the cut. A chunk gives a transfer matrix from the
states of its first cut to those of its last: 0 where the vocabulary's own
encoding of the text between them starts and ends with those two tokens, minus
infinity elsewhere. The max-plus products of the matrices leave one state at
every cut; from these, each chunk's tokens follow independently.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.llm.columns import unused_column
from txguard.llm.near_duplicates import _parts
from txguard.session import materialize

_WORD = re.compile(r" +[^ \n]*|\n[^ \n]*|^[^ \n]+")
_MOST_WORDS, _LONGEST_WORD = 60_000, 64  # what a task remembers, and as many words from before
_BLOCK_CHARS = 1_000_000  # of texts that are encoded together


class Encoder:
    """Encodes pieces of text that start and end at token borders."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError("the vocabulary has pieces that go on after a word's end")
        self.longest = max(map(len, pieces))
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word. Words met lately are remembered, long ones not."""
        if len(self.known) > _MOST_WORDS:
            self.known, self.before = {}, self.known
        found = {w: self.known.get(w) or self.before.get(w) for w in words}
        new = [w for w, ids in found.items() if ids is None]
        # The model puts a space before each text; the line end keeps it apart.
        for word, ids in zip(new, self.model.encode(["\n" + w for w in new], num_threads=1)):
            found[word] = array("i", ids[2:]).tobytes()
        self.known.update((w, ids) for w, ids in found.items() if len(w) <= _LONGEST_WORD)
        return found

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers, without a space put before."""
        found, start, chars = [], 0, 0
        for end, text in enumerate(texts, start=1):
            chars += len(text)
            if chars > _BLOCK_CHARS or end == len(texts):
                split = [_WORD.findall(t) for t in texts[start:end]]
                known = self.encode_words(set().union(*split))
                found += [b"".join(map(known.__getitem__, words)) for words in split]
                start, chars = end, 0
        return found

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def is_token(self, text: str) -> bool:
        return len(text) == 1 or self.model.piece_to_id(text.replace(" ", "▁")) != self.model.unk_id()

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Places (start, end) of the tokens that can hold the character after ``cut``."""
        starts = range(max(0, cut - self.longest + 1), cut + 1)
        return [(a, b) for a in starts for b in range(cut + 1, min(len(text), a + self.longest) + 1) if self.is_token(text[a:b])]

    def transfer(self, text: str, first: int, last: int) -> tuple[list, list, np.ndarray]:
        """States at the cuts ``first`` and ``last`` of ``text`` and the matrix
        between them. A cut at an end of ``text`` is the text's own end."""
        rows = self.states(text, first) if first else [(0, 0)]
        columns = self.states(text, last) if last < len(text) else [(last, last)]
        borders = [m.start() for m in _WORD.finditer(text) if first + self.longest <= m.start() <= last - self.longest]

        def starts(a: tuple[int, int], end: int) -> bool:
            return self.encode(text[a[0] : end]).startswith(self.encode(text[slice(*a)]))

        def ends(start: int, b: tuple[int, int]) -> bool:
            return self.encode(text[start : b[1]]).endswith(self.encode(text[slice(*b)]))

        if borders:  # the two sides don't depend on each other
            left = np.array([starts(a, borders[0]) for a in rows])
            right = np.array([ends(borders[-1], b) for b in columns])
            fits = left[:, None] & right
        else:
            fits = np.array([[starts(a, b[1]) and ends(a[0], b) for b in columns] for a in rows])
        return rows, columns, np.where(fits, 0.0, -np.inf)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus matrix product."""
    return (a[:, :, None] + b[None]).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at each cut on the best path through all matrices, the two
    ends included: prefix products forward, then one step back per matrix."""
    sums = [np.zeros((1, matrices[0].shape[0]))]
    for m in matrices:
        sums.append(product(sums[-1], m))
    path = [int(sums[-1][0].argmax())]
    for before, m in zip(sums[-2::-1], matrices[::-1]):
        path.append(int((before[0] + m[:, path[-1]]).argmax()))
    return path[::-1]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """One encoder per Python worker, which Spark reuses for many tasks."""
    return Encoder(model)


def _lists(ids: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))


def _id_lists(column: pa.ListArray) -> list[list[int]]:
    """The lists of ``column``, an empty one for null."""
    if column.null_count:
        return [ids or [] for ids in column.to_pylist()]
    offsets = column.offsets.to_numpy()
    ids = column.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy().tolist()
    edges = (offsets - offsets[0]).tolist()
    return [ids[a:b] for a, b in zip(edges, edges[1:])]


def _whole(model: bytes, names: list[str]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, 4 * _BLOCK_CHARS):
                texts = [" " + t if t else "" for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, _lists(_encoder(model).encode_all(texts))], names)

    return encode


def _cut(chunk_chars: int, margin: int):
    """Rows of (key, chunk, first, last, text): a chunk lies between ``first``
    and ``last`` of its text, which has ``margin`` more characters each way."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                text = " " + text
                edges = [*range(0, len(text) - chunk_chars // 2, chunk_chars), len(text)]
                for start in range(0, len(edges) - 1, 64):
                    rows = []
                    for n in range(start, min(start + 64, len(edges) - 1)):
                        a, b = edges[n], edges[n + 1]
                        low = max(0, a - margin)
                        rows.append((key, n, low, a - low, b - low, text[low : b + margin]))
                    yield pd.DataFrame(rows, columns=["key", "chunk", "offset", "first", "last", "text"])

    return cut


def _transfers(model: bytes):
    def transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                before, after, matrix = _encoder(model).transfer(r.text, r.first, r.last)
                rows.append((r.key, r.chunk, [r.offset + a for a, _ in before], [r.offset + a for a, _ in after], matrix.ravel().tolist()))
            yield pd.DataFrame(rows, columns=["key", "chunk", "starts", "ends", "matrix"])

    return transfers


def _borders(chunks: pd.DataFrame) -> pd.DataFrame:
    """Where each chunk's tokens start and end, from the matrices of one text."""
    chunks = chunks.sort_values("chunk")
    path = best_states([np.reshape(m, (len(s), -1)) for m, s in zip(chunks["matrix"], chunks["starts"])])
    start = [s[p] for s, p in zip(chunks["starts"], path)]
    end = [s[p] for s, p in zip(chunks["ends"], path[1:])]
    return pd.DataFrame({"key": chunks["key"], "chunk": chunks["chunk"], "start": start, "end": end})


def _backtraces(model: bytes):
    def backtrace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [r.text[r.start - r.offset : r.end - r.offset] for r in batch.itertuples()]
            ids = [np.frombuffer(i, dtype=np.int32) for i in _encoder(model).encode_all(texts)]
            yield pd.DataFrame({"key": batch["key"], "chunk": batch["chunk"], "ids": ids})

    return backtrace


def encode_giant(texts: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """``key`` and ``token_ids`` of texts that are encoded in chunks."""
    margin = _encoder(model).longest
    cut = "key string, chunk int, offset int, first int, last int, text string"
    chunks = materialize(texts.mapInPandas(_cut(chunk_chars, margin), cut).repartition("key", "chunk"), "chunks")
    matrices = chunks.mapInPandas(_transfers(model), "key string, chunk int, starts array<int>, ends array<int>, matrix array<double>")
    borders = matrices.groupBy("key").applyInPandas(_borders, "key string, chunk int, start int, end int")
    borders = materialize(borders, "borders")  # so that Spark knows its size and need not move the chunks
    traced = chunks.join(borders, ["key", "chunk"]).mapInPandas(_backtraces(model), "key string, chunk int, ids array<int>")
    parts = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return traced.groupBy("key").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("token_ids"))


def encode(docs: DataFrame, model_file: str, chunk_chars: int = 65_536) -> DataFrame:
    """``docs`` with ``token_ids``, what the SentencePiece model gives for the
    whole ``text``.

    Texts of more than ``chunk_chars`` characters are encoded in chunks, equal
    ones once. A null or empty text has no tokens. An input column named
    ``token_ids`` is replaced.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    docs = docs.drop("token_ids")
    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    schema = docs.select("*", F.array(F.lit(0)).alias("token_ids")).schema
    short = docs.filter(~giant).mapInArrow(_whole(model, schema.names), schema)
    key = unused_column(docs, "_key")
    keyed = docs.filter(giant).withColumn(key, F.md5("text"))
    texts = keyed.select(F.col(key).alias("key"), "text").dropDuplicates(["key"])
    encoded = encode_giant(texts, model, chunk_chars).withColumnRenamed("key", key)
    return short.unionByName(keyed.join(encoded, key).drop(key))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of ``token_ids`` (empty for null).

    It equals the encoded text, save that the sign U+2581, which stands for a
    space in the vocabulary, comes back as a space.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    encoded = encoded.drop("decoded")
    schema = encoded.select("*", F.lit("").alias("decoded")).schema

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                back = _encoder(model).model.decode(_id_lists(part.column("token_ids")), num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(back, pa.string())], schema.names)

    return encoded.mapInArrow(texts, schema)
