"""Language identification by unigram piece models, all segmentations summed.

Every language has a probability for each piece of one fixed public
vocabulary. The probability of a word is the sum over all ways to cut it into
pieces, computed left to right (the forward algorithm), so no single
segmentation has to be right. Words are independent, and a text's score is
the sum of its words' logarithms. Piece probabilities are fitted to labelled
texts by expectation maximisation over the same sums.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_START = "▁"  # the vocabulary's mark of a word's start
_WORD_CHARS = 24  # longer words are learned from in parts, and scored whole in another way
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UNKNOWN = 1e-7  # probability of a character that no piece covers


class Pieces(NamedTuple):
    """A vocabulary as sorted hashes of its pieces, and the longest piece."""

    hashes: np.ndarray
    longest: int


class LanguageModel(NamedTuple):
    pieces: Pieces
    languages: list[str]
    probabilities: np.ndarray  # pieces x languages


def _codes(words: list[str]) -> np.ndarray:
    """Words as a matrix of code points, 0 behind their ends."""
    width = max(map(len, words), default=0)
    return np.array(words, dtype=f"<U{max(1, width)}").view(np.uint32).reshape(len(words), -1)


def _extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (hashes ^ codes.astype(np.uint64)) * _MULTIPLIER ^ (hashes >> np.uint64(29))


def load_pieces(model_file: str) -> Pieces:
    """The pieces of a SentencePiece model file in lower case, without control
    and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    words = sorted({model.id_to_piece(i).lower() for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))})
    codes = _codes(words)
    hashes = np.zeros(len(words), dtype=np.uint64)
    for n in range(codes.shape[1]):
        hashes = np.where(codes[:, n] > 0, _extend(hashes, codes[:, n]), hashes)
    return Pieces(np.unique(hashes), codes.shape[1])


def _lattice(pieces: Pieces, codes: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """For each span (start, end) the rows of ``codes`` where it is a piece,
    and which."""
    found = {}
    width = codes.shape[1]
    for start in range(width):
        rows = np.flatnonzero(codes[:, start])
        hashes = np.zeros(len(rows), dtype=np.uint64)
        for end in range(start + 1, min(width, start + pieces.longest) + 1):
            inside = codes[rows, end - 1] > 0
            rows, hashes = rows[inside], _extend(hashes[inside], codes[rows[inside], end - 1])
            place = np.searchsorted(pieces.hashes, hashes)
            place[place == len(pieces.hashes)] = 0
            known = pieces.hashes[place] == hashes
            if known.any():
                found[start, end] = rows[known], place[known]
    return found


def _forward(lattice: dict, probabilities: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Probability of each word's prefixes: (length + 1) x words x languages."""
    width, languages = codes.shape[1], probabilities.shape[1]
    sums = np.zeros((width + 1, len(codes), languages))
    sums[0] = 1.0
    for end in range(1, width + 1):
        sums[end] = sums[end - 1] * _UNKNOWN  # no word has probability 0
        for start in range(max(0, end - 64), end):
            if (start, end) in lattice:
                rows, piece = lattice[start, end]
                sums[end, rows] += sums[start, rows] * probabilities[piece]
    return sums


def _word_parts(texts: pa.Array, most_chars: int) -> tuple[np.ndarray, list[str], np.ndarray]:
    """The text of each word part of at most ``most_chars`` characters, the
    distinct parts, and which one it is."""
    lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    words = lists.flatten().dictionary_encode()
    row = pc.list_parent_indices(lists).to_numpy()
    parts, of = [], []
    for n, word in enumerate(words.dictionary.to_pylist()):
        marked = _START + word if word else ""
        cut = [marked[i : i + most_chars] for i in range(0, len(marked), most_chars)]
        parts += cut
        of += [n] * len(cut)
    counts = np.bincount(np.array(of, dtype=np.int64), minlength=len(words.dictionary))
    index = words.indices.to_numpy()
    first = np.cumsum(counts) - counts
    each = counts[index]
    place = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    return np.repeat(row, each), parts, np.repeat(first[index], each) + place


def _long_scores(model: LanguageModel, words: list[str]) -> np.ndarray:
    """Log probability of each of some words of any length, the longest first.

    The forward sums of the last few characters are all that the next one needs.
    They are scaled to keep them from vanishing.
    """
    longest = model.pieces.longest
    lengths, codes = np.array([len(w) for w in words]), _codes(words)
    scores = np.zeros((len(words), len(model.languages)))
    sums = np.zeros((len(words), longest, len(model.languages)))  # before the last character, the one before it, ...
    sums[:, 0] = 1.0
    hashes = np.zeros((len(words), longest), dtype=np.uint64)  # of the text from there on
    for end in range(codes.shape[1]):
        going = int(np.searchsorted(-lengths, -end))
        sums, hashes = sums[:going], hashes[:going]
        hashes[:, 1:], hashes[:, 0] = hashes[:, :-1].copy(), 0
        hashes = _extend(hashes, codes[:going, end, None])
        place = np.searchsorted(model.pieces.hashes, hashes)
        place[place == len(model.pieces.hashes)] = 0
        known = (model.pieces.hashes[place] == hashes) & (np.arange(longest) <= end)
        row, back = np.nonzero(known)
        total = sums[:, 0] * _UNKNOWN
        np.add.at(total, row, sums[row, back] * model.probabilities[place[row, back]])
        scores[:going] += np.log(total)
        sums[:, 1:], sums[:, 0] = sums[:, :-1].copy(), total
        sums /= total[:, None]
    return scores


def _word_scores(model: LanguageModel, parts: list[str]) -> np.ndarray:
    """Log probability of each word in each language."""
    scores = np.zeros((len(parts), len(model.languages)))
    lengths = np.array([len(p) for p in parts], dtype=np.int64)
    long = np.flatnonzero(lengths > _WORD_CHARS)
    long = long[np.argsort(-lengths[long], kind="stable")]
    while len(long):  # blocks of about as many characters
        some, long = np.split(long, [max(1, 2_000_000 // int(lengths[long[0]]) // 16)])
        scores[some] = _long_scores(model, [parts[i] for i in some])
    for length in np.unique(lengths[lengths <= _WORD_CHARS]).tolist():  # equal lengths fill a matrix
        rows = np.flatnonzero(lengths == length)
        for at in range(0, len(rows), 50_000):
            some = rows[at : at + 50_000]
            codes = _codes([parts[i] for i in some])
            scores[some] = np.log(_forward(_lattice(model.pieces, codes), model.probabilities, codes)[-1])
    return scores


def _slices(batch: pa.RecordBatch, chars: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` of about ``chars`` characters, one row at least."""
    size = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy())
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + chars, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _expected(model: LanguageModel):
    """Expected piece counts of labelled texts: the E step over one batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole)):
            row, parts, which = _word_parts(batch.column("text"), _WORD_CHARS)
            label = pd.Categorical(batch.column("lang").to_pylist(), categories=model.languages).codes
            seen = np.zeros((len(parts), len(model.languages)))
            np.add.at(seen, (which, label[row]), 1.0)
            counts = np.zeros(model.probabilities.shape)
            lengths = np.array([len(p) for p in parts], dtype=np.int64)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                codes = _codes([parts[i] for i in rows])
                lattice = _lattice(model.pieces, codes)
                forward = _forward(lattice, model.probabilities, codes)
                backward = np.zeros_like(forward)
                backward[-1] = 1.0
                for start in range(length - 1, -1, -1):
                    backward[start] = backward[start + 1] * _UNKNOWN
                    for end in range(start + 1, length + 1):
                        if (start, end) in lattice:
                            at, piece = lattice[start, end]
                            backward[start, at] += backward[end, at] * model.probabilities[piece]
                for (start, end), (at, piece) in lattice.items():
                    through = forward[start, at] * model.probabilities[piece] * backward[end, at]
                    np.add.at(counts, piece, seen[rows[at]] * through / forward[-1, at])
            piece, lang = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(lang), pa.array(counts[piece, lang])], ["piece", "lang", "weight"]
            )

    return count


def fit(labelled: DataFrame, pieces: Pieces, rows_per_language: int = 2000, rounds: int = 2) -> LanguageModel:
    """A model from ``text`` and ``lang`` of ``labelled``.

    It is fitted on a sample of about ``rows_per_language`` rows of each
    language (all, where there are fewer); rows without text or language are
    passed over. The driver gets one number per piece and language.
    """
    labelled = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    shape = (len(pieces.hashes), max(1, len(languages)))
    model = LanguageModel(pieces, languages, np.full(shape, 1.0 / shape[0]))
    if not languages:
        return model
    rate = F.lit(0.0)
    for lang, size in sizes.items():
        rate = F.when(F.col("lang") == lang, F.lit(rows_per_language / size)).otherwise(rate)
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < rate * float(1 << 30)
    sample = labelled.filter(chosen)
    for _ in range(rounds):
        sums = sample.mapInArrow(_expected(model), "piece long, lang long, weight double").groupBy("piece", "lang").sum("weight").toPandas()
        counts = np.full(shape, 0.01)  # no piece is impossible
        counts[sums["piece"], sums["lang"]] += sums.iloc[:, 2]
        model = model._replace(probabilities=counts / counts.sum(axis=0))
    return model


def _predictor(model: LanguageModel, names: list[str]):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole)):
            row, parts, which = _word_parts(batch.column("text"), sys.maxsize)
            scores = _word_scores(model, parts)
            total = np.stack(
                [np.bincount(row, scores[which, n], minlength=batch.num_rows) for n in range(len(model.languages))], axis=1
            )
            share = np.exp(total - total.max(axis=1, keepdims=True))
            best = total.argmax(axis=1)
            lang = pa.array(np.array(model.languages, dtype=object)[best], pa.string())
            score = pa.array(1.0 / share.sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, lang, score], names)

    return predict


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that
    language among the learned ones (equal before the text is read).

    Whole texts are scored. ``und`` with score 0 is returned for null texts,
    texts without a letter, and by a model that learned no language. Input
    columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    undetermined = ~has_letter(F.col("text"))
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(_predictor(model, schema.names), schema).withColumns(
        {
            "lang_pred": F.when(undetermined, "und").otherwise(F.col("lang_pred")),
            "score": F.when(undetermined, 0.0).otherwise(F.col("score")),
        }
    )
