"""Quality rules as a short-circuit cascade.

Counts that every document gets (words, symbols, repeated lines, words in
repeated passages) are native Spark expressions. On top of them a set of
rejection rules gives one verdict. The verdict is the same in any order of the
rules; the order decides only how soon a bad document is done with. It is
chosen by measurement: on a sample each rule's cost and the share it rejects
are estimated, and the rules run by rejection per cost.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.session import drop_stage, materialize

SPACE = r"\x20\x09-\x0D"  # what separates words
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8  # words of a passage that counts as repeated

#: Documents that fail one of these are rejected. Each is a condition over the
#: text and the counts of ``add_counts``; null counts as passed.
RULES: dict[str, str] = {
    "mean word length outside 2 to 20": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "more than one symbol per four words": "4 * n_symbols > n_words",
    "repeated lines hold over half of the lines": "2 * n_dup_lines > size(split(text, '\\n'))",
    "fewer than half of the characters are letters": "2 * regexp_count(text, '\\\\p{L}') < word_chars",
    "over 30 in 100 characters are digits": "100 * regexp_count(text, '[0-9]') > 30 * word_chars",
    "over 30 in 100 lines end in an ellipsis": (
        "100 * regexp_count(text, '(?m)(\\\\.\\\\.\\\\.|\\u2026)[ \\t\\r]*$') > 30 * size(split(text, '\\n'))"
    ),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _pairs(hashes: Column, step: int) -> Column:
    """Hashes of twice as long windows: of each item and the one ``step`` later."""
    def joined(h: Column) -> Column:
        n = F.size(h) - step
        return F.zip_with(F.slice(h, 1, n), F.slice(h, step + 1, n), lambda a, b: F.xxhash64(a, b))

    return _let(hashes, joined)


def _window_hashes(words: Column) -> Column:
    """A hash for every run of ``WINDOW`` words, by doubling: 2, 4, 8 words."""
    hashes, step = words, 1
    while step < WINDOW:
        hashes = _pairs(hashes, step)
        step *= 2
    return hashes


def _twins(placed: Column) -> Column:
    """Places of the hashes that equal a neighbour, in sorted (hash, place) pairs."""
    n = F.size(placed) - 1
    pairs = F.zip_with(
        F.slice(placed, 1, n),
        F.slice(placed, 2, n),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))


def _covered(hashes: Column) -> Column:
    """Words that lie in a window whose hash occurs more than once."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        _let(placed, _twins),
        start,
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def add_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of its whole texts (long):

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words within runs of eight words that the text has
    twice or more. A null or empty text has none. Input columns of these
    names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    counted = docs.withColumn("_words", words).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "_lines": lines,
            "_windows": F.when(F.size("_words") > WINDOW, _window_hashes(F.col("_words"))),
        }
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")  # most texts have none
    return counted.withColumns(
        {
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.when(repeats, _covered(F.col("_windows"))).otherwise(F.lit(0)).cast("long"),
        }
    ).drop("_words", "_lines", "_windows")


def order_rules(counted: DataFrame, rules: dict[str, str], sample_rows: int = 2000) -> list[str]:
    """Names of ``rules``, best rejection per cost first.

    Cost is the time to evaluate the rule over a stored sample of at most
    ``sample_rows`` rows, selectivity the share of them it rejects.
    """
    sample = materialize(counted.limit(sample_rows), "rule_sample")
    sample.count()
    gain = {}
    for name, condition in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.avg(F.coalesce(F.expr(condition), F.lit(False)).cast("int"))).first()[0] or 0.0
        gain[name] = rejected / (time.perf_counter() - began)
    drop_stage(sample)
    return sorted(rules, key=lambda name: -gain[name])


def apply_rules(docs: DataFrame, rules: dict[str, str] | None = None, sample_rows: int = 2000) -> DataFrame:
    """``docs`` with its counts and the verdict.

    ``base_failed`` (boolean): under 20 words, or over 30 in 100 of them in
    repeated passages. ``kept`` (boolean): neither that nor rejected by one of
    ``rules`` (``RULES`` by default). Null and empty texts fail; every row is
    judged by itself, so repeated rows and null keys need no care.
    """
    rules = RULES if rules is None else rules
    counted = add_counts(docs)
    order = order_rules(add_counts(docs.limit(sample_rows)), rules, sample_rows)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    verdict = F.when(F.col("base_failed"), False)
    for name in order:  # CASE stops at the first rule that rejects
        verdict = verdict.when(F.expr(rules[name]), False)
    return counted.withColumn("base_failed", failed).withColumn("kept", verdict.otherwise(True))
