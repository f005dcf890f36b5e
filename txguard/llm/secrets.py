"""Find credentials in texts by a trigram index and regular expressions.

Scanning every text with every rule is the cost to avoid. From each rule's
expression the trigrams are derived that a match must contain
(``trigrams.trigram_query``). Postings (trigram, text) are built for those
trigrams, intersected per rule, and only the texts left are searched with the
rule. Rules without a mandatory trigram, such as long hexadecimal runs, search
every text. All of it is DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.llm.columns import unused_column
from txguard.llm.trigrams import trigram_query


class Rule(NamedTuple):
    """``pattern`` finds leftmost matches that do not overlap; of these, the
    ones whose ``group`` has ``least`` characters or more are secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    # Equals the runs of [0-9a-f]+ that have 24 characters or more.
    Rule("hex", "(?<![0-9a-f])[0-9a-f]{24,}", least=24),
)
#: Token formats that their issuers publish.
ISSUED_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("key_block", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + ISSUED_RULES


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``key`` and ``rules``: the numbers of the rules that the texts with
    that key may match, from postings of trigrams.

    ``texts`` has ``key`` and ``text``. Two texts with one key only share
    their candidates, which the search then verifies.
    """
    queries = [(n, a, sorted(need)) for n, rule in enumerate(rules) for a, need in enumerate(trigram_query(rule.pattern))]
    indexed = {n for n, _, _ in queries} - {n for n, _, need in queries if not need}
    wanted = sorted({t for n, _, need in queries if n in indexed for t in need})
    folded = F.lower("text")
    postings = texts.withColumn("_folded", folded).select(
        "key",
        F.explode(F.filter(F.array(*[F.when(F.contains("_folded", F.lit(t)), F.lit(t)) for t in wanted]), lambda t: t.isNotNull())).alias("trigram"),
    )
    # One bit per trigram of an alternative; all bits set is the intersection.
    terms = texts.sparkSession.createDataFrame(
        [(n, a, (1 << len(need)) - 1, 1 << i, t) for n, a, need in queries if n in indexed for i, t in enumerate(need)],
        "rule int, alternative int, needed long, bit long, trigram string",
    )
    return (
        postings.join(F.broadcast(terms), "trigram")  # one row per trigram of a rule
        .groupBy("key", "rule", "alternative", "needed")
        .agg(F.bit_or("bit").alias("held"))
        .filter("held = needed")
        .groupBy("key")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's secrets in ``text`` as structs (start, order, kind, end), by code point.

    Spark returns matches, not places; the texts between the matches give them.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    lengths = F.zip_with(
        F.split(text, rule.pattern, -1),
        F.arrays_zip(matches.alias("m"), tested.alias("t")),
        lambda gap, x: F.struct(F.length(gap).alias("gap"), F.length(x["m"]).alias("size"), F.length(x["t"]).alias("tested")),
    )
    span = "struct<start:int,order:int,kind:string,end:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found"))

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + x["gap"]
        end = begin + x["size"]
        one = F.array(F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end")))
        found = F.when(x["tested"] >= rule.least, F.concat(a["found"], one)).otherwise(a["found"])
        return F.struct(F.coalesce(end, a["at"]).alias("at"), found.alias("found"))

    found = F.aggregate(lengths, start, step, lambda a: a["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(f"array<{span}>"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``, an array of (start, order, kind, end) sorted
    by start, then by the rule's place in ``rules``.

    Places count code points from 0, ends are exclusive. The whole text is
    searched, whatever its length; a null text is taken as empty. An input
    column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    text = F.coalesce("text", F.lit(""))
    key, held = unused_column(docs, "_key"), unused_column(docs, "_rules")
    keyed = docs.withColumn(key, F.xxhash64(text))
    found = candidates(docs.select(F.xxhash64(text).alias("key"), text.alias("text")), rules)
    indexed = [all(trigram_query(r.pattern)) for r in rules]
    spans = []
    for n, rule in enumerate(rules):
        here = _spans(text, rule, n)
        spans.append(F.when(F.array_contains(held, n), here).otherwise(F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")) if indexed[n] else here)
    return (
        keyed.join(found.select(F.col("key").alias(key), F.col("rules").alias(held)), key, "left")
        .withColumn("secrets", F.sort_array(F.concat(*spans)))
        .select(*[F.col(f"`{c}`") for c in docs.columns], "secrets")
    )


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret of ``text`` replaced by ``mask``; secrets
    that overlap become one. Texts without a secret, and null, stay as they are."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(a: Column, s: Column) -> Column:
        gap = F.substring("text", a["at"] + 1, s["start"] - a["at"])
        out = F.when(s["start"] >= a["at"], F.concat(a["text"], gap, F.lit(mask))).otherwise(a["text"])
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), out.alias("text"))

    masked = F.aggregate("secrets", start, step, lambda a: F.concat(a["text"], F.substring("text", a["at"] + 1, F.length("text"))))
    found = find_secrets(docs, rules)
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).select(*docs.columns)
