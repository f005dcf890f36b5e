"""Operators on texts against plain versions, on rows the tests make up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from txguard.llm import language, near_duplicates, pieces, quality, secrets
from txguard.llm.trigrams import trigram_query

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "ilo", "ur")]
ODD = [(90, None), (91, ""), (92, " \t\n "), (93, "é"), (None, "no id"), (93, "é")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(rng, text, n):
    words = text.split()
    for i in rng.sample(range(len(words)), n):
        words[i] = "edit" + words[i]
    return " ".join(words)


def brute_classes(texts):
    """Probability Jaccard of all pairs, and the components of those at 0.8."""

    def bag(text):
        words = text.lower().split()
        return Counter(" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    bags = [bag(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j in range(i):
            b = bags[j]
            same = sum(1 / sum(max(a[y] / a[x], b[y] / b[x]) for y in a | b) for x in a if x in b)
            if same >= 0.8 or texts[i] == texts[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return root


def test_near_duplicate_classes_equal_all_pairs(documents):
    rng = random.Random(3)
    texts = []
    for _ in range(6):
        base = sentence(rng, 120)
        texts += [base, base] + [edited(rng, base, n) for n in (1, 2, 3, 4, 5)]
        texts.append(edited(rng, texts[-1], 2))  # linked through another copy only
    texts += [sentence(rng, n) for n in (1, 3, 5, 40)] + ["same line here now\n" * 30]
    found = near_duplicates.near_duplicate_classes(documents(enumerate(texts))).collect()
    assert found[0].asDict().keys() == {"doc_id", "text", "lang", "source", "extra", "class_id"}
    roots = brute_classes(texts)
    least = {r: roots.index(r) for r in roots}
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: least[r] for i, r in enumerate(roots)}


def test_near_duplicates_of_odd_rows(documents):
    kept = near_duplicates.drop_near_duplicates(documents(ODD)).collect()
    assert Counter(r["text"] for r in kept) == Counter({None: 1, "": 1, " \t\n ": 1, "é": 1, "no id": 1})
    assert near_duplicates.near_duplicate_classes(documents([])).count() == 0


def test_outlines_rule_no_near_pair_out(spark):
    rng = random.Random(8)
    texts = []
    for size in (12, 60, 400, 3000):
        base = sentence(rng, size) + " and once more" * rng.randrange(9)
        texts += [base, base + " the end", " ".join(base.split()[size // 12 :])]
        texts += [edited(rng, base, n) for n in range(1, 1 + size // 12)][:20]
    batch = pa.RecordBatch.from_pydict({"key": pa.array([str(n).encode() for n in range(len(texts))]), "text": texts})
    rows = pa.Table.from_batches(near_duplicates._shingle_lists([batch])).to_pylist()
    bags = [(np.array(r["shingles"]), np.array(r["weights"])) for r in rows]
    outline = near_duplicates._OUTLINE
    pairs = [(near_duplicates.similarity(*bags[i], *bags[j]), *[rows[n][c] for n in (i, j) for c in outline]) for i in range(len(rows)) for j in range(i)]
    names = ["similarity", *outline, *[f"pivot_{c}" for c in outline]]
    judged = spark.createDataFrame(pairs, names).select("similarity", near_duplicates._may_link().alias("may")).collect()
    near = [r for r in judged if r["similarity"] >= near_duplicates.SIMILARITY]
    assert near and all(r["may"] for r in near)
    assert sum(r["may"] for r in judged) < len(judged) / 2


def test_texts_with_much_of_their_own_are_not_paired(spark):
    """Texts that share a passage often repeated, but little else."""
    rng = random.Random(5)
    passage = (sentence(rng, 30) + " ") * 20
    texts = [passage + " ".join(f"own{n}word{i}" for i in range(80)) for n in range(30)] + [passage]
    batch = pa.RecordBatch.from_pydict({"key": pa.array([str(n).encode() for n in range(len(texts))]), "text": texts})
    schema = ", ".join(["key binary, shingles array<long>, weights array<int>", *[f"{c} long" for c in near_duplicates._OUTLINE]])
    rows = pa.Table.from_batches(near_duplicates._shingle_lists([batch])).to_pylist()
    shares = near_duplicates._own_shares(spark.createDataFrame([tuple(r.values()) for r in rows], schema))
    members = shares.selectExpr("*", "1L AS bucket", "key AS root", f"encode('{len(texts) - 1}', 'utf-8') AS largest", "array(1L) AS buckets", "1 AS slices")
    pairs = {(bytes(r["a"]), bytes(r["b"])) for r in near_duplicates._pairs_between(members).collect()}
    assert pairs == {(str(n).encode(), b"30") if str(n) < "30" else (b"30", str(n).encode()) for n in range(30)}


def test_signatures_estimate_similarity():
    import numpy as np
    import pyarrow as pa

    rng = random.Random(5)
    base = sentence(rng, 300)
    weighted = near_duplicates.weighted_shingles(pa.array([base, edited(rng, base, 12)]))
    slots = near_duplicates.signatures(*weighted, 2, 4096)
    text, shingle, weight = weighted
    a, b = text == 0, text == 1
    exact = near_duplicates.similarity(shingle[a], weight[a], shingle[b], weight[b])
    assert abs(np.mean(slots[0] == slots[1]) - exact) < 0.04


ASSIGN = re.compile(secrets.BASE_RULES[0].pattern.removeprefix("(?i)"), re.I | re.A)


def plain_spans(text):
    """The base rules by Python's own matcher."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


# Made up for the test: none of these is a credential.
CREDENTIALS = [
    "password=abcdef passwd: 'short' SECRET = \"longenough\" token=token: abcdefgh",
    "🙂 api_key=" + "0123456789abcdef" * 3 + " é AKIA" + "Z9" * 10 + "AKIAAKIA",
    "apikey:AKIA" + "B" * 16 + "\npasswd=secret=abcdefg",
    "a" * 23 + "g" + "b" * 24 + " tokens token",
    "word " * 20_000 + "token=abcdefgh",
]


def test_secrets_equal_plain_search(documents):
    rows = {r["doc_id"]: r["secrets"] for r in secrets.find_secrets(documents(enumerate(CREDENTIALS))).collect()}
    for n, text in enumerate(CREDENTIALS):
        assert [(s["start"], s["order"], s["end"]) for s in rows[n] if s["order"] < 3] == plain_spans(text), text[:80]


def test_masked_texts_hold_no_secret(documents):
    docs = documents([*enumerate(CREDENTIALS), *ODD])
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.filter("doc_id = 3").first()["text"] == "a" * 23 + "g[secret] tokens token"
    assert all(not plain_spans(r["text"] or "") for r in masked.collect())


@pytest.mark.parametrize(
    "pattern, query",
    [("abcd", {"abc bcd"}), ("ab|abcd", {""}), ("a[bc]d+e", {"abd", "acd"}), ("x*abc(?:de)?", {"abc"}), ("[a-z]+", {""})],
)
def test_trigram_queries(pattern, query):
    assert {" ".join(sorted(need)) for need in trigram_query(pattern)} == query


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    many = Counter(runs)
    inside = {j for i, r in enumerate(runs) if many[r] > 1 for j in range(i, i + 8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_quality_counts_equal_plain_ones(documents):
    rng = random.Random(7)
    passage = sentence(rng, 11)
    texts = [passage + " " + sentence(rng, 30) + "\n" + passage, "a " * 9, "a " * 8, (sentence(rng, 3) + " # |\n") * 9, "\n x\v\n\nx"]
    rows = [*enumerate(texts), *ODD]
    judged = quality.apply_rules(documents(rows)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(tuple(r[n] for n in names) for r in judged) == Counter(plain_counts(t) for _, t in rows)
    assert not any(r["kept"] for r in judged if r["base_failed"])


def test_order_of_rules_leaves_verdicts(documents, monkeypatch):
    docs = documents([(0, "the words of it " * 5 + "%%%%%%% " * 30), (1, " ".join(WORDS)), (2, "1234567 " * 3 + " ".join(WORDS[:20]))])
    verdicts = []
    for order in (list(quality.RULES), list(quality.RULES)[::-1]):
        monkeypatch.setattr(quality, "order_rules", lambda *_, order=order: order)
        verdicts.append({r["doc_id"]: r["kept"] for r in quality.apply_rules(docs).collect()})
    assert verdicts[0] == verdicts[1] and verdicts[0][1]


@pytest.mark.parametrize("length", [1, 5, 24, 25, 100])
def test_a_word_sums_all_its_segmentations(length):
    rng = np.random.default_rng(length)
    vocabulary = sorted({"".join(rng.choice(list("abc"), n)) for n in (1, 2, 3, 4) for _ in range(6)})
    codes = language._codes(vocabulary)
    hashes = np.zeros(len(vocabulary), dtype=np.uint64)
    for n in range(codes.shape[1]):
        hashes = np.where(codes[:, n] > 0, language._extend(hashes, codes[:, n]), hashes)
    order = np.argsort(hashes)
    chances = rng.random((len(vocabulary), 2))
    model = language.LanguageModel(language.Pieces(hashes[order], 4), ["x", "y"], chances[order])
    words = ["".join(rng.choice(list("abcd"), length)) for _ in range(3)] + ["a" * max(1, length - 3)]
    for word, score in zip(words, language._word_scores(model, words)):
        sums = [np.ones(2)]
        for end in range(1, len(word) + 1):
            pieces = [(start, vocabulary.index(word[start:end])) for start in range(end) if word[start:end] in vocabulary]
            sums.append(sums[-1] * language._UNKNOWN + sum((sums[s] * chances[p] for s, p in pieces), np.zeros(2)))
        assert score == pytest.approx(np.log(sums[-1]))
