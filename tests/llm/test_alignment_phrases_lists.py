"""Token alignment, fixed phrases and approximate vector search against plain
versions, on rows the tests make up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txguard.llm import alignment, phrases, vector_lists

# Made up for the test: odd white space, signs of the vocabularies, long words.
ODD_TEXTS = [None, "", " ", "a  b \n\n\n c\td\r\n\r\ne", "x▁y z", "<|endoftext|> <s> <0x0A>", "日本語 テキスト 🎉 ñandú", "don't\x1c\x85 \xa0 b　 c ", "\n", "a" * 3000 + " " + "!?" * 300, "twice", "twice"]


@pytest.mark.parametrize("seed", range(20))
def test_shared_cuts_are_the_common_ends(seed):
    rng = np.random.default_rng(seed)
    a, b = (np.flatnonzero(rng.random(200) < rng.random()) for _ in range(2))
    assert a[alignment.shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()


def plain_collocations(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * often[q]}
        scored = []
        for p, a in often.items():
            score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored += [(-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]])] * (p not in inside)
        found += [(lang, n, p.decode(), -a, l, r, sizes[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_collocations_equal_plain_counts(spark):
    rng = np.random.default_rng(1)
    words = np.array("New york, the The of. \x01 ñ a\tb  to\n be É éa x".split(" "))
    rows = [(["en", None, "x"][n % 3], " ".join(rng.choice(words, 40))) for n in range(150)] + [("en", None), (None, "")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1))
    for size in (40, 100_000):  # several tries and one
        got = phrases.collocations(docs, least=5, top=50, buckets=1 << 18, trie_phrases=size)
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 5, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrases_of_all_languages_are_counted_in_one_pass(spark):
    rows = [(lang, f"{lang} one two, once {n}") for lang in ("de", "en", "fr") for n in range(4)]
    counts = phrases.phrase_counts(spark.createDataFrame(rows, "lang string, text string"), least=4, buckets=1 << 18)
    assert len({path.rpartition("/")[0] for path in counts.inputFiles()}) == 1
    expected = [(x, p, 4) for x in ("de", "en", "fr") for p in (x, "one", "two", "once", f"{x} one", "one two", f"{x} one two")]
    assert sorted(map(tuple, counts.filter("phrase IS NOT NULL").collect())) == sorted(expected)


def test_a_trie_finds_its_strings():
    strings = ["a", "a b", "ab", "b", "é", "é a b"]
    trie = phrases.Trie(pa.array(strings))
    met = Counter(strings[n] for n in trie.found(phrases.Words("a b ab\né a b abc".encode())))
    assert met == {"a": 2, "a b": 2, "ab": 1, "b": 2, "é": 1, "é a b": 1}


def test_nearest_found_has_most_true_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[500:1300] = vectors[500]  # a large group of equal vectors
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [None] * 16), (9003, [0.0] * 16), (9004, [float("nan")] * 16), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_lists.nearest_found(vector_lists.usable_vectors(frame), F.col("vec_id") % 20 == 0, block=500).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 3000, 20)) and {len(g) for g in got.values()} == {20}
    hits = 0
    for q, near in got.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        assert [s for _, s in near] == pytest.approx([scores[i] for i, _ in near]) and near == sorted(near, key=lambda x: (-x[1], x[0]))
        scores[q] = -np.inf
        hits += len({i for i, _ in near} & set(np.lexsort((np.arange(3000), -scores))[:20].tolist()))
    assert hits >= 0.9 * 20 * len(got)


@pytest.mark.parametrize("kind", ["few directions", "many lengths"])
def test_nearest_found_suits_its_search_to_the_vectors(spark, kind):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 8)) @ rng.normal(size=(8, 32)) if kind == "few directions" else rng.normal(size=(6000, 32))
    vectors *= (rng.lognormal(0, 0.5, 6000) if kind == "many lengths" else 1 / np.linalg.norm(vectors, axis=1))[:, None]
    frame = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_lists.nearest_found(vector_lists.usable_vectors(frame), F.col("vec_id") % 20 == 0, list_rows=32).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    true = [set(row[-20:].tolist()) for row in np.argsort(scores, axis=1)]
    assert len(found) == 6000 and sum(r["vec_id"] in true[r["query_id"] // 20] for r in found) >= 0.9 * 6000


def test_few_vectors_give_all_others(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [3.0, -1.0])], "vec_id long, embedding array<float>")
    found = vector_lists.nearest_found(vector_lists.usable_vectors(frame), F.col("vec_id") == 0).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == [(0, 1, 0, 5.0)] * 2 + [(0, 2, 1, 1.0)] * 2
    assert vector_lists.nearest_found(vector_lists.usable_vectors(frame.limit(0)), F.lit(True)).count() == 0
