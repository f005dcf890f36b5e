"""Sharding, mixing, vector search and archives, on rows the tests make up."""

from __future__ import annotations

import io
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txguard.llm import archives, mixing, sharding, vector_search


def test_shards_are_exact_and_gapless(documents):
    rows = [(i, f"t{i}") for i in range(997)] + [(None, None), (5, "t5"), (5, "t5")]
    docs = documents(rows).repartition(7)
    found = sharding.shuffle_into_shards(docs, shards=24, block_rows=10).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(rows)
    shards = {}
    for r in found:
        shards.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(shards) == list(range(24)) and {len(s) for s in shards.values()} == {41, 42}
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sharding.shuffle_into_shards(documents([]), shards=3).count() == 0


def test_communication_matrix_has_exact_margins_and_means():
    rows = np.array([50, 0, 7, 143])
    drawn = np.array([sharding.communication_matrix(rows, 6, seed) for seed in range(400)])
    assert (drawn.sum(axis=2) == rows).all()
    assert (np.sort(drawn.sum(axis=1), axis=1) == [33, 33, 33, 33, 34, 34]).all()
    assert np.allclose(drawn.mean(axis=0)[:, 2:], rows[:, None] * 33 / 200, atol=0.5)


def test_hypergeometric_of_large_populations():
    rng = np.random.default_rng(2)
    drawn = [sharding._hypergeometric(rng, 2 * 10**9, 6 * 10**9, 40_000) for _ in range(2000)]
    assert np.mean(drawn) == pytest.approx(10_000, abs=10) and np.std(drawn) == pytest.approx(86.6, rel=0.08)


def test_mix_reaches_target_weights(documents):
    docs = documents([(i, "x" * 50) for i in range(3000)], source="large").union(documents([(i, "y" * 50) for i in range(300)], source=None))
    mixed = mixing.mix_sources(docs, weights={"large": 1.0, None: 3.0})
    assert mixed.columns == [*docs.columns, "copy_no"]
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["large"] == pytest.approx(825, rel=0.12) and counts[None] == pytest.approx(2475, rel=0.08)
    copies = Counter(r["n"] for r in mixed.filter("source IS NULL").groupBy("doc_id").agg(F.count("*").alias("n")).collect())
    assert np.average(list(copies), weights=list(copies.values())) == pytest.approx(8.25, rel=0.08)


def test_mix_of_odd_rows(documents):
    assert mixing.mix_sources(documents([])).count() == 0
    empty = mixing.mix_sources(documents([(1, None), (2, "")], source="empty"))
    assert empty.filter("copy_no < 1").count() == 0
    rates = mixing.repetition_rates(documents([(1, None), (2, "")], source="empty")).collect()
    assert [r["rate"] for r in rates] == [1.0]


def test_nearest_equals_all_scores(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(300, 20)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(100, rows[7][1]), (7, rows[7][1]), (400, None), (401, [float("nan")] * 20), (402, [None] * 20), (403, [1.0, 2.0]), (404, [])]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vector_search.nearest(vectors, F.col("vec_id") % 100 == 0, k=10, block=64, query_block=2).collect()
    whole = [(i, np.floor(np.float32(v).astype(float) * 1024).astype(int)) for i, v in rows[:302]]
    expected = []
    for n, (q, a) in enumerate(whole):
        if q % 100 == 0:
            scores = sorted((-int(a @ b), i) for m, (i, b) in enumerate(whole) if m != n)
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], start=1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def arc(version, records):
    fields = archives.ARC_FIELDS[version]
    block = f"{version} 0 x\n{' '.join(fields)}\n".encode()
    out = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(block) + block + b"\n"
    for url, date, body in records:
        middle = b" - - - - -" if version == 2 else b""
        out += f"{url} 1.2.3.4 {date} text/html".encode() + middle + b" %d\n" % len(body) + body + b"\n"
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_arc_records_are_read_by_length(version):
    records = [("http://a/with space", "20010203040506", b"HTTP/1.0 200 OK\r\n\r\nline\n\nhttp://b 1 2 3 4\n"), ("http://b", "1999", b"")]
    found = list(archives.arc_records(io.BytesIO(arc(version, records))))
    assert [(f["URL"], f["Archive-date"], c) for _, f, c in found] == records
    with pytest.raises(ValueError):
        list(archives.arc_records(io.BytesIO(arc(version, records)[:-60])))


def test_archives_become_equivalent_warc(spark, tmp_path):
    page, other = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n<p>\xff\r\n\r\n", b"HTTP/1.1 200 OK\r\n\r\n"
    (tmp_path / "old").mkdir()
    (tmp_path / "old/1.arc").write_bytes(arc(1, [("http://a", "20010203040506", page), ("http://b", "20020203040506", page)]))
    (tmp_path / "old/2.arc").write_bytes(arc(2, [("http://c", "bad", other), ("dns:c", "20020203040506", b"plain")]))
    archives.convert_arc(archives.read_arc(spark, str(tmp_path / "old")), str(tmp_path / "new"))
    found = {r["url"]: r for r in archives.read_warc(spark, str(tmp_path / "new")).collect()}
    assert {u: r["record_type"] for u, r in found.items()} == {"http://a": "revisit", "http://b": "response", "http://c": "response", "dns:c": "response"}
    assert found["http://a"]["refers_to_id"] == found["http://b"]["record_id"] and bytes(found["http://b"]["payload"]) == b"<p>\xff\r\n\r\n"
    assert found["http://a"]["payload_digest"] == found["http://b"]["payload_digest"]
    assert found["http://b"]["date"] == "2002-02-03T04:05:06Z" and bytes(found["dns:c"]["payload"]) == b"plain"
