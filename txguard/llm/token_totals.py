"""Token totals by source, language and tokenizer version, kept by deltas.

A store is a folder with one Parquet folder per committed batch of changes.
A batch holds the signed sums of its changes: an insert adds the tokens of the
new row, a delete takes those of the old one away, a revision does both.
Totals are the sum over all batches. A batch that was committed under the same
id before is not counted again, so a job can be rerun after any failure.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("source", "lang", "tokenizer")
SUMS = ("documents", "tokens")
_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


#: How the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def _counter(ranks: bytes):
    """Token counts of the ``text`` column by the vocabulary in ``ranks``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_ordinary
        for batch in batches:
            counts = [len(encode(t.as_py() or "")) for t in batch.column("text")]
            rest = [batch.column(c) for c in ("source", "lang", "sign")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(counts, pa.int64())], ["source", "lang", "sign", "tokens"])

    return count


def batch_deltas(changes: DataFrame, ranks_file: str, version: str) -> DataFrame:
    """Signed sums of ``changes``, which has the structs ``before`` and
    ``after`` with ``text``, ``source`` and ``lang``: null before is an insert,
    null after a delete, and a revision has both.

    Null sources and languages are keys like any other; null and empty texts
    are documents of no tokens. Repeated changes each count. Sums are combined
    before they are shuffled, so a large source costs one row per task.
    """
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    both = F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")),
        F.struct(F.lit(1).alias("sign"), F.col("after").alias("row")),
    )
    images = changes.select(F.explode(both).alias("x")).filter("x.row IS NOT NULL")
    counted = images.select("x.row.text", "x.row.source", "x.row.lang", "x.sign").mapInArrow(
        _counter(ranks), "source string, lang string, sign int, tokens long"
    )
    return (
        counted.withColumn("tokenizer", F.lit(version))
        .groupBy(*KEYS)
        .agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    )


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def commit_batch(deltas: DataFrame, store: str, batch_id: str) -> bool:
    """Add a batch to ``store``; False if ``batch_id`` is there already.

    Spark's success marker is the commit: a batch whose writing broke off has
    none, is not part of the totals and is replaced by the next attempt.
    """
    path = f"{store}/batch={batch_id}"
    if _exists(deltas.sparkSession, f"{path}/_SUCCESS"):
        return False
    deltas.coalesce(1).write.mode("overwrite").parquet(path)
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents``, ``tokens`` over all
    committed batches; keys without documents and tokens left are absent."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{store}/batch=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    paths = [f.getPath().getParent().toString() for f in found or []]
    deltas = spark.read.schema(_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _SCHEMA)
    summed = deltas.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
    return summed.filter("documents != 0 OR tokens != 0")
