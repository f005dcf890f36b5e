"""From raw documents to token ids, in five stages.

Documents without a recognisable language go, one of each class of near
copies stays, credentials are masked, sources are mixed to their target
weights, and what is left is encoded. ``run`` applies the stages to a folder's
documents; each writes a table that the next one reads, so a failed run costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txguard.llm import language, mixing, near_duplicates, pieces, queries, secrets
from txguard.session import drop_stage, materialize
from txguard.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: texts without a letter."""
    found = language.identify(docs, queries.language_model(docs))
    return found.filter("lang_pred != 'und'").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each class of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; no document goes."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that large sources weigh less."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return pieces.encode(docs, queries.vocabulary(queries.PIECE_MODEL)).drop("text")


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_copies),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        done = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
        drop_stage(docs)
        docs = done
    return docs
