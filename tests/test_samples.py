"""Sampled scoring records, and rejected request bodies."""

from __future__ import annotations

from tests.conftest import data_dir
from txguard.operators import selection
from txguard.plans import features, messages


def test_sampled_rows_equal_those_of_the_whole_feature_table(spark):
    folder = data_dir("sf0.001")
    sampled = features.sample_scoring_rows(spark, folder, n=10, seed=3)
    whole = selection.sample_rows(features.scoring_records(spark, folder), 10, 3).select(*sampled.columns)
    rows = sorted(map(tuple, sampled.collect()))
    assert len(rows) == 10
    assert rows == sorted(map(tuple, whole.collect()))


def test_request_rejects_are_the_invalid_bodies(spark):
    folder = data_dir("sf0.001")
    judged = messages.validate_request_bodies(spark, folder)
    rejects = messages.request_rejects(spark, folder)
    assert {r["request_id"] for r in rejects.collect()} == {r["request_id"] for r in judged.where("NOT valid").collect()}


def test_published_messages_are_stored_in_little_space(spark):
    folder = data_dir("sf0.001")
    published = messages.publish_messages_roundtrip(spark, folder)
    assert sorted(published.collect()) == sorted(messages.encode_scoring_messages(spark, folder).collect())
    assert all(".zstd." in file for file in published.inputFiles())
