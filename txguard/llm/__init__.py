"""Preparing text corpora for language-model training on Spark.

Each module is one operator over DataFrames: near-duplicate classes, secret
scans, language identification, quality rules, sharding, source mixing, exact
vector search, token totals, SentencePiece encoding and web-archive
conversion. ``queries`` applies them to a folder of tables.
"""
