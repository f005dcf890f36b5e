"""Readers and writers: headerless CSV transaction files and lines, Parquet
tables, and message topics (Kafka, or a folder for tests and replays)."""
