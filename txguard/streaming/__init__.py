"""Structured Streaming jobs: incremental cleaning of landed CSV files and
stateless scoring, validation and fraud counting of message streams."""
