"""Structured Streaming jobs over landing folders of sale-order and feed files.

Every job keeps its progress and state in a checkpoint folder, so a stopped
job resumes where it left off with no file lost or counted twice.  Ingest jobs
use Spark's Parquet file sink (exactly once through its commit log).
Aggregating jobs run in update mode and append each micro-batch's changed
rows, tagged with the batch id, to a changelog folder; the current result is
the latest row per key (see :mod:`skewstar.streaming.sinks`).
"""
