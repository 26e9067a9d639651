"""Structured Streaming jobs.

Each has two parts: a source-agnostic transformation of a streaming DataFrame, and a
``stream_*`` job that runs it and writes its output to ``output_dir``.

Given a ``feed_dir``, a job ingests the files delivered there since its last run and keeps
pending state for the next run. Without one, it replays the stored table from start to end.
"""
