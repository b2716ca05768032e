"""Structured Streaming jobs: the layers kept current as raw files arrive.

Every job reads a folder of arriving Parquet files as a stream, keeps its progress and state in a
checkpoint folder so that a stopped job resumes where it left off, and writes through a sink that
commits each micro-batch exactly once. ``run_until_caught_up`` processes whatever has arrived and
returns, which is how a scheduled job or a test drives them.
"""
