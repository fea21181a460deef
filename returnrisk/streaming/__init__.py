"""Streaming jobs that update stored tables as lines, scores and feature rows arrive.

Rows may be duplicated or arrive up to a year late and must still be counted, so no job sets a
watermark. Unbounded state is persisted in stored tables (``returnrisk.sources.batches``).
"""
