"""Structured Streaming versions of the detectors and scores.

Streams read log lines as they land, parse them with the batch rules, keep
their aggregation state in Spark's checkpointed state store (no watermark, so
no line is ever dropped as late) and publish results exactly once per
micro-batch, so a restart from the checkpoint neither loses nor repeats lines.
"""
