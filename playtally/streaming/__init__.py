"""Structured Streaming jobs.

Plays are accepted however late they arrive and clocks can be off by years, so a watermark would drop rows,
and without one Spark's state would grow without bound. The jobs keep their state in their output tables
instead, and apply each micro-batch idempotently.
"""
