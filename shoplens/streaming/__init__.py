"""Structured Streaming versions of the shop jobs.

Each job takes a streaming DataFrame of raw feed rows, declares the same
transformations as the batch job, and writes to sinks that tolerate replays
(every micro-batch is written under its batch id, so a batch re-run after a
failure overwrites its own output instead of duplicating it).  Queries keep
their progress and state in a checkpoint folder and resume from it.
"""
