"""Structured Streaming twins of the batch jobs.

Each stream keeps its per-key state (user history, session clock, token
bucket) in Spark's state store and checkpoints it, so a restart neither loses
nor repeats output.  Rows of a key arrive in ``seq`` order; a row whose ``seq``
is not above the key's last scored ``seq`` is a repeated delivery and emits
nothing.  Scoring arithmetic after the stateful step reuses the batch
expressions, so a stream equals its batch twin wherever micro-batches are cut.
"""
