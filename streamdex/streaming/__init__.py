"""Structured Streaming loaders built from the batch operators.

Sinks written from ``foreachBatch`` use one output folder per batch id that a
replayed batch overwrites, so a batch retried after a failure leaves the same
files behind: the outputs are idempotent although the engine may run a batch
twice. Readers take the batch folders that completed.
"""
