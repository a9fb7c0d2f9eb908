"""Structured Streaming jobs for integer item streams.

Delivery logs are at-least-once and out of order, so every job starts with
the same micro-batch step (:class:`~sparkmine.streaming.ingest.ItemEventIngest`):
validate payloads, quarantine bad ones, and land each stream position exactly
once. Structures that summarise the streams are kept as per-batch state
tables next to the landed occurrences; the final answer combines them and is
equal to the batch job over the same log, whatever the batch boundaries.
"""
