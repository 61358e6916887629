"""Structured Streaming jobs: exactly-once loads of deliveries and incrementally maintained tables.

Every job keeps its progress in a checkpoint folder; a stopped job started
again with the same checkpoint resumes where it stopped. Batch callers run
the same jobs with an ``availableNow`` trigger, which processes what has
arrived and stops.
"""
