"""Structured Streaming jobs over reading deliveries.

Deliveries land as files of the declared reading schema in a landing folder. Each job
reads that folder as a stream, types the rows, and keeps a table up to date; progress
is saved in a checkpoint folder, so a stopped job resumes where it left off. The
merges are idempotent, so a micro-batch that Spark replays after a failure changes
nothing the second time.
"""
