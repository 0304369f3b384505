"""Structured Streaming jobs over the request and activity feeds.

Every job reads its feed as a file stream, keeps its progress and state in a checkpoint folder,
and writes with exactly-once file sinks or idempotent per-batch writes, so a restart after a
stop neither loses nor repeats rows. Each ends in the same state as the batch form of the job.
"""
