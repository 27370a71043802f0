"""Structured Streaming jobs.

Every job reads its source with a declared schema, keeps its progress and
state in its own checkpoint folder, and publishes each micro-batch through
``foreachBatch`` into a folder named by the batch id (or to Kafka), so a
retried batch overwrites rather than duplicates its output. ``run`` helpers
take ``available_now=True`` to process what is there and stop, which is how
backfills and tests drive them; otherwise a processing-time trigger is used.
"""
