"""loglens: web access-log analytics on Apache Spark, in batch and streaming.

The package turns access-log lines (from message-broker topics or from finished
log files) into typed request records, enriches them with client country and
shipping-host metadata, and computes endpoint latency statistics, request
counts and the changelogs, snapshots and report tables a dashboard reads.

Layout:

* ``functions``  column expressions (grammar, JSON envelopes, numbers, IPv4)
* ``sources``    table, topic and log-file readers and writers
* ``operators``  DataFrame -> DataFrame transformations
* ``plans``      batch jobs of the form ``job(spark, tables_dir) -> DataFrame``
* ``streaming``  Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
