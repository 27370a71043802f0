"""Declared schemas. Nothing in the package infers a schema from data."""

from pyspark.sql import types as T

# Records of a message-broker topic, as Spark's Kafka source returns them.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Result topics carry no timestampType column in stored form.
RESULT_RECORD = T.StructType([f for f in TOPIC_RECORD.fields if f.name != "timestampType"])

# The part of a shipper's JSON envelope the jobs read.
ENVELOPE_FIELDS = "message: string, host: struct<name: string>, tags: array<string>"

LOG_LINE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

ACCESS_FIELDS = ["ip", "timestamp", "request", "status", "size", "referrer", "user_agent", "duration"]

GEO_RANGES = T.StructType([
    T.StructField("ip_from", T.LongType()),
    T.StructField("ip_to", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("source", T.StringType()),
])

HOSTS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("host_os", T.StringType()),
    T.StructField("os_version", T.StringType()),
    T.StructField("cloud_provider", T.StringType()),
    T.StructField("cloud_region", T.StringType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("container_runtime", T.StringType()),
])

ENDPOINT_STATS = T.StructType([
    T.StructField("api", T.StringType()),
    T.StructField("avg", T.DoubleType()),
    T.StructField("min", T.LongType()),
    T.StructField("max", T.LongType()),
])

COUNTRY_STATS = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("number_of_requests", T.LongType()),
])
