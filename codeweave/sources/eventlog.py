"""The event log: records of the four topics as a broker delivered them.

``event_log(record_id, topic, repo, published_at, payload)``; ascending
``record_id`` is delivery order.  Batch jobs read it as a table; streaming jobs
read the same folder of Parquet files as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweave.sources.files import table_path

EVENT_LOG_SCHEMA = "record_id bigint, topic string, repo string, published_at timestamp, payload string"

# Reference SQL (DuckDB, the log registered as view event_log): the earliest node record.
PEEK_SQL = """
SELECT record_id, published_at, payload FROM event_log WHERE topic = 'node_events' ORDER BY record_id LIMIT 1
"""


def read_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "event_log"))


def read_event_stream(spark: SparkSession, location: str, glob: str | None = None, max_files: int | None = None,
                      max_bytes: int | None = None) -> DataFrame:
    """The log as a stream: every Parquet file that lands in ``location`` (optionally
    filtered by a file-name ``glob``), earliest first, with a fixed schema."""
    reader = spark.readStream.schema(EVENT_LOG_SCHEMA).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    return reader.parquet(location)


# The order of a broker's records.  Offsets count up within one partition of one topic only,
# so records are ordered by the time the broker took them, then by partition and offset.
BROKER_ORDER = "struct<published_at:timestamp,partition:int,offset:bigint>"


def from_kafka(records: DataFrame, repo: str | None = None) -> DataFrame:
    """Kafka source rows -> event-log rows whose ``record_id`` has the type ``BROKER_ORDER``.

    The merges compare record ids only, so they work on topics with any number of
    partitions.  The broker's append time becomes ``published_at``.
    """
    return records.select(
        F.struct(F.col("timestamp").alias("published_at"), "partition", "offset").alias("record_id"),
        "topic",
        F.lit(repo).cast("string").alias("repo"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("payload"),
    )


def read_kafka_stream(spark: SparkSession, servers: str, topics: list[str], options: dict[str, str] | None = None,
                      repo: str | None = None) -> DataFrame:
    """The four topics read from a broker as a stream from the earliest offset (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return from_kafka(reader.load(), repo)


def peek_events(log: DataFrame, topic: str = "node_events", n: int = 1) -> DataFrame:
    """The earliest ``n`` records of a topic, exactly as stored; reading consumes nothing."""
    return (
        log.where(F.col("topic") == topic)
        .select("record_id", "published_at", "payload")
        .orderBy("record_id")
        .limit(n)
    )
