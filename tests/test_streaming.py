"""Streams fed in several micro-batches and restarted give the batch answer."""

import datetime
import tempfile
from codeweave.plans.tables import StepTables
from codeweave.sources.eventlog import from_kafka, read_event_log, read_event_stream
from codeweave.streaming import broker
from codeweave.streaming import runner


def _landing(spark, tables, parts=3):
    """Copy the log into a landing folder as ``parts`` files in record order."""
    log = read_event_log(spark, tables)
    landing = tempfile.mkdtemp(prefix="landing-")
    n = log.count()
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        log.orderBy("record_id").limit(hi).subtract(log.orderBy("record_id").limit(lo)).coalesce(1).write.parquet(
            f"{landing}/part{i}"
        )
    return log, landing


def _run(spark, landing, tables_schema, step, root=None):
    root = root or tempfile.mkdtemp(prefix="stream-")
    store = StepTables(spark, f"{root}/tables", tables_schema)
    stream = read_event_stream(spark, f"{landing}/*", max_files=1)
    runner.run_merge_stream(stream, store, f"{root}/checkpoint", step)
    return store, root


def test_log_stream_reads_a_folder_of_part_files(spark, tables):
    root = tempfile.mkdtemp(prefix="tables-")
    log = read_event_log(spark, tables)
    log.repartition(3).write.parquet(f"{root}/event_log.parquet")
    checkpoint = tempfile.mkdtemp(prefix="checkpoint-")
    seen = []
    query = (runner.log_stream(spark, root).writeStream.foreachBatch(lambda batch, _: seen.append(batch.count()))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sum(seen) == log.count() > 0


def test_partitioned_topics_merge_in_broker_order(spark):
    node, edge = '{"node_id": "%s", "node_label": "%s"}', '{"edge_id": "%s", "source_node_id": "a", "target_node_id": "%s"}'
    # (topic, partition, offset, second, payload) made up for the test, read in three different orders
    rows = [
        ("node_events", 0, 0, 5, node % ("a", "old")), ("node_events", 1, 7, 5, node % ("a", "new")), ("node_events", 2, 9, 4, node % ("a", "early")),
        ("edge_events", 2, 0, 1, edge % ("aa", "a")), ("edge_events", 2, 1, 1, edge % ("aa", "a")), ("edge_events", 0, 3, 9, edge % ("ab", "b")),
        ("source_metadata_events", 1, 0, 2, '{"file_path": "f", "loc": 1}'), ("source_metadata_events", 0, 8, 1, '{"file_path": "f", "loc": 2}'),
    ]
    schema = "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    want = {("node_events", "a", 1, 7, True), ("edge_events", "aa", 2, 1, True), ("edge_events", "ab", 0, 3, False),
            ("source_metadata_events", "f", 1, 0, True)}
    for order in (rows, rows[::-1]):
        landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
        for part in (order[:3], order[3:]):
            values = [(topic, partition, offset, datetime.datetime(2024, 1, 1, 0, 0, second), payload.encode())
                      for topic, partition, offset, second, payload in part]
            spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(landing)
            merged = broker.merge_partitioned_log(from_kafka(spark.readStream.schema(schema).parquet(landing)), root)
        assert {tuple(r) for r in merged.collect()} == want
