"""Topics spread over several partitions, merged into the latest record per key.

No single offset orders such records.  Each carries its time, partition and offset as
one sortable key, and every merge and every comparison uses that key, so it does not
matter in which order or in how many batches the partitions are read.  The stream's
checkpoint keeps the offset of every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweave.operators import events
from codeweave.plans.tables import StepTables
from codeweave.sources.eventlog import BROKER_ORDER
from codeweave.streaming import catalog, graph_store
from codeweave.streaming.runner import run_merge_stream


def merge_partitioned_log(log: DataFrame, root: str) -> DataFrame:
    """Merge the node, edge and metadata topics of ``log`` into tables under ``root``.

    ``log`` is a stream as ``from_kafka`` makes it.  Returns one row per topic and key:
    ``topic, record_key``, the ``partition`` and ``offset`` of its latest record, and
    ``stored``, which is false for an edge that waits for a node.  Called again with the
    same ``root`` it reads only what is new.
    """
    records, admitted = graph_store.run_graph_stream(log, root, BROKER_ORDER)
    files = StepTables(log.sparkSession, f"{root}/files", catalog.catalog_tables(BROKER_ORDER))
    run_merge_stream(log, files, f"{root}/files-checkpoint", catalog.upsert_step)

    def latest(rows: DataFrame, topic: str, key: str, stored: bool) -> DataFrame:
        return rows.select(F.lit(topic).alias("topic"), F.col(key).alias("record_key"), "record_id.partition", "record_id.offset",
                           F.lit(stored).alias("stored"))

    return (
        latest(records.read("nodes"), events.NODE_TOPIC, "node_id", True)
        .union(latest(graph_store.stored_edges(records, admitted), events.EDGE_TOPIC, "edge_id", True))
        .union(latest(graph_store.waiting_edges(records, admitted), events.EDGE_TOPIC, "edge_id", False))
        .union(latest(files.read("catalog"), events.METADATA_TOPIC, "file_path", True))
    )
