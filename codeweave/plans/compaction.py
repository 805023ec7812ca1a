"""Shrink an event log to the records a replay still needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweave.operators import events
from codeweave.plans.stage import materialize


def compact_log(log: DataFrame) -> DataFrame:
    """The rows of ``log`` that decide the stored graph, the catalog and the error table.

    Of nodes, edges and file metadata that is the last record of each key; of
    errors the first record of each payload text.  Records that no merge would use
    (no JSON object, a key missing) go; topics that no merge reads stay whole.
    """
    ours = F.col("topic").isin(events.TOPICS)
    path = F.when(events.text("file_path").isNotNull(), F.col("payload"))
    edge_ends = events.text("source_node_id").isNotNull() & events.text("target_node_id").isNotNull()
    key = (
        F.when(F.col("topic") == events.NODE_TOPIC, events.text("node_id"))
        .when(F.col("topic") == events.EDGE_TOPIC, F.when(edge_ends, events.text("edge_id")))
        .when(F.col("topic") == events.METADATA_TOPIC, events.text("file_path"))
        .otherwise(F.sha2(path, 256))
    )
    wins = F.when(F.col("topic") == events.ERROR_TOPIC, -F.col("record_id")).otherwise(F.col("record_id"))
    keyed = events.with_payload(log.where(ours)).select(*log.columns, key.alias("_key")).where(F.col("_key").isNotNull())
    last = keyed.groupBy("topic", "_key").agg(F.max_by(F.struct(*log.columns), wins).alias("r")).select("r.*")
    return last.unionByName(log.where(~ours | F.col("topic").isNull()))


def write_compacted(log: DataFrame, target: str) -> DataFrame:
    """Write the compacted log to ``target/event_log.parquet``, its files in ``record_id`` order, and
    the records kept and dropped per topic to ``target/report``; return the compacted log."""
    spark = log.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = compact_log(log).repartitionByRange(n, "record_id").sortWithinPartitions("record_id")
    kept = materialize(ordered, "compacted", f"{target}/event_log.parquet")
    both = log.select("topic", F.lit(0).alias("kept")).unionByName(kept.select("topic", F.lit(1).alias("kept")))
    report = both.groupBy("topic").agg(F.sum("kept").alias("kept"), F.count("*").alias("rows"))
    report.select("topic", "kept", (F.col("rows") - 2 * F.col("kept")).alias("dropped")).write.parquet(f"{target}/report")
    return kept
