"""Running the event log as a stream into step tables, each micro-batch one step."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from codeweave.plans.tables import StepTables
from codeweave.sources.eventlog import read_event_stream

# Log files that one micro-batch reads at most, so that a batch stays small beside the log.
BATCH_BYTES = 64 * 1024**3

# State kept on the executors' disks may outgrow their memory, and a join of streams keeps
# one store for each partition instead of four.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Writes one micro-batch: (batch, tables, batch id) -> None.
Step = Callable[[DataFrame, StepTables, int], None]


def run_merge_stream(stream: DataFrame, store: StepTables, checkpoint: str, step: Step, available_now: bool = True) -> None:
    """Drive ``step`` over every micro-batch of ``stream`` and commit each batch's tables.

    A batch id already committed (a replay after a crash between the sink write
    and the offset commit) is skipped, which makes the sink idempotent.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.finished:
            return
        batch = batch.persist()
        try:
            step(batch, store, batch_id)
            store.commit(batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = stream.sparkSession.conf
    before = {name: conf.get(name) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        conf.set(name, value)
    try:
        query = writer.start()  # takes the session's settings as they are now
    finally:
        for name, value in before.items():
            conf.set(name, value)
    query.awaitTermination()


def log_stream(spark: SparkSession, tables_dir: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """The table ``event_log`` as a stream, whether it is one Parquet file or a folder of part files.

    A micro-batch takes whole files, up to ``max_bytes`` of them.
    """
    # A stream must start from a folder or a pattern; this pattern matches just the table's own name.
    return read_event_stream(spark, f"{tables_dir}/event_log.parque[t]", max_bytes=max_bytes)
