"""Streams that count: hourly volume per topic and repository, and rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweave.operators import events
from codeweave.plans.tables import StepTables, TableSpec

HOURLY_SCHEMA = "topic string, repo string, window_start timestamp, records bigint, invalid bigint"
REJECTS_SCHEMA = "record_id bigint, topic string, repo string, payload string, reasons array<string>"
REJECT_TOTALS_SCHEMA = "repo string, topic string, reason string, records bigint"

HOURLY_TABLES = {"hourly": TableSpec(HOURLY_SCHEMA, "sum", ("topic", "repo", "window_start"), ("records", "invalid"))}
REJECT_TABLES = {
    "rejects": TableSpec(REJECTS_SCHEMA),
    "totals": TableSpec(REJECT_TOTALS_SCHEMA, "sum", ("repo", "topic", "reason"), ("records",)),
}

# Reference SQL (DuckDB, the log registered as view event_log): records per topic, repo and UTC hour.
HOURLY_SQL = """
SELECT topic, repo, time_bucket(INTERVAL '1 hour', published_at) AS window_start, count(*) AS records,
       sum(CASE WHEN coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false)
                THEN 0 ELSE 1 END) AS invalid
FROM event_log
GROUP BY topic, repo, time_bucket(INTERVAL '1 hour', published_at)
"""


def hourly_step(batch: DataFrame, store: StepTables, batch_id: int) -> None:
    """Add the batch's counts per tumbling UTC hour of broker time; late records still count."""
    flagged = events.with_payload(batch, ["topic", "repo", "published_at"])
    counts = flagged.groupBy(
        "topic", "repo", F.window("published_at", "1 hour").start.alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("v").isNull(), 1).otherwise(0)).cast("bigint").alias("invalid"),
    )
    store.append("hourly", counts, batch_id)


def rejects_step(batch: DataFrame, store: StepTables, batch_id: int) -> None:
    """Write rejected records with their reasons and keep totals per repository, topic and reason."""
    checked = events.rejection_reasons(batch, keep=["repo", "payload"]).where(~F.col("valid"))
    rejected = checked.select("record_id", "topic", "repo", "payload", "reasons")
    totals = rejected.select("repo", "topic", F.explode("reasons").alias("reason")).groupBy(
        "repo", "topic", "reason"
    ).agg(F.count(F.lit(1)).alias("records"))
    store.append("rejects", rejected, batch_id)
    store.append("totals", totals, batch_id)
