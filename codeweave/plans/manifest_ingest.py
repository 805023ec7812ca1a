"""Ingest exactly the files a manifest lists, in manifest order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from codeweave.operators.ranking import with_global_rank
from codeweave.plans.build import GraphBuild
from codeweave.sources.manifest import resolve_manifest


def manifest_ingest(lines: DataFrame, listing: DataFrame, limit: int = 0, target: str | None = None) -> DataFrame:
    """Parse the listed files once each and report a status per kept manifest line.

    Lines are cleaned and matched against the listing; repeats stay.  With
    ``limit > 0`` only the first ``limit`` kept lines count.  The first line of
    a path parses it; a later line of a path that succeeded is SKIPPED, of one
    that failed is FAILED again.  Graph, catalog, error and state tables of the
    parsed files are written as a full build writes them.
    """
    kept = with_global_rank(resolve_manifest(lines, listing), "line_no", "ordinal")
    if limit > 0:
        kept = kept.where(F.col("ordinal") <= limit)
    first = kept.withColumn(
        "first_line", F.min("line_no").over(Window.partitionBy("file_path"))
    )
    paths = first.where(F.col("line_no") == F.col("first_line")).select("file_path")
    sources = listing.join(paths, "file_path", "left_semi").select("file_path", "content", "last_modified")
    build = GraphBuild(sources)
    build.write(target)
    outcome = build.outcomes().select("file_path", "status")
    status = (
        F.when(F.col("line_no") == F.col("first_line"), F.col("status"))
        .when(F.col("status") == "SUCCESS", F.lit("SKIPPED"))
        .otherwise(F.lit("FAILED"))
    )
    return first.join(outcome, "file_path").select(
        F.col("line_no").cast("bigint"), "file_path", F.col("ordinal").cast("bigint"), status.alias("status")
    )
