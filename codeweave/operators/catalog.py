"""File-level tables: fingerprints, text profiles, catalog records and parse errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from codeweave.functions.text import file_hash, lenient_text, line_count, raw_hash
from codeweave.operators.ranking import running_total
from codeweave.plans.stage import materialize

SCHEMA_VERSION = "1.0"

# Reference SQL (DuckDB, the listing registered as view source_files): raw-byte fingerprints.
FINGERPRINT_SQL = "SELECT file_path, coalesce(md5(content), '') AS raw_hash FROM source_files"


def fingerprint_sources(sources: DataFrame) -> DataFrame:
    """MD5 of the raw bytes for change detection ('' for unreadable files)."""
    return sources.select("file_path", raw_hash("content").alias("raw_hash"))


def profile_columns(content: str = "content"):
    """(file_hash, loc) of the leniently decoded text; null for null content."""
    text = lenient_text(content)
    return file_hash(text).alias("file_hash"), line_count(text).alias("loc")


def profile_sources(sources: DataFrame) -> DataFrame:
    """Published hash and line count of each file."""
    return sources.select("file_path", *profile_columns())


def file_metadata(sources: DataFrame, outcomes: DataFrame, *carry: str) -> DataFrame:
    """Catalog record of each file that parsed: hash, lines, status and whole-second UTC time.

    Files that failed get no row: their FAILED record is never published, so the
    catalog keeps their last good row.
    """
    good = outcomes.where(F.col("status") == "SUCCESS").select("file_path", *carry)
    return (
        sources.join(good, ["file_path", *carry], "left_semi")
        .select(
            "file_path", *carry,
            *profile_columns(),
            F.lit("SUCCESS").alias("parse_status"),
            F.date_trunc("second", F.col("last_modified")).alias("last_modified"),
            F.lit(SCHEMA_VERSION).alias("schema_version"),
        )
    )


def parse_errors(outcomes: DataFrame, *carry: str) -> DataFrame:
    """One error row per file that could not be read or parsed; the trace repeats the message."""
    return outcomes.where(F.col("status") == "FAILED").select(
        "file_path", *carry, "error_type", "error_message", F.col("error_message").alias("stack_trace")
    )


def parse_error_lines(parsed: DataFrame) -> DataFrame:
    """Failing files with the position of their first syntax error, ranked by how early they fail.

    ``rank`` is 1 plus the number of files that fail at an earlier (line, column);
    files without a position (unreadable content, NUL bytes) have none.  Files are
    counted per position first, so only distinct positions are put in order.
    """
    position = ["line_number", "column_number"]
    failed = parsed.where((F.col("kind") == "file") & (F.col("status") == "FAILED")).select(
        "file_path", "error_type", F.col("error_line").alias("line_number"), F.col("error_column").alias("column_number")
    )
    failed = materialize(failed, "error-positions")
    per_column = failed.where(F.col("line_number").isNotNull()).groupBy(*position).agg(F.count("*").alias("files"))
    per_line = per_column.groupBy("line_number").agg(F.sum("files").alias("in_line"))
    up_to_line = running_total(per_line, "line_number", "in_line").select("line_number", "in_line", "total")
    in_line = Window.partitionBy("line_number").orderBy("column_number")
    ranked = per_column.join(up_to_line, "line_number").select(
        *position,
        (F.col("total") - F.col("in_line") + F.sum("files").over(in_line) - F.col("files") + 1).alias("rank"),
    )
    return failed.join(ranked, position, "left").select("file_path", "error_type", *position, "rank")
