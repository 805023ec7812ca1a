"""Manifests: a hand-kept list of paths, one per line, and the discovery listing that writes one."""

from __future__ import annotations

import os
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweave.sources.files import discover_files, is_python_path

# Leading and trailing white space of a manifest line: Unicode white space and control
# separators (\s with the Unicode flag covers CR, tabs, NBSP, ideographic space, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def read_manifest(spark, path: str) -> DataFrame:
    """A manifest text file as (line_no, line), line_no ascending in file order.

    Text splits are read in file order and numbered by partition, so the ids
    increase along the file without gathering it in one task.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def clean_manifest_lines(lines: DataFrame) -> DataFrame:
    """(line_no, line) -> (line_no, path): trimmed, '\\' turned into '/', kept if a '.py' path."""
    path = F.regexp_replace(F.regexp_replace(F.col("line"), _EDGE_SPACE, ""), r"\\", "/")
    return (
        lines.select("line_no", path.alias("file_path"))
        .where((F.length("file_path") > 0) & is_python_path(F.col("file_path")))
    )


def resolve_manifest(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest entries that name a listed file, in line order, repeats kept.

    A semi join against the listing's paths: missing files drop out silently.
    """
    cleaned = clean_manifest_lines(lines)
    return cleaned.join(listing.select("file_path"), "file_path", "left_semi")


def read_listed_files(lines: DataFrame, root: str, tasks: int | None = None) -> DataFrame:
    """The files under ``root`` that a manifest lists, each once, as ``file_path, content, last_modified``.

    Executors open the listed paths themselves, so the tree is not walked and no other
    file is touched; ``root`` must be a folder that every executor mounts.  A path
    without a file, or one that leads out of ``root``, gives no row, and a file that
    cannot be read has null content.
    """
    spark = lines.sparkSession
    paths = clean_manifest_lines(lines).select("file_path").distinct()

    def read(batches):
        for batch in batches:
            for path in batch.column("file_path").to_pylist():
                whole = os.path.normpath(os.path.join(root, path))
                if os.path.relpath(whole, root).startswith("..") or not os.path.isfile(whole):
                    continue
                try:
                    with open(whole, "rb") as file:
                        content = file.read()
                except OSError:
                    content = None
                modified = pa.array([int(os.stat(whole).st_mtime * 1_000_000)]).cast(pa.timestamp("us", "UTC"))
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([content], pa.binary()), modified], ["file_path", "content", "last_modified"])

    spread = paths.repartition(tasks or spark.sparkContext.defaultParallelism * 4, "file_path")
    return spread.mapInArrow(read, "file_path string, content binary, last_modified timestamp")


def write_manifest(paths: DataFrame, target: str) -> None:
    """Save paths as text, one per line, sorted; range partitioning keeps part files in order."""
    paths.select("file_path").orderBy("file_path").write.mode("errorifexists").text(target)


def discover_and_write(listing: DataFrame, target: str) -> tuple[DataFrame, int]:
    """Apply the discovery rules, write the manifest, and report how many files were kept."""
    kept = discover_files(listing)
    write_manifest(kept, target)
    written = listing.sparkSession.read.text(target).withColumnRenamed("value", "file_path")
    return written, written.count()


# Workers get this module's functions with the job, so they need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
