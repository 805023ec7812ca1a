"""Materialising intermediate results as written tables.

A parse result feeds several graph layers; writing it once to the shared
checkpoint folder cuts the lineage (a lost executor re-reads files instead of
re-parsing the corpus) and keeps Python from running the parse again per layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeweave.session import scratch_dir


# Ids are hexadecimal text, which this codec halves and the default one does not.
CODEC = "zstd"

# Numbers that count up within a file: kept as differences they take a tenth of the space that a dictionary of them takes.
COUNTERS = ["seq", "parent_seq", "line_number", "parent_line", "emit_seq"]
PARQUET = {"compression": CODEC, "parquet.writer.version": "v2"} | {f"parquet.enable.dictionary#{name}": "false" for name in COUNTERS}


def materialize(df: DataFrame, purpose: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root (or ``path``) and read it back."""
    spark = df.sparkSession
    target = path or scratch_dir(spark, purpose)
    df.write.mode("errorifexists").options(**PARQUET).parquet(target)
    return spark.read.parquet(target)


def _table_name(target: str) -> str:
    return "codeweave_" + target.rsplit("/", 1)[-1].replace("-", "_")


def materialize_bucketed(df: DataFrame, purpose: str, buckets: int, column: str = "file_path", target: str | None = None) -> DataFrame:
    """Write ``df`` as a table bucketed by ``column`` and read it back with its bucketing known.

    Spark then plans every aggregation or window whose keys start with
    ``column`` without a shuffle.  The table is external (its files live under the
    checkpoint root) and is registered only under a generated temporary name.  A caller
    that wants to discard it later makes its scratch folder, ``target``, itself.
    """
    spark = df.sparkSession
    target = target or scratch_dir(spark, purpose)
    name = _table_name(target)
    df.write.bucketBy(buckets, column).option("path", target).options(**PARQUET).saveAsTable(name)
    return spark.table(name)


def discard_bucketed(spark: SparkSession, target: str) -> None:
    """Remove what ``materialize_bucketed`` wrote to the scratch folder ``target`` that its caller made in this run."""
    spark.sql(f"DROP TABLE IF EXISTS {_table_name(target)}")
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
