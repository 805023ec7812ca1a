"""Parquet tables that grow step by step: a step is one ingest run or one micro-batch.

Every table is partitioned by ``step`` and ``attempt``, the writer's own name.  A step
writes its rows with dynamic partition overwrite, so repeating a write replaces just
that write, and counts once it stands in the table ``steps``, which is written last.
Readers ask for the partitions of finished attempts only: what a killed run left shows
in no result, and its step is simply made again.

Rows are never changed in place.  A table that keeps one row per key takes the latest
one when it is read.  A table that is looked up by key can be partitioned by a hash of
the key as well, so that a lookup reads only the partitions its keys lie in.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweave.plans.stage import PARQUET


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and how its rows fold when read.

    ``derived`` columns follow from others by an SQL expression: they are not written but made when read.
    ``latest`` keeps the row with the greatest ``order`` per ``key``, ``min`` and ``sum``
    aggregate the ``order`` columns per ``key``, ``append`` keeps every row.
    """

    schema: str
    policy: str = "append"
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    buckets: int = 0
    derived: tuple[tuple[str, str], ...] = ()

    @property
    def written(self) -> str:
        """Schema of the columns that are written."""
        made = [name for name, _ in self.derived]
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.empty_schema if f.name not in made)

    @property
    def columns(self) -> list[str]:
        return self.empty_schema.fieldNames()

    @property
    def empty_schema(self):
        from pyspark.sql.types import StructType

        return StructType.fromDDL(self.schema)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def fold(self, rows: DataFrame) -> DataFrame:
        if self.policy == "append":
            return rows
        if self.policy == "latest":
            return latest_rows(rows, self.key, self.order)
        types = {field.name: field.dataType for field in self.empty_schema}
        how = F.min if self.policy == "min" else F.sum
        return rows.groupBy(*self.key).agg(*[how(c).cast(types[c]).alias(c) for c in self.order])


def latest_rows(rows: DataFrame, key: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """The row with the greatest ``order`` per ``key``; equal keys are combined before any shuffle."""
    others = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("r")).select(*key, "r.*")


class StepTables:
    """The tables ``specs`` in the folder ``root``, written by one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, specs: dict[str, TableSpec]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = specs
        self.attempt = uuid.uuid4().hex[:12]
        steps = self._files("steps", TableSpec("finished timestamp"))
        found = steps.groupBy("step").agg(F.min("attempt").alias("attempt")).collect() if steps else []
        self.finished = {row["step"]: row["attempt"] for row in sorted(found)}

    def _files(self, table: str, spec: TableSpec) -> DataFrame | None:
        """Everything written to ``table``, or None before the first write."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return None
        partitions = ("bucket int, " if spec.buckets else "") + "step int, attempt string"
        found = self.spark.read.schema(f"{spec.written}, {partitions}").parquet(f"{self.root}/{table}")
        return found.withColumns({name: F.expr(value) for name, value in spec.derived})

    def committed_runs(self) -> list[int]:
        return list(self.finished)

    def latest(self) -> int | None:
        return max(self.finished, default=None)

    def append(self, table: str, rows: DataFrame, step: int) -> None:
        """Write the step's rows of ``table``; they count once the step is committed."""
        spec = self.specs.get(table) or TableSpec("finished timestamp")
        partitions = ["step", "attempt"]
        rows = rows.select(*spec.columns, F.lit(step).alias("step"), F.lit(self.attempt).alias("attempt"))
        if spec.buckets:
            partitions = ["bucket", *partitions]
            rows = rows.withColumn("bucket", spec.bucket()).hint("rebalance", "bucket")
        rows.drop(*[name for name, _ in spec.derived]).write.partitionBy(*partitions).mode("overwrite").option("partitionOverwriteMode", "dynamic").options(
            **PARQUET).parquet(f"{self.root}/{table}")

    def commit(self, step: int) -> None:
        """Make everything written for ``step`` count."""
        self.append("steps", self.spark.range(1).select(F.current_timestamp().alias("finished")), step)
        self.finished[step] = self.attempt

    def rows(self, table: str, upto: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """All rows of finished steps, with their ``step``; ``keys`` limits them to the key partitions its rows fall in."""
        spec = self.specs[table]
        written = self._files(table, spec)
        if written is None:
            return self.spark.createDataFrame([], f"{spec.schema}, step int")
        attempts = {attempt for step, attempt in self.finished.items() if upto is None or step <= upto}
        found = written.where(F.col("attempt").isin(*attempts))
        if upto is not None:
            found = found.where(F.col("step") <= upto)
        if keys is not None and spec.buckets:
            touched = [row[0] for row in keys.select(spec.bucket()).distinct().collect()]
            found = found.where(F.col("bucket").isin(*touched))
        return found.select(*spec.columns, "step")

    def keys(self, table: str) -> DataFrame:
        """The key of every row that ``read`` gives."""
        return self.rows(table).select(*self.specs[table].key).distinct()

    def read(self, table: str, upto: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """``table`` as of the finished step ``upto`` (default: the latest)."""
        spec = self.specs[table]
        return spec.fold(self.rows(table, upto, keys).drop("step")).select(*spec.columns)
