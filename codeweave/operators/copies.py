"""Function definitions that were pasted from one place to another."""

from __future__ import annotations

import ast
import hashlib
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweave.operators.syntax import decode_source, parse_partitions
from codeweave.plans.stage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFINITIONS_DDL = "file_path string, seq int, name string, line_number int, tree string"
_DEFINITIONS = pa.schema([
    ("file_path", pa.string()), ("seq", pa.int32()), ("name", pa.string()), ("line_number", pa.int32()), ("tree", pa.string()),
])


def function_digests(tree: ast.AST) -> list[tuple[int, str, int, str]]:
    """(seq, name, line, digest) of every function definition; equal digests mean equal trees.

    A node's digest covers its type, fields and constants with their types, and the
    digests of its children, but no positions.  Nodes are numbered in pre-order and
    digested backwards, so children come before their parents at any depth.
    """
    visits, waiting = [], [tree]
    while waiting:
        node = waiting.pop()
        visits.append(node)
        waiting.extend(reversed(list(ast.iter_child_nodes(node))))
    digests: dict[int, str] = {}

    def content(value):
        if isinstance(value, ast.AST):
            return digests[id(value)]
        if isinstance(value, list):
            return [content(v) for v in value]
        return type(value).__name__, hex(value) if isinstance(value, int) else repr(value)

    found = []
    for seq in range(len(visits) - 1, -1, -1):
        node = visits[seq]
        parts = type(node).__name__, [(name, content(value)) for name, value in ast.iter_fields(node)]
        digests[id(node)] = hashlib.sha256(repr(parts).encode("utf-8", "surrogatepass")).hexdigest()
        if isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef)):
            found.append((seq, node.name, node.lineno, digests[id(node)]))
    return found


def _definitions(batches):
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"].to_pylist()):
            try:
                tree = ast.parse(decode_source(content))
            except Exception:  # files that do not parse are reported by the error tables
                continue
            rows = [(path, *found) for found in function_digests(tree)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _DEFINITIONS)], schema=_DEFINITIONS)


def copied_functions(sources: DataFrame) -> DataFrame:
    """Definitions whose syntax tree occurs more than once, with the first of them by path and position."""
    n = parse_partitions(sources.sparkSession)
    readable = sources.where(F.col("content").isNotNull()).select("file_path", "content").repartition(n, "file_path")
    found = materialize(readable.mapInArrow(_definitions, DEFINITIONS_DDL), "function-digests")
    groups = found.groupBy("tree").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("file_path", "seq")).alias("first")
    ).where(F.col("copies") > 1)
    return found.join(groups, "tree").select(
        "file_path", "seq", "name", "line_number", "copies",
        F.col("first.file_path").alias("first_path"), F.col("first.seq").alias("first_seq"),
    )
