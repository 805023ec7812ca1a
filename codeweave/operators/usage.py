"""Functions that nothing living uses, by following mentions of names through each repository."""

from __future__ import annotations

import ast
import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweave.operators.syntax import decode_source, parse_partitions
from codeweave.plans.stage import materialize
from codeweave.session import scratch_dir
from codeweave.sources.files import repo_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

USAGE_DDL = "file_path string, seq int, name string, line_number int, user string, mentions bigint"
_USAGE = pa.schema([
    ("file_path", pa.string()), ("seq", pa.int32()), ("name", pa.string()), ("line_number", pa.int32()),
    ("user", pa.string()), ("mentions", pa.int64()),
])


def definitions_and_mentions(tree: ast.AST) -> tuple[list[tuple[int, str, int]], Counter]:
    """``(seq, name, line)`` of every function, and how often each function's code reads each name.

    Mentions are keyed ``(name of the innermost function or None, name read)``.  A
    function's decorators, defaults and annotations are part of its own code.
    """
    definitions, mentions = [], Counter()
    waiting, seq = [(tree, None)], -1
    while waiting:
        node, user = waiting.pop()
        seq += 1
        if isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef)):
            definitions.append((seq, node.name, node.lineno))
            user = node.name
        elif isinstance(node, (ast.Name, ast.Attribute)) and isinstance(node.ctx, ast.Load):
            mentions[user, node.id if isinstance(node, ast.Name) else node.attr] += 1
        waiting.extend((child, user) for child in reversed(list(ast.iter_child_nodes(node))))
    return definitions, mentions


def _usage(batches):
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"].to_pylist()):
            try:
                tree = ast.parse(decode_source(content))
            except Exception:  # files that do not parse are reported by the error tables
                continue
            definitions, mentions = definitions_and_mentions(tree)
            rows = [(path, *found, None, None) for found in definitions]
            rows += [(path, None, name, None, user, n) for (user, name), n in mentions.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _USAGE)], schema=_USAGE)


def _living_names(defined: DataFrame, mentions: DataFrame) -> DataFrame:
    """``repo, name`` of all functions that run from module code or by a special name, directly or through others.

    Whether a function is alive depends on its repository and name alone, so the
    search walks over names.  Each round writes the names found in it, one step
    farther from the code that runs by itself; the longest chain sets the rounds.
    """
    spark = defined.sparkSession
    root = scratch_dir(spark, "living-names")
    special = defined.where(F.col("name").startswith("__") & F.col("name").endswith("__"))
    found = mentions.where(F.col("user").isNull()).select("repo", "name").union(special).distinct()
    step = 0
    while True:
        found.write.parquet(f"{root}/step={step}")
        living = spark.read.parquet(root)
        latest = living.where(F.col("step") == step).select("repo", F.col("name").alias("user"))
        if latest.isEmpty():
            return living.select("repo", "name")
        found = mentions.join(latest, ["repo", "user"]).select("repo", "name").distinct().join(living, ["repo", "name"], "left_anti")
        step += 1


def dead_functions(sources: DataFrame) -> DataFrame:
    """Function definitions that no living code of their repository mentions by name.

    Code outside functions is alive, and so are functions with a name like
    ``__init__``; a function is alive if living code reads its name, as a variable or
    attribute.  Functions that only use themselves or each other are dead.
    ``mentions`` counts all reads of the name in the repository.
    """
    n = parse_partitions(sources.sparkSession)
    readable = sources.where(F.col("content").isNotNull()).select("file_path", "content").repartition(n, "file_path")
    usage = materialize(readable.mapInArrow(_usage, USAGE_DDL), "function-usage").withColumn("repo", repo_of(F.col("file_path")))
    functions = usage.where(F.col("seq").isNotNull())
    defined = functions.select("repo", "name").distinct()
    mentions = materialize(
        usage.where(F.col("mentions").isNotNull()).groupBy("repo", "user", "name").agg(F.sum("mentions").alias("mentions"))
        .join(defined, ["repo", "name"], "left_semi"), "function-mentions")
    counts = mentions.groupBy("repo", "name").agg(F.sum("mentions").alias("mentions"))
    return (
        functions.drop("mentions").join(_living_names(defined, mentions), ["repo", "name"], "left_anti")
        .join(counts, ["repo", "name"], "left")
        .select("file_path", "seq", "name", "line_number", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"))
    )
