"""What names in calls and base classes lead to, through definitions and imports of other files."""

from __future__ import annotations

import ast
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweave.functions.ids import edge_id, node_id
from codeweave.operators.modules import imported_files
from codeweave.operators.syntax import decode_source, parse_partitions
from codeweave.plans.stage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_LIMIT = 2**31 - 1
_NAMES = pa.schema([
    ("file_path", pa.string()),
    ("kind", pa.string()),  # 'definition' in a module's body, 'import', 'call' or 'base'
    ("seq", pa.int32()), ("name", pa.string()), ("ast_type", pa.string()), ("line_number", pa.int32()), ("col_offset", pa.int32()),
    ("module", pa.string()), ("imported", pa.string()),  # of imports
    ("head", pa.string()), ("attribute", pa.string()), ("position", pa.int32()),  # of calls and bases: 'head' or 'head.attribute'
])
NAMES_DDL = ", ".join(f"{f.name} {'int' if f.type == pa.int32() else 'string'}" for f in _NAMES)


def _reference(node: ast.AST) -> tuple[str, str] | None:
    """``(name, '')`` or ``(name, attribute)`` for code of the form ``name`` or ``name.attribute``."""
    if isinstance(node, ast.Name):
        return node.id, ""
    if isinstance(node, ast.Attribute) and isinstance(node.value, ast.Name):
        return node.value.id, node.attr
    return None


def names_of(tree: ast.Module):
    """The rows of one file, from ``kind`` on."""
    body = {id(node) for node in tree.body}
    waiting, seq = [tree], -1
    while waiting:
        node = waiting.pop()
        seq += 1
        if isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef, ast.ClassDef)):
            own = (seq, node.name, type(node).__name__, node.lineno, node.col_offset, None, None)
            if id(node) in body:
                yield "definition", *own, None, None, None
            for position, base in enumerate(getattr(node, "bases", ())):
                if found := _reference(base.value if isinstance(base, ast.Subscript) else base):
                    yield "base", *own, *found, position
        elif isinstance(node, ast.Call) and (found := _reference(node.func)):
            yield "call", seq, None, None, None, None, None, None, *found, None
        elif isinstance(node, (ast.Import, ast.ImportFrom)):
            # the aliases are the statement's only children, so they are visited right after it
            for at, alias in enumerate(node.names, seq + 1):
                if isinstance(node, ast.Import):
                    bound = alias.asname or (None if "." in alias.name else alias.name)
                    yield "import", at, bound, None, node.lineno, None, alias.name, None, None, None, None
                else:
                    module = "." * node.level + (node.module or "")
                    yield "import", at, alias.asname or alias.name, None, node.lineno, None, module, alias.name, None, None, None
        waiting.extend(reversed(list(ast.iter_child_nodes(node))))


def _names(batches):
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"].to_pylist()):
            try:
                tree = ast.parse(decode_source(content))
            except Exception:  # files that do not parse are reported by the error tables
                continue
            if rows := [(path, *row) for row in names_of(tree)]:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _NAMES)], schema=_NAMES)


def names_in(sources: DataFrame) -> DataFrame:
    """Definitions, imports, calls and base classes of every file that parses, written once."""
    n = parse_partitions(sources.sparkSession)
    readable = sources.where(F.col("content").isNotNull()).select("file_path", "content").repartition(n, "file_path")
    return materialize(readable.mapInArrow(_names, NAMES_DDL), "names")


def _bindings(names: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What files bind: names, star imports, and the definitions that a star import brings along.

    A binding has a ``definition``, or the file ``to`` that it leads to and the name
    ``next`` to look up there (null: the name means the module).  Without any of them
    the name leads nowhere.
    """
    target = F.struct(F.col("file_path").alias("path"), "seq", node_id("file_path", "ast_type", "line_number", "col_offset", "name").alias("node_id"),
                      "ast_type")
    definitions = names.where(F.col("kind") == "definition").select(F.col("file_path").alias("at"), "name", "seq", target.alias("definition"))
    imports = names.where(F.col("kind") == "import")
    found = imported_files(imports.withColumnRenamed("seq", "alias_seq"), files).select(
        "file_path", F.col("alias_seq").alias("seq"), F.col("target_path").alias("to"), "is_name")
    aliases = imports.join(found, ["file_path", "seq"], "left").select(
        F.col("file_path").alias("at"), "name", "seq", "to", F.when(~F.col("is_name"), F.col("imported")).alias("next"))
    star = F.col("name") == "*"
    bound = definitions.unionByName(aliases.where(~star), allowMissingColumns=True)
    last = definitions.where(~F.col("name").startswith("_")).groupBy(F.col("at").alias("to"), "name").agg(
        F.max_by("definition", "seq").alias("definition"))
    stars = aliases.where(star & F.col("to").isNotNull()).select("at", "seq", "to")
    return materialize(bound, "bindings"), materialize(stars, "star-imports"), materialize(last, "public-definitions")


def resolve(references: DataFrame, names: DataFrame, files: DataFrame) -> DataFrame:
    """The definition that each ``file_path, head, attribute, before`` leads to, as a struct ``definition``.

    In the reference's own file only bindings in front of the visit ``before`` count.
    All references go on by one file in each round, so the longest chain of imports
    sets the number of rounds; one that comes back to where it was leads nowhere.
    """
    key = ["file_path", "head", "attribute", "before"]
    bound, stars, public = _bindings(names, files)
    place = F.concat_ws("\n", "at", "name", "rest")
    ways = references.select(*key).distinct().select(
        "*", F.col("file_path").alias("at"), F.col("head").alias("name"), F.col("attribute").alias("rest"))
    ways = materialize(ways.withColumn("seen", F.array(place)), "references")
    results = None
    while True:
        state = [*key, "name", "rest", "seen", "at"]
        by_name = ways.join(bound, ["at", "name"]).select(*state, "seq", "definition", "to", "next")
        by_star = ways.join(stars, "at").join(public, ["to", "name"]).select(*state, "seq", "definition")
        allowed = by_name.unionByName(by_star, allowMissingColumns=True).where(
            (F.col("at") != F.col("file_path")) | (F.col("seq") < F.col("before")))
        step = materialize(allowed.groupBy(*key).agg(
            F.max_by(F.struct("rest", "seen", "definition", "to", "next"), "seq").alias("s")).select(*key, "s.*"), "references")
        reached = step.where(F.col("definition").isNotNull() & (F.col("rest") == "")).select(*key, "definition")
        results = reached if results is None else results.unionByName(reached)
        # a module is only a way to its attribute
        onward = step.where(F.col("to").isNotNull() & F.col("definition").isNull() & (F.col("next").isNotNull() | (F.col("rest") != "")))
        if onward.isEmpty():
            return results
        ways = onward.select(
            *key, "seen", F.col("to").alias("at"), F.coalesce("next", "rest").alias("name"),
            F.when(F.col("next").isNotNull(), F.col("rest")).otherwise("").alias("rest"),
        ).where(~F.array_contains("seen", place)).withColumn("seen", F.array_append("seen", place))


def call_graph(sources: DataFrame) -> DataFrame:
    """Each call of ``name(...)`` or ``module.name(...)`` with the function or class of the repository that it reaches."""
    names = names_in(sources)
    calls = names.where(F.col("kind") == "call").select(
        "file_path", F.col("seq").alias("call_seq"), "head", "attribute", F.lit(NO_LIMIT).alias("before"))
    return calls.join(resolve(calls, names, sources), ["file_path", "head", "attribute", "before"]).select(
        "file_path", "call_seq", F.when(F.col("attribute") == "", F.col("head")).otherwise(F.col("attribute")).alias("callee_name"),
        F.col("definition.path").alias("target_path"), F.col("definition.seq").alias("target_seq"),
        F.col("definition.node_id").alias("target_node_id"))


def inherits_edges(sources: DataFrame) -> DataFrame:
    """An edge from each class to every base class that its repository defines."""
    names = names_in(sources)
    bases = names.where(F.col("kind") == "base").select(
        "file_path", F.col("seq").alias("class_seq"), "position", "head", "attribute", F.col("seq").alias("before"),
        node_id("file_path", "ast_type", "line_number", "col_offset", "name").alias("source_node_id"))
    found = resolve(bases, names, sources).where(F.col("definition.ast_type") == "ClassDef")
    return bases.join(found, ["file_path", "head", "attribute", "before"]).withColumn(
        "target_node_id", F.col("definition.node_id")
    ).select(
        "file_path", "class_seq", "position", F.col("definition.path").alias("target_path"), F.col("definition.seq").alias("target_seq"),
        edge_id("source_node_id", "INHERITS", "target_node_id").alias("edge_id"), "source_node_id", "target_node_id")
