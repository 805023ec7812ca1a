"""Graph layers as DataFrame expressions over the visit rows of a parse.

* nodes: one row per visit with label, name, position and stable id;
* AST edges: parent -> child, from the parent key each visit carries (no join);
* CFG sequence edges: previous -> next statement of one ``body`` list (``lag``);
* CFG branch edges: if/for/while in a body list -> first body / else statement;
* DFG edges: latest earlier definition -> read, an as-of lookup done with a
  running ``last(..., ignorenulls)`` per (file, name) window;
* CALLS edges: syntactic parent -> call, with the callee's simple name.

All windows partition by file first, so a hot repository never lands in one
task; the biggest window group is one name in one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from codeweave.functions.ids import edge_id, node_id
from codeweave.operators.syntax import visits

FUNCTION_TYPES = ["FunctionDef", "AsyncFunctionDef"]
BRANCHING_TYPES = ["If", "For", "While"]
EDGE_TYPES = ["AST", "DFG", "CALLS", "CFG"]

EDGE_COLUMNS = ["file_path", "edge_type", "edge_id", "source_node_id", "target_node_id", "properties"]


def node_label(ast_type):
    """FUNCTION, CLASS, VARIABLE, EXPRESSION, or 'AST_' plus the upper-cased type."""
    t = F.col(ast_type) if isinstance(ast_type, str) else ast_type
    return (
        F.when(t.isin(*FUNCTION_TYPES), F.lit("FUNCTION"))
        .when(t == "ClassDef", F.lit("CLASS"))
        .when(t == "Name", F.lit("VARIABLE"))
        .when(t.isin("Call", "Attribute"), F.lit("EXPRESSION"))
        .otherwise(F.concat(F.lit("AST_"), F.upper(t)))
    )


def with_node_ids(rows: DataFrame) -> DataFrame:
    """Add ``node_id`` (the visit) and ``parent_id`` (its parent visit) to visit rows."""
    return rows.withColumn(
        "node_id", node_id("file_path", "ast_type", "line_number", "col_offset", "name")
    ).withColumn(
        "parent_id",
        F.when(
            F.col("parent_seq").isNotNull(),
            node_id("file_path", "parent_type", "parent_line", "parent_col", "parent_name"),
        ),
    )


def graph_nodes(parsed: DataFrame, *carry: str) -> DataFrame:
    """Every node visit with its label, name, position and id (repeated ids kept)."""
    return visits(parsed).select(
        "file_path", *carry, "seq", node_id("file_path", "ast_type", "line_number", "col_offset", "name").alias("node_id"), node_label("ast_type").alias("node_label"),
        "ast_type", "name", "line_number", "col_offset",
    )


def ast_edges(parsed: DataFrame, *carry: str) -> DataFrame:
    """Parent -> child for every visit but each file's root."""
    v = with_node_ids(visits(parsed)).where(F.col("parent_seq").isNotNull())
    return v.select(
        "file_path", *carry, "seq",
        edge_id("parent_id", "AST", "node_id").alias("edge_id"),
        F.col("parent_id").alias("source_node_id"),
        F.col("node_id").alias("target_node_id"),
    )


def cfg_sequence_edges(parsed: DataFrame, *carry: str) -> DataFrame:
    """Statement -> next statement of the same ``body`` list."""
    body = with_node_ids(visits(parsed)).where(
        (F.col("field") == "body") & F.col("field_index").isNotNull()
    ).select("file_path", *carry, "parent_seq", "field_index", "node_id")
    w = Window.partitionBy("file_path", *carry, "parent_seq").orderBy("field_index")
    chained = body.withColumn("prev_id", F.lag("node_id").over(w)).where(F.col("prev_id").isNotNull())
    return chained.select(
        "file_path", *carry, "parent_seq",
        F.col("field_index").alias("position"),
        edge_id("prev_id", "CFG", "node_id").alias("edge_id"),
        F.col("prev_id").alias("source_node_id"),
        F.col("node_id").alias("target_node_id"),
    )


def cfg_branch_edges(parsed: DataFrame, *carry: str) -> DataFrame:
    """if/for/while that sit in a body list -> first statement of body ('True') and orelse ('False')."""
    first = with_node_ids(visits(parsed)).where(
        F.col("field").isin("body", "orelse")
        & (F.col("field_index") == 0)
        & F.col("parent_type").isin(*BRANCHING_TYPES)
        & (F.col("parent_field") == "body")
    )
    return first.select(
        "file_path", *carry,
        F.col("parent_seq").alias("stmt_seq"),
        F.when(F.col("field") == "body", F.lit("True")).otherwise(F.lit("False")).alias("branch"),
        edge_id("parent_id", "CFG", "node_id").alias("edge_id"),
        F.col("parent_id").alias("source_node_id"),
        F.col("node_id").alias("target_node_id"),
    )


def cfg_edges(parsed: DataFrame, *carry: str) -> DataFrame:
    """Sequence and branch edges together, from one pass over the statement lists.

    A statement has at most one of them as target: the first of a list a branch edge,
    each later one of a ``body`` a sequence edge.
    """
    listed = with_node_ids(visits(parsed)).where(F.col("field").isin("body", "orelse") & F.col("field_index").isNotNull())
    w = Window.partitionBy("file_path", *carry, "parent_seq", "field").orderBy("field_index")
    in_body = F.col("field") == "body"
    branches = (F.col("field_index") == 0) & F.col("parent_type").isin(*BRANCHING_TYPES) & (F.col("parent_field") == "body")
    found = listed.withColumn("prev_id", F.when(in_body, F.lag("node_id").over(w))).withColumn(
        "source_node_id", F.coalesce("prev_id", F.when(branches, F.col("parent_id")))
    ).where(F.col("source_node_id").isNotNull())
    branch = F.when(F.col("prev_id").isNull(), F.when(in_body, F.lit("True")).otherwise(F.lit("False")))
    return found.select(
        "file_path", *carry, "parent_seq", F.col("field_index").alias("position"), branch.alias("branch"),
        edge_id("source_node_id", "CFG", "node_id").alias("edge_id"), "source_node_id", F.col("node_id").alias("target_node_id"),
    )


def definitions_and_reads(parsed: DataFrame, *carry: str) -> DataFrame:
    """Visits that take part in data flow: 'def' rows (arg, Name Store) and 'read' rows (Name Load)."""
    v = with_node_ids(visits(parsed))
    role = (
        F.when(F.col("ast_type") == "arg", F.lit("def"))
        .when((F.col("ast_type") == "Name") & (F.col("ctx") == "Store"), F.lit("def"))
        .when((F.col("ast_type") == "Name") & (F.col("ctx") == "Load"), F.lit("read"))
    )
    return (
        v.withColumn("role", role)
        .where(F.col("role").isNotNull())
        .select("file_path", *carry, "seq", "symbol", "role", "node_id", "ast_type", "line_number", "col_offset")
    )


def resolve_reads(flow: DataFrame, *carry: str) -> DataFrame:
    """Each read with its latest earlier definition of the same name (null when none).

    An as-of lookup: within (file, name), ordered by visit, the last definition
    seen before the read.  Spark evaluates the running frame incrementally.
    """
    w = (
        Window.partitionBy("file_path", *carry, "symbol")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    defs = F.when(F.col("role") == "def", F.struct(F.col("seq").alias("def_seq"), F.col("node_id").alias("def_id")))
    return (
        flow.withColumn("latest_def", F.last(defs, ignorenulls=True).over(w))
        .where(F.col("role") == "read")
        .select(
            "file_path", *carry, "seq", "symbol", "node_id", "line_number", "col_offset",
            F.col("latest_def.def_seq").alias("def_seq"),
            F.col("latest_def.def_id").alias("def_id"),
        )
    )


def dfg_edges(parsed: DataFrame, *carry: str) -> DataFrame:
    """Latest earlier definition -> each read of that name, one map per file, no scopes."""
    reads = resolve_reads(definitions_and_reads(parsed, *carry), *carry).where(F.col("def_seq").isNotNull())
    return reads.select(
        "file_path", *carry,
        F.col("seq").alias("use_seq"),
        "def_seq",
        F.col("symbol").alias("variable"),
        edge_id("def_id", "DFG", "node_id").alias("edge_id"),
        F.col("def_id").alias("source_node_id"),
        F.col("node_id").alias("target_node_id"),
    )


def call_edges(parsed: DataFrame, *carry: str) -> DataFrame:
    """Syntactic parent -> call site for calls of a plain or attribute name."""
    calls = with_node_ids(visits(parsed)).where(
        (F.col("ast_type") == "Call") & F.col("callee_name").isNotNull() & (F.col("callee_name") != "")
        & F.col("parent_seq").isNotNull()
    )
    return calls.select(
        "file_path", *carry,
        F.col("seq").alias("call_seq"),
        "callee_name",
        edge_id("parent_id", "CALLS", "node_id").alias("edge_id"),
        F.col("parent_id").alias("source_node_id"),
        F.col("node_id").alias("target_node_id"),
    )


def empty_properties():
    return F.create_map().cast("map<string,string>")


def graph_edges(parsed: DataFrame, *carry: str) -> DataFrame:
    """All four layers in one table, repeats kept.

    ``emit_seq`` and ``emit_sub`` give the order in which a single pre-order walk
    would emit each edge (AST, DFG and CALLS edges at the visit of their target;
    CFG edges of a body list at the visit of its owner, after its own edges).  A
    store that keeps the last emission of a repeated id orders by them.
    """
    cols = [
        "file_path", *carry, "edge_type", "edge_id", "source_node_id", "target_node_id", "properties",
        "emit_seq", "emit_sub",
    ]
    ast_l = ast_edges(parsed, *carry).select(
        "*", F.lit("AST").alias("edge_type"), empty_properties().alias("properties"),
        F.col("seq").alias("emit_seq"), F.lit(0).alias("emit_sub"),
    ).select(*cols)
    dfg_l = dfg_edges(parsed, *carry).select(
        "*", F.lit("DFG").alias("edge_type"),
        F.create_map(F.lit("variable"), F.col("variable")).alias("properties"),
        F.col("use_seq").alias("emit_seq"), F.lit(1).alias("emit_sub"),
    ).select(*cols)
    call_l = call_edges(parsed, *carry).select(
        "*", F.lit("CALLS").alias("edge_type"),
        F.create_map(F.lit("callee_name"), F.col("callee_name")).alias("properties"),
        F.col("call_seq").alias("emit_seq"), F.lit(2).alias("emit_sub"),
    ).select(*cols)
    branch = F.col("branch")
    cfg_l = cfg_edges(parsed, *carry).select(
        "*", F.lit("CFG").alias("edge_type"),
        F.when(branch.isNull(), empty_properties()).otherwise(F.create_map(F.lit("branch"), branch)).alias("properties"),
        F.col("parent_seq").alias("emit_seq"),
        F.when(branch.isNull(), F.col("position") * 3 + 3).when(branch == "True", F.lit(4)).otherwise(F.lit(5)).alias("emit_sub"),
    ).select(*cols)
    return ast_l.unionByName(dfg_l).unionByName(call_l).unionByName(cfg_l)
