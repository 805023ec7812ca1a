"""Questions over the graph and the syntax table.

Aggregations rely on Spark's partial (map-side) aggregation, so a hot key -- a
shared ``Load`` id, a popular callee, one big repository -- is combined on every
task before the shuffle.  Per-file graph algorithms (reachability, components)
run in ``applyInPandas`` with the file as the group: a file is the unit the
parser already handles whole, and its graph is bounded by its size.
"""

from __future__ import annotations

import sys
from collections import deque
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from codeweave.functions.text import raw_hash
from codeweave.operators import catalog, graph
from codeweave.operators.syntax import outcomes, visits
from codeweave.plans.stage import materialize
from codeweave.sources.files import ingest_rule, is_python_path, repo_of, directory_of

# The grouped-map functions below run on executors; ship them by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# -- node and edge counts -----------------------------------------------------


def node_counts_by_type(nodes: DataFrame) -> DataFrame:
    """Distinct node ids per label, most frequent first, then by type."""
    # ids embed their file, so (file_path, node_id) is as distinct as node_id and keeps
    # rows that are already clustered by file from being shuffled
    return (
        nodes.select("file_path", "node_id", F.col("node_label").alias("type"))
        .distinct()
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("type"))
    )


def node_total(nodes: DataFrame) -> DataFrame:
    """Distinct node ids (stored) and node visits (emitted)."""
    return nodes.agg(
        F.count_distinct("node_id").cast("bigint").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("emitted"),
    )


def approx_distinct_nodes_by_type(nodes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct node ids per label (1% standard error by default)."""
    return nodes.groupBy(F.col("node_label").alias("type")).agg(
        F.approx_count_distinct("node_id", rsd).cast("double").alias("estimate")
    )


def id_collisions(parsed: DataFrame) -> DataFrame:
    """Ids visited more than once in a file, with how many AST self-loops they carry."""
    v = graph.with_node_ids(visits(parsed))
    return (
        v.groupBy("file_path", "node_id")
        .agg(
            F.min("ast_type").alias("ast_type"),
            F.count(F.lit(1)).alias("visits"),
            F.sum(F.when(F.col("parent_id") == F.col("node_id"), 1).otherwise(0)).cast("bigint").alias("self_loops"),
        )
        .where(F.col("visits") >= 2)
        .select("file_path", "node_id", "ast_type", "visits", "self_loops")
    )


def edge_counts_by_type(edges: DataFrame) -> DataFrame:
    """Emitted rows and distinct ids per edge type.

    An edge id belongs to one file and one type, so each type is counted by itself and
    file by file: rows clustered by file need no shuffle.
    """
    def counted(edge_type: str) -> DataFrame:
        ids = edges.where(F.col("edge_type") == edge_type).groupBy("file_path", "edge_id").agg(F.count("*").alias("n"))
        return ids.agg(F.sum("n").alias("emitted"), F.count("*").alias("stored")).where("stored > 0").select(
            F.lit(edge_type).alias("edge_type"), "emitted", "stored")

    return reduce(DataFrame.unionByName, map(counted, graph.EDGE_TYPES))


def edge_layer_overlap(edges: DataFrame) -> DataFrame:
    """Edge ids emitted by several layers or with differing properties, and what a store keeps of them."""
    branch = F.map_contains_key("properties", F.lit("branch"))
    layer = (
        F.when(F.col("edge_type") != "CFG", F.lower("edge_type"))
        .when(branch, F.lit("cfg_branch")).otherwise(F.lit("cfg_sequence"))
    )
    variant = F.struct("layer", F.array_sort(F.map_entries("properties")))
    return (
        edges.withColumn("layer", layer)
        .groupBy("file_path", "edge_id")
        .agg(
            F.max("edge_type").alias("edge_type"),
            F.array_sort(F.collect_set("layer")).alias("layers"),
            F.count(F.lit(1)).alias("emitted"),
            F.count_distinct(variant).alias("variants"),
            F.max_by("properties", F.struct("emit_seq", "emit_sub")).alias("kept"),
        )
        .where(F.col("variants") > 1)
        .select("edge_id", "file_path", "edge_type", "layers", "emitted", "variants", "kept")
    )


# -- calls --------------------------------------------------------------------


def callee_frequency(calls: DataFrame) -> DataFrame:
    """Call sites and distinct files per callee name, most called first."""
    return (
        calls.groupBy("callee_name")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("file_path").cast("bigint").alias("files"))
        .orderBy(F.desc("calls"), F.asc("callee_name"))
    )


def approx_top_callees(calls: DataFrame, k: int = 20, tracked: int = 10000) -> DataFrame:
    """Top ``k`` callees from a mergeable frequent-items sketch.

    With ``tracked`` counters the sketch's count error stays near 3.5/tracked of
    all call sites, well inside 0.1%, and memory stays fixed however many distinct
    names the corpus has.
    """
    top = calls.agg(F.expr(f"approx_top_k(callee_name, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("callee_name"), F.col("t.count").cast("double").alias("estimate")
    )


# -- data flow ----------------------------------------------------------------


def unresolved_reads(parsed: DataFrame) -> DataFrame:
    """Name reads with no earlier definition in their file."""
    reads = graph.resolve_reads(graph.definitions_and_reads(parsed))
    return reads.where(F.col("def_seq").isNull()).select(
        "file_path", "seq", F.col("symbol").alias("name"), "line_number", "col_offset"
    )


def unused_definitions(parsed: DataFrame) -> DataFrame:
    """Definitions that no read resolves to.

    A read resolves to the latest earlier definition of its name, so a definition
    is used exactly when the next data-flow visit of the same name in the same
    file is a read: one ``lead`` over the (file, name) window, no join.
    """
    flow = graph.definitions_and_reads(parsed)
    w = Window.partitionBy("file_path", "symbol").orderBy("seq")
    return (
        flow.withColumn("next_role", F.lead("role").over(w))
        .where((F.col("role") == "def") & (F.col("next_role").isNull() | (F.col("next_role") != "read")))
        .select(
            "file_path", "seq", F.col("symbol").alias("name"), "line_number",
            F.when(F.col("ast_type") == "arg", F.lit("arg")).otherwise(F.lit("name")).alias("kind"),
        )
    )


# -- structure ----------------------------------------------------------------


def class_inventory(parsed: DataFrame) -> DataFrame:
    """Each class with its directly defined methods and its base count, in one aggregation."""
    v = visits(parsed)
    is_class = F.col("ast_type") == "ClassDef"
    under_class = F.col("parent_type") == "ClassDef"
    rows = v.where(is_class | under_class).withColumn(
        "class_seq", F.when(is_class, F.col("seq")).otherwise(F.col("parent_seq"))
    )
    # A row can be both a class and the child of a class; only its own class row matters here.
    own = is_class
    child = under_class & ~F.col("class_seq").eqNullSafe(F.col("seq"))
    agg = rows.groupBy("file_path", "class_seq").agg(
        F.max(F.when(own, F.col("name"))).alias("name"),
        F.max(F.when(own, F.col("line_number"))).alias("line_number"),
        F.max(F.when(own, 1)).alias("is_class"),
        F.sum(
            F.when(child & F.col("ast_type").isin(*graph.FUNCTION_TYPES) & (F.col("field") == "body"), 1).otherwise(0)
        ).cast("int").alias("methods"),
        F.sum(F.when(child & (F.col("field") == "bases"), 1).otherwise(0)).cast("int").alias("bases"),
    )
    return agg.where(F.col("is_class") == 1).select(
        "file_path", F.col("class_seq").alias("seq"), "name", "line_number", "methods", "bases"
    )


def module_imports(parsed: DataFrame) -> DataFrame:
    """One row per imported alias: module, imported name and 'as' name."""
    aliases = visits(parsed).where(
        (F.col("ast_type") == "alias") & F.col("parent_type").isin("Import", "ImportFrom")
    )
    from_import = F.col("parent_type") == "ImportFrom"
    return aliases.select(
        "file_path",
        F.col("seq").alias("alias_seq"),
        F.col("parent_line").alias("line_number"),
        F.when(from_import, F.col("module")).otherwise(F.col("name")).alias("module"),
        F.when(from_import, F.col("name")).alias("imported"),
        "as_name",
    )


def ast_depth(parsed: DataFrame) -> DataFrame:
    """Visits, maximum depth and the first visit at that depth, per file."""
    deepest = F.max(F.struct(F.col("depth"), (-F.col("seq")).alias("neg_seq")))
    return (
        visits(parsed)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("visits"), deepest.alias("d"))
        .select("file_path", "visits", F.col("d.depth").alias("max_depth"), (-F.col("d.neg_seq")).alias("deepest_seq"))
    )


def _functions(parsed: DataFrame) -> DataFrame:
    return visits(parsed).where(F.col("ast_type").isin(*graph.FUNCTION_TYPES)).select(
        "file_path", "seq", "name", "line_number", "func_seq"
    )


def enclosing_function(parsed: DataFrame) -> DataFrame:
    """Each named call site with its innermost enclosing function definition (or nulls)."""
    calls = visits(parsed).where(
        (F.col("ast_type") == "Call") & F.col("callee_name").isNotNull() & (F.col("callee_name") != "")
        & F.col("parent_seq").isNotNull()
    ).select("file_path", F.col("seq").alias("call_seq"), "callee_name", F.col("func_seq").alias("function_seq"))
    funcs = _functions(parsed).select(
        "file_path", F.col("seq").alias("function_seq"), F.col("name").alias("function_name")
    )
    return calls.join(funcs, ["file_path", "function_seq"], "left").select(
        "file_path", "call_seq", "callee_name", "function_seq", "function_name"
    )


def function_ancestry(functions: DataFrame) -> DataFrame:
    """Pairs (seq, ancestor_seq) of every function with itself and each enclosing function.

    Built by repeated joins over the function table only (far smaller than the
    syntax table).  ``jumps`` leads each function 1, 2, 4, ... levels up, so any
    nesting depth takes a logarithmic number of rounds; each is written out, so the
    plan stays flat.
    """
    pairs = functions.select("file_path", "seq", F.col("seq").alias("ancestor_seq"))
    jumps = functions.where(F.col("func_seq").isNotNull()).select("file_path", "seq", F.col("func_seq").alias("up"))
    while True:
        jumps = materialize(jumps, "ancestry-jumps")
        if jumps.isEmpty():
            return pairs
        above = pairs.select("file_path", F.col("seq").alias("up"), "ancestor_seq")
        farther = jumps.join(above, ["file_path", "up"]).select("file_path", "seq", "ancestor_seq")
        pairs = materialize(pairs.unionByName(farther), "ancestry")
        onward = jumps.select("file_path", F.col("seq").alias("up"), F.col("up").alias("next_up"))
        jumps = jumps.join(onward, ["file_path", "up"]).select("file_path", "seq", F.col("next_up").alias("up"))


def function_sizes(parsed: DataFrame) -> DataFrame:
    """Subtree size, last line, calls and distinct callees of every function definition.

    Each visit is charged to its innermost enclosing function (a function's own
    visit to itself), aggregated once, then rolled up along the function ancestry.
    """
    v = visits(parsed)
    is_func = F.col("ast_type").isin(*graph.FUNCTION_TYPES)
    owner = F.when(is_func, F.col("seq")).otherwise(F.col("func_seq"))
    # a nested function's own visit belongs to its own subtree, which rolls up to the parent
    direct = (
        v.withColumn("owner", owner)
        .where(F.col("owner").isNotNull())
        .groupBy("file_path", "owner")
        .agg(F.count(F.lit(1)).alias("n"), F.max("line_number").alias("max_line"))
    )
    funcs = materialize(_functions(parsed), "functions")
    ancestry = function_ancestry(funcs)
    rolled = (
        ancestry.join(direct.withColumnRenamed("owner", "seq"), ["file_path", "seq"])
        .groupBy("file_path", "ancestor_seq")
        .agg(F.sum("n").alias("visits"), F.max("max_line").alias("last_line"))
        .withColumnRenamed("ancestor_seq", "seq")
    )
    calls = (
        enclosing_function(parsed)
        .where(F.col("function_seq").isNotNull())
        .groupBy("file_path", F.col("function_seq").alias("seq"))
        .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("callee_name").alias("distinct_callees"))
    )
    return (
        funcs.join(rolled, ["file_path", "seq"], "left")
        .join(calls, ["file_path", "seq"], "left")
        .select(
            "file_path", "seq", "name", "line_number",
            F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
            F.col("last_line").cast("int").alias("last_line"),
            F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
            F.coalesce("distinct_callees", F.lit(0)).cast("bigint").alias("distinct_callees"),
        )
    )


# -- per-file graph algorithms -------------------------------------------------

_REACH_SCHEMA = "file_path string, node_id string, hops int"
_COMPONENT_SCHEMA = "file_path string, node_id string, component string, component_size bigint"


def _bfs(group: pd.DataFrame) -> pd.DataFrame:
    """Shortest hop counts from the file's start statement over its control-flow arcs."""
    path = group["file_path"].iloc[0]
    starts = group.loc[group["kind"] == "start", "source_node_id"].tolist()
    if not starts:
        return pd.DataFrame({"file_path": [], "node_id": [], "hops": []})
    arcs = group[group["kind"] == "arc"]
    succ: dict[str, list[str]] = {}
    for s, t in zip(arcs["source_node_id"], arcs["target_node_id"]):
        succ.setdefault(s, []).append(t)
    start = starts[0]
    hops = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        for w in succ.get(u, ()):
            if w not in hops:
                hops[w] = hops[u] + 1
                queue.append(w)
    return pd.DataFrame({"file_path": [path] * len(hops), "node_id": list(hops), "hops": list(hops.values())})


def cfg_reachability(parsed: DataFrame) -> DataFrame:
    """Statements reachable from each module's first statement, with fewest hops.

    Arcs are the sequence and branch edges by node id; each file's arcs are one
    group of a grouped-map pandas step running a breadth-first search.
    """
    arcs = graph.cfg_sequence_edges(parsed).select("file_path", "source_node_id", "target_node_id").unionByName(
        graph.cfg_branch_edges(parsed).select("file_path", "source_node_id", "target_node_id")
    ).withColumn("kind", F.lit("arc"))
    starts = graph.with_node_ids(visits(parsed)).where(
        (F.col("parent_seq") == 0) & (F.col("field") == "body") & (F.col("field_index") == 0)
    ).select(
        "file_path", F.col("node_id").alias("source_node_id"), F.lit(None).cast("string").alias("target_node_id"),
        F.lit("start").alias("kind"),
    )
    return arcs.unionByName(starts).groupBy("file_path").applyInPandas(_bfs, _REACH_SCHEMA)


def _components(group: pd.DataFrame) -> pd.DataFrame:
    """Union-find over one file's vertices and undirected arcs."""
    path = group["file_path"].iloc[0]
    parent: dict[bytes, bytes] = {}

    def find(x: bytes) -> bytes:
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for v in group["source_node_id"]:
        parent.setdefault(v, v)
    for v in group["target_node_id"].dropna():
        parent.setdefault(v, v)
    for s, t in zip(group["source_node_id"], group["target_node_id"]):
        if t is None or (isinstance(t, float) and pd.isna(t)):
            continue
        a, b = find(s), find(t)
        if a != b:
            if b < a:
                a, b = b, a
            parent[b] = a  # the smaller id stays the root, so roots are component minima
    roots = {v: find(v) for v in parent}
    sizes: dict[bytes, int] = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    nodes = sorted(roots)
    return pd.DataFrame({
        "file_path": [path] * len(nodes),
        "node_id": [v.hex() for v in nodes],
        "component": [roots[v].hex() for v in nodes],
        "component_size": [sizes[roots[v]] for v in nodes],
    })


def graph_components(parsed: DataFrame) -> DataFrame:
    """Weakly connected components of each file's stored graph (ids as vertices).

    Every node but a file's root is the target of an edge, so only roots are added to the
    edges' ends.  Ids travel as bytes, half as long as their text; repeated edges do no harm.
    """
    source, target = F.unhex("source_node_id").alias("source_node_id"), F.unhex("target_node_id").alias("target_node_id")
    roots = graph.with_node_ids(visits(parsed)).where("parent_seq is null").select(
        "file_path", F.unhex("node_id").alias("source_node_id"), F.lit(None).cast("binary").alias("target_node_id"))
    arcs = graph.graph_edges(parsed).select("file_path", source, target)
    return roots.unionByName(arcs).groupBy("file_path").applyInPandas(_components, _COMPONENT_SCHEMA)


# -- stored-graph lookups -----------------------------------------------------


def list_functions(stored_nodes: DataFrame, limit: int = 10) -> DataFrame:
    """FUNCTION nodes ordered by file, line, column and id; ``limit`` <= 0 keeps all."""
    ordered = stored_nodes.where(F.col("type") == "FUNCTION").select(
        "node_id", "name", "file_path", "line_number", "col_offset"
    ).orderBy("file_path", "line_number", "col_offset", "node_id")
    if limit > 0:
        ordered = ordered.limit(limit)
    return ordered.select("node_id", "name", "file_path", "line_number")


def match_edges(stored_nodes: DataFrame, stored_edges: DataFrame, edge_type: str = "CFG", limit: int = 20) -> DataFrame:
    """Stored edges of one type with both endpoint nodes, ordered by edge id.

    An edge and its ends belong to one file, so tables clustered by file are joined where they lie.
    """
    src = stored_nodes.select(
        "file_path", F.col("node_id").alias("source_node_id"), F.col("type").alias("source_type"),
        F.col("name").alias("source_name"), F.col("line_number").alias("source_line"),
    )
    dst = stored_nodes.select(
        "file_path", F.col("node_id").alias("target_node_id"), F.col("type").alias("target_type"),
        F.col("name").alias("target_name"), F.col("line_number").alias("target_line"),
    )
    matched = (
        stored_edges.where(F.col("edge_type") == edge_type)
        .join(src, ["file_path", "source_node_id"])
        .join(dst, ["file_path", "target_node_id"])
        .select(
            "edge_id", "source_node_id", "source_type", "source_name", "source_line",
            "target_node_id", "target_type", "target_name", "target_line", "properties",
        )
        .orderBy("edge_id")
    )
    return matched.limit(limit) if limit > 0 else matched


# -- files and repositories -----------------------------------------------------


def files_per_directory(discovered: DataFrame) -> DataFrame:
    """Kept paths per directory plus a total row (directory null), which is there even when no path is kept."""
    counts = discovered.groupBy(directory_of(F.col("file_path")).alias("directory")).agg(F.count("*").alias("files"))
    total = counts.agg(F.lit(None).cast("string").alias("directory"), F.coalesce(F.sum("files"), F.lit(0)).alias("files"))
    return counts.unionByName(total)


def error_type_summary(errors: DataFrame) -> DataFrame:
    """Failing files per error type with the smallest path as example."""
    return errors.groupBy("error_type").agg(
        F.count(F.lit(1)).alias("files"), F.min("file_path").alias("example_path")
    )


def hash_mismatch_files(scanned: DataFrame) -> DataFrame:
    """Readable files whose raw hash differs from their published hash."""
    profiled = scanned.where(F.col("content").isNotNull()).select(
        "file_path",
        raw_hash("content").alias("raw_hash"),
        catalog.profile_columns()[0],
        F.expr("contains(content, X'0D')").alias("has_cr"),
        (~F.is_valid_utf8(F.col("content").cast("string"))).alias("has_invalid_utf8"),
    )
    return profiled.where(F.col("raw_hash") != F.col("file_hash")).select(
        "file_path", "raw_hash", "file_hash", "has_cr", "has_invalid_utf8"
    )


def approx_loc_percentiles(scanned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of line counts (rank error about 1/accuracy)."""
    ps = [0.5, 0.9, 0.99]
    locs = scanned.select(catalog.profile_columns()[1]).where(F.col("loc").isNotNull())
    est = locs.agg(F.percentile_approx("loc", ps, accuracy).alias("q"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("loc"))).alias("r")
    ).select(F.col("r.p").cast("double").alias("p"), F.col("r.loc").cast("int").alias("loc"))


def repo_summary(listing: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per repository: listed, Python, ingested, parsed and failed files, lines and stored nodes.

    ``parsed`` carries each file's line count (``loc``) on its outcome row.
    """
    path = F.col("file_path")
    counts = listing.select(
        repo_of(path).alias("repo"),
        is_python_path(path).alias("py"),
        (is_python_path(path) & ingest_rule(path)).alias("ingest"),
    ).groupBy("repo").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("py").cast("int")).cast("bigint").alias("py_files"),
        F.sum(F.col("ingest").cast("int")).cast("bigint").alias("ingested"),
    )
    per_file = outcomes(parsed, facts=("loc",)).groupBy(repo_of(path).alias("repo")).agg(
        F.sum(F.when(F.col("status") == "SUCCESS", 1).otherwise(0)).cast("bigint").alias("parsed"),
        F.sum(F.when(F.col("status") == "FAILED", 1).otherwise(0)).cast("bigint").alias("failed"),
        F.sum(F.when(F.col("status") == "SUCCESS", F.col("loc")).otherwise(0)).cast("bigint").alias("loc"),
    )
    # an id belongs to one file: rows clustered by file are merged where they lie
    nodes = graph.graph_nodes(parsed).select("file_path", "node_id").distinct().groupBy(repo_of(path).alias("repo")).agg(
        F.count(F.lit(1)).alias("nodes")
    )
    return (
        counts.join(per_file, "repo", "left")
        .join(nodes, "repo", "left")
        .select(
            "repo", "files", "py_files", "ingested",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["parsed", "failed", "loc", "nodes"]],
        )
    )
