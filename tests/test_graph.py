"""Graph layers against hand-checked files: exact ids, counts and edges."""

import hashlib

from checkouts import sources_df
from pyspark.sql import functions as F

from codeweave.operators import graph, syntax
from codeweave.plans.build import GraphBuild, store_edges, store_nodes


def sha16(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def parse(spark, files):
    return syntax.parse_sources(sources_df(spark, files)).cache()


def test_one_file_ids(spark):
    p = parse(spark, {"a.py": b"x = 1\nprint(x)\n"})
    nodes = {r.seq: r for r in graph.graph_nodes(p).collect()}
    assert nodes[0].node_id == "857c5ead5d817580" and nodes[0].node_label == "AST_MODULE"
    assert nodes[2].node_id == "0002c3412f16f217" and nodes[2].name == "x"
    assert nodes[8].node_id == nodes[10].node_id == "9b4759ed039b0e59"
    assert nodes[9].node_id == sha16("a.py:Name:2:6:x")
    edges = graph.graph_edges(p).collect()
    kinds = sorted(e.edge_type for e in edges)
    assert kinds == ["AST"] * 10 + ["CALLS", "CFG", "DFG"]
    by_type = {e.edge_type: e for e in edges if e.edge_type != "AST"}
    assert by_type["CFG"].edge_id == "68705f974476dd39"
    assert by_type["CALLS"].edge_id == "949769f81cc74ce4" and by_type["CALLS"].properties == {"callee_name": "print"}
    assert by_type["DFG"].edge_id == "def8a3a84d4c30a3" and by_type["DFG"].properties == {"variable": "x"}


GOLDEN = [
    # source, emitted nodes, stored nodes, emitted AST edges, stored AST edges
    (b"", 1, 1, 0, 0),
    (b"x = 1\nx = x + 1\n", 13, 12, 12, 12),
    (b"def f(a):\n    pass\ndef g():\n    return a\n", 10, 9, 9, 9),
    (b"if a:\n    p\nelif b:\n    q\n    r\nelse:\n    s\n    t\nu\n", 25, 18, 24, 24),
    (b"for i in r:\n    break\n    i\nelse:\n    z\n", 13, 11, 12, 12),
    (b"try:\n    a\n    b\nexcept E:\n    c\n    d\nfinally:\n    e\n    f\n", 23, 17, 22, 22),
    (b"class C:\n    async def m(self):\n        async for i in self:\n            i\n", 13, 12, 12, 12),
    (b"[i for i in r if i]\n", 12, 10, 11, 11),
    (b"import os\nos.x\nn = 0\nn += 1\ndel n\nn\n", 23, 20, 22, 22),
    (b"a.b.c\n", 8, 5, 7, 6),
    (b"a.f().g().h()\n", 13, 6, 12, 7),
    (b"t[0]()\n", 8, 7, 7, 7),
]


def test_golden_counts(spark):
    files = {f"g{i}.py": src for i, (src, *_rest) in enumerate(GOLDEN)}
    p = parse(spark, files)
    nodes = graph.graph_nodes(p)
    emitted = dict(nodes.groupBy("file_path").count().collect())
    stored = dict(nodes.groupBy("file_path").agg(F.count_distinct("node_id")).collect())
    ast = graph.ast_edges(p)
    ast_emitted = dict(ast.groupBy("file_path").count().collect())
    ast_stored = dict(ast.groupBy("file_path").agg(F.count_distinct("edge_id")).collect())
    for i, (_src, n_e, n_s, a_e, a_s) in enumerate(GOLDEN):
        f = f"g{i}.py"
        assert (emitted[f], stored[f], ast_emitted.get(f, 0), ast_stored.get(f, 0)) == (n_e, n_s, a_e, a_s), f


def _cfg_lines(spark, src):
    p = parse(spark, {"c.py": src})
    nodes = {r.node_id: r.line_number for r in graph.graph_nodes(p).collect()}
    seq = sorted((nodes[r.source_node_id], nodes[r.target_node_id]) for r in graph.cfg_sequence_edges(p).collect())
    branch = sorted(
        (nodes[r.source_node_id], nodes[r.target_node_id], r.branch) for r in graph.cfg_branch_edges(p).collect()
    )
    return seq, branch


def test_control_flow_rules(spark):
    seq, branch = _cfg_lines(spark, b"if a:\n    p\nelif b:\n    q\n    r\nelse:\n    s\n    t\nu\n")
    assert seq == [(1, 9), (4, 5)]
    assert branch == [(1, 2, "True"), (1, 3, "False")]
    seq, branch = _cfg_lines(spark, b"for i in r:\n    break\n    i\nelse:\n    z\n")
    assert seq == [(2, 3)] and branch == [(1, 2, "True"), (1, 5, "False")]
    seq, branch = _cfg_lines(spark, b"try:\n    a\n    b\nexcept E:\n    c\n    d\nfinally:\n    e\n    f\n")
    assert seq == [(2, 3), (5, 6)] and branch == []


def _dfg(spark, src):
    p = parse(spark, {"d.py": src})
    nodes = {r.node_id: (r.line_number, r.col_offset) for r in graph.graph_nodes(p).collect()}
    return sorted((nodes[r.source_node_id], nodes[r.target_node_id]) for r in graph.dfg_edges(p).collect())


def test_data_flow_rules(spark):
    assert _dfg(spark, b"x = 1\nx = x + 1\n") == [((2, 0), (2, 4))]
    assert _dfg(spark, b"def f(a):\n    pass\ndef g():\n    return a\n") == [((1, 6), (4, 11))]
    assert _dfg(spark, b"[i for i in r if i]\n") == [((1, 7), (1, 17))]
    assert _dfg(spark, b"import os\nos.x\nn = 0\nn += 1\ndel n\nn\n") == [((4, 0), (6, 0))]


def test_calls_and_last_emission(spark):
    p = parse(spark, {"e.py": b"a.f().g().h()\n"})
    calls = graph.call_edges(p).collect()
    assert sorted(c.callee_name for c in calls) == ["f", "g", "h"]
    stored = store_edges(graph.graph_edges(p)).where("edge_type = 'CALLS'").collect()
    assert sorted(s.properties["callee_name"] for s in stored) == ["f", "h"]
    assert len(graph.call_edges(parse(spark, {"t.py": b"t[0]()\n"})).collect()) == 0
    assert store_nodes(graph.graph_nodes(p)).count() == 6


def test_failures_are_rows_not_errors(spark):
    p = parse(spark, {
        "bad.py": b"def (:\n",
        "bom.py": b"\xef\xbb\xbfx=1\n",
        "nul.py": b"x=1\x00\n",
        "gone.py": None,
        "ok.py": b"# \xff\n",
    })
    out = {r.file_path: r for r in syntax.outcomes(p).collect()}
    assert out["bad.py"].status == "FAILED" and out["bad.py"].error_message == "invalid syntax (bad.py, line 1)"
    assert out["bom.py"].status == "FAILED" and out["nul.py"].status == "FAILED"
    assert out["gone.py"].error_type == "OSError"
    assert out["ok.py"].status == "SUCCESS"
    assert syntax.visits(p).where("file_path <> 'ok.py'").count() == 0


def test_deep_expression_walks_without_recursion(spark):
    src = ("x = " + " + ".join(["a"] * 3000) + "\n").encode()
    p = parse(spark, {"deep.py": src})
    rows = syntax.visits(p).agg(F.count(F.lit(1)), F.max("depth")).first()
    assert rows[0] > 9000 and rows[1] > 3000


def test_build_catalog_equals_direct_profile(spark):
    from codeweave.operators import catalog

    src = sources_df(spark, {
        "crlf.py": b"a = 1\r\nb = 2\r\n", "bad.py": b"def (:\n", "utf.py": b"# \xff\nx = 1\n",
        "empty.py": b"", "gone.py": None,
    })
    build = GraphBuild(src)
    direct = catalog.file_metadata(src, syntax.outcomes(syntax.parse_sources(src, emit_visits=False)))
    assert sorted(build.catalog().collect()) == sorted(direct.select(*build.catalog().columns).collect())
    report = {r.file_path: r for r in build.report().collect()}
    assert report["bad.py"].loc == 0 and report["bad.py"].file_hash == "" and report["bad.py"].nodes_emitted == 0
    assert report["gone.py"].raw_hash == "" and report["gone.py"].error_type == "OSError"
    assert report["empty.py"].nodes_emitted == 1 and report["empty.py"].edges_emitted == 0
    assert report["crlf.py"].raw_hash != report["crlf.py"].file_hash


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_merging_a_build_moves_no_rows_between_tasks(spark):
    run = GraphBuild(sources_df(spark, {"a.py": b"x = 1\nif x:\n    print(x)\nelse:\n    y = x\n"}))
    assert _shuffles(run.stored_nodes()) == 0
    assert _shuffles(run.stored_edges()) == 0


def test_functions_are_picked_before_rows_are_moved(spark):
    p = syntax.parse_sources(sources_df(spark, {"a.py": b"def f():\n    pass\n"}))
    plan = store_nodes(graph.graph_nodes(p)).where("type = 'FUNCTION'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("FunctionDef,AsyncFunctionDef")


def test_large_checkouts_get_more_parse_tasks(spark):
    assert syntax.partitions_for(1, spark) == syntax.parse_partitions(spark)
    assert syntax.partitions_for(10**7, spark) == 39063


def test_joined_sources_are_parsed_in_as_many_tasks_as_asked_for(spark):
    sources = sources_df(spark, {f"r/m{i}.py": b"x = 1\n" for i in range(40)})
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    joined = sources.join(sources.select("file_path").hint("merge"), "file_path", "left_semi")
    tasks = syntax.parse_sources(joined, partitions=n).select(F.spark_partition_id()).distinct().collect()
    assert len(tasks) == n


def test_visits_can_be_limited_to_what_a_caller_needs(spark):
    sources = sources_df(spark, {f"g{i}.py": source for i, (source, *_rest) in enumerate(GOLDEN)})
    everything = syntax.parse_sources(sources)
    by_type = syntax.parse_sources(sources, types=("FunctionDef", "If"))
    by_field = syntax.parse_sources(sources, fields_of=("body", "orelse"))
    of_type, in_field = "kind = 'file' or ast_type in ('FunctionDef', 'If')", "kind = 'file' or field in ('body', 'orelse')"
    for some, condition in ((by_type, of_type), (by_field, in_field)):
        assert sorted(map(str, some.collect())) == sorted(map(str, everything.where(condition).collect()))
    names = syntax.parse_sources(sources, columns=("seq", "name")).where("kind = 'visit'")
    assert names.where("seq is null or name is null or ast_type is not null or depth is not null").isEmpty()
    assert names.count() == everything.where("kind = 'visit'").count()
