"""Analysis queries against a brute-force walk written here with plain recursion over ``ast``."""

import ast
import hashlib
from collections import defaultdict, deque

import pytest
from checkouts import sources_df

from codeweave.operators import analysis, graph, syntax

FILES = {
    "pkg/a.py": (
        b"import os, sys as system\n"
        b"from ..util import helper as h, other\n"
        b"from . import *\n"
        b"@decorate(os.sep)\n"
        b"def outer(a, b=len([])):\n"
        b"    x = a + b\n"
        b"    def inner(c):\n"
        b"        return print(c, x)\n"
        b"    f = lambda q: q.strip()\n"
        b"    return inner(x)\n"
        b"class K(Base, metaclass=M):\n"
        b"    def m(self):\n"
        b"        class Inner:\n"
        b"            def deep(self):\n"
        b"                pass\n"
        b"        return self.m()\n"
        b"    async def n(self):\n"
        b"        await go()\n"
        b"    z = 1\n"
        b"if outer(1):\n"
        b"    y = 2\n"
        b"else:\n"
        b"    y = 3\n"
        b"while y:\n"
        b"    y -= 1\n"
        b"unused = [i for i in range(3)]\n"
    ),
    "pkg/b.py": b"x = undefined\nx = 1\ndef g(p, q):\n    return p\n",
    "pkg/empty.py": b"",
}


def sha16(text):
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def name_of(node):
    value = getattr(node, "name", getattr(node, "id", ""))
    return value.id if isinstance(value, ast.Name) else str(value)


def brute_walk(path, src):
    """Recursive pre-order visit in field order: one dict per visit."""
    rows = []

    def visit(node, parent, field, index):
        row = dict(
            seq=len(rows), parent=parent, field=field, index=index, node=node, type=type(node).__name__,
            line=getattr(node, "lineno", 0), col=getattr(node, "col_offset", 0), name=name_of(node),
        )
        row["id"] = sha16(f"{path}:{row['type']}:{row['line']}:{row['col']}:{row['name']}")
        rows.append(row)
        for fname, value in ast.iter_fields(node):
            if isinstance(value, list):
                for i, item in enumerate(value):
                    if isinstance(item, ast.AST):
                        visit(item, row["seq"], fname, i)
            elif isinstance(value, ast.AST):
                visit(value, row["seq"], fname, None)

    visit(ast.parse(src.decode()), None, None, None)
    return rows


@pytest.fixture(scope="module")
def parsed(spark):
    return syntax.parse_sources(sources_df(spark, FILES)).cache()


@pytest.fixture(scope="module")
def walks():
    return {p: brute_walk(p, s) for p, s in FILES.items()}


def test_syntax_rows(parsed, walks):
    got = {(r.file_path, r.seq): r for r in syntax.syntax_table(parsed).collect()}
    for path, rows in walks.items():
        for w in rows:
            r = got[(path, w["seq"])]
            assert (r.parent_seq, r.ast_type, r.name, r.line_number, r.col_offset, r.field, r.field_index) == (
                w["parent"], w["type"], w["name"], w["line"], w["col"], w["field"], w["index"]
            )
    assert len(got) == sum(len(r) for r in walks.values())


def ancestors(rows, seq):
    out = []
    p = rows[seq]["parent"]
    while p is not None:
        out.append(p)
        p = rows[p]["parent"]
    return out


FUNCS = ("FunctionDef", "AsyncFunctionDef")


def test_depth_imports_classes(parsed, walks):
    depth = {r.file_path: (r.visits, r.max_depth, r.deepest_seq) for r in analysis.ast_depth(parsed).collect()}
    for path, rows in walks.items():
        d = [len(ancestors(rows, w["seq"])) for w in rows]
        m = max(d)
        assert depth[path] == (len(rows), m, d.index(m))
    imports = sorted(tuple(r) for r in analysis.module_imports(parsed).collect())
    want = []
    for path, rows in walks.items():
        for w in rows:
            if w["type"] == "alias":
                stmt = rows[w["parent"]]["node"]
                if isinstance(stmt, ast.Import):
                    want.append((path, w["seq"], stmt.lineno, w["node"].name, None, w["node"].asname))
                else:
                    mod = "." * stmt.level + (stmt.module or "")
                    want.append((path, w["seq"], stmt.lineno, mod, w["node"].name, w["node"].asname))
    assert imports == sorted(want)
    classes = sorted(tuple(r) for r in analysis.class_inventory(parsed).collect())
    want = []
    for path, rows in walks.items():
        for w in rows:
            if w["type"] == "ClassDef":
                kids = [k for k in rows if k["parent"] == w["seq"]]
                methods = sum(1 for k in kids if k["type"] in FUNCS and k["field"] == "body")
                bases = sum(1 for k in kids if k["field"] == "bases")
                want.append((path, w["seq"], w["name"], w["line"], methods, bases))
    assert classes == sorted(want)


def test_enclosing_function_and_sizes(spark, walks):
    parsed = syntax.parse_sources(sources_df(spark, FILES))
    from codeweave.plans.stage import materialize

    parsed = materialize(parsed, "test-parse")
    got = sorted(tuple(r) for r in analysis.enclosing_function(parsed).collect())
    want = []
    per_func = defaultdict(list)
    for path, rows in walks.items():
        for w in rows:
            node = w["node"]
            if w["type"] == "Call" and isinstance(node.func, (ast.Name, ast.Attribute)):
                callee = node.func.id if isinstance(node.func, ast.Name) else node.func.attr
                f = next((a for a in ancestors(rows, w["seq"]) if rows[a]["type"] in FUNCS), None)
                want.append((path, w["seq"], callee, f, rows[f]["name"] if f is not None else None))
                if f is not None:
                    per_func[(path, f)].append(callee)
    assert got == sorted(want)
    sizes = {(r.file_path, r.seq): r for r in analysis.function_sizes(parsed).collect()}
    for path, rows in walks.items():
        for w in rows:
            if w["type"] not in FUNCS:
                continue
            sub = [x for x in rows if x["seq"] == w["seq"] or w["seq"] in ancestors(rows, x["seq"])]
            r = sizes[(path, w["seq"])]
            calls = per_func[(path, w["seq"])]
            assert (r.visits, r.last_line, r.calls, r.distinct_callees) == (
                len(sub), max(x["line"] for x in sub), len(calls), len(set(calls))
            ), (path, w["name"])


def test_reads_and_definitions(parsed, walks):
    unresolved = sorted((r.file_path, r.seq) for r in analysis.unresolved_reads(parsed).collect())
    unused = sorted((r.file_path, r.seq, r.kind) for r in analysis.unused_definitions(parsed).collect())
    want_unresolved, want_unused = [], []
    for path, rows in walks.items():
        latest, used = {}, set()
        defs = []
        for w in rows:
            node = w["node"]
            if isinstance(node, ast.arg):
                latest[node.arg] = w["seq"]
                defs.append((w["seq"], "arg"))
            elif isinstance(node, ast.Name) and isinstance(node.ctx, ast.Store):
                latest[node.id] = w["seq"]
                defs.append((w["seq"], "name"))
            elif isinstance(node, ast.Name) and isinstance(node.ctx, ast.Load):
                if node.id in latest:
                    used.add(latest[node.id])
                else:
                    want_unresolved.append((path, w["seq"]))
        want_unused += [(path, s, k) for s, k in defs if s not in used]
    assert unresolved == sorted(want_unresolved)
    assert unused == sorted(want_unused)


def test_reachability_and_components(spark, walks):
    from codeweave.plans.stage import materialize

    parsed = materialize(syntax.parse_sources(sources_df(spark, FILES)), "test-parse")
    reach = {(r.file_path, r.node_id): r.hops for r in analysis.cfg_reachability(parsed).collect()}
    comps = {(r.file_path, r.node_id): (r.component, r.component_size) for r in analysis.graph_components(parsed).collect()}
    edges = graph.graph_edges(parsed).collect()
    seq_edges = graph.cfg_sequence_edges(parsed).collect()
    branch_edges = graph.cfg_branch_edges(parsed).collect()
    for path, rows in walks.items():
        succ = defaultdict(list)
        for e in seq_edges + branch_edges:
            if e.file_path == path:
                succ[e.source_node_id].append(e.target_node_id)
        body = rows[0]["node"].body
        want = {}
        if body:
            start = next(w["id"] for w in rows if w["parent"] == 0 and w["field"] == "body" and w["index"] == 0)
            want = {start: 0}
            queue = deque([start])
            while queue:
                u = queue.popleft()
                for v in succ[u]:
                    if v not in want:
                        want[v] = want[u] + 1
                        queue.append(v)
        got = {n: h for (p, n), h in reach.items() if p == path}
        assert got == want, path
        # components: undirected reachability over ids, brute force
        adj = defaultdict(set)
        ids = {w["id"] for w in rows}
        for e in edges:
            if e.file_path == path:
                adj[e.source_node_id].add(e.target_node_id)
                adj[e.target_node_id].add(e.source_node_id)
        for v in ids:
            seen, stack = {v}, [v]
            while stack:
                u = stack.pop()
                for x in adj[u]:
                    if x not in seen:
                        seen.add(x)
                        stack.append(x)
            assert comps[(path, v)] == (min(seen), len(seen))


def test_function_sizes_at_any_nesting_depth(spark):
    depth = 80
    text = "".join(" " * i + f"def f{i}():\n" for i in range(depth)) + " " * depth + "pass\n"
    parsed = syntax.parse_sources(sources_df(spark, {"deep.py": text.encode()}))
    outer = analysis.function_sizes(parsed).where("name = 'f0'").first()
    tree = ast.parse(text)
    assert outer.visits == sum(1 for _ in ast.walk(tree)) - 1 and outer.last_line == depth + 1


def test_stored_node_counts_by_type(spark):
    parsed = syntax.parse_sources(sources_df(spark, {"a.py": b"x = 1\nprint(x)\n"}))
    counts = {tuple(r) for r in analysis.node_counts_by_type(graph.graph_nodes(parsed)).collect()}
    assert counts == {
        ("AST_MODULE", 1), ("AST_ASSIGN", 1), ("VARIABLE", 3), ("AST_CONSTANT", 1), ("AST_EXPR", 1), ("EXPRESSION", 1),
        ("AST_STORE", 1), ("AST_LOAD", 1)}
