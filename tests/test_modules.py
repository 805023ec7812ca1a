"""Imports, circles, impact, calls and copies across files, against plain-Python versions."""

import ast
from collections import defaultdict, deque

import pytest
from checkouts import sources_df

from codeweave.operators import analysis, catalog, copies, graph, modules, syntax

# A small made-up checkout of two repositories.
FILES = {
    "r/app/__init__.py": b"from . import core\nfrom .core import run, missing\n",
    "r/app/core.py": b"import os, app.util\nfrom app import util as u\nfrom .util import helper\ndef run():\n    return helper()\n",
    "r/app/util.py": b"from ..app.core import run\nfrom ... import nothing\ndef helper():\n    return helper()\n",
    "r/app/util/__init__.py": b"def helper(): return run() + other()\n",
    "r/app/leaf.py": b"import app.core\nimport app.core as again\nfrom app import *\n",
    "r/src/lib.py": b"import lib\nimport late\n",
    "r/src/late.py": b"import lib, App.core\n",
    "r/main.py": b"import lib, broken\nfrom app.leaf import x\nimport late\n",
    "r/broken.py": b"def (:\n",
    "s/main.py": b"import app, late\ndef run():\n    run()\n",
    "s/late.py": b"def other():\n    return run()\n",
    "s/unreadable.py": None,
}


def resolve(path, module, name):
    """The file an import statement names, by the rules of the module docstring."""
    repo, folders = path.split("/")[0], path.split("/")[:-1]
    dots = len(module) - len(module.lstrip("."))
    if dots:
        starts = ["/".join(folders[: len(folders) - dots + 1])] if dots <= len(folders) else []
    else:
        starts = [repo, f"{repo}/src"]
    for start in starts:
        base = "/".join([start, *[p for p in module.lstrip(".").split(".") if p]])
        for p in ([f"{base}/{name}"] if name and name != "*" else []) + [base]:
            for candidate in (f"{p}/__init__.py", f"{p}.py"):
                if candidate in FILES and candidate.startswith(repo + "/"):
                    return candidate
    return None


def expected_links():
    links = defaultdict(list)
    for path, content in FILES.items():
        try:
            tree = ast.parse(content or b"(")
        except SyntaxError:
            continue
        for node in ast.walk(tree):
            if isinstance(node, (ast.Import, ast.ImportFrom)):
                for a in node.names:
                    if isinstance(node, ast.Import):
                        target = resolve(path, a.name, None)
                    else:
                        target = resolve(path, "." * node.level + (node.module or ""), a.name)
                    if target and target != path:
                        links[path, target].append(node.lineno)
    return {(*k, len(v), min(v)) for k, v in links.items()}


@pytest.fixture(scope="module")
def sources(spark):
    return sources_df(spark, FILES)


@pytest.fixture(scope="module")
def parsed(sources):
    return syntax.parse_sources(sources).cache()


def distances(links, start):
    """Files that depend on ``start`` and how far away they are."""
    seen, queue = {start: 0}, deque([start])
    while queue:
        at = queue.popleft()
        for importer, target in links:
            if target == at and importer not in seen:
                seen[importer] = seen[at] + 1
                queue.append(importer)
    return {f: d for f, d in seen.items() if f != start}


def test_imports_resolve_inside_their_repository(sources, parsed):
    got = {tuple(r) for r in modules.import_graph(analysis.module_imports(parsed), sources).collect()}
    assert got == expected_links() and len(got) > 8


def test_cycles_and_impact_match_a_search_from_every_file(spark, sources, parsed):
    links = modules.import_graph(analysis.module_imports(parsed), sources)
    pairs = [(a, b) for a, b, _, _ in expected_links()]
    reach = {f: distances(pairs, f) for f in FILES}
    want = {(f, sum(b == f for _, b in pairs), len(d), max(d.values(), default=0)) for f, d in reach.items()}
    assert {tuple(r) for r in modules.change_impact(links, sources).collect()} == want
    groups = {f: sorted({f} | {g for g in reach[f] if f in reach[g]}) for f in FILES}
    cycles = {(f, g[0], len(g)) for f, g in groups.items() if len(g) > 1}
    assert {tuple(r) for r in modules.import_cycles(links).collect()} == cycles and cycles
    assert modules.import_cycles(links.limit(0)).count() == 0


def test_long_import_chain(spark):
    names = [f"r/m{i:02}.py" for i in range(12)]
    links = spark.createDataFrame(list(zip(names, names[1:])), "file_path string, target_path string")
    files = spark.createDataFrame([(n,) for n in names], "file_path string")
    got = {r.file_path: (r.importers, r.affected, r.max_steps) for r in modules.change_impact(links, files).collect()}
    assert got == {n: (min(i, 1), i, i) for i, n in enumerate(names)}


def test_calls_match_functions_of_other_files(parsed):
    definitions = [r for r in graph.graph_nodes(parsed).collect() if r.node_label == "FUNCTION"]
    want = set()
    for call in graph.call_edges(parsed).collect():
        repo = call.file_path.split("/")[0] + "/"
        hits = [d for d in definitions
                if d.name == call.callee_name and d.file_path != call.file_path and d.file_path.startswith(repo)]
        if hits:
            target = hits[0].node_id if len(hits) == 1 else None
            want.add((call.file_path, call.call_seq, call.callee_name, len(hits), len({d.file_path for d in hits}), target))
    assert {tuple(r) for r in modules.cross_file_calls(parsed).collect()} == want and want


def test_copies_ignore_layout_but_not_constants(spark):
    files = {  # made up: the same functions laid out differently, and near misses
        "a.py": b"def f(x):\n    'doc'\n    return x + 1  # note\n",
        "b.py": b"y = 0\n\ndef f( x ):\n        'doc'\n        return (x +\n 1)\r\n",
        "c.py": b"def f(x):\n    'doc'\n    return x + 1.0\ndef g():\n    def f(x):\n        'doc'\n        return x + 1\n",
        "d.py": b"def f(x):\n    'doc'\n    return x + True\ndef big(): return 0x" + b"f" * 5000 + b"\n",
        "bad.py": b"def f(:\n", "none.py": None, "e.py": b"async def f(x):\n    'doc'\n    return x + 1\n",
    }
    groups = defaultdict(list)
    for path, content in files.items():
        if content is None or path == "bad.py":
            continue
        nodes, stack = [], [ast.parse(content.replace(b"f" * 5000, b"f"))]
        while stack:
            nodes.append(stack.pop())
            stack.extend(reversed(list(ast.iter_child_nodes(nodes[-1]))))
        for seq, node in enumerate(nodes):
            if isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef)):
                groups[ast.dump(node)].append((path, seq, node.name, node.lineno))
    want = {(*d, len(g), *min(g)[:2]) for g in groups.values() if len(g) > 1 for d in g}
    assert {tuple(r) for r in copies.copied_functions(sources_df(spark, files)).collect()} == want and len(want) == 3


def test_overlapping_edges_keep_the_last_emission(spark):
    parsed = syntax.parse_sources(sources_df(spark, {"a.py": b"a.f().g().h()\n", "b.py": b"x = 1\nprint(x)\n"}))
    rows = analysis.edge_layer_overlap(graph.graph_edges(parsed)).collect()
    assert [(r.file_path, r.edge_type, r.layers, r.emitted, r.variants, r.kept) for r in rows] == [
        ("a.py", "CALLS", ["calls"], 2, 2, {"callee_name": "f"})
    ]


def test_error_positions_are_ranked(spark):
    files = {  # made up: files that fail at known places
        "a.py": b"x = 1\ny = 'a' 1\n", "b.py": b"def (:\n", "c.py": b"def (:\n", "d.py": "x = 'é' 1 2\n".encode(),
        "nul.py": b"a\0b", "none.py": None, "good.py": b"x = 1\n",
    }
    parsed = syntax.parse_sources(sources_df(spark, files), emit_visits=False)
    got = {r.file_path: (r.line_number, r.column_number, r["rank"]) for r in catalog.parse_error_lines(parsed).collect()}
    assert got == {"b.py": (1, 5, 1), "c.py": (1, 5, 1), "d.py": (1, 9, 3), "a.py": (2, 9, 4),
                   "nul.py": (None, None, None), "none.py": (None, None, None)}


def test_rounds_of_dependents_broadcast_nothing(spark):
    links = spark.createDataFrame([("r/a.py", "r/b.py"), ("r/b.py", "r/c.py")], "file_path string, target_path string")
    frontier = spark.createDataFrame([("r/a.py", 1, bytearray(b"1"))], "file_path string, bucket bigint, bits binary")
    passed = modules._passed_on(frontier, links)
    assert [tuple(r)[:2] for r in passed.collect()] == [("r/b.py", 1)]
    assert "Broadcast" not in passed._jdf.queryExecution().executedPlan().toString()
