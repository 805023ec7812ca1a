"""Past graphs, changed functions and unused functions against plain-Python versions."""

import ast
import datetime
from collections import Counter

import pytest
from checkouts import sources_df

from codeweave.operators import usage

RUNS = 4
# A small made-up checkout and what later scans saw differently: (edit_id, run, path, content or None if gone).
FILES = {
    "r/a.py": b"def f(x):\n    return x\nclass A:\n    def m(self): return f(1)\n    def m(self): return 2\n",
    "r/b.py": b"def outer():\n    def inner(): return 1\n    return inner\n",
    "r/broken.py": b"def (:\n",
    "r/same.py": b"x = 1\n",
    "r/tests/t.py": b"def skipped(): pass\n",
    "r/unreadable.py": None,
}
EDITS = [
    (1, 2, "r/a.py", b"\n# moved\ndef f(x):\n    return x  # same\nclass A:\n    def m(self): return f(1)\n    def m(self): return 3\n"),
    (2, 2, "r/b.py", b"lost between two states of one scan = ("),
    (3, 2, "r/b.py", b"def outer():\n    def inner(): return 2\n    return inner\n"),
    (4, 3, "r/a.py", b"def f(x:\n"),
    (5, 3, "r/b.py", None),
    (6, 3, "r/broken.py", b"a.f().g().h()\ndef mended(): pass\n"),
    (7, 4, "r/a.py", FILES["r/a.py"]),
    (8, 4, "r/b.py", b"still ( broken"),
    (9, 4, "r/new.py", b"async def n(): pass\n"),
    (10, 3, "r/tests/t.py", None),
]


@pytest.fixture(scope="module")
def checkout(spark):
    day = datetime.datetime(2024, 1, 1)
    rows = [(i, run, path, text is not None, text and bytearray(text), day) for i, run, path, text in [*EDITS, EDITS[0]]]
    edits = spark.createDataFrame(
        rows, "edit_id long, run_no int, file_path string, present boolean, content binary, last_modified timestamp")
    return sources_df(spark, FILES), edits


def shown():
    """Per run the content by which each path is shown."""
    scan, good, runs = dict(FILES), {}, {}
    for run in range(1, RUNS + 1):
        for _, when, path, text in sorted(EDITS, key=lambda e: e[0]):
            if when == run:
                scan[path] = text
                if text is None:
                    del scan[path]
        for path, text in scan.items():
            try:
                ast.parse(text if text is not None else b"(")
                good[path] = text
            except SyntaxError:
                pass
        runs[run] = {path: good[path] for path in scan if path in good and "tests" not in path}
    return runs


def functions(text):
    """{(qualified name, occurrence): (line, code without layout)} by a recursive walk."""
    found, seen = {}, Counter()

    def visit(node, around):
        for child in ast.iter_child_nodes(node):
            inner = around
            if isinstance(child, (ast.FunctionDef, ast.AsyncFunctionDef, ast.ClassDef)):
                inner = (*around, child.name)
                if not isinstance(child, ast.ClassDef):
                    name = ".".join(inner)
                    seen[name] += 1
                    found[name, seen[name]] = child.lineno, ast.dump(child)
            visit(child, inner)
    visit(ast.parse(text), ())
    return found


# Made up: chains, circles and special names in two repositories.
USED = {
    "r/main.py": b"start()\nobject.attribute_call\nprint('only_in_text')\n",
    "r/lib.py": b"""def start(): return second
def second(x=third()): pass
def third(): pass
def circle_a(): circle_b()
def circle_b(): circle_a()
def alone(): alone()
def only_in_text(): pass
def written(): pass
written = 1
@decorate
def __special__(): from_special()
def decorate(f): pass
def from_special():
    def inner(): deep()
    return inner
def deep(): pass
class C:
    def attribute_call(self): pass
    def circle_a(self): pass
""",
    "s/lib.py": b"from r.lib import third\ndef third(): pass\nasync def start(): third()\n",
    "s/broken.py": b"start(\n",
    "s/unreadable.py": None,
}


def test_dead_functions_equal_a_search_by_definition(spark):
    definitions, reads = [], []
    for path, text in USED.items():
        try:
            tree = ast.parse(text or b"(")
        except SyntaxError:
            continue

        def visit(node, owner):
            if isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef)):
                owner = (path, node.name, node.lineno)
                definitions.append(owner)
            if isinstance(getattr(node, "ctx", None), ast.Load) and isinstance(node, (ast.Name, ast.Attribute)):
                reads.append((path[0], getattr(node, "id", None) or node.attr, owner))
            for child in ast.iter_child_nodes(node):
                visit(child, owner)
        visit(tree, None)
    alive = {d for d in definitions if d[1].startswith("__") and d[1].endswith("__")}
    while True:
        more = {d for d in definitions for repo, name, owner in reads
                if (repo, name) == (d[0][0], d[1]) and owner != d and (owner is None or owner in alive)} - alive
        if not more:
            break
        alive |= more
    mentions = Counter((repo, name) for repo, name, _ in reads)
    expected = {(*d, mentions[d[0][0], d[1]]) for d in definitions if d not in alive}
    got = usage.dead_functions(sources_df(spark, USED)).collect()
    assert {(r.file_path, r.name, r.line_number, r.mentions) for r in got} == expected and len(got) == len(expected)
    assert {d[1] for d in expected} == {"circle_a", "circle_b", "alone", "only_in_text", "written", "third", "start"}
    assert usage.dead_functions(sources_df(spark, USED).limit(0)).count() == 0
