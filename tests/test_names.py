"""Calls and base classes followed through definitions and imports, with answers worked out by hand."""

import pytest
from checkouts import sources_df

from codeweave.operators import graph, names, syntax

# Made up: re-exports, stars, modules as values, circles, shadowed names and two repositories.
FILES = {
    "r/pkg/__init__.py": b"from .base import Base as Public\nfrom . import base\nfrom .circle import ghost\n",
    "r/pkg/base.py": b"class Base: pass\nclass _Hidden: pass\ndef make(): return Base()\ndef make(): pass\n",
    "r/pkg/stars.py": b"from .base import *\nfrom . import *\nBase()\n_Hidden()\nmake()\nPublic()\n",
    "r/pkg/circle.py": b"from . import ghost\nghost()\n",
    "r/use.py": b"""import pkg, pkg.base, os
from pkg import Public, base as b, missing
import pkg.base as deep
Public()
b.make().other()
pkg.Public()
pkg.base.make()
deep.Base(), pkg.nothing(), os.path(), missing(), len()
Public.attribute()
def local(): local()
def pkg(): pass
""",
    "r/kinds.py": b"""from pkg import Public as A, base
import late
class A(A): pass
class B(A, base.Base[int], base.make, late.Child, metaclass=A):
    class Inner(B): pass
class C(Later, unknown.Name, object): pass
class Later: pass
def f():
    class Nested(Later): pass
""",
    "r/late.py": b"from kinds import Later as Parent\nclass Child(Parent): pass\nclass Parent: pass\n",
    "r/again.py": b"from back import X\nclass X(X): pass\n",
    "r/back.py": b"from again import X\n",
    "s/use.py": b"from pkg import Public\nPublic()\n",
    "s/broken.py": b"Public(\n",
    "s/unreadable.py": None,
}


@pytest.fixture(scope="module")
def checkout(spark):
    return sources_df(spark, FILES)


@pytest.fixture(scope="module")
def visited(checkout):
    """(path, seq): (name, line, node id) of every visit."""
    parsed = graph.graph_nodes(syntax.parse_sources(checkout)).collect()
    return {(r.file_path, r.seq): (r.name, r.line_number, r.node_id) for r in parsed}


def test_calls_reach_their_definitions(checkout, visited):
    rows = names.call_graph(checkout).collect()
    got = sorted((r.file_path, visited[r.file_path, r.call_seq][1], r.callee_name, r.target_path, visited[r.target_path, r.target_seq][1]) for r in rows)
    base = "r/pkg/base.py"
    assert got == sorted([
        (base, 3, "Base", base, 1),
        ("r/pkg/stars.py", 3, "Base", base, 1), ("r/pkg/stars.py", 5, "make", base, 4),  # 'Public' is only passed on by r/pkg
        ("r/use.py", 4, "Public", base, 1), ("r/use.py", 5, "make", base, 4), ("r/use.py", 8, "Base", base, 1),
        ("r/use.py", 10, "local", "r/use.py", 10),  # 'pkg' means the function that is defined last
    ])
    assert all(visited[r.target_path, r.target_seq][2] == r.target_node_id for r in rows)


def test_classes_extend_what_stands_before_them(checkout, visited):
    rows = names.inherits_edges(checkout).collect()
    got = sorted((r.file_path, visited[r.file_path, r.class_seq][0], r.position, r.target_path, visited[r.target_path, r.target_seq][0]) for r in rows)
    assert got == sorted([
        ("r/kinds.py", "A", 0, "r/pkg/base.py", "Base"), ("r/kinds.py", "B", 0, "r/kinds.py", "A"),
        ("r/kinds.py", "B", 1, "r/pkg/base.py", "Base"), ("r/kinds.py", "B", 3, "r/late.py", "Child"),
        ("r/kinds.py", "Inner", 0, "r/kinds.py", "B"), ("r/kinds.py", "Nested", 0, "r/kinds.py", "Later"),
        ("r/late.py", "Child", 0, "r/kinds.py", "Later"),
    ])
    for r in rows:
        assert (r.source_node_id, r.target_node_id) == (visited[r.file_path, r.class_seq][2], visited[r.target_path, r.target_seq][2])


def test_no_files(checkout):
    assert names.call_graph(checkout.limit(0)).count() == names.inherits_edges(checkout.limit(0)).count() == 0
