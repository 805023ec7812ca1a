"""Calls that parameters reach, against answers worked out by hand and a search over the graph's own tables."""

import ast
from collections import defaultdict

from checkouts import sources_df

from codeweave import jobs
from codeweave.operators import flows, graph, syntax
from codeweave.operators.flows import ASSIGNMENTS
from codeweave.sources import files


def calls(code):
    return {(name, parameters, steps) for _, name, parameters, steps in flows.parameter_calls(ast.parse(code))}


def test_values_move_through_every_kind_of_assignment():
    assert calls("def f(a, b):\n  run(a)\n  x = a + b\n  run2(x)") == {("run", 1, 1), ("run2", 2, 2)}
    assert calls("def f(a):\n  x: int = a\n  y = z = (x,)\n  g(k=[z])") == {("g", 1, 3)}
    assert calls("def f(a):\n  x = 0\n  x += a\n  g(x)") == {("g", 1, 2)}
    assert calls("def f(a):\n  for i, (j, *k) in a: g(k)") == {("g", 1, 2)}
    assert calls("def f(a):\n  with open(a) as h, h as (p, q): read(q)") == {("open", 1, 1), ("read", 1, 3)}
    assert calls("def f(a):\n  [0 for i in a if g(i)]\n  (n := a) and h(n)") == {("g", 1, 2), ("h", 1, 2)}
    assert calls("def f(a):\n  outer(inner(a).b(1))") == {("outer", 1, 1), ("inner", 1, 1)}


def test_what_does_not_carry_a_value():
    assert calls("def f(a):\n  a.run()\n  x = 1\n  g(x)") == set()
    assert calls("def f(a):\n  self.x = a\n  g(self.x)\n  box[a] = 1\n  g(box)") == set()
    assert calls("def f(a):\n  a = 1\n  g(a)") == set()
    assert calls("def f(a):\n  (lambda: 0)()(a)\n  fs[0](a)") == set()  # calls without a name
    # the target is visited first, so the read on the right is the target's own
    assert calls("def f(x):\n  x = x + 1\n  g(x)") == set()
    assert calls("") == set()


def test_circles_end_and_long_chains_are_followed():
    assert calls("def f(p):\n  for a in (b := a, p): g(b, a)") == {("g", 1, 2)}
    chain = "".join(f"  v{i + 1} = v{i} + p{i}\n" for i in range(2000))
    code = f"def f(v0, {', '.join(f'p{i}' for i in range(2000))}):\n{chain}  g(v2000)"
    assert calls(code) == {("g", 2001, 2)}


def search(visits, edges, named):
    """The same answer from syntax rows, data-flow edges and call edges of one file, parameter by parameter."""
    by_seq = {v.seq: v for v in visits}

    def above(seq):
        """``(ancestor's seq, field that leads down to the visit)``, inside out."""
        while by_seq[seq].parent_seq is not None:
            yield by_seq[seq].parent_seq, by_seq[seq].field
            seq = by_seq[seq].parent_seq

    received = defaultdict(set)  # assignment -> names in its target
    for v in visits:
        if v.ctx == "Store" and v.ast_type == "Name":
            for owner, field in above(v.seq):
                if field == ASSIGNMENTS.get(by_seq[owner].ast_type, (0, 0))[1]:
                    received[owner].add(v.seq)
    reads = defaultdict(set)
    for e in edges:
        reads[e.def_seq].add(e.use_seq)
    found = defaultdict(dict)
    for parameter in (v.seq for v in visits if v.ast_type == "arg"):
        seen, now, steps = {parameter}, {parameter}, 0
        while now:
            steps += 1
            following = set()
            for read in set().union(*[reads[d] for d in now]):
                for owner, field in above(read):
                    if owner in named and field in ("args", "keywords"):
                        found[owner].setdefault(parameter, steps)
                    if field == ASSIGNMENTS.get(by_seq[owner].ast_type, (0, 0))[0]:
                        following |= received[owner]
            now = following - seen
            seen |= now
    return {(seq, named[seq], len(by), min(by.values())) for seq, by in found.items()}


def test_flows_equal_a_search_over_the_graph_tables(spark, tables):
    sources = files.filter_ingest(files.scan_sources(files.read_table(spark, tables, "source_files")))
    sources = sources.where("length(content) < 50000")  # the plain search is slow on generated modules
    parsed = syntax.parse_sources(sources).cache()
    per_file = defaultdict(lambda: ([], [], {}))
    for v in syntax.visits(parsed).select("file_path", "seq", "parent_seq", "ast_type", "field", "ctx").collect():
        per_file[v.file_path][0].append(v)
    for e in graph.dfg_edges(parsed).select("file_path", "def_seq", "use_seq").collect():
        per_file[e.file_path][1].append(e)
    for c in graph.call_edges(parsed).select("file_path", "call_seq", "callee_name").collect():
        per_file[c.file_path][2][c.call_seq] = c.callee_name
    want = {(path, *row) for path, facts in per_file.items() for row in search(*facts)}
    got = flows.parameter_flows(sources).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0
    parsed.unpersist()


def test_only_calls_of_the_given_names(spark, tables):
    made_up = sources_df(spark, {"r/a.py": b"def f(a):\n  run(a)\n  Run(a)", "r/b.py": None, "r/c.py": b"def (", "r/d.py": b""})
    assert [r.callee_name for r in flows.parameter_flows(made_up, ["run"]).collect()] == ["run"]
    assert flows.parameter_flows(made_up, []).count() == 0
    assert jobs.parameter_flows(spark, tables, ["no such name"]).count() == 0
