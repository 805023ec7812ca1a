"""What queries write and shuffle beside their result, on a small made-up checkout."""

import tempfile

import pytest
from checkouts import sources_df

from codeweave import jobs
from codeweave.operators import analysis, graph, syntax
from codeweave.plans.stage import materialize_bucketed

FILES = {"r/a.py": b"def f(x):\n    y = x\n    return g(y)\nf(1)\n", "r/b.py": b"x = 1\nprint(x)\n", "s/c.py": b""}


@pytest.fixture(scope="module")
def parsed(spark):
    return materialize_bucketed(syntax.parse_sources(sources_df(spark, FILES), partitions=4), "parsed", 4)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_edges_are_counted_where_their_file_lies(parsed):
    assert shuffles(analysis.edge_counts_by_type(graph.graph_edges(parsed))) == 0


def test_components_shuffle_edges_once(parsed):
    assert shuffles(analysis.graph_components(parsed)) == 1


@pytest.mark.parametrize("job, kept, left_out", [
    ("enclosing_function", {"FunctionDef", "Call"}, "field"),
    ("function_sizes", None, "parent_name"),
    ("cfg_reachability", {"FunctionDef", "Assign", "Return", "Expr"}, "depth"),
    ("repo_summary", None, "parent_name"),
    ("graph_edges", None, "depth"),
])
def test_only_what_a_query_needs_is_written(spark, monkeypatch, job, kept, left_out):
    root, seen = tempfile.mkdtemp(prefix="checkout-"), []
    sources_df(spark, FILES).write.parquet(f"{root}/source_files.parquet")
    write = jobs.materialize_bucketed
    monkeypatch.setattr(jobs, "materialize_bucketed", lambda df, *rest: seen.append(write(df, *rest)) or seen[-1])
    getattr(jobs, job)(spark, root)
    assert left_out not in seen[0].columns
    assert kept is None or {row[0] for row in seen[0].select("ast_type").distinct().collect()} == kept
