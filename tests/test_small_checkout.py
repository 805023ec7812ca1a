"""Jobs over a checkout of five small files, with every answer worked out by hand."""

import datetime
import hashlib
import tempfile

import pytest
from checkouts import sources_df

from codeweave import jobs

FILES = {
    "a/x.py": b"x = 1\nprint(x)\n",
    "a/bad.py": b"def (:\n",  # made up: does not parse
    "a/setup.py": b"skipped = 1\n",
    "a/notes.txt": b"no source\n",
    "b/crlf.py": b"y = 2\r\n",
}
NOTE = b"y = 2\r\n# note\r\n"


def md5(data):
    return hashlib.md5(data).hexdigest()


@pytest.fixture(scope="module")
def checkout(spark):
    root = tempfile.mkdtemp(prefix="small-")
    at = datetime.datetime(2024, 2, 1)
    sources_df(spark, FILES).write.parquet(f"{root}/source_files.parquet")
    spark.createDataFrame(
        [(1, 2, "a/x.py", False, None, at), (2, 2, "b/crlf.py", True, bytearray(NOTE), at)],
        "edit_id bigint, run_no int, file_path string, present boolean, content binary, last_modified timestamp",
    ).write.parquet(f"{root}/source_edits.parquet")
    return root


TYPES = {"VARIABLE": 4, "AST_MODULE": 2, "AST_ASSIGN": 2, "AST_STORE": 2, "AST_CONSTANT": 2,
         "EXPRESSION": 1, "AST_EXPR": 1, "AST_LOAD": 1}

ANSWERS = {
    "node_counts_by_type": set(TYPES.items()),
    "approx_distinct_nodes_by_type": {(t, float(n)) for t, n in TYPES.items()},
    "node_total": {(15, 16)},
    "edge_counts_by_type": {("AST", 14, 14), ("CALLS", 1, 1), ("CFG", 1, 1), ("DFG", 1, 1)},
    "callee_frequency": {("print", 1, 1)},
    "approx_top_callees": {("print", 1.0)},
    "error_type_summary": {("SyntaxError", 1, "a/bad.py")},
    "repo_summary": {("a", 4, 3, 2, 1, 1, 2, 10), ("b", 1, 1, 1, 1, 0, 1, 5)},
    "hash_mismatch_files": {("b/crlf.py", md5(b"y = 2\r\n"), md5(b"y = 2\n"), True, False)},
    "replay_diff": set(),
    "list_functions": set(),
    "changed_files": {("b/crlf.py", md5(NOTE), "modified"), ("a/bad.py", md5(FILES["a/bad.py"]), "new")},
    "vanished_files": {("a/x.py", 1, True)},
    "snapshot_diff": {
        ("a/x.py", 10, 0, md5(FILES["a/x.py"]), None, 2, None, 0, 10),
        ("b/crlf.py", 5, 5, md5(b"y = 2\n"), md5(b"y = 2\n# note\n"), 1, 2, 0, 0),
    },
}


@pytest.mark.parametrize("name", ANSWERS)
def test_answer(spark, checkout, name):
    rows = getattr(jobs, name)(spark, checkout).collect()
    assert {tuple(r) for r in rows} == ANSWERS[name] and len(rows) == len(ANSWERS[name])


def test_matched_edge_has_both_ends(spark, checkout):
    (edge,) = jobs.match_edges(spark, checkout).collect()
    assert (edge.source_type, edge.source_line, edge.target_type, edge.target_line) == ("AST_ASSIGN", 1, "AST_EXPR", 2)


def test_repeated_and_stale_ids(spark, checkout):
    (shared,) = jobs.id_collisions(spark, checkout).collect()
    assert tuple(shared)[2:] == ("Load", 2, 0)
    stale = jobs.stale_nodes(spark, checkout).collect()
    assert len(stale) == 10 and {tuple(r)[1:] for r in stale} == {("a/x.py", "file_vanished", 1)}


def test_catalog_record(spark, checkout):
    got = {(r.file_path, r.file_hash, r["loc"], r.parse_status) for r in jobs.file_metadata(spark, checkout).collect()}
    assert got == {("a/x.py", md5(FILES["a/x.py"]), 2, "SUCCESS"), ("b/crlf.py", md5(b"y = 2\n"), 1, "SUCCESS")}


def test_full_build_writes_its_totals(spark, checkout):
    target = tempfile.mkdtemp(prefix="build-") + "/graph"
    assert jobs.full_graph_build(spark, checkout, target=target).count() == 3
    assert tuple(spark.read.parquet(f"{target}/totals").first()) == (3, 1, 16, 17)
