"""Jobs over a short event log and listing made up for the test, with every answer worked out by hand."""

import datetime
import glob
import json
import tempfile

import pytest
from checkouts import sources_df

from codeweave import jobs
from codeweave.operators import events
from codeweave.sources.eventlog import EVENT_LOG_SCHEMA, read_event_log

AT = datetime.datetime(2024, 3, 1)


def edge(edge_id, source, target, **more):
    return "edge_events", {"edge_id": edge_id, "source_node_id": source, "target_node_id": target, **more}


def file(path, loc, status="SUCCESS"):
    return "source_metadata_events", {"file_path": path, "file_hash": f"{path}:{loc}", "loc": loc, "parse_status": status}


RECORDS = [  # record ids count from 1
    edge("ab", "a", "b", edge_type="AST", properties={"weight": 1}),
    ("node_events", {"node_id": "a", "node_label": "FUNCTION"}),
    ("node_events", {"node_id": "b", "node_label": "FUNCTION"}),
    edge("ax", "a", "x"),
    edge("xa", "x", "a", edge_type="CFG"),
    edge("xy", "x", "y"),
    edge("A", "A", "b"),  # ids are compared exactly
    edge("xa", "a", "a", edge_type="DFG", properties={"variable": "v"}),  # mends the earlier record
    edge("lost", None, "a"),
    file("r/b.py", 9), file("r/a.py", 9), file("r/long.py", 70), file("r/c.py", 3, "PARTIAL"),
    file("r/long.py", 7), file("r/A.py", None, None), file("s/b_py", 8),
]
# The listing: of ten paths five are discovered.
LISTING = ["r/b.py", "r/a.py", "r/sub/deep/x.py", "s/test_x.py", "s/a.py", "s/setup.py", "s/tests/t.py", "s/.git/h.py", "s/a.PY", "s/docs/d.py"]


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="small-log-")
    rows = [(i, topic, "r", AT, json.dumps(payload)) for i, (topic, payload) in enumerate(RECORDS, 1)]
    rows.append((99, "node_events", "r", AT, '{"node_id": "x"'))  # cut off, so 'x' never arrives
    spark.createDataFrame(rows[::-1], EVENT_LOG_SCHEMA).write.parquet(f"{root}/event_log.parquet")
    code = b"def two(): pass\nasync def one():\n  def inner(): pass\n"
    sources_df(spark, {path: code if path == "r/b.py" else b"" for path in LISTING}).write.parquet(f"{root}/source_files.parquet")
    return root


def rows(frame, *columns):
    return [tuple(row) for row in (frame.select(*columns) if columns else frame).collect()]


def test_latest_record_of_each_edge(spark, folder):
    merged = events.merge_edges(events.decode_edges(read_event_log(spark, folder)))
    assert sorted(rows(merged, "edge_id", "source_node_id", "target_node_id", "edge_type", "properties", "record_id")) == [
        ("A", "A", "b", None, {}, 7), ("ab", "a", "b", "AST", {"weight": "1"}, 1), ("ax", "a", "x", None, {}, 4),
        ("xa", "a", "a", "DFG", {"variable": "v"}, 8), ("xy", "x", "y", None, {}, 6),
    ]


def test_edges_without_their_nodes(spark, folder):
    assert sorted(rows(jobs.dangling_edges(spark, folder))) == [
        ("A", "A", "b", "source"), ("ax", "a", "x", "target"), ("xy", "x", "y", "both")]


def test_catalog_questions(spark, folder):
    assert sorted(rows(jobs.count_files_by_status(spark, folder)), key=str) == [("PARTIAL", 1), ("SUCCESS", 4), (None, 1)]
    assert sorted(rows(jobs.largest_files(spark, folder, 4))) == [
        (1, "r/a.py", 9), (2, "r/b.py", 9), (3, "s/b_py", 8), (4, "r/long.py", 7)]
    assert len(rows(jobs.largest_files(spark, folder, 50))) == 5  # one file has no line count


def test_files_by_pattern(spark, folder):
    def found(pattern, limit=0):
        return rows(jobs.find_files(spark, folder, pattern, limit), "file_path")

    assert found(r"/[ab]\.py$") == [("r/a.py",), ("r/b.py",)]
    assert found("b.py", 1) == [("r/b.py",)] and found("b.py") == [("r/b.py",), ("s/b_py",)]
    assert found("^a") == [] and len(found(None)) == 6
    assert rows(jobs.find_files(spark, folder, "long")) == [("r/long.py", "r/long.py:7", 7, "SUCCESS", None)]


def test_first_records_of_a_topic(spark, folder):
    assert rows(jobs.peek_events(spark, folder, "node_events", 2)) == [
        (i, AT, json.dumps(RECORDS[i - 1][1])) for i in (2, 3)]
    assert rows(jobs.peek_events(spark, folder, "parser_error_events")) == []


def test_manifest_and_directories(spark, folder):
    want = sorted(LISTING[:5])
    target = tempfile.mkdtemp(prefix="manifest-") + "/run"
    assert sorted(rows(jobs.discover_and_write_manifest(spark, folder, target))) == [(path,) for path in want]
    written = "".join(open(part).read() for part in sorted(glob.glob(f"{target}/manifest/part-*")))
    assert written.splitlines() == want and rows(spark.read.parquet(f"{target}/report")) == [(5,)]
    assert sorted(rows(jobs.files_per_directory(spark, folder)), key=str) == [
        ("r", 2), ("r/sub/deep", 1), ("s", 2), (None, 5)]


def test_functions_in_source_order(spark, folder):
    assert rows(jobs.list_functions(spark, folder), "name", "file_path", "line_number") == [
        ("two", "r/b.py", 1), ("one", "r/b.py", 2), ("inner", "r/b.py", 3)]
    assert rows(jobs.list_functions(spark, folder, 1), "name") == [("two",)]


def test_nothing_discovered_still_has_a_total(spark):
    root = tempfile.mkdtemp(prefix="small-log-")
    sources_df(spark, {"r/README.md": b""}).write.parquet(f"{root}/source_files.parquet")
    assert rows(jobs.files_per_directory(spark, root)) == [(None, 0)]
