"""Event decoding, validation rules and keyed merges on records built here (all made up for the tests)."""

import random

from pyspark.sql import functions as F

from codeweave.operators import events

NODE = ('{"schema_version": "1.0", "event_time": "2024-01-01T00:00:07Z", "node_id": "%s", "node_label": "VARIABLE", '
        '"properties": {"file_path": "a.py", "ast_type": "Name", "name": "x", "line_number": %s, "col_offset": 0}}')


def log(spark, rows):
    import datetime

    t0 = datetime.datetime(2024, 1, 1)
    data = [(i, topic, "r", t0 + datetime.timedelta(minutes=i), payload) for i, (topic, payload) in enumerate(rows)]
    return spark.createDataFrame(data, "record_id bigint, topic string, repo string, published_at timestamp, payload string")


def test_quarantine_reasons(spark):
    rows = [
        ("node_events", NODE % ("n1", 1)),
        ("node_events", '{"schema_version": "1.0", "event_time": "t"}'),
        ("node_events", NODE % ("n1", '"x"')),
        ("node_events", "{truncated"),
        ("node_events", ""),
        ("node_events", "[1, 2]"),
        ("source_metadata_events", '{"schema_version": "1.0", "event_time": "t", "file_path": "a", "loc": "x", '
                                   '"parser_host": "w1"}'),
        ("edge_events", '{"schema_version": "1.0", "event_time": "t", "edge_id": "e", "source_node_id": 5, '
                        '"target_node_id": null, "properties": {}}'),
    ]
    got = [r.reasons for r in events.quarantine(log(spark, rows)).orderBy("record_id").collect()]
    assert got == [
        [], ["missing:node_id"], ["bad_type:line_number"], ["bad_json"], ["bad_json"], ["bad_json"],
        ["bad_type:loc"], ["bad_type:source_node_id", "missing:target_node_id"],
    ]


def test_decode_is_strict_about_types(spark):
    rows = [("node_events", NODE % ("n1", 3)), ("node_events", NODE % ("n2", '"3"')),
            ("node_events", '{"node_id": 7, "node_label": "X"}'), ("node_events", "oops")]
    got = events.decode_nodes(log(spark, rows)).orderBy("record_id").collect()
    assert got[0].line_number == 3 and got[1].line_number is None
    assert got[2].node_id is None and got[2].node_label == "X"
    assert got[3].node_label is None and len(got) == 4


def test_merge_is_idempotent_and_order_free(spark):
    rows = [("node_events", NODE % (f"n{i % 5}", i)) for i in range(40)]
    base = log(spark, rows)
    once = sorted(events.merge_nodes(events.decode_nodes(base)).collect())
    shuffled = base.unionByName(base).collect()
    random.Random(7).shuffle(shuffled)
    twice = events.merge_nodes(events.decode_nodes(spark.createDataFrame(shuffled, base.schema))).collect()
    assert once == sorted(twice)
    assert [r.line_number for r in once] == [35, 36, 37, 38, 39]


def test_encode_then_decode_round_trip(spark):
    rows = spark.createDataFrame(
        [("n1", "VARIABLE", ("a.py", "Name", "x", 3, 4)), ("n2", "AST_LOAD", ("a.py", "Load", "", 0, 0))],
        "node_id string, node_label string, "
        "properties struct<file_path:string, ast_type:string, name:string, line_number:int, col_offset:int>",
    )
    encoded = events.encode_events(rows, "2024-01-01T00:00:07Z").select(
        F.lit(0).cast("bigint").alias("record_id"), F.lit("node_events").alias("topic"), F.lit("r").alias("repo"),
        F.current_timestamp().alias("published_at"), "payload",
    )
    back = events.decode_nodes(encoded).collect()
    assert sorted((r.node_id, r.node_label, r.file_path, r.name, r.line_number) for r in back) == [
        ("n1", "VARIABLE", "a.py", "x", 3), ("n2", "AST_LOAD", "a.py", "", 0)
    ]
    assert all(r.valid for r in events.quarantine(encoded).collect())


def test_split_valid(spark):
    rows = [("node_events", NODE % ("n1", 1)), ("node_events", "{bad"), ("node_events", NODE % ("n2", '"x"'))]
    valid, rejected = events.split_valid(log(spark, rows))
    assert [r.record_id for r in valid.collect()] == [0]
    assert sorted((r.record_id, tuple(r.reasons)) for r in rejected.collect()) == [
        (1, ("bad_json",)), (2, ("bad_type:line_number",))
    ]


def test_payload_must_be_one_object_with_utc_times(spark):
    good = NODE % ("n1", 1)
    rows = [("node_events", text) for text in (
        good, " " + good + " \n", good + " more", good + good, good + "}", good + ", " + good)]
    log_rows = log(spark, rows)
    reasons = [r.reasons for r in events.quarantine(log_rows).orderBy("record_id").collect()]
    assert reasons == [[], [], *[["bad_json"]] * 4]
    times = spark.createDataFrame([("2024-01-01T00:00:07Z",), ("2024-01-01T00:00:07+02",)], "t string")
    assert [r.t is None for r in times.select(events.wire_time(F.col("t")).alias("t")).collect()] == [False, True]
