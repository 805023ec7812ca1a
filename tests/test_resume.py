"""Jobs that continue in a folder the caller names, and logs and records cut to what is needed."""

import glob
import tempfile

from checkouts import sources_df
from pyspark.sql import functions as F

from codeweave import jobs
from codeweave.plans.build import GraphBuild
from codeweave.session import checkpoint_root
from codeweave.sources.eventlog import read_event_log


def _tables(spark, files):
    root = tempfile.mkdtemp(prefix="checkout-")
    sources_df(spark, files).write.parquet(f"{root}/source_files.parquet")
    return root


FILES = {f"r/m{i}.py": f"x{i} = {i}\nprint(x{i})\n".encode() for i in range(5)} | {"r/m1.py": b"def (:\n"}


def test_a_finished_run_leaves_no_parse_behind(spark):
    parses = f"{checkpoint_root(spark)}/codeweave/parsed-*"
    before = set(glob.glob(parses))
    report = jobs.ingest(spark, _tables(spark, FILES), tempfile.mkdtemp(prefix="graph-"))
    assert report.count() == len(FILES)
    assert set(glob.glob(parses)) == before


def test_ingest_resumes_whatever_was_saved_first(spark):
    tables = _tables(spark, FILES)
    for stop_after, saved in ((0, set()), (1, {"r/m0.py"}), (99, set(FILES) - {"r/m1.py"})):
        rows = jobs.resumed_ingest(spark, tables, stop_after).collect()
        assert {r.file_path for r in rows if r.call_no == 1 and r.status == "SUCCESS"} == saved
        assert len([r for r in rows if r.call_no == 1]) == min(stop_after, len(FILES))
        assert {r.file_path for r in rows if r.call_no == 2 and r.status == "SKIPPED"} == saved
        assert {r.file_path for r in rows if r.call_no == 2} == set(FILES)


def test_stream_continues_in_its_folder(spark, tables):
    root, target = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="stream-")
    log = read_event_log(spark, tables)
    middle = log.agg(F.percentile_approx("record_id", 0.5)).first()[0]
    log.where(F.col("record_id") <= middle).write.parquet(f"{root}/event_log.parquet")
    part = jobs.stream_catalog_documents(spark, root, target).count()
    log.where(F.col("record_id") > middle).write.mode("append").parquet(f"{root}/event_log.parquet")
    resumed = jobs.stream_catalog_documents(spark, root, target)
    whole = jobs.stream_catalog_documents(spark, tables)
    assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.collect()))
    assert 0 < part <= whole.count()
