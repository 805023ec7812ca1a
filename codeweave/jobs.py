"""Ready-to-run jobs over a folder of input tables.

Every function here takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from that folder (``source_files``, ``source_edits``, ``manifest_lines``,
``event_log``) and returns the answer as a DataFrame.  Jobs that must write
(graph builds, manifests, streams) write to the folder ``target`` and return what
they report; without one they use a new folder under the session's checkpoint
folder.  Ingests and streams called again with the same target continue there.  The operators they compose live in
``codeweave.operators``, ``codeweave.plans`` and ``codeweave.streaming``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweave.operators import analysis, catalog, copies, events, flows, graph, logaudit, modules, names, syntax, usage
from codeweave.plans import build, compaction, delivery, history, incremental, past_graphs, publish, publish_changes, rebuild_check, replay, upgrades
from codeweave.plans import manifest_ingest as manifest_run
from codeweave.plans.stage import materialize, materialize_bucketed
from codeweave.plans.tables import StepTables
from codeweave.sources import eventlog, files, manifest
from codeweave.session import prepare, scratch_dir
from codeweave.streaming import catalog as stream_catalog
from codeweave.streaming import counts as stream_counts
from codeweave.streaming import graph_store as stream_graph
from codeweave.streaming import runner


def _source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return files.read_table(spark, tables_dir, "source_files")


def _corpus(spark: SparkSession, tables_dir: str, include_tests: bool = False) -> DataFrame:
    """Files a graph build parses: '.py' files kept by the ingest rules."""
    return files.filter_ingest(files.scan_sources(_source_files(spark, tables_dir)), include_tests)


def _parsed_once(spark: SparkSession, tables_dir: str, visits: str = "true", unused: list[str] = build.NOT_IN_GRAPH) -> DataFrame:
    """Parse of the build corpus, written once (bucketed by file) so several layers can share it.

    Only the ``visits`` that the caller needs are written, without the columns it leaves ``unused``.
    """
    sources = _corpus(spark, tables_dir)
    n = syntax.partitions_for(sources.count(), spark)
    return materialize_bucketed(syntax.parse_sources(sources, partitions=n).where(visits).drop(*unused), "parsed", n)


# What neither sizes nor callers of functions are made of.
_NOT_IN_FUNCTIONS = [
    "depth", "as_name", "module", "symbol", "ctx", "field", "field_index",
    "parent_type", "parent_name", "parent_line", "parent_col", "parent_field",
]


def _parsed(spark: SparkSession, tables_dir: str, **visits: tuple[str, ...]) -> DataFrame:
    """Parse of the build corpus for a query that reads it once, with the ``visits`` it needs (see ``parse_sources``)."""
    return syntax.parse_sources(_corpus(spark, tables_dir), **visits)


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each file of the build corpus parses; no syntax rows leave Python."""
    return syntax.outcomes(syntax.parse_sources(_corpus(spark, tables_dir), emit_visits=False))


# -- sources ------------------------------------------------------------------

def scan_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Python source file of the checkout with raw bytes and modification time."""
    return files.scan_sources(_source_files(spark, tables_dir))


def filter_ingest(spark: SparkSession, tables_dir: str, include_tests: bool = False) -> DataFrame:
    """Python files an ingest run parses."""
    return _corpus(spark, tables_dir, include_tests)


def limit_files(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` ingest files in path order, with their rank."""
    return files.limit_files(_corpus(spark, tables_dir), n)


def fingerprint_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-byte MD5 of every listed file."""
    return catalog.fingerprint_sources(_source_files(spark, tables_dir))


def profile_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published hash and line count of every listed file."""
    return catalog.profile_sources(_source_files(spark, tables_dir))


def hash_mismatch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose change-detection hash differs from their published hash."""
    return analysis.hash_mismatch_files(files.scan_sources(_source_files(spark, tables_dir)))


def approx_loc_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of file line counts."""
    return analysis.approx_loc_percentiles(files.scan_sources(_source_files(spark, tables_dir)))


def discover_and_write_manifest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Apply the discovery rules and save the manifest and, beside it, the number of files; returns the kept paths."""
    listing = _source_files(spark, tables_dir)
    root = target or scratch_dir(spark, "manifest")
    kept, count = manifest.discover_and_write(listing, f"{root}/manifest")
    spark.range(1).select(F.lit(count).alias("files")).write.parquet(f"{root}/report")
    return kept


def files_per_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovered Python files per directory, with a grand total row."""
    return analysis.files_per_directory(files.discover_files(_source_files(spark, tables_dir)))


# -- graph layers -------------------------------------------------------------

def syntax_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per syntax-tree visit of every parsable file, in visit order."""
    return syntax.syntax_table(_parsed(spark, tables_dir))


def graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node visit with label, name, position and stable id."""
    return graph.graph_nodes(_parsed(spark, tables_dir))


def ast_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent-to-child syntax edges."""
    return graph.ast_edges(_parsed(spark, tables_dir))


def cfg_sequence_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement-to-next-statement control-flow edges of body blocks."""
    return graph.cfg_sequence_edges(_parsed(spark, tables_dir, fields_of=("body",)))


def cfg_branch_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch edges of if/for/while statements."""
    return graph.cfg_branch_edges(_parsed(spark, tables_dir, fields_of=("body", "orelse")))


def dfg_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Definition-to-read data-flow edges, file-wide without scopes."""
    return graph.dfg_edges(_parsed(spark, tables_dir))


def call_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call edges from the syntactic parent of each named call site."""
    return graph.call_edges(_parsed(spark, tables_dir))


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four edge layers in one table, repeats kept."""
    return graph.graph_edges(_parsed_once(spark, tables_dir)).select(*graph.EDGE_COLUMNS)


# -- graph aggregates ---------------------------------------------------------

def node_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored nodes per type, most frequent first (the flagship question)."""
    return analysis.node_counts_by_type(graph.graph_nodes(_parsed(spark, tables_dir)))


def node_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored nodes and emitted node visits of the corpus."""
    return analysis.node_total(graph.graph_nodes(_parsed(spark, tables_dir)))


def id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node ids shared by several visits of one file."""
    return analysis.id_collisions(_parsed(spark, tables_dir))


def edge_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emitted and stored edges per edge type."""
    return analysis.edge_counts_by_type(graph.graph_edges(_parsed_once(spark, tables_dir)))


def approx_distinct_nodes_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of stored nodes per type."""
    return analysis.approx_distinct_nodes_by_type(graph.graph_nodes(_parsed(spark, tables_dir)))


def callee_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Called names ranked by call sites, with the files they appear in."""
    return analysis.callee_frequency(graph.call_edges(_parsed(spark, tables_dir)))


def approx_top_callees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most called names by a bounded-error sketch."""
    return analysis.approx_top_callees(graph.call_edges(_parsed(spark, tables_dir)))


def unresolved_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name reads without an earlier definition in their file."""
    return analysis.unresolved_reads(_parsed(spark, tables_dir))


def unused_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameters and assigned names that no later read uses."""
    return analysis.unused_definitions(_parsed(spark, tables_dir))


def class_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every class with its direct method and base counts."""
    return analysis.class_inventory(_parsed(spark, tables_dir))


def module_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported modules and names per file."""
    return analysis.module_imports(_parsed(spark, tables_dir))


def ast_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nesting depth of each file's syntax tree."""
    return analysis.ast_depth(_parsed(spark, tables_dir))


def enclosing_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each named call site with the function definition that contains it."""
    calls_and_functions = "ast_type in ('Call', 'FunctionDef', 'AsyncFunctionDef')"
    return analysis.enclosing_function(_parsed_once(spark, tables_dir, calls_and_functions, _NOT_IN_FUNCTIONS))


def function_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, span and calls of every function definition."""
    in_functions = "func_seq is not null or ast_type in ('FunctionDef', 'AsyncFunctionDef')"
    return analysis.function_sizes(_parsed_once(spark, tables_dir, in_functions, _NOT_IN_FUNCTIONS))


def cfg_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements reachable from each module's start along control flow, with distances."""
    return analysis.cfg_reachability(_parsed_once(spark, tables_dir, "field in ('body', 'orelse') and field_index is not null"))


def parameter_flows(spark: SparkSession, tables_dir: str, callee_names: list[str] | None = None) -> DataFrame:
    """Calls that the value of a function parameter can reach through assignments."""
    return flows.parameter_flows(_corpus(spark, tables_dir), callee_names)


def graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components of each file's stored graph."""
    return analysis.graph_components(_parsed_once(spark, tables_dir))


def list_functions(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Function nodes of the stored graph with their files."""
    functions = _parsed(spark, tables_dir, types=tuple(graph.FUNCTION_TYPES))
    stored = build.store_nodes(graph.graph_nodes(functions))
    return analysis.list_functions(stored, limit)


def match_edges(spark: SparkSession, tables_dir: str, edge_type: str = "CFG", limit: int = 20) -> DataFrame:
    """One-hop pattern over the stored graph: source node, edge, target node."""
    parsed = _parsed_once(spark, tables_dir)
    nodes = build.store_nodes(graph.graph_nodes(parsed))
    edges = build.store_edges(graph.graph_edges(parsed))
    if limit > 0:
        # both ends of every edge are stored, so the first edges make the first matches
        edges = materialize(edges.where(F.col("edge_type") == edge_type).orderBy("edge_id").limit(limit), "first-edges")
        nodes = nodes.join(F.broadcast(edges.select("file_path")), "file_path", "left_semi")
    return analysis.match_edges(nodes, edges, edge_type, limit)


def repo_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: files listed, ingested, parsed, failed, lines and stored nodes."""
    listing = _source_files(spark, tables_dir)
    sources = _corpus(spark, tables_dir)
    n = syntax.partitions_for(sources.count(), spark)
    needed = [
        "file_path", "kind", "seq", "ast_type", "name", "line_number", "col_offset", "status", "error_type", "error_message", "loc"]
    return analysis.repo_summary(listing, materialize_bucketed(build.parse_with_facts(sources, partitions=n).select(*needed), "parsed", n))


# -- packages: modules that import and call each other --------------------------

def _packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return files.filter_ingest(files.scan_sources(files.read_table(spark, tables_dir, "package_files")))


def import_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which file imports which other file of its repository."""
    sources = _packages(spark, tables_dir)
    return modules.import_graph(analysis.module_imports(syntax.parse_sources(sources)), sources)


def import_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that import each other in a circle."""
    return modules.import_cycles(import_graph(spark, tables_dir))


def change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many files a change to each file can break, and how far away."""
    links = materialize(import_graph(spark, tables_dir), "import-graph")
    return modules.change_impact(links, _packages(spark, tables_dir))


def cross_file_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls whose name is defined as a function in another file of the repository."""
    parsed = materialize(syntax.parse_sources(_packages(spark, tables_dir)), "parsed")
    return modules.cross_file_calls(parsed)


def copied_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Function definitions with an equal copy elsewhere, whatever their layout and comments."""
    return copies.copied_functions(_packages(spark, tables_dir))


def dead_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functions that nothing living in their repository uses."""
    return usage.dead_functions(_packages(spark, tables_dir))


def _classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return files.filter_ingest(files.scan_sources(files.read_table(spark, tables_dir, "class_files")))


def call_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each call with the function or class that it reaches, across files."""
    return names.call_graph(_classes(spark, tables_dir))


def inherits_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges from each class to the base classes that its repository defines."""
    return names.inherits_edges(_classes(spark, tables_dir))


def edge_layer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge ids of which a store keeps only one of several differing emissions."""
    parsed = materialize(syntax.parse_sources(_packages(spark, tables_dir)), "parsed")
    return analysis.edge_layer_overlap(graph.graph_edges(parsed))


# -- builds -------------------------------------------------------------------

def full_graph_build(
    spark: SparkSession, tables_dir: str, include_tests: bool = False, target: str | None = None
) -> DataFrame:
    """Build and write the whole graph from scratch, with a report per file and its totals; returns the report."""
    run = build.GraphBuild(_corpus(spark, tables_dir, include_tests))
    return spark.read.parquet(run.write(target)["report"])


def ingest(spark: SparkSession, tables_dir: str, target: str, first: int | None = None) -> DataFrame:
    """Bring the graph stored in ``target`` up to date with the checkout; returns a status per file.

    Files that an earlier call saved are skipped unless they changed.  ``first`` takes
    only that many files in path order, so a large checkout can be saved in portions.
    What a killed call left half written is ignored.
    """
    listing = _source_files(spark, tables_dir)
    store = incremental.IncrementalStore(spark, target)
    run_no = (store.latest() or 0) + 1
    if first is not None and first <= 0:
        listing = listing.limit(0)
    return incremental.run_once(
        store, listing, run_no, mode="replace", limit=max(first or 0, 0), complete_scan=first is None).report


def resumed_ingest(spark: SparkSession, tables_dir: str, stop_after: int = 40, target: str | None = None) -> DataFrame:
    """Ingest the first ``stop_after`` files, then resume in the same place; returns both calls' statuses."""
    root = target or scratch_dir(spark, "ingest")
    calls = [ingest(spark, tables_dir, root, first=stop_after), ingest(spark, tables_dir, root)]
    return calls[0].unionByName(calls[1]).select(F.col("run_no").alias("call_no"), "file_path", "status")


def file_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog records of files that parse."""
    parsed = build.parse_with_facts(_corpus(spark, tables_dir), emit_visits=False)
    return build.catalog_rows(syntax.outcomes(parsed, facts=build.FILE_FACTS))


def parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One error row per file that cannot be read or parsed."""
    return catalog.parse_errors(_outcomes(spark, tables_dir))


def parse_error_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing files with the position of their first syntax error, the earliest ranked first."""
    return catalog.parse_error_lines(syntax.parse_sources(_corpus(spark, tables_dir), emit_visits=False))


def error_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing files per error type with one example path."""
    return analysis.error_type_summary(catalog.parse_errors(_outcomes(spark, tables_dir)))


# -- event log ----------------------------------------------------------------

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return eventlog.read_event_log(spark, tables_dir)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.upsert_catalog(events.decode_metadata(_log(spark, tables_dir)))


def decode_node_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node records of the log as typed columns with a fixed schema."""
    return events.decode_nodes(_log(spark, tables_dir))


def peek_events(spark: SparkSession, tables_dir: str, topic: str = "node_events", n: int = 1) -> DataFrame:
    """The earliest records of one topic, left in place."""
    return eventlog.peek_events(_log(spark, tables_dir), topic, n)


def merge_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All node records folded into one stored row per node id, last arrival winning."""
    return events.merge_nodes(events.decode_nodes(_log(spark, tables_dir)))


def event_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Validity and rejection reasons of every record.

    Records are checked once.  Rejected ones are written with their reasons to a
    quarantine table, and only valid ones are merged into node, edge and catalog
    tables.
    """
    root = target or scratch_dir(spark, "quarantine")
    checked = materialize(events.rejection_reasons(_log(spark, tables_dir)), "checked", f"{root}/checked")
    checked.where(~F.col("valid")).write.parquet(f"{root}/rejected")
    nodes, edges, files_ = replay.stored_graph(checked.where("valid"))
    for name, df in [("nodes", nodes), ("edges", edges), ("files", files_)]:
        df.write.parquet(f"{root}/{name}")
    return checked.select("record_id", "topic", "valid", "reasons")


def compact_event_log(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the part of the log that a replay needs to rebuild the same tables."""
    return compaction.write_compacted(_log(spark, tables_dir), target or scratch_dir(spark, "compacted-log"))


def topic_volume_by_repo_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per topic, repository and day."""
    return logaudit.topic_volume_by_repo_day(_log(spark, tables_dir))


def late_metadata_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata records that arrive after a newer one for the same file."""
    return logaudit.late_metadata_arrivals(_log(spark, tables_dir))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once with identical text."""
    return logaudit.redelivered_records(_log(spark, tables_dir))


def file_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's distinct published hashes in order of first arrival."""
    return logaudit.file_revision_history(_log(spark, tables_dir))


def dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges whose endpoint nodes never arrive."""
    return logaudit.dangling_edges(_log(spark, tables_dir))


def repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carried by several records of a topic."""
    return logaudit.repeated_keys(_log(spark, tables_dir))


def approx_files_per_repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct files per repository in the log."""
    return logaudit.approx_files_per_repo(_log(spark, tables_dir))


def count_files_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries per parse status."""
    return logaudit.count_files_by_status(_catalog(spark, tables_dir))


def largest_files(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k catalog files with the most lines."""
    return logaudit.largest_files(_catalog(spark, tables_dir), k)


def find_files(spark: SparkSession, tables_dir: str, pattern: str | None = None, limit: int = 1) -> DataFrame:
    """Catalog entries whose path matches a pattern."""
    return logaudit.find_files(_catalog(spark, tables_dir), pattern, limit)


# -- incremental runs ---------------------------------------------------------

RUNS = 6


def _history(spark: SparkSession, tables_dir: str, runs: int = RUNS, visit_columns: tuple[str, ...] | None = None) -> history.ScanHistory:
    prepare(spark)
    return history.ScanHistory(
        files.read_table(spark, tables_dir, "source_files"), files.read_table(spark, tables_dir, "source_edits"), runs,
        visit_columns=visit_columns,
    )


def graph_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write every past state of the graph as one table; returns its ids with the runs that stored them."""
    scans = _history(spark, tables_dir)
    written = materialize(past_graphs.graph_history(scans), "graph-history", target and f"{target}/history")
    return written.select("kind", "id", "file_path", "properties", "from_run", "to_run")


def function_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functions that each later scan added, removed or really changed."""
    prepare(spark)
    listing, edits = (files.read_table(spark, tables_dir, name) for name in ("class_files", "class_edits"))
    return past_graphs.function_changes(listing, edits, RUNS)


def incremental_graph_update(
    spark: SparkSession, tables_dir: str, mode: str = "upsert", force: bool = False, dry_run: bool = False,
    limit: int = 0, include_tests: bool = False, target: str | None = None,
) -> DataFrame:
    """Run the ingest for scans 1..6 in order, merging each into the stored graph; returns per-run statuses.

    Runs that ``target`` already holds are not made again.
    """
    prepare(spark)
    listing = files.read_table(spark, tables_dir, "source_files")
    edits = files.read_table(spark, tables_dir, "source_edits")
    store = incremental.IncrementalStore(spark, target or scratch_dir(spark, "graph-store"))
    reports = []
    for run_no in range(1, RUNS + 1):
        scan = history.scan_for_run(listing, edits, run_no)
        result = incremental.run_once(store, scan, run_no, mode=mode, force=force, dry_run=dry_run, limit=limit,
                                      include_tests=include_tests)
        reports.append(materialize(result.report, "run-report") if dry_run else result.report)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select(F.col("run_no").cast("int"), "file_path", "status")


def reparse_after_upgrade(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Run the ingest for scans 1..6 with the parser version of each repository; returns what was parsed and why."""
    prepare(spark)
    listing, edits, served = (files.read_table(spark, tables_dir, name) for name in ("source_files", "source_edits", "parser_upgrades"))
    root = target or scratch_dir(spark, "upgraded-graph")
    store = incremental.IncrementalStore(spark, f"{root}/graph")
    reports = [
        materialize(upgrades.ingest_with_parser(store, history.scan_for_run(listing, edits, run_no), served, run_no), "run-report")
        for run_no in range(1, RUNS + 1)
    ]
    report = reduce(DataFrame.unionByName, reports)
    upgrades.parsed_per_cause(report).write.mode("append").parquet(f"{root}/causes")
    return report


def publish_changed_files(
    spark: SparkSession, tables_dir: str, force: bool = False, dry_run: bool = False,
    limit: int = 0, include_tests: bool = False, target: str | None = None,
) -> DataFrame:
    """Follow scans 1..6 and publish the valid records of new and changed files; returns all published records."""
    prepare(spark)
    listing = files.read_table(spark, tables_dir, "source_files")
    edits = files.read_table(spark, tables_dir, "source_edits")
    store = publish_changes.open_store(spark, target or scratch_dir(spark, "published-changes"))
    for run_no in range(1, RUNS + 1):
        scan = history.scan_for_run(listing, edits, run_no)
        publish_changes.publish_run(store, scan, run_no, force, dry_run, limit, include_tests)
    return publish_changes.published_records(store)


def checkout_to_stores(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish what scans 1..6 changed and stream each run's records into the stores; returns what each run left."""
    prepare(spark)
    listing = files.read_table(spark, tables_dir, "source_files")
    edits = files.read_table(spark, tables_dir, "source_edits")
    chain = delivery.Delivery(spark, target or scratch_dir(spark, "delivery"))
    for run_no in range(1, RUNS + 1):
        chain.run(history.scan_for_run(listing, edits, run_no), run_no)
    return chain.report()


def incremental_matches_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace-mode incremental node sets compared with a rebuild of every run's scan."""
    prepare(spark)
    listing = files.read_table(spark, tables_dir, "source_files")
    edits = files.read_table(spark, tables_dir, "source_edits")
    store = incremental.IncrementalStore(spark, scratch_dir(spark, "graph-store"))
    rebuilds = rebuild_check.Rebuilds(history.ScanHistory(listing, edits, RUNS))
    rows = []
    for run_no in range(1, RUNS + 1):
        incremental.run_once(store, history.scan_for_run(listing, edits, run_no), run_no, mode="replace")
        found = rebuild_check.compare_run(store, rebuilds, run_no).select(F.lit(run_no).alias("run_no"), "*")
        rows.append(materialize(found, "rebuild-check"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    cols = ["incremental_nodes", "rebuild_nodes", "only_incremental", "only_rebuild"]
    return out.select(
        F.col("run_no").cast("int"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    ).withColumn("same", (F.col("only_incremental") == 0) & (F.col("only_rebuild") == 0))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files processed, skipped and failed and rows emitted, per run."""
    return history.run_summary(_history(spark, tables_dir, visit_columns=history.COUNTED))


def advance_file_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change state after runs 1..6."""
    return history.advance_file_state(_history(spark, tables_dir))


def changed_files(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    """Files of the second scan that must be parsed again."""
    prepare(spark)
    hist = history.ScanHistory(
        files.read_table(spark, tables_dir, "source_files"), files.read_table(spark, tables_dir, "source_edits"), 2
    )
    return history.changed_files(hist, 2, force)


def vanished_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files ingested once but missing from the latest scan."""
    return history.vanished_files(_history(spark, tables_dir))


def stale_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids kept by upsert-mode updates that a rebuild would not have."""
    return history.stale_nodes(_history(spark, tables_dir, visit_columns=history.NODE_PARTS))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file change of graph, hash and lines between the first two scans."""
    return history.snapshot_diff(_history(spark, tables_dir, 2, history.NODE_PARTS), 1, 2)


# -- streams ------------------------------------------------------------------

def _stream(spark: SparkSession, tables_dir: str, purpose: str, tables: dict, step, target: str | None) -> StepTables:
    """Run ``step`` over the event log read as a stream until it is drained; return the sink.

    ``target`` holds tables and checkpoint: a second call reads only what came since.
    """
    prepare(spark)
    root = target or scratch_dir(spark, purpose)
    store = StepTables(spark, f"{root}/tables", tables)
    runner.run_merge_stream(runner.log_stream(spark, tables_dir), store, f"{root}/checkpoint", step)
    return store


def stream_metadata_catalog(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """File catalog kept current from the metadata topic read as a stream."""
    store = _stream(spark, tables_dir, "catalog-stream", stream_catalog.catalog_tables(), stream_catalog.upsert_step, target)
    return store.read("catalog")


def stream_catalog_changes(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Change feed of the file catalog: inserts and value changes."""
    store = _stream(spark, tables_dir, "change-stream", stream_catalog.CHANGE_TABLES, stream_catalog.changes_step, target)
    return stream_catalog.change_feed(store)


def stream_catalog_documents(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One document per file from the metadata topic read as a stream, keyed by path."""
    store = _stream(spark, tables_dir, "documents", stream_catalog.document_tables(), stream_catalog.documents_step, target)
    return store.read("documents").drop("record_id")


def stream_error_log(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Parser errors from the error topic with redeliveries removed."""
    store = _stream(spark, tables_dir, "error-stream", stream_catalog.ERROR_TABLES, stream_catalog.error_log_step, target)
    return stream_catalog.error_log(store)


def stream_failing_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Files whose most recent parse failed, from metadata and error topics together."""
    store = _stream(spark, tables_dir, "failing-stream", stream_catalog.FAILING_TABLES, stream_catalog.failing_step, target)
    return stream_catalog.failing_files(store)


def stream_graph_store(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stored edges after merging the node and edge topics as a stream."""
    prepare(spark)
    root = target or scratch_dir(spark, "graph-stream")
    return stream_graph.stored_edges(*stream_graph.run_graph_stream(runner.log_stream(spark, tables_dir), root))


def stream_pending_edges(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Edges that waited for their nodes, when they were admitted, and which still wait."""
    store = _stream(spark, tables_dir, "pending-stream", stream_graph.graph_tables(), stream_graph.sighting_step, target)
    return stream_graph.pending_report(store)


def stream_node_type_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stored-node counts per type maintained from the node topic."""
    store = _stream(spark, tables_dir, "node-stream", stream_graph.graph_tables(), stream_graph.node_step, target)
    return stream_graph.type_counts(store)


def stream_hourly_topic_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Records per topic and repository in hourly windows of broker time."""
    store = _stream(spark, tables_dir, "hourly-stream", stream_counts.HOURLY_TABLES, stream_counts.hourly_step, target)
    return store.read("hourly")


def stream_rejects(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rejected records per repository, topic and reason."""
    store = _stream(spark, tables_dir, "reject-stream", stream_counts.REJECT_TABLES, stream_counts.rejects_step, target)
    return store.read("totals")


# -- manifests, publishing, export and replay checks --------------------------

def manifest_ingest(spark: SparkSession, tables_dir: str, limit: int = 0) -> DataFrame:
    """Parse exactly the files the manifest lists, in manifest order."""
    prepare(spark)
    lines = files.read_table(spark, tables_dir, "manifest_lines")
    listing = files.read_table(spark, tables_dir, "source_files")
    report = manifest_run.manifest_ingest(lines, listing, limit, scratch_dir(spark, "manifest-graph"))
    return materialize(report, "manifest-report")


def publish_graph_events(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Records of the four topics for the checkout's parse, written one destination per topic with their counts."""
    run = build.GraphBuild(_corpus(spark, tables_dir))
    root = target or scratch_dir(spark, "published")
    records = publish.graph_events(run, publish.run_time())
    publish.publish(records, f"{root}/records", withheld=f"{root}/withheld").write.parquet(f"{root}/report")
    written = [spark.read.schema(publish.RECORD_SCHEMA).parquet(f"{root}/{part}") for part in ("records", "withheld")]
    return written[0].unionByName(written[1]).select("topic", "file_path", "record_key", "payload")


def export_graph(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the graph and export nodes, edges and catalog documents keyed by path."""
    run = build.GraphBuild(_corpus(spark, tables_dir))
    root = target or scratch_dir(spark, "export")
    return publish.export_graph(run.stored_nodes(), run.stored_edges(), run.catalog(), root)


def replay_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node and edge ids that differ between two builds of the same input (expected: none)."""
    return replay.replay_diff(_corpus(spark, tables_dir))


def replay_idempotency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tables after merging the whole log once and twice."""
    return replay.replay_idempotency(_log(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, keys and keys stored twice in the node, edge and catalog tables merged from the log."""
    nodes, edges, files_ = replay.stored_graph(_log(spark, tables_dir))
    return logaudit.stored_duplicate_keys(nodes, edges, files_)
