"""Full graph build: selected sources -> parse once -> every table of the graph.

The parse result is written once to the shared checkpoint folder; nodes, edges,
catalog, errors, change state and the per-file report are all derived from that
written table, so Python runs over each file exactly once per build.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from codeweave.functions.ids import node_id
from codeweave.functions.text import raw_hash
from codeweave.operators import catalog, graph, syntax
from codeweave.plans.stage import PARQUET, discard_bucketed, materialize, materialize_bucketed
from codeweave.session import scratch_dir

# Facts about each file computed JVM-side before the parse and returned on its outcome row.
FILE_FACTS = ("raw_hash", "file_hash", "loc", "modified_us")

# What a parse tells about visits that neither nodes nor edges are made of.
NOT_IN_GRAPH = ["depth", "as_name", "module", "func_seq"]

NODE_TABLE_COLUMNS = ["node_id", "type", "file_path", "ast_type", "name", "line_number", "col_offset"]
EDGE_TABLE_COLUMNS = ["edge_id", "source_node_id", "target_node_id", "edge_type", "properties", "file_path"]


def store_nodes(emitted_nodes: DataFrame, *order: str) -> DataFrame:
    """One row per node id from its last emitted visit (flattened properties, label as ``type``).

    An id is made of the columns that are kept, so rows are merged by these and only
    merged rows get an id.  Rows clustered by file need no shuffle.
    """
    parts = ["file_path", "ast_type", "line_number", "col_offset", "name"]
    last = F.max(F.struct(*order, "seq") if order else "seq").alias("last")
    return emitted_nodes.groupBy(*parts).agg(last).select(
        node_id(*parts).alias("node_id"), graph.node_label("ast_type").alias("type"), "file_path", "ast_type", "name",
        "line_number", "col_offset", *([F.col("last.*")] if order else [F.col("last").alias("seq")]),
    )


def store_edges(emitted_edges: DataFrame, *order: str) -> DataFrame:
    """One row per edge id from its last emission (its type and properties).

    An id is made of both ends and the type, so each type is merged by itself: rows
    clustered by file need no shuffle, and who asks for one type merges no other.
    """
    key = ["file_path", "edge_id", "source_node_id", "target_node_id"]
    at = [*order, "emit_seq", "emit_sub"]

    def merged(edge_type: str) -> DataFrame:
        emitted = emitted_edges.where(F.col("edge_type") == edge_type).groupBy(*key)
        if edge_type == "AST" and not order:  # these have no properties to choose from
            rows = emitted.agg(F.max("emit_seq").alias("emit_seq")).select(
                *key, graph.empty_properties().alias("properties"), "emit_seq", F.lit(0).alias("emit_sub"))
        else:
            rows = emitted.agg(F.max_by(F.struct("properties", *at), F.struct(*at)).alias("e")).select(*key, "e.*")
        return rows.select("edge_id", "source_node_id", "target_node_id", F.lit(edge_type).alias("edge_type"), "properties", "file_path", *at)

    return reduce(DataFrame.unionByName, map(merged, graph.EDGE_TYPES))


def parse_with_facts(
    sources: DataFrame, carry: tuple[str, ...] = (), partitions: int | None = None, emit_visits: bool = True
) -> DataFrame:
    """Parse sources; hashes, line count and time of each file come back on its outcome row."""
    text_hash, loc = catalog.profile_columns()
    facts = sources.select(
        "file_path", "content", *carry, raw_hash("content").alias("raw_hash"), text_hash, loc,
        F.unix_micros(F.date_trunc("second", F.col("last_modified"))).alias("modified_us"),
    )
    return syntax.parse_sources(facts, carry=carry, partitions=partitions, emit_visits=emit_visits, file_columns=FILE_FACTS)


def catalog_rows(outcomes: DataFrame, *carry: str) -> DataFrame:
    """Catalog rows of files that parsed, from the facts carried through the parse."""
    return outcomes.where(F.col("status") == "SUCCESS").select(
        "file_path", *carry, "file_hash", "loc",
        F.lit("SUCCESS").alias("parse_status"),
        F.timestamp_micros("modified_us").alias("last_modified"),
        F.lit(catalog.SCHEMA_VERSION).alias("schema_version"),
    )


@dataclass
class GraphBuild:
    """The graph of a set of source rows (file_path, content, last_modified, *carry).

    ``bucketed`` writes the parse as a table bucketed by file path, so that merging its
    nodes and edges needs no shuffle.
    """

    sources: DataFrame
    carry: tuple[str, ...] = ()
    bucketed: bool = True
    partitions: int | None = None
    parsed: DataFrame = field(init=False)

    def __post_init__(self) -> None:
        n = self.partitions or syntax.partitions_for(self.sources.count(), self.sources.sparkSession)
        parsed = parse_with_facts(self.sources, self.carry, n).drop(*NOT_IN_GRAPH)
        if not self.bucketed:
            self.parsed = materialize(parsed, "parsed")
        else:
            # parse partitions are hash partitions of file_path: keep that known to the planner,
            # so per-file merges and windows over a large build need no shuffle
            self.scratch = scratch_dir(self.sources.sparkSession, "parsed")
            self.parsed = materialize_bucketed(parsed, "parsed", n, target=self.scratch)

    def discard(self) -> None:
        """Remove the written parse once every table made of it is written."""
        if self.bucketed:
            discard_bucketed(self.sources.sparkSession, self.scratch)

    # emitted rows -----------------------------------------------------------
    def nodes(self) -> DataFrame:
        return graph.graph_nodes(self.parsed, *self.carry)

    def edges(self) -> DataFrame:
        return graph.graph_edges(self.parsed, *self.carry)

    def outcomes(self) -> DataFrame:
        return syntax.outcomes(self.parsed, *self.carry, facts=FILE_FACTS)

    # stored tables ----------------------------------------------------------
    def stored_nodes(self) -> DataFrame:
        return store_nodes(self.nodes(), *self.carry)

    def stored_edges(self) -> DataFrame:
        return store_edges(self.edges(), *self.carry)

    def catalog(self) -> DataFrame:
        return catalog_rows(self.outcomes(), *self.carry)

    def errors(self) -> DataFrame:
        return catalog.parse_errors(self.outcomes(), *self.carry)

    def state(self) -> DataFrame:
        return self.outcomes().where(F.col("status") == "SUCCESS").select("file_path", *self.carry, "raw_hash")

    def report(self) -> DataFrame:
        """One row per file: hashes, status, lines and emitted counts."""
        keys = ["file_path", *self.carry]
        node_counts = self.nodes().groupBy(*keys).agg(F.count(F.lit(1)).alias("nodes_emitted"))
        edge_counts = self.edges().groupBy(*keys).agg(F.count(F.lit(1)).alias("edges_emitted"))
        ok = F.col("status") == "SUCCESS"
        return (
            self.outcomes()
            .join(node_counts, keys, "left")
            .join(edge_counts, keys, "left")
            .select(
                *keys, "raw_hash", "status",
                F.when(ok, F.col("loc")).otherwise(F.lit(0)).cast("int").alias("loc"),
                F.when(ok, F.col("file_hash")).otherwise(F.lit("")).alias("file_hash"),
                F.coalesce("nodes_emitted", F.lit(0)).cast("bigint").alias("nodes_emitted"),
                F.coalesce("edges_emitted", F.lit(0)).cast("bigint").alias("edges_emitted"),
                F.when(ok, F.lit(None).cast("string")).otherwise(F.col("error_type")).alias("error_type"),
            )
        )

    def write(self, target: str | None = None) -> dict[str, str]:
        """Write nodes, edges, catalog, errors, change state and the report with its totals; return their paths."""
        spark = self.sources.sparkSession
        root = target or scratch_dir(spark, "graph")
        tables = {
            "nodes": self.stored_nodes(),
            "edges": self.stored_edges(),
            "files": self.catalog(),
            "errors": self.errors(),
            "file_state": self.state(),
            "report": self.report(),
        }
        # totals are counted while the report is written, not by reading it again
        counted = Observation()
        tables["report"] = tables["report"].observe(
            counted, F.count("*").alias("processed"), F.count_if(F.col("status") == "FAILED").alias("failed"),
            F.sum("nodes_emitted").alias("nodes_emitted"), F.sum("edges_emitted").alias("edges_emitted"))
        paths = {}
        for name, df in tables.items():
            path = f"{root}/{name}"
            df.write.mode("errorifexists").options(**PARQUET).parquet(path)
            paths[name] = path
        paths["totals"] = f"{root}/totals"
        schema = "processed bigint, failed bigint, nodes_emitted bigint, edges_emitted bigint"
        spark.createDataFrame([tuple(counted.get[c.split()[0]] for c in schema.split(", "))], schema).write.parquet(paths["totals"])
        return paths
