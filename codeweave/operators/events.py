"""Event records: typed decoding with a fixed schema, validation rules and keyed merges.

Payloads are parsed once into a VARIANT (``try_parse_json``), then each field is
read only when its JSON type is the declared one: ``from_json`` would quietly
turn a number into text, which is exactly what the rules must reject.  Nothing
is ever inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODE_TOPIC = "node_events"
EDGE_TOPIC = "edge_events"
METADATA_TOPIC = "source_metadata_events"
ERROR_TOPIC = "parser_error_events"
TOPICS = [NODE_TOPIC, EDGE_TOPIC, METADATA_TOPIC, ERROR_TOPIC]

WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"  # e.g. 2024-01-01T00:00:07Z, always UTC

# Fields each topic requires (absent or JSON null is an error).
REQUIRED = {
    NODE_TOPIC: ["schema_version", "event_time", "node_id"],
    EDGE_TOPIC: ["schema_version", "event_time", "edge_id", "source_node_id", "target_node_id"],
    METADATA_TOPIC: ["schema_version", "event_time", "file_path"],
    ERROR_TOPIC: ["schema_version", "event_time", "file_path"],
}

# Known fields and their JSON types: 'string', 'integer' or 'object'.  Paths are
# relative to the payload; nested node properties are checked by their leaf name.
KNOWN_FIELDS = {
    NODE_TOPIC: [
        ("schema_version", "string"), ("event_time", "string"), ("node_id", "string"),
        ("node_label", "string"), ("properties", "object"),
        ("properties.file_path", "string"), ("properties.ast_type", "string"), ("properties.name", "string"),
        ("properties.line_number", "integer"), ("properties.col_offset", "integer"),
    ],
    EDGE_TOPIC: [
        ("schema_version", "string"), ("event_time", "string"), ("edge_id", "string"),
        ("source_node_id", "string"), ("target_node_id", "string"), ("edge_type", "string"),
        ("properties", "object"),
    ],
    METADATA_TOPIC: [
        ("schema_version", "string"), ("event_time", "string"), ("file_path", "string"),
        ("file_hash", "string"), ("loc", "integer"), ("parse_status", "string"), ("last_modified", "string"),
    ],
    ERROR_TOPIC: [
        ("schema_version", "string"), ("event_time", "string"), ("file_path", "string"),
        ("error_type", "string"), ("error_message", "string"), ("stack_trace", "string"),
    ],
}

_END_MARK = "end of payload"
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _sql_text(path: str) -> str:
    return (f"CASE WHEN ok AND json_type(payload, '$.{path}') = 'VARCHAR' "
            f"THEN json_extract_string(payload, '$.{path}') END")


def _sql_int(path: str) -> str:
    return (f"CASE WHEN ok AND json_type(payload, '$.{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(payload, '$.{path}') AS INTEGER) END")


def _sql_decoded(topic: str) -> str:
    """Records of one topic with ``payload`` null unless it is valid JSON and ``ok`` when it is an object."""
    return f"""(SELECT record_id, raw, payload, coalesce(json_type(payload) = 'OBJECT', false) AS ok
   FROM (SELECT record_id, payload AS raw, CASE WHEN json_valid(payload) THEN payload END AS payload
         FROM event_log WHERE topic = '{topic}'))"""


# Reference SQL (DuckDB, the log registered as view event_log): node records as typed columns.
DECODE_NODES_SQL = f"""
SELECT record_id,
  {_sql_text('schema_version')} AS schema_version, {_sql_text('event_time')} AS event_time,
  {_sql_text('node_id')} AS node_id, {_sql_text('node_label')} AS node_label,
  {_sql_text('properties.file_path')} AS file_path, {_sql_text('properties.ast_type')} AS ast_type,
  {_sql_text('properties.name')} AS name,
  {_sql_int('properties.line_number')} AS line_number, {_sql_int('properties.col_offset')} AS col_offset
FROM {_sql_decoded(NODE_TOPIC)}
"""

# Reference SQL (DuckDB): metadata records that are JSON objects, typed.
DECODE_METADATA_SQL = f"""
SELECT record_id, raw,
  {_sql_text('file_path')} AS file_path, {_sql_text('file_hash')} AS file_hash, {_sql_int('loc')} AS loc,
  {_sql_text('parse_status')} AS parse_status,
  try_strptime({_sql_text('last_modified')}, '%Y-%m-%dT%H:%M:%SZ') AS last_modified,
  try_strptime({_sql_text('event_time')}, '%Y-%m-%dT%H:%M:%SZ') AS event_time,
  {_sql_text('schema_version')} AS schema_version
FROM {_sql_decoded(METADATA_TOPIC)} WHERE ok
"""

# Reference SQL (DuckDB): error records that are JSON objects, typed.
DECODE_ERRORS_SQL = f"""
SELECT record_id, raw,
  {_sql_text('file_path')} AS file_path, {_sql_text('error_type')} AS error_type,
  {_sql_text('error_message')} AS error_message, {_sql_text('stack_trace')} AS stack_trace,
  try_strptime({_sql_text('event_time')}, '%Y-%m-%dT%H:%M:%SZ') AS event_time,
  {_sql_text('schema_version')} AS schema_version
FROM {_sql_decoded(ERROR_TOPIC)} WHERE ok
"""

# Reference SQL (DuckDB): edge records with all three ids, latest per edge id.
LATEST_EDGES_SQL = f"""
SELECT * FROM (
  SELECT record_id, {_sql_text('edge_id')} AS edge_id, {_sql_text('source_node_id')} AS source_node_id,
         {_sql_text('target_node_id')} AS target_node_id
  FROM {_sql_decoded(EDGE_TOPIC)})
WHERE edge_id IS NOT NULL AND source_node_id IS NOT NULL AND target_node_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY edge_id ORDER BY record_id DESC) = 1
"""

# Reference SQL (DuckDB): one stored node per id from its last arrival.
MERGE_NODES_SQL = f"""
SELECT node_id, node_label AS type, file_path, ast_type, name, line_number, col_offset, record_id
FROM ({DECODE_NODES_SQL}) WHERE node_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY record_id DESC) = 1
"""

# Reference SQL (DuckDB): stored nodes per type.
NODE_TYPE_COUNTS_SQL = f"SELECT type, count(*) AS count FROM ({MERGE_NODES_SQL}) GROUP BY type"

# Reference SQL (DuckDB): the file catalog, last arrival per path.
CATALOG_SQL = f"""
SELECT file_path, file_hash, loc, parse_status, last_modified, event_time, schema_version, record_id
FROM ({DECODE_METADATA_SQL}) WHERE file_path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY record_id DESC) = 1
"""


def with_payload(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``v``: the payload as a VARIANT when it is a JSON object, else null.

    The parse runs once per record: ``inline`` of a one-element array is a
    generator, which the optimizer does not fold into later projections, so the
    many field lookups below all read the same parsed value.  Only ``keep``
    (default: every column) and ``payload`` pass the generator, so the scan
    below reads no other column.
    """
    cols = list(keep) if keep is not None else list(log.columns)
    if "payload" not in cols:
        cols.append("payload")
    # The parser ignores text after the first value.  Inside an array, the mark that
    # follows the payload comes second only if the payload is exactly one value.
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(f',"{_END_MARK}"]')))
    is_object = F.col("payload").rlike("^[ \\t\\r\\n]*[{]")

    def row(frame: Column) -> Column:
        alone = F.try_variant_get(frame, "$[1]", "string") == _END_MARK
        return F.struct(*[F.col(c) for c in cols], F.when(is_object & alone, F.try_variant_get(frame, "$[0]", "variant")).alias("v"))
    return log.select(F.inline(F.transform(F.array(framed), row)))


def json_type(path: str, v: str = "v") -> Column:
    """Variant type name of a field: e.g. 'STRING', 'BIGINT', 'OBJECT<...>', 'VOID' for JSON null, null when absent."""
    return F.schema_of_variant(F.try_variant_get(F.col(v), f"$.{path}", "variant"))


def text(path: str, v: str = "v") -> Column:
    """A field's text when it is a JSON string, else null."""
    return F.when(json_type(path, v) == "STRING", F.try_variant_get(F.col(v), f"$.{path}", "string"))


def integer(path: str, v: str = "v") -> Column:
    """A field as an int when it is a JSON integer that fits, else null."""
    return F.when(json_type(path, v).isin(*_INTEGER_TYPES), F.try_variant_get(F.col(v), f"$.{path}", "int"))


def wire_time(c: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ssZ' text -> UTC timestamp; null when unparseable."""
    return F.try_to_timestamp(c, F.lit(WIRE_TIME_FORMAT))


def text_map(path: str, v: str = "v") -> Column:
    """A JSON object as map<string,string>; non-text values become their JSON text."""
    obj = F.try_variant_get(F.col(v), f"$.{path}", "variant")
    return F.when(
        json_type(path, v).startswith("OBJECT"),
        F.from_json(F.to_json(obj), "map<string,string>"),
    )


def topic(log: DataFrame, name: str) -> DataFrame:
    return log.where(F.col("topic") == name)


def decode_nodes(log: DataFrame) -> DataFrame:
    """Node records as typed columns; undecodable payloads give nulls."""
    return with_payload(topic(log, NODE_TOPIC), ["record_id"]).select(
        "record_id",
        text("schema_version").alias("schema_version"),
        text("event_time").alias("event_time"),
        text("node_id").alias("node_id"),
        text("node_label").alias("node_label"),
        text("properties.file_path").alias("file_path"),
        text("properties.ast_type").alias("ast_type"),
        text("properties.name").alias("name"),
        integer("properties.line_number").alias("line_number"),
        integer("properties.col_offset").alias("col_offset"),
    )


def decode_edges(log: DataFrame) -> DataFrame:
    """Edge records as typed columns (properties as a text map)."""
    return with_payload(topic(log, EDGE_TOPIC), ["record_id"]).select(
        "record_id",
        text("schema_version").alias("schema_version"),
        text("event_time").alias("event_time"),
        text("edge_id").alias("edge_id"),
        text("source_node_id").alias("source_node_id"),
        text("target_node_id").alias("target_node_id"),
        text("edge_type").alias("edge_type"),
        text_map("properties").alias("properties"),
        F.col("v").isNotNull().alias("decodable"),
    )


def decode_metadata(log: DataFrame) -> DataFrame:
    """Metadata records with times as UTC timestamps; only JSON objects."""
    return with_payload(topic(log, METADATA_TOPIC), ["record_id"]).where(F.col("v").isNotNull()).select(
        "record_id",
        text("file_path").alias("file_path"),
        text("file_hash").alias("file_hash"),
        integer("loc").alias("loc"),
        text("parse_status").alias("parse_status"),
        wire_time(text("last_modified")).alias("last_modified"),
        wire_time(text("event_time")).alias("event_time"),
        text("schema_version").alias("schema_version"),
    )


def decode_errors(log: DataFrame) -> DataFrame:
    """Parser error records; only JSON objects."""
    return with_payload(topic(log, ERROR_TOPIC), ["record_id"]).where(F.col("v").isNotNull()).select(
        "record_id",
        text("file_path").alias("file_path"),
        text("error_type").alias("error_type"),
        text("error_message").alias("error_message"),
        text("stack_trace").alias("stack_trace"),
        wire_time(text("event_time")).alias("event_time"),
        text("schema_version").alias("schema_version"),
    )


def _type_ok(kind: str, t: Column) -> Column:
    if kind == "string":
        return t == "STRING"
    if kind == "integer":
        return t.isin(*_INTEGER_TYPES)
    return t.startswith("OBJECT")


def _type_column(path: str) -> str:
    return "t_" + path.replace(".", "__")


def rejection_reasons(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every record with its sorted, distinct reasons; empty reasons mean valid.

    The JSON type of every known field is computed once per record in one
    projection; the per-topic rules then only compare those short type names.
    """
    paths = sorted({p for fields in KNOWN_FIELDS.values() for p, _ in fields} | {
        f for fields in REQUIRED.values() for f in fields
    })
    passthrough = [c for c in (keep if keep is not None else log.columns) if c not in ("record_id", "topic")]
    # generator barriers keep the optimizer from pasting the type lookups into every rule
    typed = with_payload(log, ["record_id", "topic", *passthrough]).select(F.inline(F.array(F.struct(
        "record_id", "topic", *passthrough,
        F.col("v").isNull().alias("bad_json"),
        *[json_type(p).alias(_type_column(p)) for p in paths],
    ))))
    by_topic = None
    for name in TOPICS:
        checks = []
        for field in REQUIRED[name]:
            t = F.col(_type_column(field))
            checks.append(F.when(t.isNull() | (t == "VOID"), F.lit(f"missing:{field}")))
        for path, kind in KNOWN_FIELDS[name]:
            t = F.col(_type_column(path))
            leaf = path.split(".")[-1]
            checks.append(F.when(t.isNotNull() & (t != "VOID") & ~_type_ok(kind, t), F.lit(f"bad_type:{leaf}")))
        cond = F.col("topic") == name
        arr = F.array_compact(F.array(*checks))
        by_topic = F.when(cond, arr) if by_topic is None else by_topic.when(cond, arr)
    by_topic = by_topic.otherwise(F.array().cast("array<string>"))
    reasons = F.when(F.col("bad_json"), F.array(F.lit("bad_json"))).otherwise(by_topic)
    checked = typed.select(F.inline(F.array(F.struct(
        "record_id", "topic", F.array_sort(F.array_distinct(reasons)).alias("reasons"), *passthrough
    ))))
    return checked.withColumn("valid", F.size("reasons") == 0)


def split_valid(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records as they came, rejected records with their reasons)."""
    checked = rejection_reasons(log)
    valid = checked.where("valid").select(*log.columns)
    rejected = checked.where(~F.col("valid")).select(*log.columns, "reasons")
    return valid, rejected


def quarantine(log: DataFrame) -> DataFrame:
    """(record_id, topic, valid, reasons) for every record."""
    return rejection_reasons(log, keep=[]).select("record_id", "topic", "valid", "reasons")


def encode_events(rows: DataFrame, event_time: str, fields: list[str] | None = None) -> DataFrame:
    """Serialise rows as event payloads: schema version and event time first, then ``fields``."""
    cols = fields or rows.columns
    return rows.select(
        *rows.columns,
        F.to_json(F.struct(
            F.lit("1.0").alias("schema_version"), F.lit(event_time).alias("event_time"), *cols
        )).alias("payload"),
    )


# -- keyed merges (last arrival wins) ----------------------------------------


def latest_by_key(rows: DataFrame, key: str, order: str = "record_id") -> DataFrame:
    """One row per ``key``: the row with the highest ``order``.  Partial aggregation
    collapses repeats on each task before the shuffle, so a hot key costs little."""
    others = [c for c in rows.columns if c != key]
    return (
        rows.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.col(order)).alias("r"))
        .select(key, "r.*")
    )


def merge_nodes(decoded_nodes: DataFrame) -> DataFrame:
    """Stored nodes: one per node_id from its last arrival, label as ``type``."""
    return latest_by_key(
        decoded_nodes.where(F.col("node_id").isNotNull()).select(
            "node_id", F.col("node_label").alias("type"), "file_path", "ast_type", "name",
            "line_number", "col_offset", "record_id",
        ),
        "node_id",
    )


def complete_edges(decoded_edges: DataFrame) -> DataFrame:
    """Edge records that carry all three ids."""
    return decoded_edges.where("edge_id is not null and source_node_id is not null and target_node_id is not null")


def merge_edges(decoded_edges: DataFrame) -> DataFrame:
    """Latest record per edge_id among records that carry all three ids."""
    return latest_by_key(
        complete_edges(decoded_edges).select(
            "edge_id", "source_node_id", "target_node_id", "edge_type",
            F.coalesce("properties", F.create_map().cast("map<string,string>")).alias("properties"),
            "record_id",
        ),
        "edge_id",
    )


CATALOG_COLUMNS = [
    "file_path", "file_hash", "loc", "parse_status", "last_modified", "event_time", "schema_version", "record_id",
]


def upsert_catalog(decoded_metadata: DataFrame) -> DataFrame:
    """The file catalog: one row per path from its last arrival, even when its event_time is older."""
    return latest_by_key(
        decoded_metadata.where(F.col("file_path").isNotNull()).select(*CATALOG_COLUMNS), "file_path"
    ).select(*CATALOG_COLUMNS)
