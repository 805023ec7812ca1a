"""Parsing: source rows -> the flat syntax table.

This is the only place Python does per-file work: each file is decoded leniently,
handed to the standard ``ast`` parser and walked once, depth-first in pre-order,
with an explicit stack (no recursion limit on deep trees).  Every visit becomes one
row; every graph layer is then a DataFrame expression over these rows.

Each visit row carries its parent's key parts (type, name, position, field), so a
parent's node id is a column expression instead of a self-join.  Alongside the
visit rows the walk emits one ``file`` row per input file with the parse outcome,
so a single pass over the content feeds both the graph and the catalog.

The module imports only the standard library, numpy and pyarrow and is pickled by value,
so executors need not have this package installed.
"""

from __future__ import annotations

import ast
import gc
import sys
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARSE_FIELDS = [
    ("file_path", pa.string()),
    ("kind", pa.string()),  # 'visit' for a syntax-tree visit, 'file' for the per-file outcome
    ("seq", pa.int32()),
    ("parent_seq", pa.int32()),
    ("depth", pa.int32()),
    ("ast_type", pa.string()),
    ("name", pa.string()),
    ("line_number", pa.int32()),
    ("col_offset", pa.int32()),
    ("field", pa.string()),
    ("field_index", pa.int32()),
    ("parent_type", pa.string()),
    ("parent_name", pa.string()),
    ("parent_line", pa.int32()),
    ("parent_col", pa.int32()),
    ("parent_field", pa.string()),
    ("ctx", pa.string()),
    ("symbol", pa.string()),
    ("callee_name", pa.string()),
    ("as_name", pa.string()),
    ("module", pa.string()),
    ("func_seq", pa.int32()),
    ("status", pa.string()),
    ("error_type", pa.string()),
    ("error_message", pa.string()),
    ("error_line", pa.int32()),  # position of a syntax error, both from 1
    ("error_column", pa.int32()),
]

_SPARK_TYPES = {pa.string(): "string", pa.int32(): "int", pa.int64(): "bigint"}

PARSE_DDL = ", ".join(f"{n} {_SPARK_TYPES[t]}" for n, t in PARSE_FIELDS)

# Visits are flushed in Arrow batches of at most this many rows, so one huge file
# never materialises its whole syntax table in a Python list.
BATCH_ROWS = 16384

VISIT_FIELDS = 20  # columns from ``seq`` to ``func_seq``, which ``walk`` fills

# Files per parse task at most: a task's rows are sorted and merged by later steps, which must fit its memory.
MOST_FILES_PER_TASK = 256
MOST_PARTITIONS = 50_000

UNREADABLE_MESSAGE = "file content could not be read"

_FUNCTION_TYPES = (ast.FunctionDef, ast.AsyncFunctionDef)


def decode_source(content: bytes) -> str:
    """Lenient UTF-8 (invalid sequences -> U+FFFD, BOM kept) with universal newlines."""
    return content.decode("utf-8", "replace").replace("\r\n", "\n").replace("\r", "\n")


def node_name(node: ast.AST) -> str:
    """The node's ``name`` attribute, else its ``id``, else ''; None becomes 'None'.

    A type alias's name is itself a ``Name`` node; its identifier is used.
    """
    if hasattr(node, "name"):
        value = node.name
    else:
        value = getattr(node, "id", "")
    if isinstance(value, ast.Name):
        return value.id
    return str(value)


class _Rows:
    """Visit and outcome rows on their way out, as Arrow record batches (transposed once per batch).

    What all visits of a file share is kept once per file and spread over its rows in Arrow.
    """

    def __init__(self, extra_names, extra_types, columns=None):
        self.filled = [columns is None or n in columns for n, _ in PARSE_FIELDS[2:2 + VISIT_FIELDS]]
        names = [n for n, _ in PARSE_FIELDS] + list(extra_names)
        self.types = [t for _, t in PARSE_FIELDS] + list(extra_types)
        self.schema = pa.schema(list(zip(names, self.types)))
        self.visits, self.shared, self.lengths = [], [], []
        self.files = []

    def close_file(self, path, extra):
        """The visits added since the last call belong to ``path`` and carry ``extra``."""
        added = len(self.visits) - sum(self.lengths)
        if added:
            self.shared.append((path, *extra))
            self.lengths.append(added)

    def batches(self):
        """Everything collected so far; visits must have been closed."""
        if self.visits:
            n = len(self.visits)
            owner = pa.array(np.repeat(np.arange(len(self.lengths)), self.lengths))
            walked = self.types[2:2 + VISIT_FIELDS]
            columns = [pa.array(column, type=t) if filled else pa.nulls(n, t)
                       for column, t, filled in zip(zip(*self.visits), walked, self.filled)]
            paths, *extra = zip(*self.shared)
            found = [pa.array(paths, type=pa.string()).take(owner), pa.repeat("visit", n), *columns]
            found += [pa.nulls(n, t) for t in self.types[len(found):len(PARSE_FIELDS)]]
            found += [pa.array(column, type=t).take(owner) for column, t in zip(extra, self.types[len(PARSE_FIELDS):])]
            found += [pa.nulls(n, t) for t in self.types[len(found):]]
            yield pa.RecordBatch.from_arrays(found, schema=self.schema)
        if self.files:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type=t) for column, t in zip(zip(*self.files), self.types)], schema=self.schema)
        self.visits, self.shared, self.lengths, self.files = [], [], [], []


def _type_info(t):
    """Per-class facts the walk needs, computed once per AST class."""
    fields = t._fields
    attrs = getattr(t, "_attributes", ())
    if "name" in fields:
        name_attr = "name"
    elif "id" in fields:
        name_attr = "id"
    else:
        name_attr = None
    return (
        t.__name__,
        fields,
        name_attr,
        "lineno" in attrs,
        "col_offset" in attrs,
        "ctx" in fields,
        issubclass(t, _FUNCTION_TYPES),
    )


def walk(tree: ast.AST, types=None, fields_of=None):
    """Yield one tuple per visit of ``tree`` in pre-order, children in field order.

    Tuple layout follows PARSE_FIELDS from ``seq`` to ``func_seq``.  With ``types`` or
    ``fields_of`` only visits of these node types, or in these fields of their parent,
    are yielded; the others are counted in ``seq`` all the same.
    """
    AST = ast.AST
    Name = ast.Name
    arg_type = ast.arg
    Call = ast.Call
    alias_type = ast.alias
    ImportFrom = ast.ImportFrom
    Attribute = ast.Attribute
    info_cache = {}
    no_parent = (None, None, None, None)
    # stack entries: node, parent_seq, depth, field, field_index, parent key, parent field,
    # innermost enclosing function seq, module text of an ImportFrom parent
    stack = [(tree, None, 0, None, None, no_parent, None, None, None)]
    pop = stack.pop
    extend = stack.extend
    seq = 0
    while stack:
        node, parent_seq, depth, field, index, pkey, pfield, func_seq, module = pop()
        t = node.__class__
        info = info_cache.get(t)
        if info is None:
            info = info_cache[t] = (*_type_info(t), types is None or t.__name__ in types)
        ast_type, fields, name_attr, has_line, has_col, has_ctx, is_func, of_type = info
        wanted = of_type and (fields_of is None or field in fields_of)
        if not wanted and not fields:
            seq += 1
            continue
        if name_attr is None:
            name = ""
        else:
            value = getattr(node, name_attr, "")
            name = value.id if value.__class__ is Name else str(value)
        line = (node.lineno or 0) if has_line else 0
        col = (node.col_offset or 0) if has_col else 0
        if wanted:
            ctx_name = node.ctx.__class__.__name__ if has_ctx and node.ctx is not None else None
            symbol = callee = as_name = None
            if t is Name:
                symbol = node.id
            elif t is arg_type:
                symbol = node.arg
            elif t is Call:
                func = node.func
                if func.__class__ is Name:
                    callee = func.id
                elif func.__class__ is Attribute:
                    callee = func.attr
            elif t is alias_type:
                as_name = node.asname
            yield (
                seq, parent_seq, depth, ast_type, name, line, col, field, index,
                pkey[0], pkey[1], pkey[2], pkey[3], pfield,
                ctx_name, symbol, callee, as_name, module, func_seq,
            )
        seq += 1
        if not fields:  # operators and contexts, a third of all visits
            continue
        my_key = (ast_type, name, line, col)
        my_seq = seq - 1
        child_func = my_seq if is_func else func_seq
        child_module = "." * (node.level or 0) + (node.module or "") if t is ImportFrom else None
        depth1 = depth + 1
        children = []
        add = children.append
        for fname in fields:
            value = getattr(node, fname, None)
            if value.__class__ is list:
                i = 0
                for item in value:
                    if isinstance(item, AST):
                        add((item, my_seq, depth1, fname, i, my_key, field, child_func, child_module))
                    i += 1
            elif isinstance(value, AST):
                add((value, my_seq, depth1, fname, None, my_key, field, child_func, child_module))
        children.reverse()
        extend(children)


def parse_batches(batches, carry_names=(), carry_types=(), emit_visits=True, file_names=(), file_types=(),
                  types=None, fields_of=None, columns=None):
    """mapInArrow body: (file_path, content, *carry, *file columns) batches -> visit and file rows.

    ``carry`` columns are copied onto every output row; ``file`` columns only onto
    the file's outcome row (visits get nulls there, which cost nothing in Parquet).
    """
    out = _Rows(tuple(carry_names) + tuple(file_names), tuple(carry_types) + tuple(file_types), columns)
    none_visit = (None,) * VISIT_FIELDS
    # Syntax trees hold no reference cycles: looking for some would take a quarter of the parse.
    collecting = gc.isenabled()
    gc.disable()
    try:
        for batch in batches:
            data = batch.to_pydict()
            carried = [data[c] for c in carry_names]
            file_values = [data[c] for c in file_names]
            for i, (path, content) in enumerate(zip(data["file_path"], data["content"])):
                extra = tuple(c[i] for c in carried)
                status, error_type, error_message, tree = "SUCCESS", None, None, None
                position = (None, None)
                if content is None:
                    status, error_type, error_message = "FAILED", "OSError", UNREADABLE_MESSAGE
                else:
                    try:
                        tree = ast.parse(decode_source(content), filename=path)
                    except Exception as exc:  # any parser failure is recorded, never raised
                        status, error_type, error_message = "FAILED", type(exc).__name__, str(exc)
                        position = (getattr(exc, "lineno", None), getattr(exc, "offset", None))
                if tree is not None and emit_visits:
                    visits = walk(tree, types, fields_of)
                    while True:
                        out.visits.extend(islice(visits, BATCH_ROWS - len(out.visits)))
                        out.close_file(path, extra)
                        if len(out.visits) < BATCH_ROWS:
                            break
                        yield from out.batches()
                facts = tuple(c[i] for c in file_values)
                out.files.append((path, "file", *none_visit, status, error_type, error_message, *position, *extra, *facts))
                if len(out.files) >= BATCH_ROWS:
                    yield from out.batches()
            gc.collect()  # failed parses leave tracebacks
        yield from out.batches()
    finally:
        if collecting:
            gc.enable()


cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_FOR_SPARK = {"string": pa.string(), "int": pa.int32(), "integer": pa.int32(), "bigint": pa.int64()}


def parse_partitions(spark) -> int:
    """Tasks the parse is spread over: ``codeweave.parse.partitions``, else four per core."""
    return int(spark.conf.get("codeweave.parse.partitions", str(spark.sparkContext.defaultParallelism * 4)))


def partitions_for(files: int, spark) -> int:
    """Tasks for parsing many files: ``parse_partitions``, and more where a task would get too many files."""
    return max(parse_partitions(spark), min(-(-files // MOST_FILES_PER_TASK), MOST_PARTITIONS))


def parse_sources(
    sources: DataFrame,
    carry: tuple[str, ...] = (),
    partitions: int | None = None,
    emit_visits: bool = True,
    file_columns: tuple[str, ...] = (),
    types: tuple[str, ...] | None = None,
    fields_of: tuple[str, ...] | None = None,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Parse every row of ``sources`` (file_path, content, *carry, *file_columns) into visit and file rows.

    The input is hash-partitioned by path into a fixed number of partitions first: the parse is CPU-bound and its output dwarfs its input,
    so spreading files evenly over tasks matters more than the small shuffle of
    raw bytes.  Only the needed columns enter Python.  ``file_columns`` (facts
    computed JVM-side, such as hashes) come back on each file's outcome row, so
    nothing downstream has to read the content again.

    Most of a parse is handing visits over to Spark.  Who needs only visits of some node
    ``types``, or in some fields of their parent (``fields_of``), gets no others, and visit
    ``columns`` that nobody asks for stay null.  ``seq`` counts all visits in any case.
    """
    spark = sources.sparkSession
    dtypes = dict(sources.dtypes)
    carry_types = [_ARROW_FOR_SPARK[dtypes[c]] for c in carry]
    file_types = [_ARROW_FOR_SPARK[dtypes[c]] for c in file_columns]
    n = partitions or parse_partitions(spark)
    # Spark would take the partitions of an earlier join by path for these and merge them into a few tasks,
    # so the key is an expression of its own, with the same value.
    path = F.concat("file_path")
    keyed = sources.select("file_path", "content", *carry, *file_columns).repartition(n, path)
    extra_ddl = "".join(f", {c} {dtypes[c]}" for c in (*carry, *file_columns))
    names, fnames = tuple(carry), tuple(file_columns)

    def run(batches):
        return parse_batches(batches, names, carry_types, emit_visits, fnames, file_types, types, fields_of, columns)

    return keyed.mapInArrow(run, PARSE_DDL + extra_ddl)


def visits(parsed: DataFrame) -> DataFrame:
    """The syntax rows of a parse result."""
    return parsed.where(F.col("kind") == "visit")


def outcomes(parsed: DataFrame, *carry: str, facts: tuple[str, ...] = ()) -> DataFrame:
    """One row per parsed file: status, error type and message (and any carried file facts)."""
    return parsed.where(F.col("kind") == "file").select(
        "file_path", *carry, "status", "error_type", "error_message", *facts
    )


SYNTAX_COLUMNS = ["file_path", "seq", "parent_seq", "ast_type", "name", "line_number", "col_offset", "field", "field_index"]


def syntax_table(parsed: DataFrame) -> DataFrame:
    """The public syntax table: one row per visit, in visit order per file."""
    return visits(parsed).select(*SYNTAX_COLUMNS)
