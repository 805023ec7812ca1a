"""Calls that the value of a function parameter can reach through assignments.

A file is followed on its own, as its data-flow edges are.  The value moves from a
definition to the reads of its name, from a read to the names that its statement
assigns, and from there to their reads.  All of that needs one file's syntax tree only,
so it is worked out where the file is parsed, and just the calls found leave Python.
"""

from __future__ import annotations

import ast
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweave.operators.syntax import decode_source, parse_partitions, walk

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FLOWS_DDL = "file_path string, call_seq int, callee_name string, parameters bigint, steps int"
_FLOWS = pa.schema([
    ("file_path", pa.string()), ("call_seq", pa.int32()), ("callee_name", pa.string()),
    ("parameters", pa.int64()), ("steps", pa.int32()),
])

# Syntax that hands a value on: the field it is read in and the field whose names receive it.
ASSIGNMENTS = {
    "Assign": ("value", "targets"),
    "AnnAssign": ("value", "target"),
    "AugAssign": ("value", "target"),
    "NamedExpr": ("value", "target"),
    "For": ("iter", "target"),
    "AsyncFor": ("iter", "target"),
    "comprehension": ("iter", "target"),
    "withitem": ("context_expr", "optional_vars"),
}


def flow_graph(tree: ast.AST):
    """Where values move in one file: ``(onward, parameters, calls)``.

    ``onward`` leads from definitions, named by their visit, and from places to other
    definitions and places.  A place is the part of an assignment or call that a read can
    lie in, named by its owner's visit and a word.  Whatever is read in a place is read in
    the places around it too, so each place leads to the next one outwards.
    """
    onward, around = defaultdict(set), {}
    parameters, calls = [], {}
    latest = {}  # name -> its latest definition so far
    places = []  # innermost place of every visit
    for seq, parent, _, ast_type, _, _, _, field, _, parent_type, _, _, _, _, ctx, symbol, callee, *_ in walk(tree):
        place = places[parent] if parent is not None else None
        entered = None
        if parent_type in ASSIGNMENTS and field in ASSIGNMENTS[parent_type]:
            entered = (parent, "value" if field == ASSIGNMENTS[parent_type][0] else "target")
        elif parent in calls and field in ("args", "keywords"):
            entered = (parent, "arguments")
        if entered:
            around[entered] = place
            if place:
                onward[entered].add(place)
            place = entered
        places.append(place)
        if callee:
            calls[seq] = callee
        if ast_type == "arg":
            parameters.append(seq)
            latest[symbol] = seq
        elif ast_type == "Name" and ctx == "Store":
            latest[symbol] = seq
            while place:
                if place[1] == "target":
                    onward[place[0], "value"].add(seq)
                place = around[place]
        elif ast_type == "Name" and ctx == "Load" and place and symbol in latest:
            onward[latest[symbol]].add(place)
    return onward, parameters, calls


def _sources_first(onward, starts) -> list:
    """Everything that ``starts`` lead to, each before what it leads to, but for circles."""
    order, seen = [], set()
    for start in starts:
        waiting = [] if start in seen else [(start, iter(onward.get(start, ())))]
        seen.add(start)
        while waiting:
            point, following = waiting[-1]
            after = next((p for p in following if p not in seen), None)
            if after is None:
                order.append(point)
                waiting.pop()
            else:
                seen.add(after)
                waiting.append((after, iter(onward.get(after, ()))))
    return order[::-1]


def parameter_calls(tree: ast.AST):
    """``(call_seq, callee_name, parameters, steps)`` of every named call that a parameter reaches.

    Each point keeps the parameters that reach it, as the bits of one number, and the
    fewest reads on the way.  Values mostly move forward, so going over the points in
    order a few times settles circles as well.
    """
    onward, parameters, calls = flow_graph(tree)
    reached = {seq: (1 << bit, 0) for bit, seq in enumerate(parameters)}
    order = _sources_first(onward, parameters)
    changed = True
    while changed:
        changed = False
        for point in order:
            which, steps = reached[point]
            steps += isinstance(point, int)  # a definition's value moves on by a read
            for after in onward.get(point, ()):
                known = reached.get(after)
                found = (known[0] | which, min(known[1], steps)) if known else (which, steps)
                if found != known:
                    reached[after] = found
                    changed = True
    for seq, callee in calls.items():
        if (seq, "arguments") in reached:
            which, steps = reached[seq, "arguments"]
            yield seq, callee, which.bit_count(), steps


def _flows(batches):
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"].to_pylist()):
            try:
                tree = ast.parse(decode_source(content))
            except Exception:  # files that do not parse are reported by the error tables
                continue
            rows = [(path, *found) for found in parameter_calls(tree)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FLOWS)], schema=_FLOWS)


def parameter_flows(sources: DataFrame, callee_names: list[str] | None = None) -> DataFrame:
    """Named calls with an argument that the value of a parameter can reach.

    ``parameters`` counts the parameters that reach the call, ``steps`` the data-flow
    edges on the shortest way.  ``callee_names`` keeps only calls of these names.
    """
    n = parse_partitions(sources.sparkSession)
    readable = sources.where(F.col("content").isNotNull()).select("file_path", "content").repartition(n, "file_path")
    flows = readable.mapInArrow(_flows, FLOWS_DDL)
    return flows if callee_names is None else flows.where(F.col("callee_name").isin(*callee_names))
