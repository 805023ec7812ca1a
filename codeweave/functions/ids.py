"""Stable identifiers.

A node id is the first 16 lower-case hex characters of the SHA-256 of the UTF-8
text ``file_path:ast_type:line_number:col_offset:name``; an edge id the same over
``source_id:edge_type:target_id``.  Both are plain column expressions, so ids are
computed inside whole-stage codegen and never looked up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_WIDTH = 16


def _short_sha(text: Column, width: int = ID_WIDTH) -> Column:
    return F.substring(F.sha2(text, 256), 1, width)


def node_id(file_path, ast_type, line_number, col_offset, name, width: int = ID_WIDTH) -> Column:
    """Node id from its five parts; missing positions count as 0 and a missing name as ''."""
    parts = [
        F.col(file_path) if isinstance(file_path, str) else file_path,
        F.col(ast_type) if isinstance(ast_type, str) else ast_type,
        F.coalesce(F.col(line_number) if isinstance(line_number, str) else line_number, F.lit(0)).cast("string"),
        F.coalesce(F.col(col_offset) if isinstance(col_offset, str) else col_offset, F.lit(0)).cast("string"),
        F.coalesce(F.col(name) if isinstance(name, str) else name, F.lit("")),
    ]
    return _short_sha(F.concat_ws(":", *parts), width)


# ``edge_id`` of the columns that an edge table has, in SQL.
EDGE_ID_SQL = f"substring(sha2(concat_ws(':', source_node_id, edge_type, target_node_id), 256), 1, {ID_WIDTH})"


def edge_id(source_id, edge_type, target_id, width: int = ID_WIDTH) -> Column:
    """Edge id over source, type and target; properties play no part."""
    src = F.col(source_id) if isinstance(source_id, str) else source_id
    tgt = F.col(target_id) if isinstance(target_id, str) else target_id
    typ = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return _short_sha(F.concat_ws(":", src, typ, tgt), width)
