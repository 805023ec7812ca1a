"""The parse as a SQL table function.

After ``register_syntax_rows(spark)``, any table with a path and a code column
can be flattened from SQL::

    SELECT s.file_path, t.*
    FROM sources s, LATERAL syntax_rows(s.file_path, s.content) t

A file that does not parse yields no rows.  The function is Arrow-optimised and
shares the walk of ``codeweave.operators.syntax``, so its rows equal the
syntax table's.
"""

from __future__ import annotations

import ast
import sys

from pyspark import cloudpickle
from pyspark.sql.functions import udtf

from codeweave.operators.syntax import decode_source, walk

SYNTAX_ROW_SCHEMA = (
    "seq int, parent_seq int, ast_type string, name string, line_number int, col_offset int, "
    "field string, field_index int"
)


@udtf(returnType=SYNTAX_ROW_SCHEMA, useArrow=True)
class SyntaxRows:
    def eval(self, file_path, content):
        if content is None:
            return
        try:
            tree = ast.parse(decode_source(bytes(content)), filename=file_path or "<unknown>")
        except Exception:  # unparsable input simply yields no rows
            return
        for visit in walk(tree):
            yield visit[0], visit[1], visit[3], visit[4], visit[5], visit[6], visit[7], visit[8]


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def register_syntax_rows(spark, name: str = "syntax_rows") -> None:
    """Make the table function callable from SQL under ``name``."""
    spark.udtf.register(name, SyntaxRows)
