"""codeweave: a Spark-native code property graph for Python source corpora.

Source files become a flat syntax table (one row per syntax-tree visit), and every
graph layer -- nodes, AST, control-flow, data-flow and call edges -- is a DataFrame
expression over it.  Change detection, idempotent merges and Structured Streaming
keep the stored tables current; ordinary DataFrame queries answer questions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
