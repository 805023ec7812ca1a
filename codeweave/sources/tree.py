"""A directory tree as a Spark data source: one row per file, read on executors.

``spark.read.format("codeweave_tree").option("path", root).load()`` lists the
tree under ``root`` and returns ``(file_path, content, last_modified)`` with
paths relative to ``root`` and '/'-separated.  Unlike ``binaryFile`` it keeps
hidden files, names starting with '_' (``__init__.py``) and empty files.

Planning expands the top of the tree on the driver (directory names only)
until there are enough subtrees to spread; executors then walk their subtrees
and read the bytes, so file contents never pass through the driver.  A large
repository is split at deeper levels instead of landing in one task.

Options:
  path            root folder, reachable from every executor (required)
  suffix          keep only file names ending with it, case-sensitive (default '.py'; '' keeps all)
  exclude_dirs    comma-separated directory names not to descend into (default none)
  min_partitions  expand the tree until at least this many units exist (default 64)
"""

from __future__ import annotations

import os
import sys
from datetime import datetime, timezone

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

TREE_SCHEMA = "file_path string, content binary, last_modified timestamp"
MAX_EXPAND_DEPTH = 4


class _Units(InputPartition):
    """A list of (directory, recursive) units one task walks."""

    def __init__(self, units):
        super().__init__(units)
        self.units = units


def _relative(root: str, path: str) -> str:
    return os.path.relpath(path, root).replace(os.sep, "/")


def _plan_units(root: str, excluded: set[str], min_units: int) -> list[tuple[str, bool]]:
    """Split the tree into (directory, recursive) units: a directory expanded on the
    driver contributes its own files as a non-recursive unit."""
    frontier = [root]
    done: list[tuple[str, bool]] = []
    depth = 0
    while frontier and len(done) + len(frontier) < min_units and depth < MAX_EXPAND_DEPTH:
        nxt = []
        for d in frontier:
            done.append((d, False))
            try:
                with os.scandir(d) as it:
                    for entry in it:
                        if entry.is_dir(follow_symlinks=False) and entry.name not in excluded:
                            nxt.append(entry.path)
            except OSError:
                continue
        frontier = nxt
        depth += 1
    return done + [(d, True) for d in frontier]


class SourceTreeReader(DataSourceReader):
    def __init__(self, options, schema):
        self.root = os.path.abspath(options["path"])
        self.suffix = options.get("suffix", ".py")
        self.excluded = {d for d in options.get("exclude_dirs", "").split(",") if d}
        self.min_units = int(options.get("min_partitions", "64"))
        self.schema = schema

    def partitions(self):
        units = sorted(_plan_units(self.root, self.excluded, self.min_units))
        n = max(1, min(len(units), self.min_units))
        return [_Units(units[i::n]) for i in range(n)]

    def _files(self, directory: str, recursive: bool):
        if not recursive:
            try:
                with os.scandir(directory) as it:
                    for entry in it:
                        if not entry.is_dir():  # links to files count, as in os.walk below
                            yield entry.path
            except OSError:
                return
            return
        for current, dirs, names in os.walk(directory):
            dirs[:] = [d for d in dirs if d not in self.excluded]
            for name in names:
                yield os.path.join(current, name)

    def read(self, partition):
        for directory, recursive in partition.units:
            for path in self._files(directory, recursive):
                if self.suffix and not os.path.basename(path).endswith(self.suffix):
                    continue
                try:
                    modified = datetime.fromtimestamp(os.stat(path).st_mtime, tz=timezone.utc)
                except OSError:
                    modified = None  # unreadable files stay, like those whose content cannot be read
                try:
                    with open(path, "rb") as fh:
                        content = fh.read()
                except OSError:
                    content = None
                yield (_relative(self.root, path), content, modified)


class SourceTreeDataSource(DataSource):
    """Python source files of a directory tree (see the module docstring)."""

    @classmethod
    def name(cls):
        return "codeweave_tree"

    def schema(self):
        return TREE_SCHEMA

    def reader(self, schema):
        return SourceTreeReader(self.options, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_tree(spark, root: str, suffix: str = ".py", exclude_dirs: tuple[str, ...] = (), min_partitions: int = 64):
    """Register the source (once per session) and read ``root`` as a source table."""
    spark.dataSource.register(SourceTreeDataSource)
    return (
        spark.read.format("codeweave_tree")
        .option("path", root)
        .option("suffix", suffix)
        .option("exclude_dirs", ",".join(exclude_dirs))
        .option("min_partitions", str(min_partitions))
        .load()
    )
