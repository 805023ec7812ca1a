"""The checkout as a table: ``source_files(file_path, content, last_modified)``.

A directory listing is stored as a Parquet table with one row per file, raw
bytes included.  The selection rules below are column expressions over the
'/'-separated relative path, so Catalyst keeps them next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Directory names the ingest run skips, and file names it skips.
INGEST_EXCLUDED_DIRS = ["tests", "docs", ".git", "__pycache__", "venv", "build", "dist"]
INGEST_EXCLUDED_FILE = "setup.py"
INGEST_EXCLUDED_PREFIX = "test_"

# Directory names the discovery listing skips (plus any directory starting with '.').
DISCOVERY_EXCLUDED_DIRS = ["tests", "docs", "utils"]
DISCOVERY_EXCLUDED_FILE = "setup.py"


# Reference SQL (DuckDB, the listing registered as view source_files): every '.py' file.
SCAN_SQL = "SELECT file_path, content, last_modified FROM source_files WHERE ends_with(file_path, '.py')"

# Reference SQL (DuckDB, the listing registered as view source_files): files the ingest run parses.
INGEST_SQL = """
SELECT file_path, content, last_modified FROM (
  SELECT *, string_split(file_path, '/') AS parts FROM source_files)
WHERE ends_with(file_path, '.py')
  AND NOT list_has_any(parts[1:len(parts) - 1], ['tests', 'docs', '.git', '__pycache__', 'venv', 'build', 'dist'])
  AND NOT starts_with(parts[len(parts)], 'test_')
  AND parts[len(parts)] <> 'setup.py'
"""

# Reference SQL (DuckDB): paths kept by the discovery listing's rules.
DISCOVERY_SQL = """
SELECT file_path FROM (
  SELECT file_path, string_split(file_path, '/') AS parts FROM source_files)
WHERE ends_with(file_path, '.py')
  AND parts[len(parts)] <> 'setup.py'
  AND NOT list_has_any(parts[1:len(parts) - 1], ['tests', 'docs', 'utils'])
  AND len(list_filter(parts[1:len(parts) - 1], lambda s: starts_with(s, '.'))) = 0
"""

# Reference SQL (DuckDB): discovered files per directory with a total row.
FILES_PER_DIRECTORY_SQL = f"""
SELECT directory, count(*) AS files
FROM (SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS directory FROM ({DISCOVERY_SQL}))
GROUP BY ROLLUP (directory)
"""

# Reference SQL (DuckDB): the first ten ingest files in path order with their rank.
LIMIT_FILES_SQL = f"""
SELECT file_path, row_number() OVER (ORDER BY file_path) AS rank FROM ({INGEST_SQL})
QUALIFY rank <= 10
"""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def file_name(path: Column) -> Column:
    """Last '/'-segment of a path."""
    return F.element_at(F.split(path, "/"), -1)


def dir_segments(path: Column) -> Column:
    """Every '/'-segment but the last."""
    parts = F.split(path, "/")
    return F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))


def is_python_path(path: Column) -> Column:
    """File name ends in '.py', case-sensitive ('.PY', '.pyi' and '.py.bak' do not)."""
    return path.endswith(".py")


def scan_sources(files: DataFrame) -> DataFrame:
    """Every '.py' file of the listing, hidden, empty, unreadable and underscore-named ones included."""
    return files.select("file_path", "content", "last_modified").where(is_python_path(F.col("file_path")))


def ingest_rule(path: Column) -> Column:
    """True for files the ingest run parses when tests are not included."""
    excluded_dirs = F.array(*[F.lit(d) for d in INGEST_EXCLUDED_DIRS])
    name = file_name(path)
    return (
        ~F.arrays_overlap(dir_segments(path), excluded_dirs)
        & ~name.startswith(INGEST_EXCLUDED_PREFIX)
        & (name != INGEST_EXCLUDED_FILE)
    )


def filter_ingest(scanned: DataFrame, include_tests: bool = False) -> DataFrame:
    """Files the ingest run parses; ``include_tests`` lifts every exclusion."""
    if include_tests:
        return scanned
    return scanned.where(ingest_rule(F.col("file_path")))


def discovery_rule(path: Column) -> Column:
    """The discovery listing's rule: no 'tests', 'docs', 'utils' or hidden directory, no setup.py."""
    excluded = F.array(*[F.lit(d) for d in DISCOVERY_EXCLUDED_DIRS])
    segments = dir_segments(path)
    return (
        is_python_path(path)
        & (file_name(path) != DISCOVERY_EXCLUDED_FILE)
        & ~F.arrays_overlap(segments, excluded)
        & ~F.exists(segments, lambda s: s.startswith("."))
    )


def discover_files(files: DataFrame) -> DataFrame:
    """Paths kept by the discovery rules; content plays no part."""
    return files.select("file_path").where(discovery_rule(F.col("file_path")))


def limit_files(selected: DataFrame, n: int) -> DataFrame:
    """First ``n`` files in path order (code-point order), with a 1-based rank; n <= 0 keeps all.

    Spark orders strings by UTF-8 bytes, which equals code-point order.  With a
    positive limit the plan is a bounded top-k (TakeOrderedAndProject) and only
    ``n`` rows are ranked; without one, ranks come from a range-partitioned sort.
    """
    from codeweave.operators.ranking import with_global_rank

    paths = selected.select("file_path")
    if n > 0:
        top = paths.orderBy("file_path").limit(n)
        return top.withColumn("rank", F.row_number().over(Window.orderBy("file_path")).cast("bigint"))
    return with_global_rank(paths, "file_path")


def directory_of(path: Column) -> Column:
    """Path without its last '/'-segment."""
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def repo_of(path: Column) -> Column:
    """First '/'-segment: the repository of a checkout path."""
    return F.split(path, "/").getItem(0)
