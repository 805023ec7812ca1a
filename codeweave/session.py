"""Session helpers: a sensible local session for tests and tools, and the shared
working folder that jobs write intermediate and stored tables to."""

from __future__ import annotations

import os
import site
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "codeweave") -> SparkSession:
    """A local session configured the way the library expects: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("CODEWEAVE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
ARROW_BATCH_DEFAULT = "10000"
# Rows per Arrow batch handed to Python.  A source row carries a whole file, so
# Spark's default of 10,000 rows could put gigabytes into one batch.
SOURCE_ROWS_PER_BATCH = "256"

# A task that writes to few buckets or partitions keeps their files open instead of sorting its rows by them.
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = "4"


def prepare(spark: SparkSession) -> None:
    """Settings every job relies on: UTC session time, bounded Arrow batches and a checkpoint folder."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(ARROW_BATCH_CONF, ARROW_BATCH_DEFAULT) == ARROW_BATCH_DEFAULT:
        spark.conf.set(ARROW_BATCH_CONF, SOURCE_ROWS_PER_BATCH)
    if spark.conf.get(OPEN_FILES_CONF, "0") == "0":
        spark.conf.set(OPEN_FILES_CONF, OPEN_FILES)
    checkpoint_root(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a folder every executor can
    reach).  Only a local-mode session without the setting gets a fresh folder of
    its own, which is then recorded in the session so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="codeweave-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/codeweave/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this library where it is neither installed nor on their path.

    That is so when a program adds the library's folder to ``sys.path`` itself.
    """
    package = os.path.dirname(os.path.abspath(__file__))
    home = os.path.dirname(package)
    found = [os.getcwd(), *os.environ.get("PYTHONPATH", "").split(os.pathsep), *site.getsitepackages()]
    context = spark.sparkContext
    name = "codeweave-package.zip"
    if home in map(os.path.abspath, filter(None, found)) or any(path.endswith(name) for path in context._python_includes):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="codeweave-"), name)
    with zipfile.ZipFile(archive, "w") as packed:
        for folder, _, names in os.walk(package):
            for file in names:
                if file.endswith((".py", ".txt")):
                    path = os.path.join(folder, file)
                    packed.write(path, os.path.relpath(path, home))
    context.addPyFile(archive)
