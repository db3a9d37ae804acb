"""Session helpers: a local session for tests and tools, checkpoint folders and
shipping the package to Python workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_SHIPPED: set[str] = set()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tipoff") -> SparkSession:
    """A local session configured the way the tests and tools run it."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir`` from the
    configuration.  Only a local-mode session without either gets a fresh
    temporary folder; on a cluster an unset folder is an error, because a
    machine-local path would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    with _LOCK:
        current = sc.getCheckpointDir()
        if current:
            return current
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tipoff jobs")
            configured = tempfile.mkdtemp(prefix="tipoff-ckpt-")
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``tipoff`` importable on Python workers (once per application)."""
    sc = spark.sparkContext
    app = sc.applicationId
    with _LOCK:
        if app in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        base = os.path.dirname(pkg_dir)
        out_dir = tempfile.mkdtemp(prefix="tipoff-pkg-")
        archive = os.path.join(out_dir, "tipoff.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _dirs, files in os.walk(pkg_dir):
                if "__pycache__" in folder:
                    continue
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, base))
        sc.addPyFile(archive)
        _SHIPPED.add(app)


@contextmanager
def wide_plan(spark: SparkSession):
    """Plan a very wide query without constraint propagation.

    With hundreds of columns, a row filter under layers of renamed columns
    makes Catalyst's constraint inference grow combinatorially.  The setting
    is switched off only while the enclosed actions run, then restored.
    """
    key = "spark.sql.constraintPropagation.enabled"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def estimated_bytes(df) -> int:
    """The optimizer's size estimate of a DataFrame's plan."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread_small(df, source, bytes_per_task: int = 64 << 20):
    """Spread ``df`` over one task per core when ``source`` is small.

    Byte-based sizing (file splits, adaptive coalescing) suits scans and
    joins, but parsing costs time per page, so a small input of large pages
    would otherwise be coalesced onto a single core.  An input large enough
    to fill every core with byte-sized partitions is left alone, so it is
    shuffled only once.
    """
    sc = df.sparkSession.sparkContext
    if estimated_bytes(source) < sc.defaultParallelism * bytes_per_task:
        # Round-robin: a hash repartition on the key just aggregated would be
        # dropped as redundant and then coalesced again.
        return df.repartition(sc.defaultParallelism)
    return df
