"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing, skew-join splitting), UTC dates and ANSI arithmetic.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state on disk: it may hold a row for every vehicle.
    STATE_STORE:
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "autolien",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let the streams that start from now on keep their state as :func:`build_session`
    does, unless the session names another store: in memory, a row for every vehicle
    may not fit."""
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder, so that ``DataFrame.checkpoint``
    and written work tables work; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="autolien-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_made: set[str] = set()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/autolien/{name}/{uuid.uuid4().hex}"
    _made.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`work_dir` named in this run, once nothing reads it."""
    if path not in _made:
        raise ValueError(f"{path} is not a work folder of this run")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _made.discard(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local paths can be listed with ``os``."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_shipped: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable by the Python workers, as
    ``--py-files`` would: zip it once and add the zip to the session.

    Only needed by the steps that run Python on executors (such as workbook
    decoding); everything else stays in the JVM.
    """
    import zipfile

    package_dir = os.path.abspath(package_dir or os.path.dirname(os.path.abspath(__file__)))
    key = (id(spark.sparkContext), package_dir)
    if key in _shipped:
        return
    name = os.path.basename(package_dir)
    fd, zip_path = tempfile.mkstemp(prefix=f"{name}-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zip_path, "w") as zf:
        for dirpath, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(zip_path)
    _shipped.add(key)
