"""Spark session defaults and the shared work folder.

Jobs that cut lineage (the materialized star schema, published warehouse
runs, exports) write under the folder named by ``spark.checkpoint.dir``. On a
cluster that folder must be shared storage; the library reads it from the
session and never invents a machine-local one there. Only a local-mode
session without a setting gets a private folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}

#: Bytes that one task reads at most while tables are built, from a shuffle or from files. Rows take ten to twenty times as much memory when they are sorted.
TASK_BYTES = 16 * 1024 * 1024
_SHUFFLES_LOCK = threading.Lock()
#: Per session the number of open ``sized_shuffles`` blocks and the settings to restore after the last.
_SHUFFLES: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}


def build_session(
    master: str = "local[*]",
    app_name: str = "ledgerlake",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the analytics jobs.

    AQE stays on so that Spark sizes shuffles, turns joins against small
    dimension tables into broadcasts only after measuring them, and splits
    skewed partitions (one customer or product can carry a large share of
    all lines).

    ``shuffle_partitions`` is the upper bound AQE coalesces from, and the
    number of ranges used for surrogate keys; on a cluster set it so that a
    fact's largest shuffle gives partitions of roughly 100-200 MB (for
    example a few thousand for tens of terabytes).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for materialized tables.

    Order of preference: ``spark.checkpoint.dir`` from the session conf, the
    SparkContext's checkpoint folder, and - for local-mode sessions only - a
    private temporary folder that is then registered as the checkpoint dir.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that materialize tables"
        )
    key = sc.applicationId
    if key not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[key] = tempfile.mkdtemp(prefix="ledgerlake-")
        sc.setCheckpointDir(_LOCAL_WORK_DIRS[key])
    return _LOCAL_WORK_DIRS[key]


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the work folder for one run."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def _shuffle_settings(spark: SparkSession, stored_bytes: int) -> dict[str, str]:
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    count = int(spark.conf.get(initial, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {initial: str(max(count, -(-stored_bytes // TASK_BYTES)))}
    for key in ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"):
        size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key))
        settings[key] = f"{min(size, TASK_BYTES)}b"
    return settings


@contextmanager
def sized_shuffles(spark: SparkSession, stored_bytes: int) -> Iterator[None]:
    """Split shuffles and file reads by the size of the input while the block
    runs, so that a task's memory does not grow with it and sorts need not spill.

    ``stored_bytes`` is the size of the files read. Smaller partitions or more of
    them, if the session asks for that, stay. Blocks may nest and run side by
    side; the session's own settings return after the last one.
    """
    with _SHUFFLES_LOCK:
        users, before = _SHUFFLES.get(spark, (0, {}))
        settings = _shuffle_settings(spark, stored_bytes)
        before = before or {key: spark.conf.get(key, None) for key in settings}
        _SHUFFLES[spark] = users + 1, before
        for key, value in settings.items():
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SHUFFLES_LOCK:
            users, before = _SHUFFLES.pop(spark)
            if users > 1:
                _SHUFFLES[spark] = users - 1, before
            else:
                for key, value in before.items():
                    spark.conf.unset(key) if value is None else spark.conf.set(key, value)
