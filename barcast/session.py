"""Session helpers: building a local session and locating shared storage.

Jobs that write intermediate tables, models or exported files put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared
by all executors; a machine-local temporary folder is only used when the session
runs in local mode and nothing was configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "barcast", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    # Python workers inherit the driver's environment in local mode.
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        os.environ.setdefault(var, "1")
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.files.maxPartitionBytes", "8m")  # text scoring is heavy per byte read
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        # Each task already runs on its own core: one BLAS thread per Python worker.
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.executorEnv.MKL_NUM_THREADS", "1")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a fresh scratch folder is created and registered;
    on a cluster an unset folder is an error, because executors would not share it.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get(CHECKPOINT_KEY, None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="barcast-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, for results that later steps use more than once."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    Python functions that run inside tasks (pandas UDFs, grouped maps) refer to
    library modules by name, so executors must be able to import the package.
    When it is not already installed there, a zip of it is added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="barcast-pkg-")
    archive = os.path.join(staging, "barcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
