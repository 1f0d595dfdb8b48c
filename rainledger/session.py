"""Session helpers: building a session, and the shared folder that jobs write to.

Jobs that cut lineage or publish tables write below the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage; only a
local-mode session without it gets a private scratch folder, as tests do.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}

OUTPUT_DIR_CONF = "rainledger.output.dir"
STORE_DIR_CONF = "rainledger.store.dir"


def build_session(app_name: str = "rainledger", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, and its skew-join
    handling splits hot keys; ANSI mode stays on, so parsing uses the ``try_`` functions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session's ``spark.checkpoint.dir``, else from the folder given to
    ``SparkContext.setCheckpointDir``. A local-mode session with neither gets one scratch
    folder per application; any other session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app_id = sc.applicationId
    if app_id not in _LOCAL_DIRS and sc.getCheckpointDir():
        # Set with SparkContext.setCheckpointDir: already a folder the executors share.
        return sc.getCheckpointDir().rstrip("/")
    if app_id in _LOCAL_DIRS:
        return _LOCAL_DIRS[app_id]
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="rainledger-")
    sc.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    _LOCAL_DIRS[app_id] = path
    return path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish their tables (``rainledger.output.dir`` if set)."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return os.path.join(checkpoint_dir(spark), "tables")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so runs never read each other's tables."""
    return os.path.join(output_root(spark), job, "run-" + uuid.uuid4().hex[:12])


def table_store(spark: SparkSession, base_dir: str) -> str:
    """Folder of the named tables that jobs on the tables in ``base_dir`` replace and add to.

    A scheduled job names a lasting one in ``rainledger.store.dir``. Without that setting, each
    application has one for every ``base_dir``.
    """
    configured = spark.conf.get(STORE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    source = hashlib.sha256(base_dir.encode()).hexdigest()[:16]
    return os.path.join(output_root(spark), "store", spark.sparkContext.applicationId, source)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (as Parquet in the shared folder) and return it with short lineage.

    Used between rounds of iterative jobs, so a lost executor recomputes one round rather
    than the whole history. The plan runs once, a small result takes few files, and later steps
    read only the columns they use and know the size of what they join.
    """
    path = new_run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
