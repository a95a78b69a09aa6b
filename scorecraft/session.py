"""Session helpers: a tuned local session for tests and the shared work folder for outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.scorecraft.workDir"


def build_session(master: str = "local[*]", app_name: str = "scorecraft", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings this library expects.

    AQE stays on so that joins against small model-derived tables are broadcast only after
    Spark has measured them, and skewed shuffles are split at run time.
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
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach, used for checkpoints and written stage tables.

    It is read from the session: ``spark.scorecraft.workDir`` if set, else the cluster's
    ``spark.checkpoint.dir``. Only a local session without either setting gets a fresh
    temporary folder of its own (as in tests); a cluster session without one is an error.
    """
    conf_dir = spark.conf.get(WORK_DIR_CONF, None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None) or conf_dir.rstrip("/") + "/checkpoints")
        return conf_dir.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        if not _is_local(spark):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir (or spark.scorecraft.workDir) "
                "to a location every executor can read and write")
        ckpt = tempfile.mkdtemp(prefix="scorecraft-")
        spark.sparkContext.setCheckpointDir(ckpt)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt.rstrip("/") + "/scorecraft"


def stage_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder for tables and streams that later runs go on with."""
    return "/".join([shared_dir(spark)] + [p.strip("/") for p in parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared folder for the output of one run."""
    return stage_path(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: it writes to the shared folder's checkpoint area."""
    if spark.sparkContext.getCheckpointDir() is None:
        shared_dir(spark)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back (cuts lineage).

    Used for small intermediate results that several branches of a plan read, so that the
    expensive work before them runs and compiles once; it also survives executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local-only helpers (tests) can use ``os`` functions."""
    return path[5:] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system, so it works for any URI scheme."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def input_state(spark: SparkSession, *paths: str) -> tuple:
    """Files below ``paths`` with size and time of change: differs once data has arrived or changed."""
    jvm, out = spark.sparkContext._jvm, []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(hpath, True) if fs.exists(hpath) else None
        while files is not None and files.hasNext():
            f = files.next()
            out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


__all__ = [
    "build_session", "materialize", "shared_dir", "stage_path", "fresh_path", "ensure_checkpoint_dir",
    "local_path", "path_exists", "input_state", "is_dir", "list_dir",
]
