"""Session settings and the shared folder the jobs write to.

Jobs keep their tables, stream checkpoints and staging data under the folder
the cluster names in ``spark.checkpoint.dir`` (shared storage such as HDFS or
an object store), so that a lost executor or a restarted driver finds them
again. Only a local session without that setting gets a fresh temporary
folder, which is set as its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "feedlens", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, **values: object) -> Iterator[None]:
    """Run the jobs of a block with other SQL settings (``_`` in a name stands for ``.``, after ``spark.sql``)."""
    names = {name: f"spark.sql.{name.replace('_', '.')}" for name in values}
    before = {key: spark.conf.get(key, None) for key in names.values()}
    for name, key in names.items():
        spark.conf.set(key, str(values[name]))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; set for local sessions that lack it."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="feedlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables a job derives from the logs in ``data_dir``.

    Each input folder gets its own, so a restartable job never mixes state
    between different inputs.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/feedlens/{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path``; empty when it is absent."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def new_staging_dir(spark: SparkSession, base: str) -> str:
    """A fresh folder name for staging data written and removed within one run."""
    return f"{base.rstrip('/')}/_staging/{uuid.uuid4().hex}"


def remove_staging_dir(spark: SparkSession, path: str) -> None:
    """Remove a staging folder made by :func:`new_staging_dir` in the same run."""
    if "/_staging/" not in path:
        raise ValueError(f"not a staging folder: {path}")
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())
