"""Session helpers: the shared folder for lineage cuts, models and sinks."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

METHOD_SIZE_CONF = "spark.sql.codegen.hugeMethodLimit"
#: The JVM never compiles a method of more bytes; it interprets each step, many times slower.
COMPILED_METHOD_BYTES = 8000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: a machine-local folder would
    not be visible to every executor.  Only a local-mode session without the
    setting gets a fresh temporary folder, which is then registered as its
    checkpoint folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="leadlens-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def compile_wide_rows(spark: SparkSession) -> None:
    """Keep the session's generated code within what the JVM compiles.

    Expressions over tables of many columns fill one method of a stage; above
    this size Spark then spreads them over smaller ones.  A lower limit stays.
    """
    if int(spark.conf.get(METHOD_SIZE_CONF)) > COMPILED_METHOD_BYTES:
        spark.conf.set(METHOD_SIZE_CONF, COMPILED_METHOD_BYTES)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def lasting_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The path under the shared folder where jobs on one tables folder keep ``name`` from run to run."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "stored", key, name)


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has written ``path`` to its end."""
    files, place = _file_system(spark, os.path.join(path, "_SUCCESS"))
    return files.exists(place)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job itself made in this run."""
    files, place = _file_system(spark, path)
    files.delete(place, True)


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where several passes read one intermediate table: they scan the
    stored copy instead of recomputing its joins, and a lost executor costs
    a re-read, not a recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
