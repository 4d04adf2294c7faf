"""Where jobs keep what they write.

Jobs write their tables under the shared folder the cluster names in
``spark.checkpoint.dir``, each run in a folder of its own, so that no task
depends on a machine-local path and lost executors cost only recomputation.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    A session in local mode without the setting gets a fresh folder of its
    own; on a cluster the setting is required, since a machine-local
    folder would not be seen by the other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder to write to")
        folder = tempfile.mkdtemp(prefix="run-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/filing_triage/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application.

    Steps that run Python on executors (the name normaliser, model calls)
    unpickle functions from this package there. The package's source is
    zipped on the driver and added with ``addPyFile``, which Spark copies to
    every executor, as ``--py-files`` would.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), "filing_triage.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.join("filing_triage", os.path.relpath(path, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def versions(spark: SparkSession, table: str, finished: bool = True) -> list[int]:
    """Numbers of a table's ``version=N`` folders, in order.

    Spark marks a folder with ``_SUCCESS`` once all of it is written; others
    are still being written, or were left by a run that stopped.
    """
    names = [name for name in list_folders(spark, table) if name.startswith("version=")]
    return sorted(int(name.split("=", 1)[1]) for name in names
                  if not finished or path_exists(spark, f"{table}/{name}/_SUCCESS"))
