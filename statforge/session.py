"""Session settings and the shared folder that jobs write their tables to.

Jobs write staged and final tables under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never under a machine-local temporary
folder. On a local master with no folder configured, one is made so that
tests and single-machine runs work without setup.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    # Landed pages are tens of kilobytes each; small Arrow batches keep the
    # extractor's memory flat.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}

#: For jobs over landed pages. Parsing takes a hundred times longer than reading, so a task gets few megabytes of
#: (compressed) pages, and Python few pages at once. So do readers: with the thousands of rows that they take by default, the
#: html of one batch fills hundreds of megabytes in each task. Opening a file counts as little, so that a task takes many
#: small files: each task sends a report to Spark's driver, and saved pages and streams have a great many files.
PAGE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxRecordsPerBatch": SETTINGS["spark.sql.execution.arrow.maxRecordsPerBatch"],
}


def configure_for_pages(spark: SparkSession) -> None:
    """Apply the settings for page jobs, but for those that the session has values of its own for."""
    for k, v in PAGE_SETTINGS.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC stamps, AQE, dynamic overwrite, zstd)."""
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def builder(app: str = "statforge", master: str | None = None) -> SparkSession.Builder:
    b = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in SETTINGS.items():
        b = b.config(k, v)
    return b


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; made for local masters when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="statforge-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root.

    The folder is the session's own: it is deleted when the session's JVM ends,
    so repeated jobs don't fill the shared store.
    """
    root = shared_root(spark)
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    path = os.path.join(root, "statforge", f"{name}-{uuid.uuid4().hex[:12]}")
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(target)
    store.deleteOnExit(target)
    return path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would), once per context.

    The zip file is read by Spark's own file server on the driver, which hands
    it to every executor; no executor reads the driver's folder.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="statforge-py-"), "statforge.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
