"""Where jobs write their tables and cut lineage.

A cluster names a shared folder in ``spark.checkpoint.dir``; every table a job
writes goes below it.  Only a local session without that setting (tests,
notebooks) gets a fresh private folder, created here and registered as the
checkpoint folder so that later calls agree.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when missing."""
    root = spark.conf.get(_CONF, None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if root:
            # SparkContext appends a random sub-folder; keep its parent.
            root = root.rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder")
        root = tempfile.mkdtemp(prefix="riskatlas-")
        spark.conf.set(_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for one job's tables (re-runs find their earlier state)."""
    return f"{checkpoint_root(spark)}/riskatlas/{job}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job."""
    return f"{job_dir(spark, job)}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path



def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and continue from the files.

    The rows are written once as Parquet below ``spark.checkpoint.dir`` and
    read back, so later steps (and retries after a lost executor) start from
    the stored files.  Unlike ``Dataset.checkpoint`` on an uncached plan,
    the plan is computed only once.
    """
    return stage(df)[0]


def stage(df):
    """Write ``df`` once as a stage table; returns (the table read back, its folder)."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/riskatlas/stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path), path


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark, path: str) -> list[str]:
    """Sorted names of the files in a folder; none if it does not exist."""
    p, fs = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def touch(spark, path: str) -> None:
    """Create an empty marker file (parents included)."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


def replace_path(spark, staged: str, final: str) -> None:
    """Move a completely written folder into place, replacing the previous one.

    The previous folder is first renamed aside and removed only after the new
    one is in place; both were written by this library.
    """
    src, fs = _fs(spark, staged)
    dst, _ = _fs(spark, final)
    jvm = spark.sparkContext._jvm
    aside = jvm.org.apache.hadoop.fs.Path(f"{final}.previous-{uuid.uuid4().hex[:8]}")
    had_previous = fs.exists(dst)
    if had_previous:
        fs.rename(dst, aside)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        if had_previous:
            fs.rename(aside, dst)
        raise RuntimeError(f"could not move {staged} to {final}")
    if had_previous:
        fs.delete(aside, True)
