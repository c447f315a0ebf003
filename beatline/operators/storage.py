"""Shared-storage helpers: where jobs keep state, and lineage cuts.

Jobs that write tables (merged copies, models, stream state) keep them under
the session's checkpoint folder, which on a cluster is shared storage that
survives the loss of any executor.  The session alone names that folder: no
code here sets it or falls back to a machine-local one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class NoCheckpointDir(RuntimeError):
    """Raised when a job needs shared storage and the session names none."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, as `spark.checkpoint.dir` or `setCheckpointDir` named it."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path and (named := spark.conf.get("spark.checkpoint.dir", None)):
        sc.setCheckpointDir(named)
        path = sc.getCheckpointDir()
    if not path:
        raise NoCheckpointDir("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return path


def shared_root(spark: SparkSession) -> str:
    """The checkpoint folder as configured, without Spark's per-application suffix.

    Spark checkpoints into `<dir>/<application id>`; durable job outputs go
    to `<dir>` itself so that a restarted application finds them again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]


# Version of what stored outputs hold and how they are laid out.  Raise it
# whenever a change alters the rows a stored table or stream sink would
# hold, so outputs written by earlier code are never picked up again.
STORAGE_LAYOUT = "layout-7"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's durable outputs under the shared root."""
    return "/".join([shared_root(spark), "beatline", STORAGE_LAYOUT, *parts])


def source_work_dir(spark: SparkSession, job: str, source: str) -> str:
    """`work_dir` for a job's outputs derived from one input folder.

    Outputs of different inputs never share a folder, so a job that resumes
    from what it finds never mistakes another input's results for its own.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_dir(spark, job, digest)


def has_shared_root(spark: SparkSession) -> bool:
    """True when the session names a checkpoint folder for durable outputs."""
    try:
        shared_root(spark)
    except NoCheckpointDir:
        return False
    return True


def file_listing(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per data file under `paths`: path, length, modificationTime.

    Spark lists the files itself, in parallel where there are many; their
    content is never read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return files.select("path", "length", "modificationTime")


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file under `paths`: name, size and modification time.

    Any rewrite, addition or removal of an input file changes the digest, so
    outputs keyed by it are never reused for changed inputs.
    """
    each = [F.xxhash64("path", "length", "modificationTime", F.lit(seed)) for seed in (1, 2)]
    seen = file_listing(spark, paths).agg(F.count(F.lit(1)), *[F.bit_xor(h) for h in each]).first()
    return hashlib.sha1("|".join(map(str, seen)).encode("utf-8")).hexdigest()[:16]


def fingerprint_work_dir(spark: SparkSession, job: str, paths: list[str]) -> str:
    """`work_dir` for a job's outputs derived from the files under `paths`.

    Named by the inputs' fingerprint, so a job that resumes from what it finds
    there never picks up results computed from other or older inputs.
    """
    return work_dir(spark, job, input_fingerprint(spark, paths))


def stored_path(
    spark: SparkSession,
    job: str,
    inputs: list[str],
    build: Callable[[], DataFrame],
    params: str = "",
    root: str | None = None,
) -> str:
    """Folder of a derived table, written once per fingerprint of its inputs.

    `build` makes the table from the files under `inputs`; `params` names any
    setting that changes its rows; `root` replaces the job's shared folder.
    """
    key = input_fingerprint(spark, inputs)
    if params:
        key += "-" + hashlib.sha1(params.encode("utf-8")).hexdigest()[:8]
    base = f"{root.rstrip('/')}/{key}" if root else work_dir(spark, job, key)
    done = [n for n in list_names(spark, base) if has_success_marker(spark, f"{base}/{n}")]
    if done:
        return f"{base}/{done[0]}"
    # Each attempt writes a folder of its own; an attempt stopped part way is
    # left unread, never overwritten.
    attempt = f"{base}/attempt-{uuid.uuid4().hex}"
    build().write.mode("errorifexists").parquet(attempt)
    return attempt


def stored_table(
    spark: SparkSession, job: str, inputs: list[str], build: Callable[[], DataFrame], params: str = ""
) -> DataFrame:
    """The table of `stored_path`; without shared storage it is built in place."""
    if not has_shared_root(spark):
        return build()
    return spark.read.parquet(stored_path(spark, job, inputs, build, params))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` to the shared checkpoint folder and return the reloaded table.

    A session without such a folder keeps the rows on its executors' disks
    instead; lost ones are computed again.
    """
    if has_shared_root(df.sparkSession):
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.DISK_ONLY)


def rewritten(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder as Parquet and return the table read back.

    For loops: a checkpoint hands on what Spark has inferred about its columns,
    which grows with every round until planning takes all of the driver's memory.
    A table read back starts afresh, and its size is known.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished (its `_SUCCESS` file exists)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty if it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; an existing marker is left as it is."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.create(hpath, False).close()
