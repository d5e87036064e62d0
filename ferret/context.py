"""Session-level helpers shared by all jobs.

Jobs write their side outputs (quarantine tables, reports, persisted indexes,
iteration state) below one shared root.  The root is read from the session:
``spark.ferret.outputDir`` when set, else ``<spark.checkpoint.dir>/ferret``.
On a cluster that folder must be shared storage; only a local master may fall
back to a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in rows, that jobs broadcast without further checks.
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ferret jobs")
        configured = tempfile.mkdtemp(prefix="ferret-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Root folder below which jobs write their outputs."""
    root = spark.conf.get("spark.ferret.outputDir", None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ferret"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never used folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change settings of the session for the length of a block."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, through the Hadoop file system of the session."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a log) through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(conf).create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(conf).open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def persist_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back.

    Reading the written table back cuts the lineage, so later stages neither
    recompute the input nor depend on executors that held it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def jtrim(col: Column | str) -> Column:
    """Trim every control and space character (code points up to U+0020) from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")




_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Python functions that run in tasks unpickle references to ferret modules;
    the package is zipped and added with ``addPyFile`` unless workers already
    have it on their path.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    _SHIPPED.add(id(sc))
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="ferret-pkg-"), "ferret.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)


def spread_rows(df: DataFrame) -> DataFrame:
    """Spread heavy rows (whole files) over all cores when the input has fewer splits.

    Large inputs already arrive in more splits than cores and pass unchanged;
    a small table of big rows (one Parquet file of whole documents) would
    otherwise run its parsing in a single task.
    """
    spark = df.sparkSession
    n = spark.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


def bounded_rows(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> list:
    """The rows of a table that is small by design; fails beyond ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows")
    return rows


def local_copy(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """A small table rebuilt from its collected rows (fails beyond ``limit`` rows).

    For inputs bounded by design, such as topics and their terms, this evaluates
    the input once and gives later stages a plan with no recomputation.
    """
    return df.sparkSession.createDataFrame(bounded_rows(df, limit), df.schema)
