"""Writing subsets and stages as Parquet folders."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caselens.session import new_run_folder

log = logging.getLogger(__name__)


def write_parquet(df: DataFrame, path: str, compression: str | None = None,
                  mode: str = "errorifexists") -> int:
    """Write ``df`` to a new Parquet folder and return the rows written.

    The count is observed while writing, so it costs no second pass.  An
    empty input still leaves a readable folder with the schema.  An existing
    folder is never replaced.
    """
    obs = Observation("written")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    rows = int(obs.get["rows"])
    log.info("wrote %d rows to %s", rows, path)
    return rows


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back,
    so that several later steps neither repeat its work nor lose it with an
    executor."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder written by Spark is complete when its ``_SUCCESS`` marker exists."""
    fs, hpath = _fs_and_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(hpath))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` (none when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(hpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (none when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


def _completed(spark: SparkSession, root: str) -> list[str]:
    """Attempts under ``root`` that ran to their end, oldest first."""
    return [p for p in list_folders(spark, root)
            if p.rsplit("/", 1)[-1].startswith("attempt-") and is_complete(spark, p)]


def _new_attempt(root: str) -> str:
    return f"{root.rstrip('/')}/attempt-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def reuse_or_build(spark: SparkSession, root: str, build) -> DataFrame:
    """A stored table under ``root``, built at most once.

    Each build goes to a new ``attempt-*`` folder; the first attempt that
    completed (has ``_SUCCESS``) is reused.  An attempt left incomplete by a
    stop is ignored and a fresh one is written, so nothing is overwritten.
    """
    done = _completed(spark, root)
    if done:
        log.info("reusing %s", done[0])
        return spark.read.parquet(done[0])
    path = _new_attempt(root)
    write_parquet(build(), path)
    return spark.read.parquet(path)


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Store ``df`` as the newest version of the table under ``root``.  Until it
    is complete, and if it never is, ``latest_version`` gives the one before."""
    path = _new_attempt(root)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the table under ``root``."""
    return spark.read.parquet(_completed(spark, root)[-1])
