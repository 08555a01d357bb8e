"""Taking in delivered files whose columns differ and some of which are broken."""

from __future__ import annotations

import io
import logging
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from caselens.session import new_run_folder

log = logging.getLogger(__name__)

FILE = "_metadata.file_path"
#: Bytes of a Parquet file without rows, at most.
EMPTY_FILE = 64_000_000


@F.pandas_udf(BooleanType())
def _opens(content: pd.Series) -> pd.Series:
    """Whether each file's bytes are a Parquet file."""
    def one(data: bytes) -> bool:
        try:
            return pq.ParquetFile(io.BytesIO(data)).metadata is not None
        except (pa.ArrowException, OSError):
            return False
    return content.map(one).astype(bool)


def unreadable_files(spark: SparkSession, root: str, names: str = "*.parquet") -> list[str]:
    """Paths of files under ``root`` called like ``names`` that can't be opened.

    Files that yield a row number are fine.  Only the rest, empty and broken
    ones, are opened, in Spark tasks.  An empty file is small, so a large one
    without rows is broken.
    """
    deep = {"recursiveFileLookup": "true", "pathGlobFilter": names}
    listed = spark.read.format("binaryFile").options(**deep).load(root).select(F.col(FILE).alias("file"))
    # No column is read, so any schema will do; it spares looking for one.
    filled = (spark.read.options(**deep, ignoreCorruptFiles="true").schema("any int").parquet(root)
              .select(F.col(FILE).alias("file")).distinct())
    silent = {row.file for row in listed.join(filled, "file", "left_anti").collect()}
    if not silent:
        return []
    small = (spark.read.format("binaryFile").load([unquote(file) for file in silent])
             .where(F.col("length") <= EMPTY_FILE))
    return sorted(silent - {row.file for row in small.where(_opens("content")).select(
        F.col(FILE).alias("file")).collect()})


def take_in(spark: SparkSession, root: str, key: str,
            out: str | None = None) -> tuple[DataFrame, list[str]]:
    """Merge all deliveries under ``root`` into one Parquet folder.

    Every column of any readable file is kept, NULL where a row's file lacks
    it, and copies of a ``key`` are stored once.  Returns the stored table and
    the paths of the files left out.  Those alone are left out: a file that
    opens but fails later on stops the job instead of losing rows unseen.
    """
    skipped = unreadable_files(spark, root)
    for path in skipped:
        log.warning("skipped unreadable file %s", path)
    deep = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
    columns = spark.read.options(**deep, mergeSchema="true", ignoreCorruptFiles="true").parquet(root).schema
    rows = spark.read.options(**deep, ignoreCorruptFiles="false").schema(columns).parquet(root)
    if skipped:
        rows = rows.where(~F.col(FILE).isin(skipped))
    out = out or new_run_folder(spark, "intake")
    rows.dropDuplicates([key]).write.parquet(out)
    return spark.read.schema(columns).parquet(out), skipped
