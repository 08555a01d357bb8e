"""Table access.

Every job reads its inputs from one folder that holds one Parquet file or
folder per table, named ``<table>.parquet``.  The corpus can also be read
from any folder tree (``read_recursive``) or from a folder that may hold
broken files (``read_tolerant``).
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caselens.sources.intake import FILE, unreadable_files
from caselens.sources.sinks import stored

log = logging.getLogger(__name__)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def read_recursive(spark: SparkSession, root: str, schema=None,
                   name_glob: str = "*.parquet") -> DataFrame:
    """Read every Parquet file under ``root`` at any depth.

    ``recursiveFileLookup`` walks the whole tree (partition folders are read
    as plain folders) and ``pathGlobFilter`` keeps only matching file names.
    Giving the schema spares a footer scan for inference on huge trees.
    """
    reader = (spark.read.option("recursiveFileLookup", "true")
              .option("pathGlobFilter", name_glob))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def read_tolerant(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files at any depth, leaving out those that can't be opened.

    Files left out are named in the log.  A file that opens but fails later
    on stops the job, so no rows are lost unseen.  Columns that the files have
    beyond ``schema`` are kept after it.
    """
    skipped = unreadable_files(spark, path, "*")
    for file in skipped:
        log.warning("skipped unreadable file %s", file)
    try:
        found = spark.read.options(recursiveFileLookup="true", mergeSchema="true",
                                   ignoreCorruptFiles="true").parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        found = schema  # every file is broken
    more = [field for field in found if field.name not in schema.names]
    rows = (spark.read.options(recursiveFileLookup="true", ignoreCorruptFiles="false")
            .schema(StructType([*schema, *more])).parquet(path))
    return rows.where(~F.col(FILE).isin(skipped)) if skipped else rows


def first_rows(table: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows of a table read from Parquet files, or all if fewer.

    A plain limit sends whole rows through one task.  Here only the places of
    the rows (file and row number) do; the rows are then read from just the
    files that hold them, in parallel.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    chosen = stored(table.select(*place).limit(n), "first_rows")
    files = [r._file for r in chosen.select("_file").distinct().collect()]  # n at most
    located = table.where(F.col("_metadata.file_path").isin(files)).select("*", *place)
    return located.join(chosen, ["_file", "_row"], "left_semi").drop("_file", "_row")


def stream_table(spark: SparkSession, folder: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a table as a stream, stored as files ``<table>*.parquet`` or as
    folders of that name with part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
