"""Incremental corpus rollups over decision files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.operators import cohorts, distributions
from caselens.sources import schemas
from caselens.sources.tables import stream_table
from caselens.streaming.common import (completed_epochs, epoch_writer, read_epochs,
                                       run_until_caught_up, stream_root, write_epoch)


def cohort_summary_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Federal cohort summary kept current as decision files arrive.

    The streaming state is one row per court (count, first and last date),
    so it stays as small as the set of courts; each micro-batch writes the
    whole per-court table as a snapshot and the one-row summary is read from
    the latest snapshot.
    """
    root = root or stream_root(spark, "cohort_summary", folder)
    cases = stream_table(spark, folder, "cases", schemas.CASES)
    per_court = (cases.filter(cohorts.federal_with_opinion())
                 .groupBy("court_short_name")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("date_filed").alias("first"),
                      F.max("date_filed").alias("last")))
    writer = (per_court.writeStream.outputMode("complete")
              .foreachBatch(epoch_writer(f"{root}/snapshots")))
    run_until_caught_up(writer, f"{root}/checkpoint")
    latest = max(completed_epochs(spark, f"{root}/snapshots"), default=0)
    snap = read_epochs(spark, f"{root}/snapshots",
                       "court_short_name string, n long, first date, last date", since=latest)
    return snap.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count("court_short_name").cast("bigint").alias("distinct_courts"),
        F.min("first").alias("earliest"), F.max("last").alias("latest"))


def judge_distribution_stream(spark: SparkSession, folder: str,
                              root: str | None = None) -> DataFrame:
    """Judge-given-jurisdiction probabilities kept current as files arrive.

    Pair counts are a streaming aggregation in update mode: each micro-batch
    writes only the pairs it changed, tagged with its epoch.  At the end of a
    run, the latest value of each pair is stored as a table of its own, so the
    next run reads that and the changes since, not the whole history.
    """
    root = root or stream_root(spark, "judge_distribution", folder)
    cases = stream_table(spark, folder, "cases", schemas.CASES)
    counts = cases.groupBy("court_jurisdiction", "judges").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(epoch_writer(f"{root}/updates"))
    run_until_caught_up(writer, f"{root}/checkpoint")
    pairs, updates = f"{root}/pairs", f"{root}/updates"
    schema = "court_jurisdiction string, judges string, n long"
    known = max(completed_epochs(spark, pairs), default=-1)
    latest = max(completed_epochs(spark, updates, since=known + 1), default=known)
    if latest > known:
        values = read_epochs(spark, pairs, schema, since=known).unionByName(
            read_epochs(spark, updates, schema, since=known + 1))
        write_epoch(values.groupBy("court_jurisdiction", "judges")
                    .agg(F.max_by("n", "epoch").alias("n")), pairs, latest)
    return distributions.with_totals(read_epochs(spark, pairs, schema, since=latest).drop("epoch"))
