"""Judge assignment probabilities estimated from decision counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.sources.sinks import stored

KEYS = ("court_jurisdiction", "judges")
#: Parts over which the pairs of one jurisdiction are spread in a join.
SPREAD = 64


def judge_case_counts(cases: DataFrame) -> DataFrame:
    """Rows per (jurisdiction, judges) pair; NULL is a key in both columns."""
    return cases.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))


def with_totals(counts: DataFrame) -> DataFrame:
    """Add the jurisdiction total and ``prob = n / total`` to pair counts.

    One jurisdiction holds most rows, so its pairs must not meet in one task.
    Totals come from a second, tiny aggregation, with one copy for each of
    ``SPREAD`` parts; a pair joins the copy of its own part.
    """
    totals = (counts.groupBy(F.col("court_jurisdiction").alias("_j"))
              .agg(F.sum("n").cast("bigint").alias("total"))
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    joined = counts.join(totals, F.col("court_jurisdiction").eqNullSafe(F.col("_j"))
                         & (F.pmod(F.hash("judges"), F.lit(SPREAD)) == F.col("_part")))
    return joined.select(*KEYS, "n", "total",
                         (F.col("n") / F.col("total")).alias("prob"))


def judge_distribution(cases: DataFrame) -> DataFrame:
    """P(judges | jurisdiction) = pair rows / jurisdiction rows, unsmoothed."""
    return with_totals(judge_case_counts(cases.select(*KEYS)))


def distinct_jurisdictions(cases: DataFrame) -> DataFrame:
    return cases.select("court_jurisdiction").distinct()


def ranked(distribution: DataFrame) -> DataFrame:
    """One jurisdiction's pairs ranked by probability (ties: judges, NULL first).

    Rows are sorted over many tasks by range.  A row's rank is its place within
    its range plus the rows of all ranges before, so only one count per range
    meets in one task.
    """
    order = [F.desc("n"), F.asc_nulls_first("judges")]
    placed = stored(distribution.select("judges", "n", "prob").repartitionByRange(*order)
                    .sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()), "ranked")
    # The id holds the partition above its lowest 33 bits and the row's place below.
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.count("*").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.col("_at") - F.shiftleft("_range", 33)
    return placed.join(offsets, "_range").select(
        (F.col("_before") + place + 1).cast("int").alias("rank"), "judges", "n", "prob")


def approx_judge_distribution(cases: DataFrame, tracked: int = 16_384,
                              min_prob: float = 0.005) -> DataFrame:
    """Probabilities of the frequent judges from one pass over the corpus.

    A frequent-items sketch per jurisdiction keeps about ``tracked`` judges
    values, so a hot jurisdiction costs one sketch per partition.  Its counts
    are off by a few rows in ``tracked`` at most; pairs estimated below
    ``min_prob`` are left out, since they may be noise.  NULL is a value.
    """
    most = int(1 / min_prob)
    sketched = cases.groupBy("court_jurisdiction").agg(
        F.expr(f"approx_top_k(judges, {most}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("total"))
    return (sketched.select("court_jurisdiction", "total", F.explode("top").alias("t"))
            .select("court_jurisdiction", F.col("t.item").alias("judges"),
                    (F.col("t.count") / F.col("total")).alias("prob"))
            .filter(F.col("prob") >= min_prob))
