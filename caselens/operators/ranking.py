"""Candidate judges, assignment weights and attorney rankings per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POOL_SIZE = 20
PER_JUDGE = 10
MAX_SCORE = 1000


def validate_candidates(proposed: DataFrame, roster: DataFrame) -> DataFrame:
    """Proposed names found exactly in the request's state roster.

    ``proposed`` is (request_id, state_code, pos, name).  Order and repeats of the proposal are kept; ``pos`` is the
    position among the kept names.
    """
    listed = roster.select("state_code", F.col("judge").alias("name")).distinct()
    keyed = proposed.withColumn("state_code", F.upper("state_code"))
    kept = keyed.join(listed, ["state_code", "name"], "left_semi")
    order = Window.partitionBy("request_id").orderBy("pos")
    return kept.select("request_id",
                       (F.row_number().over(order) - 1).cast("int").alias("pos"),
                       F.col("name").alias("judge"))


def uniform_pmf(candidates: DataFrame) -> DataFrame:
    """Each distinct candidate weighs 1/n, n counting repeats.

    Carries ``n`` so that weighted sums can be formed from integers and
    divided once, which keeps ties exact.
    """
    per_name = candidates.groupBy("request_id", "judge").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("copies"))
    n = F.sum("copies").over(Window.partitionBy("request_id"))
    return (per_name.withColumn("n", n.cast("bigint"))
            .select("request_id", "judge", "first_pos",
                    (F.lit(1.0) / F.col("n")).alias("prob"), "n"))


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Exact copies of score rows count once."""
    return scores.select("judge", "attorney", "score").distinct()


def weighted_ranking(pmf: DataFrame, scores: DataFrame) -> DataFrame:
    """Per request and attorney: (sum of integer scores under its distinct
    candidates) / n, ranked descending, ties by attorney.

    Unscored judges add nothing and weights are not renormalised.  The
    scores table is a fixed lookup joined by Spark's size-checked broadcast;
    the sum, the division and the rank all run on the request partitioning.
    """
    pairs = pmf.select("request_id", "judge", "n").join(distinct_scores(scores), "judge")
    summed = pairs.groupBy("request_id", "attorney").agg(
        F.sum("score").alias("total"), F.max("n").alias("n"))
    order = Window.partitionBy("request_id").orderBy(F.desc("total"), "attorney")
    return summed.select("request_id", "attorney",
                         (F.col("total") / F.col("n")).alias("score"),
                         F.row_number().over(order).cast("int").alias("rank"))


def weighted_ranking_by(weights: DataFrame, scores: DataFrame) -> DataFrame:
    """Ranking with arbitrary weights given as integer ``num`` over ``den``.

    ``weights`` holds (request_id, judge, num, den) with one ``den`` per
    request; sums of ``score * num`` are integers, so ties stay exact.
    """
    pairs = weights.join(distinct_scores(scores), "judge")
    summed = pairs.groupBy("request_id", "attorney").agg(
        F.sum(F.col("score") * F.col("num")).alias("total"), F.max("den").alias("den"))
    order = Window.partitionBy("request_id").orderBy(F.desc("total"), "attorney")
    return summed.select("request_id", "attorney",
                         (F.col("total") / F.col("den")).alias("score"),
                         F.row_number().over(order).cast("int").alias("rank"))


def top_k(ranking: DataFrame, k: int = 5) -> DataFrame:
    return ranking.filter(F.col("rank") <= k).select("request_id", "rank", "attorney", "score")


def winner_scores_by_judge(ranking: DataFrame, pmf: DataFrame, scores: DataFrame) -> DataFrame:
    """The rank-1 attorney's raw score under each distinct candidate (0 when
    unscored); requests without a winner give no rows."""
    winner = ranking.filter(F.col("rank") == 1).select("request_id", "attorney")
    cands = pmf.select("request_id", "judge", "first_pos").join(winner, "request_id")
    raw = distinct_scores(scores)
    return (cands.join(raw, ["judge", "attorney"], "left")
            .select("request_id", "judge", "first_pos", "attorney",
                    F.coalesce(F.col("score"), F.lit(0)).cast("int").alias("score")))


def strongest_judge(winner_scores: DataFrame) -> DataFrame:
    """Per request, the candidate with the winner's highest raw score; the
    earliest candidate wins ties."""
    best = winner_scores.groupBy("request_id").agg(
        F.max_by(F.struct("attorney", "judge", "score"),
                 F.struct("score", (-F.col("first_pos")).alias("p"))).alias("b"))
    return best.select("request_id", "b.attorney", "b.judge", "b.score")


def sample_per_key(judges: DataFrame) -> DataFrame:
    """Placeholder scores: per judge, ten distinct attorneys of a pool of
    twenty with an integer score in 0..1000.

    Choice and score come from hashes of the judge's name, so the rows are the
    same in every run and under any partitioning.  All the work happens inside
    each row: no shuffle and no join.
    """
    pool = F.transform(
        F.sequence(F.lit(1), F.lit(POOL_SIZE)),
        lambda a: F.struct(F.xxhash64(F.col("judge"), a).alias("h"), a.alias("a")))
    chosen = F.slice(F.array_sort(pool), 1, PER_JUDGE)
    picked = judges.select("judge", F.posexplode(chosen).alias("pos", "c"))
    return picked.select(
        "judge", F.col("pos").cast("int").alias("pos"),
        F.concat(F.lit("attorney"), F.col("c.a").cast("string")).alias("attorney"),
        F.pmod(F.xxhash64(F.col("judge"), F.col("c.a"), F.lit("score")),
               F.lit(MAX_SCORE + 1)).cast("int").alias("score"))
