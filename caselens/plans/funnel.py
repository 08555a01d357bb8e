"""Where requests drop out of the recommender."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.plans.recommend import _LATEST_CTE, Recommender

#: Why a request gets no recommendation, in the order of the steps that it passes.
FAILURES = ("no_prompt", "no_state", "no_judges", "not_on_roster", "no_attorneys")

RECOMMENDATION_FUNNEL_SQL = f"""WITH {_LATEST_CTE},
outcomes AS (SELECT date_trunc('month', submitted_at)::DATE AS month, channel, CASE
    WHEN coalesce(prompt, '') = '' THEN 'no_prompt'
    WHEN request_id NOT IN (SELECT request_id FROM codes WHERE state_code IS NOT NULL) THEN 'no_state'
    WHEN request_id NOT IN (SELECT request_id FROM proposed) THEN 'no_judges'
    WHEN request_id NOT IN (SELECT request_id FROM candidates) THEN 'not_on_roster'
    WHEN request_id NOT IN (SELECT request_id FROM ranking) THEN 'no_attorneys'
    ELSE 'recommended' END AS outcome FROM requests)
SELECT month, channel, outcome, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY month, channel) AS share
FROM outcomes GROUP BY month, channel, outcome
"""


def recommendation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per month, channel and outcome, with their share of the month
    and channel.  The outcome is the first step that fails, or 'recommended'."""
    rec = Recommender(spark, folder, store=True)
    passed = [rec.codes.where("state_code is not null"), rec.proposed, rec.candidates,
              rec.candidates.join(rec.scores.select("judge"), "judge", "left_semi")]
    # Each step that a request passes sets a bit, so one aggregation has all of them.
    steps = reduce(DataFrame.unionAll, [step.select("request_id", F.lit(1 << k).alias("step"))
                                        for k, step in enumerate(passed)])
    reached = steps.groupBy("request_id").agg(F.bit_or("step").alias("steps"))
    outcome = F.when(F.coalesce("prompt", F.lit("")) == "", FAILURES[0])
    for k, failure in enumerate(FAILURES[1:]):
        outcome = outcome.when(F.coalesce("steps", F.lit(0)).bitwiseAND(F.lit(1 << k)) == 0, failure)
    counts = (rec.requests.join(reached, "request_id", "left")
              .groupBy(F.trunc("submitted_at", "month").alias("month"), "channel",
                       outcome.otherwise("recommended").alias("outcome")).agg(F.count("*").alias("n")))
    # Few rows are left: months times channels times outcomes.
    totals = counts.groupBy(F.col("month").alias("_month"), F.col("channel").alias("_channel")).agg(F.sum("n").alias("total"))
    return (counts.join(totals, (F.col("month") == F.col("_month")) & F.col("channel").eqNullSafe(F.col("_channel")))
            .select("month", "channel", "outcome", "n", (F.col("n") / F.col("total")).alias("share")))
