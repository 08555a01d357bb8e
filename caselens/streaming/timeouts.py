"""Which steps of a request the hosted model answered in time, as both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.operators.places import valid_requests
from caselens.sources import schemas
from caselens.sources.tables import stream_table
from caselens.streaming.common import epoch_writer, read_epochs, run_until_caught_up, stream_root

#: Seconds from the request's submission within which each step must be answered.
LIMITS = {"state": 15, "judges": 20, "images": 30}
SCHEMA = "request_id long, step string, wait double"


def reply_timeouts_stream(spark: SparkSession, folder: str, root: str | None = None,
                          lateness: str | None = None) -> DataFrame:
    """Per admitted request and step: whether a reply came within the step's
    limit (``answered``) and after how many seconds the first one did (``wait``).

    Requests and replies are joined as streams, so either may be read first.
    Each request also brings one row per step without a wait, which stands
    where no reply is in time.  A match is written once, under its batch's epoch;
    the final read keeps the shortest wait, so copies and retries change nothing.

    Without ``lateness`` both sides stay in the join's state, and rows may come in
    any order.  With it, such as ``"1 hour"``, rows that come later than that
    after newer ones are passed over, and the state holds only the time between.
    """
    root = root or stream_root(spark, "reply_timeouts", folder)
    asked = valid_requests(stream_table(spark, folder, "requests", schemas.REQUESTS)).select(
        "request_id", F.col("submitted_at").cast("timestamp").alias("submitted_at"))
    replies = stream_table(spark, folder, "model_replies", schemas.MODEL_REPLIES).select(
        F.col("request_id").alias("replied_to"), "step", F.col("received_at").cast("timestamp").alias("received_at"))
    steps = asked.select("request_id", F.explode(F.array(*map(F.lit, LIMITS))).alias("step"),
                         F.lit(None).cast("double").alias("wait"))
    if lateness:
        asked = asked.withWatermark("submitted_at", lateness)
        replies = replies.withWatermark("received_at", lateness)
    wait = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / 1e6
    limit = F.create_map(*[F.lit(x) for pair in LIMITS.items() for x in pair])[F.col("step")]
    # The longest limit bounds how long a row can still find a partner.
    in_reach = (F.col("received_at") >= F.col("submitted_at")) & (
        F.col("received_at") <= F.col("submitted_at") + F.expr(f"interval {max(LIMITS.values())} seconds"))
    answers = (replies.where(F.col("step").isin(*LIMITS))
               .join(asked, (F.col("request_id") == F.col("replied_to")) & in_reach)
               .where(wait <= limit).select("request_id", "step", wait.alias("wait")))
    run_until_caught_up(answers.unionByName(steps).writeStream.foreachBatch(epoch_writer(f"{root}/waits")),
                        f"{root}/checkpoint")
    return (read_epochs(spark, f"{root}/waits", SCHEMA).groupBy("request_id", "step")
            .agg(F.min("wait").alias("wait"))
            .select("request_id", "step", F.col("wait").isNotNull().alias("answered"), "wait"))


REPLY_TIMEOUTS_SQL = """
WITH limits(step, seconds) AS (VALUES ('state', 15), ('judges', 20), ('images', 30))
SELECT q.request_id, l.step, count(r.reply_id) > 0 AS answered,
       min(epoch_us(r.received_at) - epoch_us(q.submitted_at)) / 1e6 AS wait
FROM requests q CROSS JOIN limits l
LEFT JOIN model_replies r ON r.request_id = q.request_id AND r.step = l.step
  AND r.received_at BETWEEN q.submitted_at AND q.submitted_at + to_seconds(l.seconds)
WHERE q.prompt <> ''
GROUP BY ALL
"""
