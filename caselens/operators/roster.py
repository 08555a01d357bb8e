"""Published judge rosters: JSON documents of state code -> ordered names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions.jsontext import with_json

_ROSTER_TYPE = "map<string,array<string>>"


def _lists(docs: DataFrame) -> DataFrame:
    parsed = F.try_variant_get("doc", "$", _ROSTER_TYPE)
    return with_json(docs, "body", "doc").select(
        "doc_id", "published_at", F.explode(parsed).alias("state_code", "judges"))


def roster_entries(docs: DataFrame) -> DataFrame:
    """One row per name of every document: list order kept, repeats kept,
    escapes decoded; an empty list gives no rows."""
    return (_lists(docs)
            .select("doc_id", "published_at", "state_code",
                    F.posexplode("judges").alias("pos", "judge"))
            .withColumn("pos", F.col("pos").cast("int")))


def current_document(docs: DataFrame) -> DataFrame:
    """The document with the greatest ``published_at`` (ties: greater doc_id)."""
    latest = docs.agg(F.max_by(F.struct("doc_id", "published_at", "body"),
                               F.struct("published_at", "doc_id")).alias("d"))
    return latest.select("d.*").filter(F.col("doc_id").isNotNull())


def current_roster(docs: DataFrame) -> DataFrame:
    """(state_code, pos, judge) of the current roster document."""
    return roster_entries(current_document(docs)).select("state_code", "pos", "judge")


def state_judge_counts(docs: DataFrame) -> DataFrame:
    """Names listed per state in the current roster (0 for an empty list)."""
    return (_lists(current_document(docs))
            .select("state_code", F.size("judges").cast("bigint").alias("judge_count")))


def state_judges(codes: DataFrame, roster: DataFrame) -> DataFrame:
    """The current roster list of each request's state, in list order.

    ``codes`` holds (request_id, state_code); the code is upper-cased without
    trimming.  The roster is a fixed, small lookup, so Spark's size-checked
    broadcast join applies.
    """
    keyed = codes.select("request_id", F.upper("state_code").alias("state_code"))
    return keyed.join(roster, "state_code").select("request_id", "pos", "judge")
