"""Stored model replies: the latest reply per request and step, and what it says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions.jsontext import with_json, with_reply_content
from caselens.functions.text import first_state_code, strip_code_fence

STEPS = ("state", "judges", "images")


def latest_replies(replies: DataFrame) -> DataFrame:
    """One row per (request_id, step): the reply with the greatest
    ``received_at``, ties to the greater ``reply_id``.

    ``max_by`` keeps one candidate per group in the map-side partial
    aggregation, so exact copies and retries cost nothing extra.
    """
    order = F.struct("received_at", "reply_id")
    return (replies.groupBy("request_id", "step")
            .agg(F.max_by(F.struct("reply_id", "body"), order).alias("r"))
            .select("request_id", "step", F.col("r.reply_id").alias("reply_id"),
                    F.col("r.body").alias("body")))


def latest_by_request(replies: DataFrame, *more: Column) -> DataFrame:
    """One row per request with what its latest reply of each step says.

    Columns: ``state`` (a struct with the ``code``; NULL without a state
    reply), ``judges`` (position and name of each proposed judge) and
    ``images`` (judge to portrait URL).  Replies are parsed ahead of the
    shuffle, so response bodies never travel; columns that a job doesn't read
    are not parsed.  ``more`` holds further aggregates of the request.
    """
    staged = with_reply_content(replies, "body", "content")
    staged = with_json(staged.withColumn("cleaned", strip_code_fence("content")), "cleaned", "doc")
    text = lambda v: F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    names = F.transform(F.try_variant_get("doc", "$", "array<variant>"), lambda v, i: F.struct(
        i.cast("int").alias("pos"), text(v).alias("name")))
    said = staged.select("*", F.struct(first_state_code("content").alias("code")).alias("state"),
                         F.filter(names, lambda n: n["name"].isNotNull()).alias("judges"),
                         F.transform_values(F.try_variant_get("doc", "$", "map<string,variant>"),
                                            lambda _, v: text(v)).alias("images"))
    order = F.struct("received_at", "reply_id")
    latest = [F.max_by(step, F.when(F.col("step") == step, order)).alias(step) for step in STEPS]
    return said.groupBy("request_id").agg(*latest, *more)


def contents(latest: DataFrame) -> DataFrame:
    """The assistant text of each chosen reply (NULL when the body is invalid)."""
    return with_reply_content(latest, "body", "content").select(
        "request_id", "step", "reply_id", "content")


def state_codes(by_request: DataFrame) -> DataFrame:
    """Per request with a state reply: the first two-capital word, or NULL."""
    return by_request.filter(F.col("state").isNotNull()).select(
        "request_id", F.col("state.code").alias("state_code"))


def judge_lists(by_request: DataFrame) -> DataFrame:
    """Proposed names from the latest judges reply: one row per string element
    of a valid JSON array, with its zero-based position and the request's
    ``state_code``."""
    return by_request.select("request_id", F.col("state.code").alias("state_code"),
                             F.inline("judges"))


def image_maps(by_request: DataFrame) -> DataFrame:
    """Judge -> portrait URL pairs from the latest images reply: one row per
    distinct key of a valid JSON object, NULL unless the value is a string."""
    return by_request.select("request_id", F.explode("images").alias("judge", "image_url"))


def cleaned_fences(latest: DataFrame) -> DataFrame:
    """Latest judges and images replies with any code fence removed."""
    staged = with_reply_content(latest.filter(F.col("step").isin("judges", "images")),
                                "body", "content")
    return staged.select("request_id", "step", strip_code_fence("content").alias("cleaned"))
