"""Overviews of the corpus: levels, trends, filing dates and shared attorneys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.functions.predicates import all_present, has_opinion_text

LEVELS = ("court_jurisdiction", "court_type", "court_short_name")


def rollup(cases: DataFrame) -> DataFrame:
    """Size, usable decisions, judges and time span at every level of ``LEVELS``.

    Decisions are counted once per court and judges value; all levels follow
    from these counts.  ``level`` tells a level's unused columns from nulls in
    the data.
    """
    usable = all_present("attorneys", "judges", "court_short_name", "court_full_name") & has_opinion_text()
    counts = cases.groupBy(*LEVELS, "judges").agg(
        F.count("*").alias("n"), F.count_if(usable).alias("usable"),
        F.min("date_filed").alias("earliest"), F.max("date_filed").alias("latest"))
    measures = [F.sum("n").alias("n"), F.sum("usable").alias("usable"),
                F.count_distinct("judges").alias("judge_values"),
                F.min("earliest").alias("earliest"), F.max("latest").alias("latest")]
    columns = ["level", *LEVELS, "n", "usable", "judge_values", "earliest", "latest"]
    j, t, c = LEVELS
    levels = (counts.groupingSets([[j], [j, t], [j, t, c]], j, t, c)
              .agg(F.grouping_id().alias("unused"), *measures)
              # Each unused column, from the last on, sets a bit.
              .withColumn("level", (3 - F.bit_count("unused")).cast("int")).select(columns))
    # A total without grouping has its row even for an empty corpus.
    whole = counts.agg(*measures).select(
        F.lit(0).alias("level"), *[F.lit(None).cast("string").alias(name) for name in LEVELS],
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n", "usable", "judge_values")], "earliest", "latest")
    return whole.unionAll(levels)


def judge_shares(cases: DataFrame, days: int = 365) -> DataFrame:
    """Each judges value's share of its jurisdiction's decisions over the
    trailing ``days``, on every day on which it has one.

    Decisions are counted by day first, so a window holds a row per day, not
    per decision, even where one jurisdiction has most of them.
    """
    keys = ["court_jurisdiction", "judges"]
    daily = (cases.where("date_filed is not null").groupBy(*keys, F.col("date_filed").alias("day"))
             .agg(F.count("*").alias("count")))
    trailing = lambda *by: Window.partitionBy(*by).orderBy(F.unix_date("day")).rangeBetween(-days, 0)
    totals = (daily.groupBy("court_jurisdiction", "day").agg(F.sum("count").alias("count"))
              .select(F.col("court_jurisdiction").alias("_court"), F.col("day").alias("_day"),
                      F.sum("count").over(trailing("court_jurisdiction")).alias("total")))
    own = daily.withColumn("n", F.sum("count").over(trailing(*keys)))
    return (own.join(totals, F.col("court_jurisdiction").eqNullSafe(F.col("_court")) & (F.col("day") == F.col("_day")))
            .select(*keys, "day", "n", "total", (F.col("n") / F.col("total")).alias("share")))


def monthly_filings(cases: DataFrame, size: int = 1_000) -> DataFrame:
    """A quantile sketch of the filing dates of each court and month of
    collection: ``court_short_name``, ``month``, ``n`` and ``dates``.  ``size``
    sets the sketch's accuracy; at 1,000 ranks are off by 0.3% or so."""
    return (cases.where("date_filed is not null and court_short_name is not null")
            .groupBy("court_short_name", F.trunc("scraped_at", "month").alias("month"))
            .agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint(
                F.unix_date("date_filed").cast("long"), size).alias("dates")))


def filing_spread(monthly: DataFrame, periods: dict[str, tuple[dt.date | None, dt.date | None]],
                  shares: tuple[float, ...] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Filing dates at the given shares per period and court, from the monthly
    sketches alone.  A period runs from one month to another, both included;
    None leaves an end open."""
    inside = [F.when(F.lit(True if first is None else F.col("month") >= F.lit(first))
                     & F.lit(True if last is None else F.col("month") <= F.lit(last)), F.lit(name))
              for name, (first, last) in periods.items()]
    merged = (monthly.withColumn("period", F.explode(F.array_compact(F.array(*inside))))
              .groupBy("period", "court_short_name")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("dates").alias("dates")))
    return merged.select("period", "court_short_name", "n", *[
        F.date_from_unix_date(F.kll_sketch_get_quantile_bigint("dates", F.lit(share)).cast("int"))
        .alias(f"p{round(share * 100):02d}") for share in shares])


def shared_attorneys(named: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated number of attorneys that each two courts share.

    ``named`` has ``court`` and ``attorney``; repeats don't matter.  Each court
    becomes one sketch of at most ``2 ** precision`` hashes, and only sketches
    meet in pairs, which the result has a row for anyway.
    """
    courts = named.groupBy("court").agg(F.theta_sketch_agg("attorney", precision).alias("names"))
    a = courts.select(F.col("court").alias("court_a"), F.col("names").alias("_a"))
    b = courts.select(F.col("court").alias("court_b"), F.col("names").alias("_b"))
    return a.join(b, F.col("court_a") < F.col("court_b")).select(
        "court_a", "court_b", F.theta_sketch_estimate("_a").alias("attorneys_a"),
        F.theta_sketch_estimate("_b").alias("attorneys_b"),
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("shared"))
