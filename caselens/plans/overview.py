"""Jobs that give an overview of the corpus."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caselens.operators import overview
from caselens.plans.corpus import _HAS_TEXT_SQL
from caselens.sources.sinks import stored
from caselens.sources.tables import read_table

COURT_ROLLUP_SQL = f"""
WITH c AS (SELECT *, attorneys IS NOT NULL AND judges IS NOT NULL AND court_short_name IS NOT NULL
                     AND court_full_name IS NOT NULL AND {_HAS_TEXT_SQL} AS ok FROM cases)
SELECT 3 - length(replace(bin(grouping(court_jurisdiction, court_type, court_short_name)), '0', '')) AS level,
       court_jurisdiction, court_type, court_short_name, count(*)::BIGINT AS n, count(*) FILTER (ok)::BIGINT AS usable,
       count(DISTINCT judges)::BIGINT AS judge_values, min(date_filed) AS earliest, max(date_filed) AS latest
FROM c GROUP BY ROLLUP (court_jurisdiction, court_type, court_short_name)
"""


def court_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus at every level, from the whole down to single courts."""
    return overview.rollup(read_table(spark, folder, "cases"))


JUDGE_SHARE_TREND_SQL = """
WITH c AS (SELECT court_jurisdiction, judges, date_filed AS day, count(*) AS k FROM cases
           WHERE date_filed IS NOT NULL GROUP BY ALL),
own AS (SELECT *, sum(k) OVER (PARTITION BY court_jurisdiction, judges ORDER BY day
                               RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND CURRENT ROW) AS n,
               sum(k) OVER (PARTITION BY court_jurisdiction ORDER BY day
                            RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND CURRENT ROW) AS total FROM c)
SELECT court_jurisdiction, judges, day, n::BIGINT AS n, total::BIGINT AS total, n / total AS share FROM own
"""


def judge_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each judge's share of a jurisdiction's decisions over the trailing year."""
    return overview.judge_shares(read_table(spark, folder, "cases"))


#: Periods of collection, from one month to another.
PERIODS = {"2024": (dt.date(2024, 1, 1), dt.date(2024, 12, 1)),
           "2025-07 to 2026-06": (dt.date(2025, 7, 1), dt.date(2026, 6, 1)),
           "all": (None, None)}


def filing_quantiles(spark: SparkSession, folder: str, periods=PERIODS) -> DataFrame:
    """Store monthly summaries of each federal court's filing dates and answer
    from them how the filings of each period spread over time."""
    cases = read_table(spark, folder, "cases").where(
        "court_type = 'FD' AND court_jurisdiction = 'USA, Federal'")
    return overview.filing_spread(stored(overview.monthly_filings(cases), "filing_summaries"), periods)
