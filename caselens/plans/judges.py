"""Jobs that tie the decision corpus to the judges of the recommender."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.operators import judges as J
from caselens.operators.cohorts import FEDERAL_JURISDICTION
from caselens.plans.recommend import _LATEST_CTE, TOP, Recommender
from caselens.sources.sinks import stored


def _federal(rec: Recommender) -> DataFrame:
    return rec.table("cases").where(F.col("court_jurisdiction") == FEDERAL_JURISDICTION)


_VARIANTS_CTE = f"""{_LATEST_CTE},
names AS (SELECT DISTINCT judge, string_split(regexp_replace(judge, ',? Jr\\.$', ''), ' ')[-1] AS surname
          FROM roster),
ways AS (SELECT judge, lower(unnest([judge, surname, surname || ', J.', surname || ', District Judge'])) AS way
         FROM names),
federal AS (SELECT * FROM cases WHERE court_jurisdiction = 'USA, Federal' AND judges IS NOT NULL),
variants AS (
  SELECT judges, n, CASE WHEN count(DISTINCT judge) = 1 THEN min(judge) END AS judge
  FROM (SELECT judges, count(*)::BIGINT AS n FROM federal GROUP BY judges)
  LEFT JOIN ways ON way = lower(trim(judges, ' ' || chr(9) || chr(10) || chr(13) || chr(160)))
  GROUP BY judges, n)
"""
JUDGE_NAME_VARIANTS_SQL = f"WITH {_VARIANTS_CTE} SELECT judges, judge, n FROM variants"


def judge_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The spellings of judges in federal decisions under their roster names."""
    rec = Recommender(spark, folder)
    return J.name_variants(_federal(rec), rec.roster)


_RECORD_CTE = f"""{_VARIANTS_CTE},
entries AS (
  SELECT DISTINCT case_id, v.judge,
         unnest(regexp_extract_all(attorneys, '(?s)(.*?), for [^.]*\\.', 1)) AS entry
  FROM federal JOIN variants v USING (judges) WHERE v.judge IS NOT NULL),
record AS (
  SELECT judge, attorney, count(DISTINCT case_id)::BIGINT AS decisions
  FROM (SELECT *, regexp_replace(split_part(entry, ',', 1), '^\\s+|\\s+$', '', 'g') AS attorney FROM entries)
  WHERE attorney != '' GROUP BY judge, attorney)
"""
ATTORNEY_TRACK_RECORD_SQL = f"""WITH {_RECORD_CTE}
SELECT judge, (row_number() OVER (PARTITION BY judge ORDER BY decisions DESC, attorney) - 1)::INT AS pos,
       attorney, decisions FROM record
"""


def attorney_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Write in how many decisions each attorney appeared before each roster
    judge; return the table read back."""
    rec = Recommender(spark, folder)
    return stored(J.track_record(_federal(rec), rec.roster), "track_record")


CORPUS_RECOMMENDATION_SQL = f"""WITH {_RECORD_CTE},
decided AS (SELECT v.judge, count(DISTINCT case_id) AS d FROM federal JOIN variants v USING (judges)
            WHERE v.judge IS NOT NULL GROUP BY v.judge),
weighed AS (SELECT p.request_id, p.judge, d, sum(d) OVER (PARTITION BY p.request_id) AS total
            FROM pmf p JOIN decided USING (judge) JOIN requests r USING (request_id) WHERE r.prompt != ''),
points AS (SELECT request_id, attorney, sum(d * decisions) AS p, max(total) AS total
           FROM weighed JOIN record USING (judge) GROUP BY request_id, attorney)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY p DESC, attorney))::INT AS rank,
       attorney, p / total AS score FROM points QUALIFY rank <= 5
"""


def corpus_recommendation(spark: SparkSession, folder: str, k: int = TOP) -> DataFrame:
    """Write the top ``k`` attorneys per admitted request, with judge weights
    and track records both counted from decisions; return the table read back."""
    rec = Recommender(spark, folder, admitted_only=True, store=True)
    ranked = J.rank_by_decisions(rec.candidates, _federal(rec), rec.roster,
                                 attorney_track_record(spark, folder), k)
    return stored(ranked, "corpus_recommendations")


STATE_WEIGHTED_RANKING_SQL = f"""WITH {_LATEST_CTE},
local AS (SELECT trim(split_part(court_jurisdiction, ',', -1)) AS state_code, judges AS judge
          FROM cases WHERE court_jurisdiction LIKE '%,%'),
weights AS (SELECT state_code, judge, count(*) AS n, sum(count(*)) OVER (PARTITION BY state_code) AS total
            FROM local GROUP BY state_code, judge),
points AS (SELECT state_code, attorney, sum(score * n) AS p, max(total) AS total
           FROM (SELECT DISTINCT state_code, judge, attorney, score FROM state_attorney_scores)
           JOIN weights USING (state_code, judge) GROUP BY state_code, attorney)
SELECT request_id, attorney, p / total AS score,
       (row_number() OVER (PARTITION BY request_id ORDER BY p DESC, attorney))::INT AS rank
FROM codes JOIN points USING (state_code)
"""


def state_weighted_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Attorneys per request for cases that go to a court of its state."""
    rec = Recommender(spark, folder)
    return J.state_ranking(rec.codes, rec.table("cases"), rec.table("state_attorney_scores"))


JUDGE_FORECAST_CHECK_SQL = """
WITH once AS (SELECT DISTINCT case_id, court_jurisdiction, court_short_name, judges,
                     date_filed >= DATE '2020-01-01' AS later
              FROM cases WHERE date_filed IS NOT NULL AND judges != ''),
g AS (SELECT 'court_jurisdiction' AS grouping, court_jurisdiction AS group_value, judges, later FROM once
      UNION ALL SELECT 'court_short_name', court_short_name, judges, later FROM once),
p AS (SELECT grouping, group_value, judges, count(*) FILTER (NOT later) AS n, count(*) FILTER (later) AS m
      FROM g WHERE group_value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY grouping, group_value ORDER BY n DESC, judges) AS k,
             sum(n) OVER (PARTITION BY grouping, group_value) AS total FROM p)
SELECT grouping, group_value, sum(m)::BIGINT AS later_rows,
       coalesce(sum(m) FILTER (n > 0), 0)::BIGINT AS seen_rows,
       coalesce(sum(m) FILTER (n > 0 AND k = 1), 0)::BIGINT AS top1_rows,
       coalesce(sum(m) FILTER (n > 0 AND k <= 5), 0)::BIGINT AS top5_rows,
       coalesce(sum(m * n / nullif(total, 0)) / sum(m), 0) AS mean_prob
FROM r GROUP BY ALL HAVING sum(m) > 0
"""


def judge_forecast_check(spark: SparkSession, folder: str,
                         split: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Back-test of the judge estimate at a split date."""
    return J.forecast_check(Recommender(spark, folder).table("cases"), split)
