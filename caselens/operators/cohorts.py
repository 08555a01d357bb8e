"""Cohorts of the decision corpus and their one-row summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions.predicates import (all_present, at_least, conjunction,
                                           equals, has_opinion_text,
                                           trailing_cutoff)

FEDERAL_DISTRICT = "FD"
STATE_TRIAL = "ST"
FEDERAL_JURISDICTION = "USA, Federal"
COHORT_START = dt.date(2001, 1, 1)
COURT_FIELDS = ("attorneys", "judges", "court_short_name", "court_full_name")


def federal_base(court_type: str = FEDERAL_DISTRICT) -> Column:
    """Federal district rows filed since 2001 with counsel, judges and court
    names; the opinion test is left out (it is the costly nested one)."""
    return conjunction([
        equals("court_type", court_type),
        equals("court_jurisdiction", FEDERAL_JURISDICTION),
        at_least("date_filed", COHORT_START),
        all_present(*COURT_FIELDS),
    ])


def federal_with_opinion() -> Column:
    """The federal district cohort: the base test, then opinion text last."""
    return federal_base() & has_opinion_text()


def state_trial() -> Column:
    """State trial rows since 2001 with counsel, judges, court names and
    opinion text; the jurisdiction is not tested."""
    return conjunction([
        equals("court_type", STATE_TRIAL),
        at_least("date_filed", COHORT_START),
        all_present(*COURT_FIELDS),
        has_opinion_text(),
    ])


def recent_federal(as_of: dt.date | None = None, years: int = 10) -> Column:
    """Recent federal district rows with counsel, judges and an opinions list.

    The list may be empty or hold no text; the jurisdiction is not tested.
    """
    return conjunction([
        equals("court_type", FEDERAL_DISTRICT),
        at_least("date_filed", trailing_cutoff(as_of, years)),
        all_present("attorneys", "judges", "opinions"),
    ])


def summarize(df: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """One row: rows, distinct non-NULL courts, first and last filing date.

    An empty input still gives one row (0, 0, NULL, NULL).  With
    ``exact=False`` the court count is a HyperLogLog++ estimate, which keeps
    the aggregation a single pass of fixed-size sketches.
    """
    courts = (F.count_distinct("court_short_name") if exact
              else F.approx_count_distinct("court_short_name", rsd))
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        courts.cast("bigint").alias("distinct_courts"),
        F.min("date_filed").alias("earliest"),
        F.max("date_filed").alias("latest"),
    )


def scanned_and_matched(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows scanned and rows matching, in one pass over the table."""
    return df.agg(
        F.count(F.lit(1)).alias("scanned_rows"),
        F.count_if(predicate).alias("matched_rows"),
    )


def count_questions(cases: DataFrame, questions: dict[int, list]) -> DataFrame:
    """One row per question with the rows ``scanned`` and those that meet all
    of its conditions (``matched``); every question shares one scan."""
    matched = [F.struct(F.lit(q).alias("question"), F.count(F.lit(1)).alias("scanned"),
                        F.count_if(conjunction(conditions)).alias("matched"))
               for q, conditions in questions.items()]
    return cases.agg(F.array(*matched).alias("answers")).select(F.inline("answers"))
