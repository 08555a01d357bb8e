"""The physical plans keep filters and column pruning at the scan."""

import os

from caselens.operators import cohorts
from caselens.plans import corpus, recommend


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_filters_are_pushed_and_opinions_pruned(spark, sf001):
    cases = spark.read.parquet(os.path.join(sf001, "cases.parquet"))
    plan = _plan(cohorts.summarize(cases.filter(cohorts.federal_with_opinion())))
    assert "EqualTo(court_type,FD)" in plan
    assert "EqualTo(court_jurisdiction,USA, Federal)" in plan
    assert "GreaterThanOrEqual(date_filed,2001-01-01)" in plan
    # Only the text field of the nested opinions is read.
    assert "opinions:array<struct<opinion_text:string>>" in plan
    assert "case_name" not in plan


def test_reports_do_not_read_replies_again(spark, sf001):
    # Replies are read once, for the stored candidates.
    assert "body:string" not in _plan(recommend.report_segments(spark, sf001))


def test_batch_plans_run_no_python(spark, sf001):
    for df in (corpus.judge_distribution(spark, sf001), recommend.weighted_ranking(spark, sf001),
               recommend.timed_report(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
