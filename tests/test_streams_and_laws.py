"""Streaming jobs equal their batch versions; open-ended jobs obey their laws."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caselens.plans import corpus, recommend
from caselens.streaming import endpoint as es
from tests.oracle import spark_rows


WATCHED = ["cases", "cases", "audio_frames", "playback_ticks", "requests"]


def test_approximate_summary_and_cardinality(spark, sf01):
    exact = corpus.federal_cohort_summary(spark, sf01).first()
    approx = corpus.approx_corpus_summary(spark, sf01).first()
    assert approx.total_rows == exact.total_rows
    assert abs(approx.distinct_courts - exact.distinct_courts) <= 0.05 * exact.distinct_courts
    cases = spark.read.parquet(os.path.join(sf01, "cases.parquet"))
    for row in corpus.approx_value_cardinality(spark, sf01).collect():
        truth = cases.select(F.count_distinct(row.column_name)).first()[0]
        assert abs(row.n_approx - truth) <= 0.05 * truth


def test_approximate_distribution(spark, sf01):
    exact = {(r.court_jurisdiction, r.judges): r.prob
             for r in corpus.judge_distribution(spark, sf01).collect()}
    approx = {(r.court_jurisdiction, r.judges): r.prob
              for r in corpus.approx_judge_distribution(spark, sf01).collect()}
    assert set(approx) <= set(exact)
    for key, prob in exact.items():
        if prob >= 0.01:
            assert abs(approx[key] - prob) <= 0.1 * prob
    for key, prob in approx.items():
        if exact[key] < 0.01:
            assert prob <= 0.02


def test_sample_export_laws(spark, sf01):
    row = corpus.sample_export_verified(spark, sf01).first()
    cases = spark.read.parquet(os.path.join(sf01, "cases.parquet"))
    fed = cases.filter((F.col("court_type") == "FD") & (F.col("court_jurisdiction") == "USA, Federal"))
    bounds = fed.agg(F.min("date_filed"), F.max("date_filed")).first()
    assert row.total_rows == min(100, fed.count())
    assert row.distinct_courts <= row.total_rows
    assert bounds[0] <= row.earliest <= row.latest <= bounds[1]


def test_preview_rows_show_their_source(spark, sf01):
    rows = corpus.preview_rows(spark, sf01).collect()
    assert len({r.case_id for r in rows}) <= len(rows) == 10
    cases = spark.read.parquet(os.path.join(sf01, "cases.parquet"))
    source = {str(r.case_id): r for r in cases.withColumn("n_opinions", F.size("opinions")).where(
        F.col("case_id").isin([int(r.case_id) for r in rows])).collect()}
    for row in rows:
        for name, value in row.asDict().items():
            want = source[row.case_id][name]
            if name == "n_opinions":
                assert value == max(want or 0, 0)
            elif name == "scraped_at":
                assert value[:19] == str(want)[:19]
            else:
                assert value == (None if want is None else str(want)[:120])


def test_sample_per_key_is_repeatable(spark, sf001):
    a = spark_rows(recommend.sample_per_key(spark, sf001))
    b = spark_rows(recommend.sample_per_key(spark, sf001).repartition(7))
    assert a == b
    by_judge = {}
    for judge, pos, attorney, score in a:
        by_judge.setdefault(judge, set()).add(attorney)
        assert 0 <= score <= 1000
    assert all(len(v) == 10 for v in by_judge.values())


def test_distribution_lookup_rejects_unknown(spark, sf001):
    with pytest.raises(corpus.UnknownJurisdiction):
        corpus.distribution_lookup(spark, sf001, "Nowhere, ZZ")


def test_trial_export_bounds_input(spark, sf01):
    """The bound holds for the rows that reach the filter, not for its result."""
    full, scanned, kept = corpus.export_federal_subset(spark, sf01)
    small, scanned_small, kept_small = corpus.export_federal_subset(spark, sf01, max_rows=50)
    assert scanned_small == 50 < scanned and kept_small <= 50 < kept
    ids = {r.case_id for r in full.select("case_id").collect()}
    assert {r.case_id for r in small.select("case_id").collect()} <= ids and small.count() == kept_small


def test_report_facts_are_consistent(spark, sf001):
    segs = recommend.report_segments(spark, sf001)
    offsets = {(r.request_id, r.seq): (r.start_char, r.end_char)
               for r in recommend.segment_offsets(spark, sf001).collect()}
    texts = {}
    for r in segs.collect():
        texts.setdefault(r.request_id, []).append((r.seq, r.text))
    for rid, parts in texts.items():
        script = " ".join(t for _, t in sorted(parts))
        for seq, t in parts:
            start, end = offsets[(rid, seq)]
            assert script[start:end + 1] == t
    docs = recommend.export_results_json(spark, sf001).collect()
    assert len(docs) == segs.select("request_id").distinct().count()


def test_stages_are_reused_and_incomplete_ones_rebuilt(spark, sf001, sf01, tmp_path):
    root = tmp_path / "stages"
    # A stopped earlier run left an attempt without its completion marker.
    (root / "base" / "attempt-000000000000000-broken").mkdir(parents=True)
    first = corpus.staged_federal_summary(spark, sf001, stage_root=str(root)).first()
    want = corpus.federal_cohort_summary(spark, sf001).first()
    assert (first.opinion_rows, first.distinct_courts) == (want.total_rows, want.distinct_courts)
    # A completed stage is reused as stored, even over another input.
    again = corpus.staged_federal_summary(spark, sf01, stage_root=str(root)).first()
    assert (again.base_rows, again.opinion_rows) == (first.base_rows, first.opinion_rows)
    assert again.all_rows > first.all_rows


def test_damaged_stream_state_is_an_error(spark, sf001, tmp_path):
    assert es._flush(spark, str(tmp_path / "none")).count() == 0
    root = tmp_path / "stream"
    assert es.endpoint_stream(spark, sf001, root=str(root)).count() > 0
    (root / "checkpoint" / "state").rename(tmp_path / "lost")
    with pytest.raises(Exception, match="(?i)state"):
        es._flush(spark, str(root / "checkpoint")).count()
