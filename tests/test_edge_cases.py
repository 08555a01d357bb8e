"""Hand-built rows, including odd ones, for the operators' corner cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caselens.functions import formatting, jsontext, predicates, text
from caselens.operators import distributions, places, profile, ranking, report, signals

OPINIONS = "opinions array<struct<opinion_text:string>>"


def test_has_opinion_text(spark):
    rows = [(None,), ([],), ([(None,)],), ([("",)],), ([(None,), ("x",)],)]
    df = spark.createDataFrame(rows, OPINIONS)
    got = [r[0] for r in df.select(predicates.has_opinion_text()).collect()]
    assert got == [False, False, False, True, True]


def test_at_least_dates_and_nulls(spark):
    df = spark.createDataFrame([(dt.date(2000, 12, 31),), (dt.date(2001, 1, 1),), (None,)],
                               "d date")
    kept = df.filter(predicates.at_least("d", "2001-01-01")).collect()
    assert [r.d for r in kept] == [dt.date(2001, 1, 1)]


def test_trailing_cutoff_has_no_leap_days():
    assert predicates.trailing_cutoff(dt.date(2025, 1, 1), 10) == dt.date(2015, 1, 4)


def test_value_counts_merge_null_with_none_text(spark):
    df = spark.createDataFrame([("a",), (None,), ("None",)], "c string")
    got = {(r.value, r.n) for r in profile.value_counts(df, ["c"]).collect()}
    assert got == {("None", 2), ("a", 1)}


def test_judge_distribution_keeps_null_and_panels(spark):
    df = spark.createDataFrame([("J", "A"), ("J", "A"), ("J", "A, B"), ("J", None)],
                               "court_jurisdiction string, judges string")
    got = {(r.judges, r.prob) for r in distributions.judge_distribution(df).collect()}
    assert got == {("A", 0.5), ("A, B", 0.25), (None, 0.25)}


def test_uniform_pmf_counts_repeats(spark):
    cands = spark.createDataFrame([(1, 0, "A"), (1, 1, "A"), (1, 2, "B")],
                                  "request_id long, pos int, judge string")
    got = {(r.judge, r.first_pos, round(r.prob, 6)) for r in ranking.uniform_pmf(cands).collect()}
    assert got == {("A", 0, round(1 / 3, 6)), ("B", 2, round(1 / 3, 6))}


def test_weighted_ranking_and_strongest_judge(spark):
    # Weights 0.5, 0.3, 0.2 as integer shares of 10.
    weights = spark.createDataFrame([(1, "A", 5, 10), (1, "B", 3, 10), (1, "C", 2, 10)],
                                    "request_id long, judge string, num long, den long")
    scores = spark.createDataFrame([("A", 0, "x", 100), ("A", 1, "y", 200), ("B", 0, "x", 300),
                                    ("B", 0, "x", 300)],
                                   "judge string, pos int, attorney string, score int")
    ranked = {(r.attorney, r.score, r.rank)
              for r in ranking.weighted_ranking_by(weights, scores).collect()}
    assert ranked == {("x", 140.0, 1), ("y", 100.0, 2)}


def test_strongest_judge_first_candidate_wins_ties(spark):
    ws = spark.createDataFrame([(1, "A", 0, "x", 0), (1, "B", 1, "x", 0)],
                               "request_id long, judge string, first_pos int, attorney string, "
                               "score int")
    row = ranking.strongest_judge(ws).collect()[0]
    assert (row.judge, row.score) == ("A", 0)


def test_state_code_extraction(spark):
    df = spark.createDataFrame([("TX",), ("US: TX",), ("tx",), ("TEX",), ("In TX.",), (None,)],
                               "s string")
    got = [r[0] for r in df.select(text.first_state_code("s")).collect()]
    assert got == ["TX", "US", None, None, "TX", None]


def test_code_fences_and_strict_json(spark):
    # Made-up model replies for the test.
    rows = ['["A"]', '```json\n["A", "B"]\n```', '```["A"]```', '```json ["A"]```',
            'Here you go: ["A"]', '["A"] trailing', "['A']", '[1, "A"]']
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    staged = df.withColumn("c", text.strip_code_fence("s"))
    staged = jsontext.with_json(staged, "c", "v")
    arrays = staged.select(F.try_variant_get("v", "$", "array<variant>").alias("a")).collect()
    sizes = [None if r.a is None else len(r.a) for r in arrays]
    assert sizes == [1, 2, 1, None, None, None, None, 2]


def test_repeated_json_keys_keep_last(spark):
    df = spark.createDataFrame([('{"k": "1", "m": null, "k": "2"}',)], "s string")
    got = jsontext.with_json(df, "s", "v").select(
        F.try_variant_get("v", "$.k", "string").alias("k")).collect()
    assert got[0].k == "2"


def test_unicode_strip(spark):
    df = spark.createDataFrame([(" \t hi  there\n　",), (None,)], "s string")
    assert [r[0] for r in df.select(text.strip_space("s")).collect()] == ["hi  there", None]


def test_half_even_formats(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (1000.0,)], "x double")
    got = [r[0] for r in df.select(formatting.whole_half_even("x")).collect()]
    assert got == [0, 2, 2, 1000]
    assert spark.createDataFrame([(1234,)], "n long").select(
        formatting.thousands("n")).first()[0] == "1,234"


def test_four_decimals_round_the_exact_value(spark):
    values = [0.0, 0.25, 0.00005, 0.00015, 0.03125, 0.09375, 1.0, 0.99995, 1234.0, -0.5, 1e-300, None]
    values += [(2 * k + 1) / 20_000 for k in range(5_000)]  # nearest to a tie, on either side
    values += [a / b for a in range(1, 40) for b in range(a, 2_000, 37)]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    for x, got in rows.select("x", formatting.four_decimals("x")).collect():
        assert got == (None if x is None else f"{x:.4f}")


def test_serial_list(spark):
    df = spark.createDataFrame([([],), (["A"],), (["A", "B"],), (["A", "B", "C"],)],
                               "a array<string>")
    got = [r[0] for r in df.select(text.serial_list("a")).collect()]
    assert got == ["", "A", "A, and B", "A, B, and C"]


def test_resolve_state_whole_words_and_longest(spark):
    # Made-up gazetteer and prompts.
    places_df = spark.createDataFrame(
        [(1, "City1", "AA", "D1", None), (2, "City10", "BB", "D2", None),
         (3, " Port  Wex ", "CC", "D3", None), (4, "Port", "DD", "D4", None)],
        "place_id long, city string, state_code string, district string, population long")
    reqs = spark.createDataFrame(
        [(1, "help in city10 now"), (2, "found in PORT  WEX."), (3, "cityx"), (4, ""),
         (5, None), (6, "port and City1")],
        "request_id long, prompt string")
    got = {r.request_id: r.state_code for r in
           places.resolve_state(reqs, places_df, places.max_place_words(places_df)).collect()}
    assert got == {1: "BB", 2: "CC", 3: None, 6: "AA"}


def test_report_segment_counts(spark):
    reqs = spark.createDataFrame([(i,) for i in range(4)], "request_id long")
    cands = spark.createDataFrame([], "request_id long, pos int, judge string")
    rank_rows = [(1, "a", 10.0, 1), (2, "a", 10.0, 1), (2, "b", 5.0, 2),
                 (3, "a", 3.0, 1), (3, "b", 2.0, 2), (3, "c", 1.0, 3), (3, "d", 0.5, 4)]
    ranked = spark.createDataFrame(rank_rows,
                                   "request_id long, attorney string, score double, rank int")
    strongest = spark.createDataFrame([(1, "a", "J", 7), (2, "a", "J", 7), (3, "a", "J", 7)],
                                      "request_id long, attorney string, judge string, score int")
    segs = report.report_segments(report.report_facts(reqs, cands, ranked, strongest))
    counts = {r.request_id: r["count"] for r in segs.groupBy("request_id").count().collect()}
    assert counts == {0: 2, 1: 4, 2: 5, 3: 6}


def test_timing_and_active_segment(spark):
    segs = spark.createDataFrame([(1, 0, "intro", "ab", 0, 1), (1, 1, "closing", "cd", 3, 4)],
                                 "request_id long, seq int, type string, text string, "
                                 "start_char int, end_char int")
    align = spark.createDataFrame([(1, [0.0, 1.0, 2.0, 3.0], [1.0, 2.0, 3.0, 4.0])],
                                  "request_id long, starts array<double>, ends array<double>")
    timed = {r.seq: (r.start_time, r.end_time)
             for r in report.timed_segments(segs, align).collect()}
    assert timed == {0: (0.0, 2.0), 1: (3.0, 6.0)}
    none = {r.seq: (r.start_time, r.end_time)
            for r in report.timed_segments(segs, align.limit(0)).collect()}
    assert none == {0: (0.0, 3.0), 1: (0.0, 3.0)}
    starts = spark.createDataFrame([(1, 0, "a", 0.0), (1, 1, "b", 0.0), (1, 2, "c", 5.0)],
                                   "request_id long, seq int, type string, start_time double")
    ticks = spark.createDataFrame([(1, -1.0), (1, 0.0), (1, 5.0), (1, 99.0), (1, 5.0)],
                                  "request_id long, t double")
    got = {r.t: r.seq for r in report.active_segments(ticks, starts).collect()}
    assert got == {-1.0: None, 0.0: 1, 5.0: 2, 99.0: 2}


def _frames(spark, pattern, ambient=10):
    """Made-up captures: five ambient frames, then 'L' loud or 'q' quiet frames."""
    rows = []
    base = dt.datetime(2025, 1, 1)
    values = [ambient] * 5 + [1000 if c == "L" else 0 for c in pattern]
    for i, v in enumerate(values):
        rows.append((1, i, base + dt.timedelta(milliseconds=100 * i), [v] * 1600))
    return spark.createDataFrame(rows, "stream_id long, frame_no int, ts timestamp_ntz, "
                                       "samples array<smallint>")


@pytest.mark.parametrize("pattern,kept,ended", [
    ("qqqLL" + "q" * 20, 20, "silence"),
    ("L" + "q" * 14 + "L" + "q" * 20, 31, "silence"),
    ("q" * 400, 300, "cap"),
    ("qqLqq", 5, "input"),
])
def test_endpoint_batch(spark, pattern, kept, ended):
    row = signals.endpoint_batch(_frames(spark, pattern)).collect()[0]
    assert (row.kept_frames, row.ended, row.threshold) == (kept, ended, 50.0)


def test_threshold_and_overflow(spark):
    loud = _frames(spark, "", ambient=40)
    assert signals.calibrate_threshold(loud).first().threshold == 120.0
    full = spark.createDataFrame([(1, 0, dt.datetime(2025, 1, 1), [32767, -32767])],
                                 "stream_id long, frame_no int, ts timestamp_ntz, "
                                 "samples array<smallint>")
    assert signals.frame_rms(full).first().rms == 32767.0


def test_endpoint_by_time(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(1, 0, base, [1000] * 4), (1, 1, base + dt.timedelta(milliseconds=100), [0] * 4),
            (1, 2, base + dt.timedelta(milliseconds=1600), [0] * 4),
            (1, 3, base + dt.timedelta(milliseconds=1700), [0] * 4)]
    df = spark.createDataFrame(rows, "stream_id long, frame_no int, ts timestamp_ntz, "
                                     "samples array<smallint>")
    row = signals.endpoint_by_time(df).first()
    assert (row.first_loud, row.stop_frame) == (0, 3)


def test_json_followed_by_text_is_rejected(spark):
    # Replies with a surplus bracket or more text, made up for the test.
    rows = ['["A"]', '["A"]]', '["A"]] text', '{"a": 1}] text', '{"a": 1}', '["A"] ', '{"a": 1}}']
    got = jsontext.with_json(spark.createDataFrame([(r,) for r in rows], "s string"), "s", "v")
    assert [r[0] for r in got.selectExpr("v is not null").collect()] == [
        True, False, False, False, True, True, False]
