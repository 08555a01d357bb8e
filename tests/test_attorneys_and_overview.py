"""Attorneys, overviews and snapshots against direct calculations.

All names and decisions are made up for the tests.
"""

import datetime as dt
import itertools
import os
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F
from caselens.operators import overview, snapshots
from caselens.plans.overview import PERIODS, filing_quantiles
from caselens.sources.sinks import latest_version, write_version


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def near(a, b):
    a, b = a.split(), b.split()
    other = [(x, y) for x, y in zip(a, b) if x != y]
    return len(a) == len(b) and len(other) == 1 and min(map(len, other[0])) >= 4 and one_edit(*other[0])


def test_filing_quantiles_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = {}
    cases = spark.read.parquet(f"{folder}/cases.parquet").where(
        "court_type = 'FD' AND court_jurisdiction = 'USA, Federal' AND date_filed IS NOT NULL "
        "AND court_short_name IS NOT NULL").select("court_short_name", "date_filed", "scraped_at")
    for court, filed, scraped in cases.collect():
        for name, (first, last) in PERIODS.items():
            month = scraped.date().replace(day=1)
            if (first is None or month >= first) and (last is None or month <= last):
                rows.setdefault((name, court), []).append(filed)
    found = filing_quantiles(spark, folder).collect()
    assert {(r.period, r.court_short_name): r.n for r in found} == {k: len(v) for k, v in rows.items()}
    for row in found:
        dates = np.array(rows[row.period, row.court_short_name])
        assert row.p05 <= row.p50 <= row.p95
        for share, date in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert date in dates
            assert (dates < date).mean() <= share + 0.02 and (dates <= date).mean() >= share - 0.02


def test_large_sets_of_shared_attorneys(spark):
    named = spark.range(200_000).select(F.explode(F.array(F.lit("x"), F.lit("y"))).alias("court"), "id").where(
        "court = 'x' AND id < 120000 OR court = 'y' AND id >= 60000").select("court", F.col("id").cast("string").alias("attorney"))
    row = overview.shared_attorneys(named).first()
    assert row.attorneys_a == pytest.approx(120_000, rel=0.05) and row.attorneys_b == pytest.approx(140_000, rel=0.05)
    assert row.shared == pytest.approx(60_000, abs=0.05 * 200_000)


def test_rollup_of_an_empty_corpus(spark, data_root):
    cases = spark.read.parquet(os.path.join(data_root, "sf0.001", "cases.parquet")).where("false")
    assert [tuple(r) for r in overview.rollup(cases).collect()] == [(0, None, None, None, 0, 0, 0, None, None)]


SNAPSHOT = ("id long, text string, at timestamp_ntz, parts array<struct<a:string,b:string>>, tags map<string,int>, "
            "n double")
BASE = (dt.datetime(2025, 1, 1), [("x", None)], {"k": 1}, 1.5)


def test_changes_tell_null_from_empty(spark):
    at, parts, tags, n = BASE
    older = [(1, "same", *BASE), (2, None, *BASE), (3, "x", at, None, tags, n), (4, "x", at, parts, tags, n),
             (5, "x", *BASE), (6, "gone", *BASE), (7, "x", at, [], None, None)]
    newer = [(1, "same", *BASE), (2, "", *BASE), (3, "x", at, [], tags, n), (4, "x", at, [(None, "x")], {"k": None}, n),
             (5, "x", at + dt.timedelta(microseconds=1), parts, tags, None), (8, None, None, None, None, None),
             (7, "x", at, [], None, None)]
    older, newer = (spark.createDataFrame(rows, SNAPSHOT) for rows in (older, newer))
    found = {r.id: (r.change, r.changed_columns) for r in snapshots.changes(older, newer, "id").collect()}
    assert found == {2: ("changed", ["text"]), 3: ("changed", ["parts"]), 4: ("changed", ["parts", "tags"]),
                     5: ("changed", ["at", "n"]), 6: ("removed", []), 8: ("added", [])}
    back = {r.id: r.change for r in snapshots.changes(newer, older, "id").collect()}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert back == {k: swap[c] for k, (c, _) in found.items()}


def test_refreshed_stage(spark, tmp_path):
    root = str(tmp_path / "stage")
    older = spark.createDataFrame([(1, "in"), (2, "in"), (3, "out"), (4, "in"), (5, "in")], "id long, state string")
    newer = spark.createDataFrame([(1, "in"), (2, "out"), (3, "in"), (5, "in"), (6, "in"), (7, "out")], "id long, state string")
    belongs = F.col("state") == "in"
    write_version(older.where(belongs), root)
    changed = snapshots.changes(older, newer, "id")
    # A refresh that was stopped left a version without its completion marker.
    (tmp_path / "stage" / "attempt-999999999999999-broken").mkdir()
    assert latest_version(spark, root).count() == 4
    for _ in range(2):
        stage = snapshots.refresh_stage(spark, root, newer, changed, belongs, "id")
        assert sorted(map(tuple, stage.collect())) == [(1, "in"), (3, "in"), (5, "in"), (6, "in")]
