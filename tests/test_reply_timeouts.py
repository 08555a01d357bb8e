"""Replies in time: streamed in any order, restarted, and with old state removed."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caselens.streaming.timeouts import REPLY_TIMEOUTS_SQL, reply_timeouts_stream
from tests.oracle import assert_same, rows_of, duckdb_frame, spark_rows

START = dt.datetime(2026, 1, 1)


def put(folder, table, part, schema, rows):
    (folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    columns = list(zip(*rows))
    pq.write_table(pa.table([pa.array(c, t) for c, (_, t) in zip(columns, schema)], names=[n for n, _ in schema]),
                   folder / f"{table}.parquet" / f"{part}.parquet")


def ask(folder, part, *rows):
    put(folder, "requests", part, [("request_id", pa.int64()), ("submitted_at", pa.timestamp("us")),
                                   ("channel", pa.string()), ("prompt", pa.string())],
        [(i, START + dt.timedelta(seconds=s), "text", prompt) for i, s, prompt in rows])


def reply(folder, part, *rows):
    put(folder, "model_replies", part, [
        ("reply_id", pa.int64()), ("request_id", pa.int64()), ("step", pa.string()),
        ("received_at", pa.timestamp("us")), ("body", pa.string())],
        [(k, i, step, START + dt.timedelta(seconds=s), "{}") for k, (i, step, s) in enumerate(rows)])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equals_reference_sql(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    if os.path.isdir(folder):
        assert_same(reply_timeouts_stream(spark, folder, str(tmp_path)), folder, REPLY_TIMEOUTS_SQL)


@pytest.mark.parametrize("first", ["requests", "model_replies"])
def test_either_table_may_arrive_first_and_in_halves(spark, sf001, tmp_path, first):
    tables, root = tmp_path / "tables", str(tmp_path / "stream")
    other = {"requests": "model_replies", "model_replies": "requests"}[first]
    for table in (first, other):
        (tables / f"{table}.parquet").mkdir(parents=True)
    for table in (first, other):
        rows = pq.read_table(os.path.join(sf001, f"{table}.parquet"))
        half = rows.num_rows // 2
        for part, some in enumerate((rows.slice(half), rows.slice(0, half))):
            pq.write_table(some, tables / f"{table}.parquet" / f"{part}.parquet")
            got = spark_rows(reply_timeouts_stream(spark, str(tables), root))
    assert got and got == rows_of(duckdb_frame(sf001, REPLY_TIMEOUTS_SQL))


def test_limits_copies_and_unknown_requests(spark, tmp_path):
    ask(tmp_path, 0, (1, 0, "Austin"), (2, 0, ""), (3, 0, None), (4, 0, " "))
    reply(tmp_path, 0, (1, "state", 15), (1, "state", 15), (1, "state", 3.5), (1, "judges", 20.000001),
          (1, "images", -1), (1, "other", 1), (2, "state", 1), (9, "state", 1), (4, "images", 30))
    got = spark_rows(reply_timeouts_stream(spark, str(tmp_path), str(tmp_path / "stream")))
    assert got == [(1, "images", False, None), (1, "judges", False, None), (1, "state", True, 3.5),
                   (4, "images", True, 30.0), (4, "judges", False, None), (4, "state", False, None)]


def test_lateness_empties_the_state(spark, tmp_path):
    """Each run brings a later hour; only the open-ended stream keeps them all."""
    kept = {}
    for lateness in (None, "1 minute"):
        tables, root = tmp_path / f"tables-{len(kept)}", str(tmp_path / f"stream-{len(kept)}")
        for hour in range(4):
            ask(tables, hour, *[(hour * 10 + i, hour * 3600, "Austin") for i in range(10)])
            reply(tables, hour, *[(hour * 10 + i, "state", hour * 3600 + 5) for i in range(10)])
            got = reply_timeouts_stream(spark, str(tables), root, lateness)
        assert got.where("answered and wait = 5").count() == 40 and got.count() == 120
        kept[lateness] = (spark.read.format("statestore").option("joinSide", "left")
                          .load(f"{root}/checkpoint").count())
    assert kept[None] == 40 and kept["1 minute"] <= 20
