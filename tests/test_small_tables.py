"""Whole jobs over a few hand-written rows.

All names, places, replies and decisions are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql.types import StructType
from caselens.plans import judges
from caselens.sources.intake import take_in, unreadable_files
from caselens.sources.tables import read_tolerant

SCRIPT = ("I found 2 candidate judges for this case. The strongest judge is Ann Lee, under whom x has "
          "a score of 900. Number 1 is x, with a weighted score of 500. Number 2 is y, with a weighted "
          "score of 150. That is the end of this recommendation.")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_tolerant_read_names_broken_files_and_keeps_columns(spark, tmp_path, caplog):
    spark.range(3).selectExpr("id", "'x' AS more").write.parquet(f"{tmp_path}/t/a")
    (tmp_path / "t" / "broken one.parquet").write_text("not a table, made up for the test")
    schema = StructType().add("id", "long").add("missing", "string")
    rows = read_tolerant(spark, f"{tmp_path}/t", schema)
    assert rows.columns == ["id", "missing", "more"]
    assert sorted(map(tuple, rows.collect())) == [(i, None, "x") for i in range(3)]
    assert "broken%20one.parquet" in caplog.text
    (tmp_path / "all").mkdir()
    (tmp_path / "all" / "broken.parquet").write_text("not a table, made up for the test")
    assert read_tolerant(spark, f"{tmp_path}/all", schema).count() == 0


def test_deliveries_are_merged_and_broken_files_named(spark, tmp_path):
    root = tmp_path / "in"
    spark.createDataFrame([(1, "a"), (2, "b")], "id long, x string").coalesce(1).write.parquet(f"{root}/one")
    spark.createDataFrame([(2, 5), (3, 6)], "id long, y int").coalesce(1).write.parquet(f"{root}/two")
    spark.createDataFrame([], "id long, z int").coalesce(1).write.parquet(f"{root}/empty")
    whole = next((root / "one").glob("*.parquet")).read_bytes()
    (root / "cut off.parquet").write_bytes(whole[:len(whole) // 2])  # made up for the test
    table, skipped = take_in(spark, str(root), "id")
    assert sorted(path.rsplit("/", 1)[1] for path in skipped) == ["cut%20off.parquet"]
    assert sorted(table.columns) == ["id", "x", "y", "z"]
    assert sorted(r.id for r in table.collect()) == [1, 2, 3]
    assert unreadable_files(spark, f"{root}/empty") == []
