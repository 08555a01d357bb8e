"""What changed between two snapshots of a table, and stages kept up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType, VariantType

from caselens.sources.sinks import latest_version, write_version

# Without these options null fields and microseconds would be lost.
_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
         "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def fingerprint(name: str, kind: DataType) -> Column:
    """A short value that is equal for equal values only, NULL for NULL.

    Numbers and times stand for themselves.  Texts and binary values become
    64-bit hashes; nested ones are written out first, so that null, empty and
    missing parts differ.
    """
    value = F.col(f"`{name}`")
    if isinstance(kind, (ArrayType, StructType, MapType, VariantType)):
        value = F.to_json(F.struct(value), _JSON) if isinstance(kind, MapType) else F.to_json(value, _JSON)
    elif not isinstance(kind, (StringType, BinaryType)):
        return value
    return F.when(value.isNotNull(), F.xxhash64(value))


def changes(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """Rows that are not the same in both snapshots: ``key``, ``change``
    ('added', 'removed' or 'changed') and ``changed_columns``.

    Both snapshots have the same columns and each ``key`` once.  Only short
    fingerprints of the values are shuffled, never the texts.
    """
    fields = [f for f in newer.schema if f.name != key]

    def marks(table: DataFrame, side: str) -> DataFrame:
        return table.select(key, F.struct(
            *[fingerprint(f.name, f.dataType).alias(f.name) for f in fields]).alias(side))

    both = marks(older, "_old").join(marks(newer, "_new"), key, "full_outer")
    differ = [F.when(~F.col(f"_old.`{f.name}`").eqNullSafe(F.col(f"_new.`{f.name}`")), F.lit(f.name))
              for f in fields]
    both = both.select(
        key, F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
        .otherwise("changed").alias("change"), F.array_compact(F.array(*differ)).alias("changed_columns"))
    return (both.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns"))
                        .otherwise(F.expr("cast(array() as array<string>)"))))


def refreshed(stage: DataFrame, newer: DataFrame, changed: DataFrame, belongs: Column, key: str) -> DataFrame:
    """The stage after ``changed`` (see ``changes``): its untouched rows, and
    the added and changed rows of ``newer`` that belong to it.

    The stage's rows stay where they are: with few changes, their keys are
    broadcast, as far as Spark finds them small enough.
    """
    kept = stage.join(changed.select(key), key, "left_anti")
    fresh = newer.where(belongs).join(changed.where("change != 'removed'").select(key), key, "left_semi")
    return kept.unionByName(fresh.select(stage.columns))


def refresh_stage(spark: SparkSession, root: str, newer: DataFrame, changed: DataFrame,
                  belongs: Column, key: str) -> DataFrame:
    """Bring the stage stored under ``root`` up to date; see ``refreshed``.

    The result is a new version, so a stop half-way leaves the old stage, and
    the same refresh can be run again.
    """
    return write_version(refreshed(latest_version(spark, root), newer, changed, belongs, key), root)
