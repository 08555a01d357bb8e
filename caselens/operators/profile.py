"""Profiling the corpus: value counts, cardinality, opinion coverage, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions.predicates import has_opinion_text

NULL_TEXT = "None"


def _as_text_long(df: DataFrame, columns) -> DataFrame:
    """One row per input row and listed column: (column_name, value as text).

    NULL is written as the text ``None`` and so merges with a real ``None``.
    """
    columns = list(dict.fromkeys(columns))
    pairs = [F.struct(F.lit(c).alias("column_name"),
                      F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)).alias("value"))
             for c in columns]
    return df.select(F.inline(F.array(*pairs)))


def value_counts(df: DataFrame, columns) -> DataFrame:
    """Frequency of each value of each listed column, counted independently.

    The long form is aggregated with a map-side partial count before the
    shuffle, so a hot value costs one row per partition, not one per input row.
    """
    return (_as_text_long(df, columns)
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n")))


def value_cardinality(df: DataFrame, columns) -> DataFrame:
    """Distinct values per listed column, NULL counted as the value ``None``."""
    return (_as_text_long(df, columns).distinct()
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("n_unique")))


def approx_cardinality(df: DataFrame, columns, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per column, in one
    pass with fixed-size sketches and no shuffle of the values themselves."""
    columns = list(dict.fromkeys(columns))
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    pairs = [F.struct(F.lit(c).alias("column_name"),
                      F.col(c).cast("bigint").alias("n_approx")) for c in columns]
    return wide.select(F.inline(F.array(*pairs)))


def opinion_coverage(df: DataFrame) -> DataFrame:
    """Rows, NULL opinion lists, rows with opinion text and rows without."""
    has_text = has_opinion_text()
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("opinions").isNull()).alias("null_lists"),
        F.count_if(has_text).alias("with_text"),
        F.count_if(~has_text).alias("without_text"),
    )


def opinion_counts(df: DataFrame) -> DataFrame:
    """Per decision: opinion entries (0 for NULL) and entries with text.

    Counts are computed before de-duplication so that only three narrow
    columns are shuffled; repeated deliveries are identical and collapse.
    """
    texts = F.col("opinions.opinion_text")
    return df.select(
        "case_id",
        F.coalesce(F.size("opinions"), F.lit(0)).cast("int").alias("n_opinions"),
        F.coalesce(F.size(F.filter(texts, lambda t: t.isNotNull())), F.lit(0))
        .cast("int").alias("n_with_text"),
    ).distinct()


def preview(df: DataFrame, n: int = 10, width: int = 120) -> DataFrame:
    """The first ``n`` rows, every value as text cut to ``width`` characters;
    the opinions list is shown as its entry count (0 for NULL)."""
    cols = []
    for name in df.columns:
        if name == "opinions":
            cols.append(F.coalesce(F.size("opinions"), F.lit(0)).cast("int").alias("n_opinions"))
        else:
            cols.append(F.substring(F.col(name).cast("string"), 1, width).alias(name))
    return df.limit(n).select(*cols)
