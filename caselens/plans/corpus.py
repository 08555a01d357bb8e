"""Jobs over the decision corpus: cohort summaries, counts, profiles, exports.

Every job takes the folder that holds the tables.  Jobs that write take an
optional output folder; without one they write under the session's shared
work folder (``spark.checkpoint.dir``), in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caselens.functions.predicates import (all_present, at_least, conjunction,
                                           equals, has_opinion_text)
from caselens.operators import cohorts, distributions, profile
from caselens.session import new_run_folder, work_folder
from caselens.sources import schemas
from caselens.sources.sinks import reuse_or_build, write_parquet
from caselens.sources.tables import (first_rows, read_recursive, read_table, read_tolerant,
                                     table_path)

log = logging.getLogger(__name__)

# Shared SQL fragments of the reference queries below (DuckDB dialect).
_HAS_TEXT_SQL = "coalesce(len(list_filter(opinions, lambda o: o.opinion_text IS NOT NULL)) > 0, false)"
_FEDERAL_BASE_SQL = """court_type = 'FD' AND court_jurisdiction = 'USA, Federal'
  AND date_filed >= DATE '2001-01-01' AND attorneys IS NOT NULL AND judges IS NOT NULL
  AND court_short_name IS NOT NULL AND court_full_name IS NOT NULL"""
_SUMMARY_SQL = """count(*)::BIGINT AS total_rows,
  count(DISTINCT court_short_name)::BIGINT AS distinct_courts,
  min(date_filed) AS earliest, max(date_filed) AS latest"""
_RECENT_SQL = """court_type = 'FD' AND date_filed >= current_date - 3650
  AND attorneys IS NOT NULL AND judges IS NOT NULL AND opinions IS NOT NULL"""


def _cases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cases")


# --- cohort summaries -------------------------------------------------------

FEDERAL_COHORT_SUMMARY_SQL = f"""
SELECT {_SUMMARY_SQL} FROM cases WHERE {_FEDERAL_BASE_SQL} AND {_HAS_TEXT_SQL}
"""


def federal_cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the federal district cohort with opinion text.

    The corpus is read at any depth under its root with the declared schema;
    all tests are pushed to the scan except the nested opinion test, which
    reads only ``opinions.opinion_text``.
    """
    cases = read_recursive(spark, table_path(folder, "cases"), schema=schemas.CASES)
    return cohorts.summarize(cases.filter(cohorts.federal_with_opinion()))


def approx_corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The federal cohort summary with a HyperLogLog++ court count."""
    cases = _cases(spark, folder)
    return cohorts.summarize(cases.filter(cohorts.federal_with_opinion()), exact=False)


STAGED_FEDERAL_SUMMARY_SQL = f"""
WITH base AS (SELECT * FROM cases WHERE {_FEDERAL_BASE_SQL}),
     bwo AS (SELECT * FROM base WHERE {_HAS_TEXT_SQL})
SELECT (SELECT count(*) FROM cases)::BIGINT AS all_rows,
       (SELECT count(*) FROM base)::BIGINT AS base_rows,
       (SELECT count(*) FROM bwo)::BIGINT AS opinion_rows,
       (SELECT count(DISTINCT court_short_name) FROM bwo)::BIGINT AS distinct_courts,
       (SELECT min(date_filed) FROM bwo) AS earliest,
       (SELECT max(date_filed) FROM bwo) AS latest
"""


def _stage(spark: SparkSession, path: str, build) -> DataFrame:
    """Reuse a completed stage; otherwise build it in a fresh attempt folder
    (an attempt left incomplete by a stop is ignored, never overwritten)."""
    return reuse_or_build(spark, path, build)


def staged_federal_summary(spark: SparkSession, folder: str,
                           stage_root: str | None = None) -> DataFrame:
    """Build the stages ``base`` and ``base_with_opinion``, then summarise.

    Stages live under ``stage_root`` (default: the work folder, keyed by the
    input location) and are reused after a restart once complete, even when
    the input has changed since.
    """
    source = table_path(folder, "cases")
    if stage_root is None:
        key = hashlib.sha1(source.encode()).hexdigest()[:16]
        stage_root = f"{work_folder(spark)}/stages/federal/{key}"
    cases = spark.read.parquet(source)
    base = _stage(spark, f"{stage_root}/base", lambda: cases.filter(cohorts.federal_base()))
    with_opinion = _stage(spark, f"{stage_root}/base_with_opinion",
                          lambda: base.filter(has_opinion_text()))
    # One aggregation over the three inputs tagged by origin, no joins.
    parts = (cases.select(F.lit(0).alias("_part"), F.lit(None).cast("string").alias("court"),
                          F.lit(None).cast("date").alias("filed"))
             .unionByName(base.select(F.lit(1).alias("_part"),
                                      F.lit(None).cast("string").alias("court"),
                                      F.lit(None).cast("date").alias("filed")))
             .unionByName(with_opinion.select(F.lit(2).alias("_part"),
                                              F.col("court_short_name").alias("court"),
                                              F.col("date_filed").alias("filed"))))
    return parts.agg(
        F.count_if(F.col("_part") == 0).alias("all_rows"),
        F.count_if(F.col("_part") == 1).alias("base_rows"),
        F.count_if(F.col("_part") == 2).alias("opinion_rows"),
        F.count_distinct("court").cast("bigint").alias("distinct_courts"),
        F.min("filed").alias("earliest"),
        F.max("filed").alias("latest"),
    )


STATE_COHORT_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS scanned_rows,
       count(*) FILTER (WHERE court_type = 'ST' AND date_filed >= DATE '2001-01-01'
         AND attorneys IS NOT NULL AND judges IS NOT NULL AND court_short_name IS NOT NULL
         AND court_full_name IS NOT NULL AND {_HAS_TEXT_SQL})::BIGINT AS matched_rows
FROM cases
"""


def state_cohort_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows scanned and state trial cohort rows, in one pass."""
    return cohorts.scanned_and_matched(_cases(spark, folder), cohorts.state_trial())


# --- recent cohort ------------------------------------------------------------

RECENT_FEDERAL_COUNT_SQL = f"""
SELECT court_type, date_filed, attorneys, judges FROM cases WHERE {_RECENT_SQL}
"""


def recent_federal_rows(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                        years: int = 10) -> tuple[DataFrame, Observation]:
    """The four light columns of recent federal district rows, plus an
    observation that holds the matched count once the rows are computed.

    Broken files in the input are skipped.
    """
    cases = read_tolerant(spark, table_path(folder, "cases"), schemas.CASES)
    rows = (cases.filter(cohorts.recent_federal(as_of, years))
            .select("court_type", "date_filed", "attorneys", "judges"))
    obs = Observation("recent_federal")
    return rows.observe(obs, F.count(F.lit(1)).alias("matched")), obs


def recent_federal_count(spark: SparkSession, folder: str,
                         as_of: dt.date | None = None) -> DataFrame:
    """Recent federal district rows (four columns); their number is the count."""
    rows, _ = recent_federal_rows(spark, folder, as_of)
    return rows


RECENT_FEDERAL_SUBSET_SQL = f"SELECT * FROM cases WHERE {_RECENT_SQL}"


def write_recent_subset(spark: SparkSession, folder: str, out: str | None = None,
                        as_of: dt.date | None = None, years: int = 10) -> str:
    cases = read_tolerant(spark, table_path(folder, "cases"), schemas.CASES)
    out = out or new_run_folder(spark, "recent_federal_subset")
    write_parquet(cases.filter(cohorts.recent_federal(as_of, years)), out)
    return out


def recent_federal_subset(spark: SparkSession, folder: str, out: str | None = None,
                          as_of: dt.date | None = None) -> DataFrame:
    """Write the recent federal subset with all columns; return it read back."""
    return spark.read.parquet(write_recent_subset(spark, folder, out, as_of))


SUBSET_JUDGE_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT court_jurisdiction, judges FROM cases WHERE {_RECENT_SQL}),
     c AS (SELECT court_jurisdiction, judges, count(*)::BIGINT AS n FROM s GROUP BY ALL)
SELECT court_jurisdiction, judges, n,
       (sum(n) OVER (PARTITION BY court_jurisdiction))::BIGINT AS total,
       n / sum(n) OVER (PARTITION BY court_jurisdiction) AS prob
FROM c
"""


def subset_judge_distribution(spark: SparkSession, folder: str, out: str | None = None,
                              as_of: dt.date | None = None) -> DataFrame:
    """Cut the recent federal subset to Parquet, then estimate judge
    probabilities per jurisdiction from the written subset."""
    subset = spark.read.parquet(write_recent_subset(spark, folder, out, as_of))
    return distributions.judge_distribution(subset)


# --- exports --------------------------------------------------------------------

FEDERAL_SUBSET_EXPORT_SQL = f"SELECT * FROM cases WHERE {_FEDERAL_BASE_SQL} AND {_HAS_TEXT_SQL}"


def export_federal_subset(spark: SparkSession, folder: str, out: str | None = None,
                          max_rows: int | None = None) -> tuple[DataFrame, int, int]:
    """Write the federal cohort with opinion text as ZSTD Parquet.

    Returns the written folder read back, rows scanned and rows kept.  With
    ``max_rows`` the input is first bounded to that many rows (a trial run).
    Scanned rows are counted from the Parquet footers' row counts without
    reading column data; kept rows are observed during the write.
    """
    cases = _cases(spark, folder)
    if max_rows is not None:
        cases = first_rows(cases, max_rows)
    scanned = cases.count()
    out = out or new_run_folder(spark, "federal_subset")
    kept = write_parquet(cases.filter(cohorts.federal_with_opinion()), out, compression="zstd")
    log.info("federal subset: scanned %d, kept %d", scanned, kept)
    return spark.read.schema(cases.schema).parquet(out), scanned, kept


def federal_subset_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return export_federal_subset(spark, folder, out)[0]


FEDERAL_SUBSET_TRIAL_EXPORT_SQL = FEDERAL_SUBSET_EXPORT_SQL


def federal_subset_trial_export(spark: SparkSession, folder: str, out: str | None = None,
                                max_rows: int = 100_000) -> DataFrame:
    return export_federal_subset(spark, folder, out, max_rows=max_rows)[0]


def sample_export_verified(spark: SparkSession, folder: str, out: str | None = None,
                           n: int = 100) -> DataFrame:
    """Export any ``n`` federal district rows as ZSTD Parquet, read the
    export back and summarise it."""
    cases = _cases(spark, folder)
    picked = cases.filter(conjunction([equals("court_type", cohorts.FEDERAL_DISTRICT),
                                       equals("court_jurisdiction",
                                              cohorts.FEDERAL_JURISDICTION)])).limit(n)
    out = out or new_run_folder(spark, "federal_sample")
    write_parquet(picked, out, compression="zstd")
    return cohorts.summarize(spark.read.schema(cases.schema).parquet(out))


# --- profiles ---------------------------------------------------------------------

ADHOC_FILTER = {
    "equal": {"court_type": "FD"},
    "not_null": ["judges"],
    "at_least": {"date_filed": "2010-01-01"},
    "has_opinion": True,
}
ADHOC_GROUP_COLUMNS = ["court_short_name", "precedential_status"]


def dynamic_filter(df: DataFrame, equal: dict | None = None, not_null=(),
                   at_least_values: dict | None = None, has_opinion: bool = False) -> DataFrame:
    """AND of run-time conditions; none keeps every row.  The opinion test
    goes last so that the cheaper scalar tests prune rows first."""
    preds = [equals(c, v) for c, v in (equal or {}).items()]
    preds += [all_present(*not_null)] if not_null else []
    preds += [at_least(c, v) for c, v in (at_least_values or {}).items()]
    if has_opinion:
        preds.append(has_opinion_text())
    return df.filter(conjunction(preds))


ADHOC_COUNT_PROFILE_SQL = f"""
WITH m AS (SELECT * FROM cases WHERE court_type = 'FD' AND judges IS NOT NULL
           AND date_filed >= DATE '2010-01-01' AND {_HAS_TEXT_SQL})
SELECT 'court_short_name' AS column_name, coalesce(court_short_name, 'None') AS value,
       count(*)::BIGINT AS n FROM m GROUP BY 2
UNION ALL
SELECT 'precedential_status', coalesce(precedential_status, 'None'), count(*)::BIGINT
FROM m GROUP BY 2
"""


def adhoc_count_profile(spark: SparkSession, folder: str, conditions: dict | None = None,
                        group_columns=None) -> DataFrame:
    """Filter by run-time conditions, then count each group column's values."""
    cond = conditions or ADHOC_FILTER
    matched = dynamic_filter(_cases(spark, folder), cond.get("equal"), cond.get("not_null", ()),
                             cond.get("at_least"), cond.get("has_opinion", False))
    return profile.value_counts(matched, group_columns or ADHOC_GROUP_COLUMNS)


CARDINALITY_COLUMNS = ["court_type", "court_jurisdiction", "court_short_name", "judges",
                       "precedential_status"]

VALUE_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT coalesce({c}, 'None'))::BIGINT AS n_unique "
    f"FROM cases" for c in CARDINALITY_COLUMNS)


def value_cardinality(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return profile.value_cardinality(_cases(spark, folder), columns or CARDINALITY_COLUMNS)


APPROX_CARDINALITY_COLUMNS = ["court_type", "court_jurisdiction", "court_short_name",
                              "judges", "attorneys"]


def approx_value_cardinality(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return profile.approx_cardinality(_cases(spark, folder),
                                      columns or APPROX_CARDINALITY_COLUMNS)


OPINION_COVERAGE_SQL = f"""
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE opinions IS NULL)::BIGINT AS null_lists,
       count(*) FILTER (WHERE {_HAS_TEXT_SQL})::BIGINT AS with_text,
       count(*) FILTER (WHERE NOT {_HAS_TEXT_SQL})::BIGINT AS without_text
FROM cases
"""


def opinion_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profile.opinion_coverage(_cases(spark, folder))


OPINION_COUNTS_SQL = """
SELECT DISTINCT case_id, coalesce(len(opinions), 0)::INT AS n_opinions,
       coalesce(len(list_filter(opinions, lambda o: o.opinion_text IS NOT NULL)), 0)::INT AS n_with_text
FROM cases
"""


def opinion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.opinion_counts(_cases(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.preview(_cases(spark, folder))


# --- judge distributions ------------------------------------------------------------

JUDGE_CASE_COUNTS_SQL = """
SELECT court_jurisdiction, judges, count(*)::BIGINT AS n FROM cases GROUP BY ALL
"""

JUDGE_DISTRIBUTION_SQL = """
WITH c AS (SELECT court_jurisdiction, judges, count(*)::BIGINT AS n FROM cases GROUP BY ALL)
SELECT court_jurisdiction, judges, n,
       (sum(n) OVER (PARTITION BY court_jurisdiction))::BIGINT AS total,
       n / sum(n) OVER (PARTITION BY court_jurisdiction) AS prob
FROM c
"""


def judge_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.judge_case_counts(_cases(spark, folder))


def judge_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.judge_distribution(_cases(spark, folder))


def approx_judge_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.approx_judge_distribution(_cases(spark, folder))


DISTINCT_JURISDICTIONS_SQL = "SELECT DISTINCT court_jurisdiction FROM cases"


def distinct_jurisdictions(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.distinct_jurisdictions(_cases(spark, folder))


LOOKUP_JURISDICTION = "USA, Federal"

DISTRIBUTION_LOOKUP_SQL = """
WITH c AS (SELECT judges, count(*)::BIGINT AS n FROM cases
           WHERE court_jurisdiction IS NOT DISTINCT FROM 'USA, Federal' GROUP BY ALL),
     p AS (SELECT judges, n, n / sum(n) OVER () AS prob FROM c)
SELECT (row_number() OVER (ORDER BY prob DESC, judges ASC NULLS FIRST))::INT AS rank,
       judges, n, prob FROM p
"""


class UnknownJurisdiction(ValueError):
    """The asked jurisdiction has no decisions."""


def distribution_lookup(spark: SparkSession, folder: str,
                        jurisdiction: str | None = LOOKUP_JURISDICTION) -> DataFrame:
    """One jurisdiction's judge probabilities, ranked; unknown ones raise.

    The jurisdiction test is pushed to the scan, so only that slice is
    counted.  Its total is the slice's own sum.
    """
    cases = _cases(spark, folder).select("court_jurisdiction", "judges").filter(
        F.col("court_jurisdiction").eqNullSafe(F.lit(jurisdiction)))
    found = distributions.ranked(distributions.judge_distribution(cases))
    if found.isEmpty():
        raise UnknownJurisdiction(f"no decisions for jurisdiction {jurisdiction!r}")
    return found


FORMAT_MEASURES_SQL = """
WITH c AS (SELECT court_jurisdiction, judges, count(*)::BIGINT AS n FROM cases GROUP BY ALL),
     p AS (SELECT court_jurisdiction, judges, n,
                  n / sum(n) OVER (PARTITION BY court_jurisdiction) AS prob FROM c)
SELECT court_jurisdiction, judges, format('{:,}', n) AS n_text,
       format('{:.4f}', prob) AS prob_text FROM p
"""


def format_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution counts with thousands separators, probabilities with four
    decimals rounded half to even from the stored double."""
    from caselens.functions.formatting import four_decimals, thousands
    dist = distributions.judge_distribution(_cases(spark, folder))
    return dist.select("court_jurisdiction", "judges",
                       thousands("n").alias("n_text"), four_decimals("prob").alias("prob_text"))


ADHOC_FILTER_COUNTS_SQL = """
WITH m AS (
  SELECT *, len(list_filter(opinions, lambda o: o.opinion_text IS NOT NULL)) > 0 AS has_text FROM cases)
SELECT unnest([1, 2, 3, 4, 5, 6, 7])::INTEGER AS question, count(*)::BIGINT AS scanned,
       unnest([count(*),
         count(*) FILTER (court_type = 'FD'),
         count(*) FILTER (court_type = 'FD' AND court_jurisdiction = 'USA, Federal'),
         count(attorneys),
         count(*) FILTER (date_filed >= DATE '2001-01-01'),
         count(*) FILTER (has_text),
         count(*) FILTER (court_type = 'ST' AND attorneys IS NOT NULL AND judges IS NOT NULL
                          AND court_short_name IS NOT NULL AND court_full_name IS NOT NULL
                          AND date_filed >= DATE '2001-01-01' AND has_text)])::BIGINT AS matched
FROM m
"""


def count_questions() -> dict[int, list]:
    """The conditions of each counting question; all of them must hold."""
    return {
        1: [],
        2: [equals("court_type", "FD")],
        3: [equals("court_type", "FD"), equals("court_jurisdiction", "USA, Federal")],
        4: [all_present("attorneys")],
        5: [at_least("date_filed", "2001-01-01")],
        6: [has_opinion_text()],
        7: [equals("court_type", "ST"),
            all_present("attorneys", "judges", "court_short_name", "court_full_name"),
            at_least("date_filed", "2001-01-01"), has_opinion_text()],
    }


def adhoc_filter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows scanned and matched for several sets of run-time filters, all
    counted in one pass over the corpus."""
    return cohorts.count_questions(_cases(spark, folder), count_questions())
