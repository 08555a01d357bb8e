"""Row predicates over the decision corpus.

A NULL in a tested column always drops the row, as a SQL ``WHERE`` does.
Empty strings count as present.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_opinion_text(opinions: str = "opinions") -> Column:
    """Some opinion entry has non-NULL text; false for a NULL or empty list.

    Written against the nested field so that the Parquet scan reads only
    ``opinions.opinion_text`` and not the other struct fields.
    """
    return F.coalesce(
        F.exists(F.col(f"{opinions}.opinion_text"), lambda t: t.isNotNull()),
        F.lit(False))


def all_present(*columns: str) -> Column:
    """Every listed column is non-NULL (NaN is a value, unlike ``dropna``)."""
    return reduce(and_, [F.col(c).isNotNull() for c in columns], F.lit(True))


def equals(column: str, value) -> Column:
    """Exact equality; a NULL column value fails."""
    return F.col(column) == F.lit(value)


def at_least(column: str, value) -> Column:
    """Inclusive lower bound.  A literal that reads as an ISO date compares as
    a date, any other as text; a NULL column value fails."""
    if isinstance(value, (dt.date, dt.datetime)):
        return F.col(column) >= F.lit(value)
    if isinstance(value, str):
        try:
            parsed = dt.date.fromisoformat(value)
        except ValueError:
            return F.col(column).cast("string") >= F.lit(value)
        return F.col(column) >= F.lit(parsed)
    return F.col(column) >= F.lit(value)


def trailing_cutoff(as_of: dt.date | None, years: int) -> dt.date:
    """``as_of`` minus 365 days per year: no leap-day adjustment."""
    as_of = as_of or dt.date.today()
    return as_of - dt.timedelta(days=365 * years)


def conjunction(predicates) -> Column:
    """AND of any number of predicates; none means every row."""
    return reduce(and_, list(predicates), F.lit(True))
