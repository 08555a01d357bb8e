"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.sources.sinks import stored  # used by the operators of this package

#: A word is a maximal run of characters other than blank, tab, line feed,
#: vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Matches that are placed together, and their type.
FOLD = 256
MATCH = "struct<start:int,stop:int,value:string,before:string>"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def match_spans(text: str, pattern: str, may_match: Column) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in column ``text``.

    Returns an array of ``(start, stop, value, before)`` in code points, stop
    exclusive; ``before`` is up to 24 characters ahead of the match.  The text
    between matches comes from splitting by the same pattern, so positions
    are running sums of lengths.  They are summed within blocks of matches and
    then moved, since an array is copied for each entry added to it.
    ``may_match`` is a cheap test that spares most texts both passes; it must be
    true wherever the pattern matches.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    spans = F.expr(f"""
        element_at(transform(array(
          zip_with(regexp_extract_all({text}, '{quoted}', 0), split({text}, '{quoted}', -1),
                   (m, gap) -> named_struct('value', m, 'gap', gap))), found ->
          flatten(aggregate(
            transform(sequence(0, (size(found) - 1) div {FOLD}), block -> aggregate(
              slice(found, block * {FOLD} + 1, {FOLD}),
              named_struct('at', 0, 'spans', cast(array() as array<{MATCH}>)),
              (a, x) -> if(x.value is null, a, named_struct(
                'at', a.at + length(x.gap) + length(x.value),
                'spans', array_append(a.spans, named_struct(
                  'start', a.at + length(x.gap), 'stop', a.at + length(x.gap) + length(x.value),
                  'value', x.value, 'before', right(x.gap, 24))))))),
            named_struct('at', 0, 'blocks', cast(array() as array<array<{MATCH}>>)),
            (a, block) -> named_struct('at', a.at + block.at, 'blocks', array_append(a.blocks,
              transform(block.spans, s -> named_struct('start', a.at + s.start, 'stop', a.at + s.stop,
                                                       'value', s.value, 'before', s.before)))),
            a -> a.blocks))), 1)""")
    empty = F.expr(f"cast(array() as array<{MATCH}>)")
    return F.when(F.coalesce(may_match, F.lit(False)), spans).otherwise(empty)


def count_below(ordered: Column, limit: Column, equal: bool = False) -> Column:
    """How many numbers of an ascending array are less than ``limit``, or
    ``equal`` to it; the possible range halves in each step."""
    def step(a: Column, _: Column) -> Column:
        half = F.floor((a["low"] + a["high"]) / 2).cast("int")
        value = F.get(ordered, half)
        less = value <= limit if equal else value < limit
        return F.when(a["low"] >= a["high"], a).otherwise(F.struct(
            F.when(less, half + 1).otherwise(a["low"]).alias("low"),
            F.when(less, a["high"]).otherwise(half).alias("high")))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(ordered) + 1.0)).cast("int"))
    return F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(ordered).alias("high")), step, lambda a: a["low"])


def bounds(spans: Column) -> Column:
    """Ascending ``starts`` and ``stops`` of spans, for ``touches``."""
    return F.struct(F.array_sort(F.transform(spans, lambda s: s["start"])).alias("starts"),
                    F.array_sort(F.transform(spans, lambda s: s["stop"])).alias("stops"))


def touches(bound: Column, start: Column, stop: Column) -> Column:
    """Whether any span begins before ``stop`` and ends after ``start``: more
    have begun than have ended."""
    return count_below(bound["starts"], stop) > count_below(bound["stops"], start, equal=True)


def span_digest(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
