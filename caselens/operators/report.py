"""Narrated report: segments per request, their character spans and timing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.functions.formatting import whole_half_even
from caselens.functions.text import serial_list

REPORT_ATTORNEYS = 3
DEFAULT_SEGMENT_SECONDS = 3.0

SEGMENT_FIELDS = ("judge_count", "judge", "attorney", "score", "rank", "judge_image")


def report_facts(requests: DataFrame, candidates: DataFrame, ranking: DataFrame,
                 strongest: DataFrame, images: DataFrame | None = None) -> DataFrame:
    """One row per request with everything its report states.

    All inputs are keyed by ``request_id``; the top attorneys are gathered
    into a short array (at most three entries per request).
    """
    counts = candidates.groupBy("request_id").agg(F.count(F.lit(1)).alias("judge_count"))
    top = (ranking.filter(F.col("rank") <= REPORT_ATTORNEYS)
           .groupBy("request_id")
           .agg(F.array_sort(F.collect_list(F.struct("rank", "attorney", "score"))).alias("top")))
    win = strongest.select("request_id", F.col("attorney").alias("w_attorney"),
                           F.col("judge").alias("w_judge"), F.col("score").alias("w_score"))
    facts = (requests.select("request_id")
             .join(counts, "request_id", "left")
             .join(win, "request_id", "left")
             .join(top, "request_id", "left"))
    if images is not None:
        portraits = images.select(F.col("judge").alias("w_judge"), "image_url")
        facts = facts.join(portraits, "w_judge", "left")
    else:
        facts = facts.withColumn("image_url", F.lit(None).cast("string"))
    return facts.select(
        "request_id",
        F.coalesce("judge_count", F.lit(0)).cast("int").alias("judge_count"),
        "w_attorney", "w_judge", "w_score", "image_url",
        F.coalesce("top", F.array().cast("array<struct<rank:int,attorney:string,score:double>>"))
        .alias("top"))


def _segment(kind: str, text: Column, judge_count=None, judge=None, attorney=None,
             score=None, rank=None, judge_image=None) -> Column:
    def typed(v, t):
        return (v if v is not None else F.lit(None)).cast(t)
    return F.struct(F.lit(kind).alias("type"), text.alias("text"),
                    typed(judge_count, "int").alias("judge_count"),
                    typed(judge, "string").alias("judge"),
                    typed(attorney, "string").alias("attorney"),
                    typed(score, "bigint").alias("score"),
                    typed(rank, "int").alias("rank"),
                    typed(judge_image, "string").alias("judge_image"))


def segment_array(facts: DataFrame) -> Column:
    """The ordered segments of a report row: intro, the strongest-judge
    highlight when there is a winner, one row per top attorney, closing."""
    jc = F.col("judge_count")
    intro = _segment("intro", F.format_string("I found %d candidate judges for this case.", jc),
                     judge_count=jc)
    highlight = F.when(
        F.col("w_attorney").isNotNull(),
        _segment("judge_highlight",
                 F.format_string("The strongest judge is %s, under whom %s has a score of %d.",
                                 F.col("w_judge"), F.col("w_attorney"), F.col("w_score")),
                 judge=F.col("w_judge"), attorney=F.col("w_attorney"),
                 score=F.col("w_score"), judge_image=F.col("image_url")))
    attorneys = F.transform(
        "top",
        lambda a: _segment("attorney",
                           F.format_string("Number %d is %s, with a weighted score of %d.",
                                           a["rank"], a["attorney"],
                                           whole_half_even(a["score"])),
                           attorney=a["attorney"], score=whole_half_even(a["score"]),
                           rank=a["rank"]))
    closing = _segment("closing", F.lit("That is the end of this recommendation."))
    return F.concat(F.array_compact(F.array(intro, highlight)), attorneys, F.array(closing))


def report_segments(facts: DataFrame) -> DataFrame:
    """One row per segment with its zero-based ``seq`` and character span in
    the script (texts joined by single spaces).

    Spans are computed inside each report's short array, so no window or
    shuffle is needed.
    """
    segs = segment_array(facts)
    lengths = F.transform(segs, lambda s: F.length(s["text"]) + 1)
    spans = F.transform(
        segs,
        lambda s, i: F.struct(
            s.alias("s"),
            F.aggregate(F.slice(lengths, 1, i), F.lit(0), lambda acc, x: acc + x)
            .alias("start_char")))
    rows = facts.select("request_id", F.posexplode(spans).alias("seq", "x"))
    return rows.select(
        "request_id", F.col("seq").cast("int").alias("seq"),
        "x.s.type", "x.s.text", *[F.col(f"x.s.{f}").alias(f) for f in SEGMENT_FIELDS],
        F.col("x.start_char").cast("int").alias("start_char"),
        (F.col("x.start_char") + F.length("x.s.text") - 1).cast("int").alias("end_char"))


def report_script(facts: DataFrame) -> DataFrame:
    """The whole narration per request: segment texts joined by spaces."""
    texts = F.transform(segment_array(facts), lambda s: s["text"])
    return facts.select("request_id", "judge_count", F.array_join(texts, " ").alias("script"))


def timed_segments(segments: DataFrame, alignments: DataFrame, *keep: str) -> DataFrame:
    """Start and end seconds of each segment from per-character timings.

    Start is the time of the segment's first character, 0 past the end of
    the timings; end is the time of its last character, start + 3 past the
    end.  Requests without timings get 0 and 3.  ``keep`` names further
    columns of the segments to carry along.
    """
    timing = alignments.select("request_id", "starts", "ends")
    joined = segments.join(timing, "request_id", "left")
    start = F.coalesce(F.get(F.col("starts"), F.col("start_char")), F.lit(0.0))
    end = F.coalesce(F.get(F.col("ends"), F.col("end_char")), start + DEFAULT_SEGMENT_SECONDS)
    return joined.select("request_id", "seq", "type", "text",
                         start.cast("double").alias("start_time"),
                         end.cast("double").alias("end_time"), *keep)


def active_segments(ticks: DataFrame, timed: DataFrame) -> DataFrame:
    """For each distinct playback moment, the latest segment already started.

    Each tick meets at most the six segments of its own request, so the
    range condition stays a bounded equi-join on ``request_id``.
    """
    moments = ticks.select("request_id", "t").distinct()
    segs = timed.select("request_id", "seq", "type", F.col("start_time"))
    cond = (moments["request_id"] == segs["request_id"]) & (segs["start_time"] <= moments["t"])
    joined = moments.join(segs, cond, "left").select(
        moments["request_id"], moments["t"], segs["seq"], segs["type"])
    best = joined.groupBy("request_id", "t").agg(
        F.max_by(F.struct("seq", "type"), "seq").alias("b"))
    return best.select("request_id", "t", F.col("b.seq").alias("seq"), F.col("b.type").alias("type"))


def segment_windows(ticks: DataFrame, timed: DataFrame, alignments: DataFrame) -> DataFrame:
    """For each distinct playback moment, the segment on screen and the seconds
    it has left there.

    Playback ends with the last timed character, after 3 seconds without
    timings.  From then on a moment is ``finished`` and has no segment.  A
    request's few segments are gathered into its row, so a moment meets one row.
    """
    ends = alignments.select("request_id", F.array_max("ends").alias("last"))
    shows = (timed.groupBy("request_id").agg(
        F.collect_list(F.struct("seq", "type", "start_time")).alias("segs"))
        .join(ends, "request_id", "left")
        .withColumn("last", F.coalesce("last", F.lit(DEFAULT_SEGMENT_SECONDS))))
    t = F.col("t")
    # Seen at one moment, later segments are all those that start after it.
    active = F.array_max(F.filter("segs", lambda s: s["start_time"] <= t))
    found = (ticks.select("request_id", "t").distinct().join(shows, "request_id", "left")
             .withColumn("finished", F.coalesce(t >= F.col("last"), F.lit(False)))
             .withColumn("a", F.when(~F.col("finished"), active)))
    leaves = F.array_min(F.transform(F.filter("segs", lambda s: s["seq"] > F.col("a.seq")),
                                     lambda s: s["start_time"]))
    return found.select(
        "request_id", "t", "a.seq", "a.type",
        F.when(F.col("finished"), 0.0).when(
            F.col("a").isNotNull(), F.least("last", leaves) - t).alias("time_left"), "finished")


def candidate_names(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each request's candidates spelled as one list with a serial comma."""
    names = candidates.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "judge"))).alias("c"))
    joined = requests.select("request_id").join(names, "request_id", "left")
    listed = F.coalesce(F.transform("c", lambda x: x["judge"]), F.array().cast("array<string>"))
    return joined.select("request_id", serial_list(listed).alias("names_text"))
