"""Personal data: candidate spans, boosted trees and calibrated thresholds.

Fixed formats (mail address, IPv4 address, payment card, phone number) are
always redacted.  High-recall generators propose further spans, such as a mail
address written with "(at)" or a number without its prefix.  Each candidate is
reduced to a small vector of format and context features; gradient-boosted
trees learn from the corpus which vectors go with the fixed formats, and a
threshold calibrated on documents held out of training decides which of the
remaining candidates are redacted too.

Everything runs as DataFrame expressions.  Only distinct feature vectors leave
the rows, and ``FEATURE_LEVELS`` bounds their number whatever the corpus size.
"""

from __future__ import annotations

from math import prod

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import FOLD, bounds, count_below, let, match_spans, span_digest, stored, touches
from caselens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Possessive forms of the plain patterns: the same matches without backtracking.
# A mail address may start inside a run of address characters only right after
# the match before it.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# High-recall generators.
MAIL_LIKE = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++")
NUMBER_LIKE = r"\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"

#: Words ahead of a candidate that speak for personal data.
CUES = "(?i)(?:phone|tel|call|mobile|fax|card|visa|account|mail|contact|address|ssn)[^a-z]*$"

#: Feature name and its number of values; the product bounds the feature table.
FEATURE_LEVELS = {"mail": 2, "digits": 6, "groups": 5, "plus": 2, "dots": 2, "cue": 2}

SPAN = "struct<kind:string,start:int,stop:int>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _as_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))


def _features(s: Column) -> Column:
    """The features of one candidate as a number in mixed radix."""
    n = F.length(_digits(s["value"]))
    groups = F.regexp_count(s["value"], F.lit("[0-9]+"))
    values = {
        "mail": s["value"].rlike(r"@|\(at\)|\[at\]").cast("int"),
        "digits": F.when(n < 7, 0).when(n < 9, 1).when(n < 12, 2).when(n < 13, 3)
                   .when(n < 20, 4).otherwise(5),
        "groups": F.least(F.greatest(groups, F.lit(1)) - 1, F.lit(4)),
        "plus": s["value"].startswith("+").cast("int"),
        "dots": s["value"].contains(".").cast("int"),
        "cue": s["before"].rlike(CUES).cast("int"),
    }
    code = F.lit(0)
    for name, levels in FEATURE_LEVELS.items():
        code = code * levels + values[name]
    return code.cast("int")


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_personal_base`` (spans of the fixed formats, by kind and start) and
    ``_personal_more`` (candidates of the generators that touch none of them, and
    those that do, flagged ``known``).  A null text has no spans."""
    digit = F.col(text).rlike("[0-9]")
    mail = F.col(text).contains("@")
    found = docs.withColumns({
        "_personal_email": match_spans(text, EMAIL, mail),
        "_personal_ip": match_spans(text, IP, F.col(text).rlike(r"[0-9]\.[0-9]++\.[0-9]")),
        "_personal_card": match_spans(text, CARD, F.col(text).rlike(CARD)),
        "_personal_phone": match_spans(text, PHONE, F.col(text).rlike(r"\+[0-9]")),
        "_personal_mails": match_spans(text, MAIL_LIKE, F.col(text).rlike(r"@|\(at\)|\[at\]")),
        "_personal_numbers": match_spans(text, NUMBER_LIKE, digit & F.col(text).rlike(NUMBER_LIKE)),
    })
    found = found.withColumn("_personal_base", F.concat(
        _as_kind(F.col("_personal_email"), "email"),
        _as_kind(F.filter("_personal_ip", lambda s: s["value"].rlike(
            rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")), "ip"),
        _as_kind(F.filter("_personal_card", lambda s: F.length(_digits(s["value"])).between(13, 19)
                          & F.call_function("luhn_check", _digits(s["value"]))), "card"),
        _as_kind(F.filter("_personal_phone", lambda s: F.length(_digits(s["value"])).between(9, 15)),
                 "phone")))
    more = let(bounds(F.col("_personal_base")), lambda base: F.transform(F.concat("_personal_mails", "_personal_numbers"), lambda s: F.struct(
        F.when(s["value"].rlike(r"@|\(at\)|\[at\]"), "email")
         .when(s["value"].rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), "ip")
         .when(F.length(_digits(s["value"])) >= 13, "card").otherwise("phone").alias("kind"),
        s["start"].alias("start"), s["stop"].alias("stop"), _features(s).alias("features"),
        touches(base, s["start"], s["stop"]).alias("known"))))
    return found.withColumn("_personal_more", more).drop(
        "_personal_email", "_personal_ip", "_personal_card", "_personal_phone", "_personal_mails", "_personal_numbers")


def accepted_features(candidates: DataFrame, key: str, precision: float = 0.9,
                      trees: int = 5, depth: int = 3) -> list[int]:
    """Feature vectors whose candidates count as personal data.

    Boosted trees learn from half of the documents how likely a vector goes
    with a fixed format.  The threshold is the lowest score at which the other
    half still reaches ``precision``.  Without examples of both classes there
    is nothing to learn and no vector is accepted.
    """
    rows = candidates.select(
        (F.xxhash64(key) % 2 == 0).alias("train"), F.explode("_personal_more").alias("c"))
    table = rows.groupBy(F.col("c.features").alias("features")).agg(*[
        F.count_if((F.col("train") == F.lit(half)) & (F.col("c.known") == F.lit(known)))
         .cast("double").alias(f"{'train' if half else 'held'}_{'yes' if known else 'no'}")
        for half in (True, False) for known in (True, False)])
    # At most prod(FEATURE_LEVELS) rows: the one thing that the driver sees.
    counts = table.limit(prod(FEATURE_LEVELS.values())).collect()
    if not sum(r.train_yes for r in counts) or not sum(r.train_no for r in counts):
        return []
    spark = candidates.sparkSession
    small = spark.createDataFrame(counts, table.schema).coalesce(1)
    rest, features = F.col("features"), {}
    for name, levels in reversed(FEATURE_LEVELS.items()):
        features[name] = (rest % levels).cast("double")
        rest = F.floor(rest / levels)
    small = VectorAssembler(inputCols=list(FEATURE_LEVELS), outputCol="vector").transform(
        small.withColumns(features))
    examples = small.withColumn("example", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("train_yes").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.col("train_no").alias("weight"))))
    ).select("vector", "example.*").where("weight > 0")
    model = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight",
                          maxIter=trees, maxDepth=depth, seed=7).fit(examples)
    scored = model.transform(small).select(
        "features", "held_yes", "held_no", vector_to_array("probability")[1].alias("score"))
    ranked = sorted(scored.collect(), key=lambda r: (-r.score, r.features))
    yes = no = 0.0
    threshold = 2.0
    for r in ranked:
        yes, no = yes + r.held_yes, no + r.held_no
        if yes and yes >= precision * (yes + no):
            threshold = r.score
    return [r.features for r in ranked if r.score >= max(threshold, 0.5)]


def all_spans(accepted: list[int]) -> Column:
    """The fixed formats plus accepted candidates of ``with_candidates``, by
    kind and start.  A candidate that begins inside another one is left out."""
    order = F.array(*[F.lit(k) for k in KINDS])
    # The type is written out, since Spark can't derive it from an empty list.
    wanted = F.lit(accepted).cast("array<int>") if accepted else F.expr("cast(array() as array<int>)")
    added = F.transform(F.filter("_personal_more", lambda c: ~c["known"] & F.array_contains(wanted, c["features"])),
                        lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["stop"].alias("stop")))
    alone = let(added, lambda spans: let(bounds(spans), lambda bound: F.filter(
        spans, lambda c: ~touches(bound, c["start"], c["start"]))))
    ordered = F.array_sort(F.transform(F.concat("_personal_base", alone), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"),
        s["stop"].alias("stop"), s["kind"].alias("kind"))))
    once = let(ordered, lambda spans: F.filter(spans, lambda s, i: (i == 0) | (F.get(spans, i - 1) != s)))
    return F.transform(once, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``base_spans`` and ``spans``.

    Repeated rows are judged alike; an empty table gives an empty result.
    Columns other than ``key`` and ``text`` are not read.
    """
    narrow = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    found = stored(with_candidates(narrow, "_text").drop("_text"), "personal-data")
    return found.select(F.col("_key").alias(key), F.col("_personal_base").alias("base_spans"),
                        all_spans(accepted_features(found, "_key")).alias("spans"))


def _merged(spans: Column) -> Column:
    """Overlapping spans as one, under the kind of the first; in order."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))

    def merge(ordered: Column, bound: Column) -> Column:
        first = F.filter(ordered, lambda s, i: ((i == 0) | (F.get(ordered, i - 1)["start"] < s["start"]))
                         & ~touches(bound, s["start"], s["start"]))
        # A group ends with the last stop ahead of the next group.
        return let(first, lambda groups: F.transform(groups, lambda s, i: F.struct(
            s["start"].alias("start"), F.get(bound["stops"], F.when(
                i + 1 < F.size(groups), count_below(bound["stops"], F.get(groups, i + 1)["start"], equal=True))
                .otherwise(F.size(bound["stops"])) - 1).alias("stop"), s["kind"].alias("kind"))))

    return let(by_start, lambda ordered: let(bounds(ordered), lambda bound: merge(ordered, bound)))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in square brackets.

    Overlapping spans are replaced together, under the kind of the first.  A
    place in a text is found by counting from its start, so the text is first
    cut into longer pieces of several spans each.
    """
    def cut(cuts: Column) -> Column:
        end = lambda i: F.when(i > 0, F.get(cuts, i - 1)["stop"]).otherwise(0)

        def block(b: Column) -> Column:
            first = b * FOLD
            begin, stop = end(first), end(F.least(first + FOLD, F.size(cuts)))
            return let(F.substring(text, begin + 1, stop - begin), lambda piece: F.array_join(F.transform(
                F.slice(cuts, first + 1, FOLD), lambda s, i: F.concat(
                    F.substring(piece, end(first + i) - begin + 1, s["start"] - end(first + i)),
                    F.lit("["), F.upper(s["kind"]), F.lit("]"))), ""))

        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(cuts) - 1) / FOLD).cast("int")), block)
        return F.concat(F.array_join(blocks, ""), F.substring(text, end(F.size(cuts)) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, let(_merged(spans), cut)).otherwise(text)


def redact_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in ``text``; other columns, the
    number of rows and null texts stay as they are.  Names that begin with
    ``_personal`` are reserved."""
    found = stored(with_candidates(docs, text), "personal-data")
    spans = all_spans(accepted_features(found, key))
    return (found.withColumn("_personal_spans", spans)
            .withColumn(text, redact(F.col(text), F.col("_personal_spans"))).select(*[f"`{c}`" for c in docs.columns]))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats, a digest
    of their positions, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(span_digest(F.col("base_spans")), 256).alias("base_sha256"),
        span_digest(F.col("spans")).alias("spans"))
