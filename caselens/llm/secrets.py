"""Secret scan: fixed formats plus a guess-cost test of credential values.

Assignments to password-like names, access key ids and long hexadecimal runs
are always reported.  Further values that follow a credential word are
reported when they would be hard to guess.  The cost of a guess is found by
dynamic programming over all ways to cut the value into common words, dates,
repeats, keyboard walks and brute-force spans; the cheapest cut counts.
``password: required`` is therefore no secret, ``pwd is x9$Lq7!t`` is one.
"""

from __future__ import annotations

from math import log10

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.llm.common import bounds, let, match_spans, span_digest, stored, touches
from caselens.sources.tables import read_table

KINDS = ("assign", "access", "hex")

ASSIGN = (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""[A-Za-z0-9+/_.=-]++""")
ASSIGN_VALUE = r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
# A run that is long enough from its start; shorter runs hold no longer one.
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"

CREDENTIAL = (r"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|"""
              r"""api[_\x20-]?key|login)["']?(?:\x20*[:=]\x20*|\x20+is\x20+)["']?[^\s"']{6,}+""")
CREDENTIAL_VALUE = r"""(?:[:=]\x20*|\x20is\x20+)["']?([^\s"']+)$"""

#: Rows of keys that neighbouring fingers walk along.
KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./",
            "abcdefghijklmnopqrstuvwxyz")


def _steps() -> set[str]:
    pairs = {a + b for row in KEYBOARD for a, b in zip(row, row[1:])}
    return pairs | {p[::-1] for p in pairs}


STEPS = _steps()
#: log10 of the guesses for one unknown character, and for starting a walk.
ANY_CHARACTER, WALK_START = 1.0, 1.3
#: log10 of the days, with or without year, that a date may mean.
SHORT_DATE, LONG_DATE = log10(366), log10(366 * 120)
LONGEST_WORD = 24
#: Walks and repeats start at their first character or this close to their end.
NEAR = 16


def _is_date(digits: str) -> bool:
    """Whether 4, 6 or 8 digits read as day and month, with or without year."""
    if len(digits) == 4 and 1900 <= int(digits) <= 2099:
        return True
    pairs = [int(digits[i:i + 2]) for i in range(0, len(digits), 2)]
    if len(digits) == 8:
        pairs = pairs[2:] if 19 <= pairs[0] <= 20 else pairs[:2]
    elif len(digits) == 6:
        return any(1 <= a <= 31 and 1 <= b <= 12 or 1 <= a <= 12 and 1 <= b <= 31
                   for a, b in (pairs[:2], pairs[1:]))
    a, b = pairs
    return 1 <= a <= 31 and 1 <= b <= 12 or 1 <= a <= 12 and 1 <= b <= 31


def guess_cost(value: str, words: dict[str, float]) -> float:
    """log10 of the guesses that the cheapest cut of ``value`` needs.

    ``words`` gives log10 of the rank of each common word.
    """
    low = value.lower()
    n = len(low)
    best = [0.0] + [float("inf")] * n
    same = walk = 0  # first character of the current repeat and walk
    for end in range(1, n + 1):
        if end > 1:
            same = same if low[end - 1] == low[end - 2] else end - 1
            walk = walk if low[end - 2:end] in STEPS else end - 1
        cost = best[end - 1] + ANY_CHARACTER
        for start in range(max(0, end - LONGEST_WORD), end - 1):
            rank = words.get(low[start:end])
            if rank is not None:
                word = value[start:end]
                plain = word == word.lower()
                cost = min(cost, best[start] + rank + (0.0 if plain else 0.3))
        for length in (4, 6, 8):
            piece = low[end - length:end] if end >= length else ""
            if piece.isascii() and piece.isdigit() and _is_date(piece):
                cost = min(cost, best[end - length] + (SHORT_DATE if length == 4 else LONG_DATE))
        for first, start_cost in ((same, ANY_CHARACTER), (walk, WALK_START)):
            if end - first >= 3:
                for start in {first, *range(max(first, end - NEAR), end - 2)}:
                    cost = min(cost, best[start] + start_cost + log10(end - start))
        best[end] = cost
    return best[n]


def common_words(docs: DataFrame, text: str = "text", most: int = 10_000) -> dict[str, float]:
    """The ``most`` frequent lower-case words of all texts with log10 of their
    rank.  A frequent-items sketch counts them, so the shuffle stays small;
    ``most`` bounds what reaches the driver and the tasks."""
    words = docs.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word"))
    top = words.where(F.length("word").between(3, LONGEST_WORD)).agg(
        F.expr(f"approx_top_k(word, {most}, {most * 10})").alias("top")).first().top
    return {item.item: log10(rank + 1) for rank, item in enumerate(top or [], 1)}


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 threshold: float = 8.0) -> DataFrame:
    """One row per document: ``key``, ``base_spans`` (fixed formats, by start
    and then kind) and ``spans`` (those and values of credential words whose
    guess cost is 10 to the ``threshold`` or more, of kind ``guess``).

    A null text has no spans, repeated rows are judged alike, and columns
    other than ``key`` and ``text`` are not read.
    """
    body = F.col("_text")
    word = body.rlike("(?i)passw|secret|token|api_?key")
    named = lambda spans, kind: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("rank"), s["stop"].alias("stop")))
    found = (
        docs.select(F.col(key).alias(key), F.col(text).alias("_text"))
        .withColumns({
            "_assign": F.filter(match_spans("_text", ASSIGN, word), lambda s: F.length(
                F.regexp_extract(s["value"], ASSIGN_VALUE, 1)) >= 12),
            "_access": match_spans("_text", ACCESS, body.contains("AKIA")),
            "_hex": match_spans("_text", HEX, body.rlike(HEX)),
            "_values": match_spans("_text", CREDENTIAL, body.rlike(CREDENTIAL))})
        .withColumn("_base", F.array_sort(F.concat(
            named(F.col("_assign"), 1), named(F.col("_access"), 2), named(F.col("_hex"), 3))))
        .withColumn("_values", let(bounds(F.col("_base")), lambda base: F.filter(
            "_values", lambda s: ~touches(base, s["start"], s["stop"]))))
        .select(key, "_base", "_values",
                F.transform("_values", lambda s: F.regexp_extract(s["value"], CREDENTIAL_VALUE, 1))
                .alias("_texts")))
    found = stored(found, "secrets")
    words = common_words(docs, text) if found.where("size(_texts) > 0").limit(1).count() else {}

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def costs(values: pd.Series) -> pd.Series:
        return values.map(lambda texts: [guess_cost(t, words) for t in texts])

    names = F.array(*[F.lit(k) for k in (*KINDS, "guess")])
    as_spans = lambda spans: F.transform(spans, lambda s: F.struct(
        F.element_at(names, s["rank"]).alias("kind"), s["start"].alias("start"),
        s["stop"].alias("stop")))
    hard = F.transform(
        F.filter(F.arrays_zip(F.col("_values").alias("v"), costs("_texts").alias("c")),
                 lambda x: x["c"] >= threshold),
        lambda x: F.struct(x["v"]["start"].alias("start"), F.lit(4).alias("rank"),
                           x["v"]["stop"].alias("stop")))
    return found.select(key, as_spans(F.col("_base")).alias("base_spans"),
                        as_spans(F.array_sort(F.concat("_base", hard))).alias("spans"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the fixed formats, a digest of
    their positions, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(span_digest(F.col("base_spans")), 256).alias("base_sha256"),
        span_digest(F.col("spans")).alias("spans"))
