"""Requests: prompt cleanup, admission, and place lookup in the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions.text import strip_space

_WORD = r"[\p{L}\p{N}]+"
_WORD_AND_GAP = r"[\p{L}\p{N}]+([^\p{L}\p{N}]*)"


def normalize_prompts(requests: DataFrame) -> DataFrame:
    """Prompt without surrounding Unicode white space; NULL becomes ''."""
    return requests.select("request_id",
                           F.coalesce(strip_space("prompt"), F.lit("")).alias("prompt_clean"))


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admitted requests (prompt present and non-empty; white space passes)
    and the rest with a reason: ``missing`` for NULL, ``empty`` for ''."""
    ok = F.col("prompt").isNotNull() & (F.length("prompt") > 0)
    valid = requests.filter(ok)
    rejected = (requests.filter(~ok)
                .withColumn("reason", F.when(F.col("prompt").isNull(), "missing")
                            .otherwise("empty")))
    return valid, rejected


def valid_requests(requests: DataFrame) -> DataFrame:
    return split_requests(requests)[0]


def place_keys(places: DataFrame) -> DataFrame:
    """Gazetteer rows keyed by the trimmed, lower-cased city name, with the
    number of words in the name."""
    key = F.lower(strip_space("city"))
    return (places.select(key.alias("city"), "state_code", "district")
            .withColumn("n_words", F.size(F.regexp_extract_all("city", F.lit(_WORD), 0))))


def _word_runs(prompts: DataFrame, max_words: int) -> DataFrame:
    """Every run of 1..max_words consecutive words of each lower-cased prompt,
    as the exact text between the first word's start and the last word's end.

    A place name matches as whole words exactly when it equals such a run, so
    the lookup becomes an equi-join.  Rows per prompt grow with its word count
    times ``max_words``, never with the gazetteer.
    """
    low = F.lower(F.col("prompt"))
    base = prompts.select("request_id",
                          F.regexp_extract_all(low, F.lit(_WORD), 0).alias("w"),
                          F.regexp_extract_all(low, F.lit(_WORD_AND_GAP), 1).alias("g"))

    def run(first, k: int):
        parts = [F.get(c, first + j) for j in range(k) for c in ("w", "g")]
        return F.struct(first.alias("pos"), F.lit(k).alias("k"), F.concat(*parts[:-1]).alias("text"))

    # Built inside the row, so that only the short texts are multiplied.
    runs = F.flatten(F.transform("w", lambda _, first: F.array(
        *[run(first, k) for k in range(1, max_words + 1)])))
    return base.select("request_id", F.inline(runs)).where("text is not null")


def resolve_state(requests: DataFrame, places: DataFrame, max_words: int) -> DataFrame:
    """City, state code and district of the place named in each admitted
    request's prompt; all NULL when no place matches.

    Among matches the longest name wins, then the earliest position, then the
    least state code and district.  ``max_words`` is the most words in any
    gazetteer name (see ``max_place_words``).
    """
    valid = valid_requests(requests)
    runs = _word_runs(valid, max_words)
    keys = place_keys(places)
    hits = runs.join(keys, (runs["text"] == keys["city"]) & (runs["k"] == keys["n_words"]))
    best = (hits.groupBy("request_id")
            .agg(F.min_by(F.struct("city", "state_code", "district"),
                          F.struct((-F.length("city")).alias("l"), "pos",
                                   "state_code", "district")).alias("b"))
            .select("request_id", "b.*"))
    return valid.select("request_id").join(best, "request_id", "left")


def max_place_words(places: DataFrame) -> int:
    """Most words in one gazetteer name (a single scalar from a fixed table)."""
    value = place_keys(places).agg(F.max("n_words")).first()[0]
    return int(value or 1)


def district_judges(resolved: DataFrame, roster: DataFrame, seats: DataFrame) -> DataFrame:
    """Current-roster judges of each request's state who hold an active or
    senior seat in its district, in roster order, repeats kept."""
    seated = (seats.filter(F.col("status").isin("active", "senior"))
              .select("judge", "state_code", "district").distinct())
    located = resolved.filter(F.col("state_code").isNotNull()).select(
        "request_id", "state_code", "district")
    listed = located.join(roster, "state_code")
    return (listed.join(seated, ["judge", "state_code", "district"], "left_semi")
            .select("request_id", "pos", "judge"))
