"""The attorney recommender and its report, as jobs over whole tables.

For every request: the state code and the proposed judges come from the
stored model replies, the proposal is checked against the current roster,
each candidate judge gets a weight, attorneys are ranked by weighted score,
and a narrated report with timed segments is built from the result.

The stored replies are parsed and reduced to one row per request (one
aggregation keyed by ``request_id``); all later steps are joins against
small fixed lookups (roster, scores, portraits, gazetteer), which Spark
broadcasts after checking their size, so the per-request work keeps that
one partitioning.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.operators import places as P
from caselens.operators import ranking as R
from caselens.operators import replies as Q
from caselens.operators import report as T
from caselens.operators import roster as S
from caselens.session import apply_required_conf, new_run_folder
from caselens.sources.sinks import stored, write_parquet
from caselens.sources.tables import read_table


#: Attorneys that a recommendation names.
TOP = 5


class Recommender:
    """Lazily built intermediate results of one folder of tables.

    With ``store`` the candidates and the best attorneys of each request are
    written once and read back.  Jobs that use them in several branches ask for
    it, so that replies are read, parsed and shuffled once.
    """

    def __init__(self, spark: SparkSession, folder: str, admitted_only: bool = False,
                 store: bool = False):
        apply_required_conf(spark)
        self.spark = spark
        self.folder = folder
        self.admitted_only = admitted_only
        self.store = store

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("requests")

    @cached_property
    def admitted(self) -> DataFrame:
        return P.valid_requests(self.requests)

    @cached_property
    def by_request(self) -> DataFrame:
        latest = Q.latest_by_request(self.table("model_replies"))
        if self.admitted_only:
            latest = latest.join(self.admitted.select("request_id"), "request_id", "left_semi")
        return latest

    @cached_property
    def roster(self) -> DataFrame:
        return S.current_roster(self.table("roster_docs"))

    @cached_property
    def codes(self) -> DataFrame:
        return Q.state_codes(self.by_request)

    @cached_property
    def proposed(self) -> DataFrame:
        return Q.judge_lists(self.by_request)

    @cached_property
    def candidates(self) -> DataFrame:
        found = R.validate_candidates(self.proposed, self.roster)
        return stored(found, "candidates") if self.store else found

    @cached_property
    def scores(self) -> DataFrame:
        return self.table("attorney_scores")

    @cached_property
    def pmf(self) -> DataFrame:
        return R.uniform_pmf(self.candidates)

    @cached_property
    def ranking(self) -> DataFrame:
        ranked = R.weighted_ranking(self.pmf, self.scores)
        return stored(R.top_k(ranked, TOP), "best_attorneys") if self.store else ranked

    @cached_property
    def winner_scores(self) -> DataFrame:
        return R.winner_scores_by_judge(self.ranking, self.pmf, self.scores)

    @cached_property
    def strongest(self) -> DataFrame:
        return R.strongest_judge(self.winner_scores)

    @cached_property
    def facts(self) -> DataFrame:
        return T.report_facts(self.admitted, self.candidates, self.ranking, self.strongest,
                              self.table("judge_images"))

    @cached_property
    def segments(self) -> DataFrame:
        return T.report_segments(self.facts)

    @cached_property
    def timed(self) -> DataFrame:
        return T.timed_segments(self.segments, self.table("tts_alignments"))

    @cached_property
    def image_urls(self) -> DataFrame:
        """Portrait URL of each distinct candidate, from the portrait table."""
        cands = self.pmf.select("request_id", "judge")
        return cands.join(self.table("judge_images"), "judge", "left").select(
            "request_id", "judge", "image_url")


# --- replies -------------------------------------------------------------------

def reply_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Assistant text of the latest reply per request and step."""
    apply_required_conf(spark)
    return Q.contents(Q.latest_replies(read_table(spark, folder, "model_replies")))


def reply_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).codes


def strip_code_fence(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return Q.cleaned_fences(Q.latest_replies(read_table(spark, folder, "model_replies")))


def parse_judge_lists(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).proposed.drop("state_code")


def parse_image_maps(spark: SparkSession, folder: str) -> DataFrame:
    return Q.image_maps(Recommender(spark, folder).by_request)


# --- roster and requests --------------------------------------------------------

def roster_from_json(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return S.roster_entries(read_table(spark, folder, "roster_docs"))


def state_judge_counts(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return S.state_judge_counts(read_table(spark, folder, "roster_docs"))


def state_judges(spark: SparkSession, folder: str) -> DataFrame:
    rec = Recommender(spark, folder)
    return S.state_judges(rec.codes, rec.roster)


def normalize_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return P.normalize_prompts(read_table(spark, folder, "requests"))


def filter_valid_requests(spark: SparkSession, folder: str,
                          quarantine: str | None = None) -> DataFrame:
    """Admitted requests; the others are written with their reason to a
    quarantine folder (default: a fresh folder under the work folder)."""
    valid, rejected = P.split_requests(read_table(spark, folder, "requests"))
    write_parquet(rejected, quarantine or new_run_folder(spark, "rejected_requests"))
    return valid


def resolve_state(spark: SparkSession, folder: str) -> DataFrame:
    places = read_table(spark, folder, "places")
    return P.resolve_state(read_table(spark, folder, "requests"), places,
                           P.max_place_words(places))


def district_judges(spark: SparkSession, folder: str) -> DataFrame:
    rec = Recommender(spark, folder)
    return P.district_judges(resolve_state(spark, folder), rec.roster,
                             read_table(spark, folder, "judge_seats"))


# --- candidates and ranking -------------------------------------------------------

def validate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).candidates


def uniform_pmf(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).pmf.drop("n")


def weighted_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).ranking


def top_attorneys(spark: SparkSession, folder: str, k: int = TOP) -> DataFrame:
    return R.top_k(Recommender(spark, folder).ranking, k)


def judge_counts(spark: SparkSession, folder: str) -> DataFrame:
    rec = Recommender(spark, folder)
    counts = rec.candidates.groupBy("request_id").agg(F.count(F.lit(1)).alias("judge_count"))
    return (rec.requests.select("request_id").join(counts, "request_id", "left")
            .select("request_id", F.coalesce("judge_count", F.lit(0)).alias("judge_count")))


def winner_scores_by_judge(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder, store=True).winner_scores


def strongest_judge(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder, store=True).strongest


def sample_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholder scores for every judge of the current roster."""
    judges = Recommender(spark, folder).roster.select("judge").distinct()
    return R.sample_per_key(judges)


def empirical_weighted_ranking(spark: SparkSession, folder: str,
                               jurisdiction: str = "USA, Federal") -> DataFrame:
    """Attorney ranking with each candidate weighted by its share of the
    jurisdiction's decisions (0 when it has none), not renormalised.

    Weights are integer counts over one jurisdiction total, so the sums stay
    exact; the total is a one-row table joined on a constant key.
    """
    rec = Recommender(spark, folder)
    cases = read_table(spark, folder, "cases").select("court_jurisdiction", "judges").filter(
        F.col("court_jurisdiction") == F.lit(jurisdiction))
    counts = cases.groupBy(F.col("judges").alias("judge")).agg(F.count(F.lit(1)).alias("num"))
    total = cases.agg(F.count(F.lit(1)).alias("den")).withColumn("_k", F.lit(0))
    weights = (rec.pmf.select("request_id", "judge")
               .join(counts, "judge", "left")
               .withColumn("_k", F.lit(0)).join(total, "_k")
               .select("request_id", "judge", F.coalesce("num", F.lit(0)).alias("num"),
                       F.greatest("den", F.lit(1)).alias("den")))
    return R.weighted_ranking_by(weights, rec.scores).select(
        "request_id", "attorney", "score", "rank")


def _write_table(spark: SparkSession, df: DataFrame, job: str, out: str | None) -> DataFrame:
    path = out or new_run_folder(spark, job)
    write_parquet(df, path)
    return spark.read.parquet(path)


def recommend_attorneys(spark: SparkSession, folder: str, out: str | None = None,
                        k: int = TOP) -> DataFrame:
    """The whole recommender for a table of requests: admitted requests
    only, state and judges from the stored replies, uniform weights, the
    top ``k`` attorneys written as a table and read back."""
    rec = Recommender(spark, folder, admitted_only=True)
    return _write_table(spark, R.top_k(rec.ranking, k), "recommendations", out)


def recommend_attorneys_by_place(spark: SparkSession, folder: str, out: str | None = None,
                                 k: int = TOP) -> DataFrame:
    """Recommender without stored replies: the prompt's place in the
    gazetteer gives the district, whose seated roster judges are weighed
    uniformly."""
    rec = Recommender(spark, folder)
    cands = district_judges(spark, folder)
    ranking = R.weighted_ranking(R.uniform_pmf(cands), rec.scores)
    return _write_table(spark, R.top_k(ranking, k), "recommendations_by_place", out)


def model_lookup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model answers checked against the reference tables: whether
    the state is that of the prompt's place, and how many proposed judges are
    on the roster and sit in the place's district."""
    rec = Recommender(spark, folder, admitted_only=True)
    places = stored(resolve_state(spark, folder), "resolved_places")
    seated = (P.district_judges(places, rec.roster, rec.table("judge_seats"))
              .select("request_id", "judge").distinct().withColumn("sits", F.lit(True)))
    judges = (rec.candidates.join(seated, ["request_id", "judge"], "left").groupBy("request_id")
              .agg(F.count("*").alias("on_roster"), F.count("sits").alias("seated")))
    said = rec.by_request.select("request_id", F.col("state.code").alias("model_state"),
                                 F.size("judges").alias("proposed"))
    count = lambda name: F.greatest(F.coalesce(name, F.lit(0)), F.lit(0)).cast("int").alias(name)
    return (places.select("request_id", F.col("state_code").alias("place_state"))
            .join(said, "request_id", "left").join(judges, "request_id", "left")
            .select("request_id", "model_state", "place_state",
                    (F.col("model_state") == F.col("place_state")).alias("state_agrees"),
                    count("proposed"), count("on_roster"), count("seated")))


# --- report -------------------------------------------------------------------------

def report_segments(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder, store=True).segments.drop("start_char", "end_char")


def report_text(spark: SparkSession, folder: str) -> DataFrame:
    rec = Recommender(spark, folder, store=True)
    facts = T.report_facts(rec.admitted, rec.candidates, rec.ranking, rec.strongest)
    return T.report_script(facts)


def segment_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder, store=True).segments.select(
        "request_id", "seq", "start_char", "end_char")


def timed_report(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder, store=True).timed


def active_segment(spark: SparkSession, folder: str) -> DataFrame:
    rec = Recommender(spark, folder, store=True)
    return T.active_segments(rec.table("playback_ticks"), rec.timed)


def active_segment_window(spark: SparkSession, folder: str) -> DataFrame:
    """Playback moments with the segment on screen and its remaining time."""
    rec = Recommender(spark, folder, store=True)
    return T.segment_windows(rec.table("playback_ticks"), rec.timed, rec.table("tts_alignments"))


def join_names(spark: SparkSession, folder: str) -> DataFrame:
    rec = Recommender(spark, folder)
    return T.candidate_names(rec.requests, rec.candidates)


def enrich_images(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).image_urls


def enrich_images_from_replies(spark: SparkSession, folder: str) -> DataFrame:
    rec = Recommender(spark, folder)
    maps = Q.image_maps(rec.by_request)
    return (rec.pmf.select("request_id", "judge")
            .join(maps, ["request_id", "judge"], "left")
            .select("request_id", "judge", "image_url"))


def result_documents(rec: Recommender) -> DataFrame:
    """One JSON document per admitted request: script, timed segments,
    portraits, candidate judges in order and the top five attorneys."""
    timed = T.timed_segments(rec.segments, rec.table("tts_alignments"), *T.SEGMENT_FIELDS)
    seg = F.struct("text", "type", "start_time", "end_time", *T.SEGMENT_FIELDS)
    segs = timed.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", seg.alias("s")))).alias("ss"))
    segs = segs.select("request_id",
                       F.transform("ss", lambda x: x["s"]).alias("segments"),
                       F.array_join(F.transform("ss", lambda x: x["s"]["text"]), " ")
                       .alias("script"))
    images = rec.image_urls.groupBy("request_id").agg(
        F.map_from_entries(F.collect_list(F.struct("judge", "image_url"))).alias("judge_images"))
    cands = rec.candidates.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "judge"))),
                    lambda x: x["judge"]).alias("district_judges"))
    top = R.top_k(rec.ranking, TOP).groupBy("request_id").agg(
        F.map_from_entries(F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "attorney", "score"))),
            lambda x: F.struct(x["attorney"], x["score"]))).alias("attorney_rankings"))
    docs = (rec.admitted.select("request_id")
            .join(segs, "request_id", "left")
            .join(images, "request_id", "left")
            .join(cands, "request_id", "left")
            .join(top, "request_id", "left"))
    doc = F.struct(
        "script", "segments",
        F.coalesce("judge_images", F.create_map().cast("map<string,string>")).alias("judge_images"),
        F.coalesce("district_judges", F.array().cast("array<string>")).alias("district_judges"),
        F.coalesce("attorney_rankings", F.create_map().cast("map<string,double>"))
        .alias("attorney_rankings"))
    return docs.select("request_id", F.to_json(doc).alias("document"))


def export_results_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the result documents as JSON lines to a folder; read them back."""
    path = out or new_run_folder(spark, "result_documents")
    docs = result_documents(Recommender(spark, folder, store=True))
    docs.write.mode("errorifexists").json(path)
    return spark.read.schema("request_id bigint, document string").json(path)


# --- reference SQL (DuckDB) for the reply, roster and ranking jobs ---------------------

# Unicode White_Space characters, as in ``caselens.functions.text``.
_WS = (r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _strip_sql(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


_LATEST_CTE = f"""
latest AS (
  SELECT request_id, step, arg_max(reply_id, (received_at, reply_id)) AS reply_id,
         arg_max(body, (received_at, reply_id)) AS body
  FROM model_replies GROUP BY request_id, step),
content AS (
  SELECT request_id, step, reply_id,
         CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body, '$.choices[0].message.content') = 'VARCHAR' THEN
             {_strip_sql("json_extract_string(body, '$.choices[0].message.content')")}
           END END AS content
  FROM latest),
fenced AS (
  SELECT request_id, step, content,
         CASE WHEN strpos(content, chr(10)) > 0 THEN substr(content, strpos(content, chr(10)) + 1)
              ELSE substr(content, 4) END AS inner_text
  FROM content),
cleaned AS (
  SELECT request_id, step,
         CASE WHEN starts_with(content, '```') THEN
           {_strip_sql("CASE WHEN ends_with(inner_text, '```') THEN left(inner_text, length(inner_text) - 3) ELSE inner_text END")}
         ELSE content END AS cleaned
  FROM fenced),
codes AS (
  SELECT request_id,
         nullif(regexp_extract(content, '(^|[^\\p{{L}}\\p{{N}}_])([A-Z]{{2}})($|[^\\p{{L}}\\p{{N}}_])', 2), '')
           AS state_code
  FROM content WHERE step = 'state'),
judge_docs AS (
  SELECT request_id, cleaned FROM cleaned
  WHERE step = 'judges' AND json_valid(cleaned) AND json_type(cleaned) = 'ARRAY'),
proposed AS (
  SELECT request_id, e.key::INT AS pos, e.value ->> '$' AS name
  FROM judge_docs, json_each(judge_docs.cleaned) e WHERE e.type = 'VARCHAR'),
doc AS (
  SELECT arg_max(body, (published_at, doc_id)) AS body FROM roster_docs),
roster AS (
  SELECT s.key AS state_code, (j.key)::INT AS pos, j.value ->> '$' AS judge
  FROM doc, json_each(doc.body) s, json_each(s.value) j),
candidates AS (
  SELECT p.request_id, (row_number() OVER (PARTITION BY p.request_id ORDER BY p.pos) - 1)::INT AS pos,
         p.name AS judge
  FROM proposed p JOIN codes c USING (request_id)
  WHERE EXISTS (SELECT 1 FROM roster r WHERE r.state_code = upper(c.state_code) AND r.judge = p.name)),
pmf AS (
  SELECT request_id, judge, min(pos)::INT AS first_pos,
         (sum(count(*)) OVER (PARTITION BY request_id))::BIGINT AS n
  FROM candidates GROUP BY request_id, judge),
scores AS (SELECT DISTINCT judge, attorney, score FROM attorney_scores),
ranking AS (
  SELECT request_id, attorney, sum(score)::BIGINT AS total, max(n) AS n,
         (row_number() OVER (PARTITION BY request_id ORDER BY sum(score) DESC, attorney))::INT AS rank
  FROM pmf JOIN scores USING (judge) GROUP BY request_id, attorney)
"""

REPLY_CONTENTS_SQL = f"WITH {_LATEST_CTE} SELECT request_id, step, reply_id, content FROM content"
REPLY_STATE_CODES_SQL = f"WITH {_LATEST_CTE} SELECT request_id, state_code FROM codes"
STRIP_CODE_FENCE_SQL = (f"WITH {_LATEST_CTE} SELECT request_id, step, cleaned FROM cleaned "
                        "WHERE step IN ('judges', 'images')")
PARSE_JUDGE_LISTS_SQL = f"WITH {_LATEST_CTE} SELECT request_id, pos, name FROM proposed"
PARSE_IMAGE_MAPS_SQL = f"""WITH {_LATEST_CTE},
image_docs AS (SELECT request_id, cleaned FROM cleaned
               WHERE step = 'images' AND json_valid(cleaned) AND json_type(cleaned) = 'OBJECT'),
pairs AS (SELECT request_id, e.key AS judge, e.id AS id,
                 CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END AS image_url
          FROM image_docs, json_each(image_docs.cleaned) e)
SELECT request_id, judge, arg_max(image_url, id) AS image_url FROM pairs GROUP BY request_id, judge
"""
ROSTER_FROM_JSON_SQL = """
SELECT d.doc_id, d.published_at, s.key AS state_code, (j.key)::INT AS pos, j.value ->> '$' AS judge
FROM roster_docs d, json_each(d.body) s, json_each(s.value) j
"""
STATE_JUDGE_COUNTS_SQL = f"""WITH {_LATEST_CTE}
SELECT s.key AS state_code, json_array_length(s.value)::BIGINT AS judge_count
FROM doc, json_each(doc.body) s
"""
STATE_JUDGES_SQL = f"""WITH {_LATEST_CTE}
SELECT c.request_id, r.pos, r.judge FROM codes c JOIN roster r ON r.state_code = upper(c.state_code)
"""
NORMALIZE_PROMPTS_SQL = ("SELECT request_id, coalesce(" + _strip_sql("prompt")
                         + ", '') AS prompt_clean FROM requests")
FILTER_VALID_REQUESTS_SQL = "SELECT * FROM requests WHERE length(prompt) > 0"
VALIDATE_CANDIDATES_SQL = f"WITH {_LATEST_CTE} SELECT request_id, pos, judge FROM candidates"
UNIFORM_PMF_SQL = f"WITH {_LATEST_CTE} SELECT request_id, judge, first_pos, 1.0 / n AS prob FROM pmf"
WEIGHTED_RANKING_SQL = (f"WITH {_LATEST_CTE} SELECT request_id, attorney, total / n AS score, rank "
                        "FROM ranking")
TOP_ATTORNEYS_SQL = (f"WITH {_LATEST_CTE} SELECT request_id, rank, attorney, total / n AS score "
                     "FROM ranking WHERE rank <= 5")
RECOMMEND_ATTORNEYS_SQL = (f"WITH {_LATEST_CTE} SELECT request_id, rank, attorney, total / n AS score "
                           "FROM ranking WHERE rank <= 5 AND request_id IN "
                           "(SELECT request_id FROM requests WHERE length(prompt) > 0)")
JUDGE_COUNTS_SQL = f"""WITH {_LATEST_CTE}
SELECT r.request_id, count(c.judge)::BIGINT AS judge_count
FROM requests r LEFT JOIN candidates c USING (request_id) GROUP BY r.request_id
"""
_WINNER_CTE = f"""{_LATEST_CTE},
winner_scores AS (
  SELECT p.request_id, p.judge, p.first_pos, w.attorney, coalesce(s.score, 0)::INT AS score
  FROM pmf p JOIN (SELECT request_id, attorney FROM ranking WHERE rank = 1) w USING (request_id)
  LEFT JOIN scores s ON s.judge = p.judge AND s.attorney = w.attorney)
"""
WINNER_SCORES_BY_JUDGE_SQL = (f"WITH {_WINNER_CTE} SELECT request_id, judge, first_pos, attorney, "
                              "score FROM winner_scores")
STRONGEST_JUDGE_SQL = f"""WITH {_WINNER_CTE}
SELECT request_id, attorney, judge, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, first_pos) AS k
  FROM winner_scores) WHERE k = 1
"""
JOIN_NAMES_SQL = f"""WITH {_LATEST_CTE},
names AS (SELECT request_id, list(judge ORDER BY pos) AS l FROM candidates GROUP BY request_id)
SELECT r.request_id,
       CASE WHEN l IS NULL THEN ''
            WHEN len(l) = 1 THEN l[1]
            ELSE array_to_string(l[1:len(l) - 1], ', ') || ', and ' || l[len(l)] END AS names_text
FROM requests r LEFT JOIN names USING (request_id)
"""
ENRICH_IMAGES_SQL = f"""WITH {_LATEST_CTE}
SELECT p.request_id, p.judge, i.image_url FROM pmf p LEFT JOIN judge_images i USING (judge)
"""
ENRICH_IMAGES_FROM_REPLIES_SQL = f"""WITH {_LATEST_CTE},
image_docs AS (SELECT request_id, cleaned FROM cleaned
               WHERE step = 'images' AND json_valid(cleaned) AND json_type(cleaned) = 'OBJECT'),
pairs AS (SELECT request_id, e.key AS judge, e.id AS id,
                 CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END AS image_url
          FROM image_docs, json_each(image_docs.cleaned) e),
maps AS (SELECT request_id, judge, arg_max(image_url, id) AS image_url FROM pairs
         GROUP BY request_id, judge)
SELECT p.request_id, p.judge, m.image_url FROM pmf p LEFT JOIN maps m USING (request_id, judge)
"""
