"""Jobs over microphone captures (the ``audio_frames`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caselens.operators import signals as G
from caselens.session import new_run_folder
from caselens.sources.sinks import write_parquet
from caselens.sources.tables import read_table


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audio_frames")


FRAME_RMS_SQL = """
SELECT DISTINCT stream_id, frame_no, ts,
       sqrt(list_sum(list_transform(samples, lambda x: x::DOUBLE * x::DOUBLE)) / len(samples)) AS rms
FROM audio_frames
"""


def frame_rms(spark: SparkSession, folder: str) -> DataFrame:
    return G.frame_rms(_frames(spark, folder))


CALIBRATE_THRESHOLD_SQL = """
WITH f AS (SELECT DISTINCT stream_id, frame_no,
             list_sum(list_transform(samples, lambda x: x::DOUBLE * x::DOUBLE)) AS sumsq,
             len(samples) AS n
           FROM audio_frames WHERE frame_no < 5)
SELECT stream_id, sqrt(sum(sumsq) / sum(n)) AS ambient_rms,
       greatest(3 * sqrt(sum(sumsq) / sum(n)), 50.0) AS threshold
FROM f GROUP BY stream_id
"""


def calibrate_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return G.calibrate_threshold(_frames(spark, folder))


ENDPOINT_BATCH_SQL = """
WITH f AS (SELECT DISTINCT stream_id, frame_no,
             list_sum(list_transform(samples, lambda x: x::DOUBLE * x::DOUBLE)) AS sumsq,
             len(samples) AS n
           FROM audio_frames),
t AS (SELECT stream_id, greatest(3 * sqrt(sum(sumsq) / sum(n)), 50.0) AS threshold
      FROM f WHERE frame_no < 5 GROUP BY stream_id),
s AS (SELECT DISTINCT stream_id FROM f),
r AS (SELECT f.stream_id, f.frame_no,
             sqrt(f.sumsq / f.n) > coalesce(t.threshold, 50.0) AS loud
      FROM f LEFT JOIN t USING (stream_id) WHERE f.frame_no BETWEEN 5 AND 304),
l AS (SELECT *, max(CASE WHEN loud THEN frame_no END)
               OVER (PARTITION BY stream_id ORDER BY frame_no) AS last_loud FROM r),
a AS (SELECT stream_id,
             min(CASE WHEN loud THEN frame_no END) AS first_loud,
             min(CASE WHEN last_loud IS NOT NULL AND frame_no - last_loud >= 15 THEN frame_no END) AS stop,
             max(frame_no) AS last_rec
      FROM l GROUP BY stream_id)
SELECT s.stream_id, coalesce(t.threshold, 50.0) AS threshold, a.first_loud::INT AS first_loud,
       coalesce(a.stop, a.last_rec)::INT AS last_kept,
       coalesce(coalesce(a.stop, a.last_rec) - 4, 0)::INT AS kept_frames,
       CASE WHEN a.stop IS NOT NULL THEN 'silence' WHEN a.last_rec = 304 THEN 'cap'
            ELSE 'input' END AS ended
FROM s LEFT JOIN t USING (stream_id) LEFT JOIN a USING (stream_id)
"""


def endpoint_batch(spark: SparkSession, folder: str) -> DataFrame:
    return G.endpoint_batch(_frames(spark, folder))


ENDPOINT_BY_TIME_SQL = """
WITH f AS (SELECT DISTINCT stream_id, frame_no, ts,
             sqrt(list_sum(list_transform(samples, lambda x: x::DOUBLE * x::DOUBLE)) / len(samples))
               / 32768.0 > 0.01 AS loud
           FROM audio_frames),
r AS (SELECT *, count(*) FILTER (WHERE loud) OVER (PARTITION BY stream_id ORDER BY frame_no) AS run
      FROM f),
q AS (SELECT *, min(CASE WHEN NOT loud THEN ts END) OVER (PARTITION BY stream_id, run) AS run_start
      FROM r),
a AS (SELECT stream_id, min(CASE WHEN loud THEN frame_no END) AS first_loud,
             min(CASE WHEN NOT loud AND run > 0
                      AND date_diff('microsecond', run_start, ts) > 1500000 THEN frame_no END) AS stop_frame
      FROM q GROUP BY stream_id)
SELECT a.stream_id, a.first_loud::INT AS first_loud, a.stop_frame::INT AS stop_frame,
       (SELECT min(ts) FROM f WHERE f.stream_id = a.stream_id AND f.frame_no = a.stop_frame) AS stop_ts
FROM a
"""


def endpoint_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return G.endpoint_by_time(_frames(spark, folder))


def recordings_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each capture's kept recording (one sample array per capture) to
    a Parquet folder and return it read back."""
    frames = _frames(spark, folder)
    path = out or new_run_folder(spark, "recordings")
    write_parquet(G.recordings(frames, G.endpoint_batch(frames)), path)
    return spark.read.parquet(path)


RECORDINGS_EXPORT_SQL = f"""
WITH e AS ({ENDPOINT_BATCH_SQL}),
k AS (SELECT DISTINCT a.stream_id, a.frame_no, a.samples FROM audio_frames a JOIN e USING (stream_id)
      WHERE e.last_kept IS NOT NULL AND a.frame_no BETWEEN 5 AND e.last_kept)
SELECT stream_id, (count(*) * 1600)::INT AS n_samples,
       flatten(list(samples ORDER BY frame_no)) AS samples
FROM k GROUP BY stream_id
"""
