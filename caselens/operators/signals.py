"""End-of-speech detection over microphone captures.

A capture is a stream of 0.1 s frames of 1,600 int16 samples keyed by
``stream_id``.  Each frame is first reduced to its sum of squares inside the
row (the samples never leave the scan stage), and all per-stream logic runs
as windows and aggregates over one hash partitioning by ``stream_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CALIBRATION_FRAMES = 5          # frames 0-4 are ambient noise
MIN_THRESHOLD = 50.0
THRESHOLD_FACTOR = 3.0
QUIET_RUN = 15                  # quiet frames in a row that end speech
MAX_FRAMES = 300                # frames kept at most, from frame 5 on
FULL_SCALE = 32768.0
LEVEL_THRESHOLD = 0.01          # browser-style loudness threshold
QUIET_GAP_MICROS = 1_500_000    # browser-style quiet gap


def frame_energy(frames: DataFrame) -> DataFrame:
    """(stream_id, frame_no, ts, sumsq, n, rms) per distinct frame.

    Squares are taken as doubles, so full-scale samples cannot overflow.
    Energy is computed before de-duplication so only narrow rows shuffle.
    """
    sumsq = F.aggregate("samples", F.lit(0.0),
                        lambda acc, x: acc + x.cast("double") * x.cast("double"))
    narrow = frames.select("stream_id", "frame_no", "ts", sumsq.alias("sumsq"),
                           F.size("samples").alias("n"))
    return (narrow.dropDuplicates(["stream_id", "frame_no"])
            .withColumn("rms", F.sqrt(F.col("sumsq") / F.col("n"))))


def frame_rms(frames: DataFrame) -> DataFrame:
    return frame_energy(frames).select("stream_id", "frame_no", "ts", "rms")


def _threshold(ambient_rms):
    return F.greatest(F.lit(THRESHOLD_FACTOR) * ambient_rms, F.lit(MIN_THRESHOLD))


def calibrate_threshold(frames: DataFrame) -> DataFrame:
    """Ambient RMS of frames 0-4 (those present) and the speech threshold,
    never below 50."""
    energy = frame_energy(frames).filter(F.col("frame_no") < CALIBRATION_FRAMES)
    ambient = F.sqrt(F.sum("sumsq") / F.sum("n"))
    return (energy.groupBy("stream_id").agg(ambient.alias("ambient_rms"))
            .withColumn("threshold", _threshold(F.col("ambient_rms"))))


def endpoint_batch(frames: DataFrame, max_frames: int = MAX_FRAMES,
                   quiet_run: int = QUIET_RUN) -> DataFrame:
    """Where each capture's utterance ends.

    The recording is frames 5 on, at most ``max_frames``.  Speech starts at
    the first frame louder than the threshold; the recording stops at the
    frame that completes ``quiet_run`` quiet frames in a row after that.
    ``ended`` is ``silence`` for that stop, ``cap`` when the frame limit came
    first, ``input`` when the frames ran out.
    """
    last_frame = CALIBRATION_FRAMES + max_frames - 1
    # Frames past the cap never matter, so a long capture's window stays
    # bounded by the cap; the filter is pushed into the scan.
    energy = frame_energy(frames.filter(F.col("frame_no") <= last_frame))
    stream = Window.partitionBy("stream_id")
    calib = F.col("frame_no") < CALIBRATION_FRAMES
    ambient = F.sqrt(F.sum(F.when(calib, F.col("sumsq"))).over(stream)
                     / F.sum(F.when(calib, F.col("n"))).over(stream))
    in_rec = (F.col("frame_no") >= CALIBRATION_FRAMES) & (F.col("frame_no") <= last_frame)
    staged = (energy.withColumn("threshold", _threshold(ambient))
              .withColumn("loud", in_rec & (F.col("rms") > F.col("threshold"))))
    running = stream.orderBy("frame_no").rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("last_loud", F.max(F.when(F.col("loud"), F.col("frame_no")))
                               .over(running))
    stop_here = (in_rec & F.col("last_loud").isNotNull()
                 & (F.col("frame_no") - F.col("last_loud") >= quiet_run))
    per = staged.groupBy("stream_id").agg(
        F.max("threshold").alias("threshold"),
        F.min(F.when(F.col("loud"), F.col("frame_no"))).alias("first_loud"),
        F.min(F.when(stop_here, F.col("frame_no"))).alias("stop"),
        F.max(F.when(in_rec, F.col("frame_no"))).alias("last_rec"))
    last_kept = F.coalesce(F.col("stop"), F.col("last_rec"))
    ended = (F.when(F.col("stop").isNotNull(), "silence")
             .when(F.col("last_rec") == last_frame, "cap").otherwise("input"))
    return per.select(
        "stream_id", "threshold", F.col("first_loud").cast("int").alias("first_loud"),
        last_kept.cast("int").alias("last_kept"),
        F.coalesce(last_kept - CALIBRATION_FRAMES + 1, F.lit(0)).cast("int").alias("kept_frames"),
        ended.alias("ended"))


def endpoint_by_time(frames: DataFrame, level: float = LEVEL_THRESHOLD,
                     gap_micros: int = QUIET_GAP_MICROS) -> DataFrame:
    """Browser-style end detection over all frames from 0.

    A loud frame (rms / 32768 > ``level``) closes any quiet run; after the
    first loud frame, a quiet frame opens a run at its timestamp, and the
    first quiet frame more than ``gap_micros`` after its run's start stops
    the capture.  There is no frame limit.
    """
    energy = frame_energy(frames).withColumn("loud", F.col("rms") / FULL_SCALE > level)
    ordered = Window.partitionBy("stream_id").orderBy("frame_no").rowsBetween(
        Window.unboundedPreceding, 0)
    # Each loud frame starts a new run id; quiet frames share their run's id.
    runs = energy.withColumn("run", F.count_if("loud").over(ordered))
    run_start = F.min(F.when(~F.col("loud"), F.col("ts"))).over(
        Window.partitionBy("stream_id", "run"))
    runs = runs.withColumn("run_start", run_start)
    waited = F.timestamp_diff("MICROSECOND", F.col("run_start"), F.col("ts"))
    stop_here = (~F.col("loud")) & (F.col("run") > 0) & (waited > gap_micros)
    per = runs.groupBy("stream_id").agg(
        F.min(F.when(F.col("loud"), F.col("frame_no"))).alias("first_loud"),
        F.min_by(F.struct("frame_no", "ts"), F.when(stop_here, F.col("frame_no"))).alias("s"))
    return per.select("stream_id", F.col("first_loud").cast("int").alias("first_loud"),
                      F.col("s.frame_no").cast("int").alias("stop_frame"),
                      F.col("s.ts").alias("stop_ts"))


def recordings(frames: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Each capture's kept frames (5 to ``last_kept``) as one sample array.

    At most 300 frames are kept per capture, so one capture's samples stay
    bounded (480,000 values) when gathered into its row.
    """
    kept = endpoints.filter(F.col("last_kept").isNotNull()).select("stream_id", "last_kept")
    chosen = (frames.join(kept, "stream_id")
              .filter((F.col("frame_no") >= CALIBRATION_FRAMES)
                      & (F.col("frame_no") <= F.col("last_kept"))))
    gathered = chosen.groupBy("stream_id").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("frame_no", "samples"))))
        .alias("f"))
    samples = F.flatten(F.transform("f", lambda x: x["samples"]))
    return gathered.select("stream_id", F.size(samples).cast("int").alias("n_samples"),
                           samples.alias("samples"))
