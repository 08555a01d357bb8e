"""End-of-speech detection while microphone frames stream in.

Frames can arrive out of order (up to about 20 s late) or twice.  Per
capture, the state holds the calibration energy of frames 0-4, the frames
not yet usable because an earlier one is missing (at most 300), and the
detector's progress.  Frames are consumed strictly in ``frame_no`` order, so
the decision equals the batch detector's.  A decision is emitted once;
frames that come after it change nothing.  A capture whose frames simply
stop is reported as ended by ``input`` when the event-time watermark passes
its last frame by ``idle``; captures still open when the available input is
exhausted are reported the same way from the saved state.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from caselens.operators import signals as G
from caselens.sources import schemas
from caselens.sources.tables import stream_table
from caselens.streaming.common import has_committed, run_until_caught_up, stream_root

OUTPUT_SCHEMA = ("stream_id long, threshold double, first_loud int, last_kept int, "
                 "kept_frames int, ended string")
STATE_SCHEMA = ("calib_sumsq double, calib_n long, calib_mask int, threshold double, "
                "next_frame int, pend_no array<int>, pend_rms array<double>, "
                "first_loud int, quiet int, done boolean, max_ts long")
ALL_CALIBRATION = (1 << G.CALIBRATION_FRAMES) - 1
LAST_FRAME = G.CALIBRATION_FRAMES + G.MAX_FRAMES - 1


@dataclass
class Detector:
    """Progress of one capture; field order follows ``STATE_SCHEMA``."""
    calib_sumsq: float = 0.0
    calib_n: int = 0
    calib_mask: int = 0
    threshold: float = -1.0
    next_frame: int = G.CALIBRATION_FRAMES
    pend_no: list = field(default_factory=list)
    pend_rms: list = field(default_factory=list)
    first_loud: int = -1
    quiet: int = 0
    done: bool = False
    max_ts: int = 0

    @classmethod
    def load(cls, values) -> "Detector":
        d = cls(*values)
        d.pend_no = [] if d.pend_no is None else [int(x) for x in d.pend_no]
        d.pend_rms = [] if d.pend_rms is None else [float(x) for x in d.pend_rms]
        d.calib_mask, d.next_frame = int(d.calib_mask), int(d.next_frame)
        d.first_loud, d.quiet, d.max_ts = int(d.first_loud), int(d.quiet), int(d.max_ts)
        d.calib_n, d.done = int(d.calib_n), bool(d.done)
        return d

    def save(self) -> tuple:
        return (self.calib_sumsq, self.calib_n, self.calib_mask, self.threshold,
                self.next_frame, self.pend_no, self.pend_rms, self.first_loud,
                self.quiet, self.done, self.max_ts)

    def absorb(self, frames: pd.DataFrame) -> None:
        """Record calibration energy and park recording frames by number."""
        if self.done or frames.empty:
            return
        self.max_ts = max(self.max_ts, int(frames["ts_ms"].max()))
        pending = dict(zip(self.pend_no, self.pend_rms))
        for no, sumsq, n, rms in zip(frames["frame_no"], frames["sumsq"], frames["n"],
                                     frames["rms"]):
            no = int(no)
            if no < G.CALIBRATION_FRAMES:
                bit = 1 << no
                if not self.calib_mask & bit:
                    self.calib_mask |= bit
                    self.calib_sumsq += float(sumsq)
                    self.calib_n += int(n)
            elif self.next_frame <= no <= LAST_FRAME:
                pending.setdefault(no, float(rms))
        self.pend_no = sorted(pending)
        self.pend_rms = [pending[k] for k in self.pend_no]

    def advance(self, final: bool = False):
        """Consume parked frames in order; return the decision row, if any."""
        if self.done:
            return None
        if self.threshold < 0:
            if self.calib_mask != ALL_CALIBRATION and not final:
                return None
            ambient = math.sqrt(self.calib_sumsq / self.calib_n) if self.calib_n else 0.0
            self.threshold = max(G.THRESHOLD_FACTOR * ambient, G.MIN_THRESHOLD)
        pending = dict(zip(self.pend_no, self.pend_rms))
        decision = None
        while self.next_frame in pending:
            no = self.next_frame
            loud = pending.pop(no) > self.threshold
            self.next_frame += 1
            if self.first_loud < 0:
                if loud:
                    self.first_loud, self.quiet = no, 0
            else:
                self.quiet = 0 if loud else self.quiet + 1
                if self.quiet == G.QUIET_RUN:
                    decision = ("silence", no)
                    break
        if decision is None and self.next_frame > LAST_FRAME:
            decision = ("cap", LAST_FRAME)
        if decision is None and final:
            last = self.next_frame - 1
            decision = ("input", last if last >= G.CALIBRATION_FRAMES else None)
        self.pend_no = sorted(pending)
        self.pend_rms = [pending[k] for k in self.pend_no]
        if decision is None:
            return None
        self.done = True
        ended, last_kept = decision
        kept = last_kept - G.CALIBRATION_FRAMES + 1 if last_kept is not None else 0
        return (self.threshold, self.first_loud if self.first_loud >= 0 else None,
                last_kept, kept, ended)


def _rows(stream_id, decision) -> pd.DataFrame:
    threshold, first_loud, last_kept, kept, ended = decision
    return pd.DataFrame({"stream_id": [stream_id], "threshold": [threshold],
                         "first_loud": pd.array([first_loud], dtype="Int32"),
                         "last_kept": pd.array([last_kept], dtype="Int32"),
                         "kept_frames": pd.array([kept], dtype="Int32"), "ended": [ended]})


def make_step(idle_ms: int):
    def step(key, frames, state):
        stream_id = int(key[0])
        if state.hasTimedOut:
            det = Detector.load(state.get)
            decision = det.advance(final=True)
            state.remove()
            if decision is not None:
                yield _rows(stream_id, decision)
            return
        det = Detector.load(state.get) if state.exists else Detector()
        for pdf in frames:
            det.absorb(pdf)
        decision = det.advance()
        state.update(det.save())
        wait_until = max(det.max_ts + idle_ms, state.getCurrentWatermarkMs() + 1)
        state.setTimeoutTimestamp(wait_until)
        if decision is not None:
            yield _rows(stream_id, decision)
    return step


def _flush(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Decisions for captures still open in the saved state, as if their
    input had ended now.  The state is only read, never changed."""
    if not has_committed(spark, checkpoint):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    saved = spark.read.format("statestore").load(checkpoint)
    cols = [f.split()[0] for f in STATE_SCHEMA.split(", ")]
    flat = saved.select(F.col("key.stream_id").alias("stream_id"),
                        *[F.col(f"value.groupState.{c}").alias(c) for c in cols])

    def finish(batches):
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                det = Detector.load(tuple(rec)[1:])
                decision = det.advance(final=True)
                if decision is not None:
                    out.append(_rows(int(rec.stream_id), decision))
            if out:
                yield pd.concat(out, ignore_index=True)
    return flat.mapInPandas(finish, OUTPUT_SCHEMA)


def _ship_by_value() -> None:
    """Send the detector's code with the task, so executors need not have
    this package installed."""
    import sys
    for name in (__name__, G.__name__):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def endpoint_stream(spark: SparkSession, folder: str, root: str | None = None,
                    lateness: str = "1 minute", idle_ms: int = 120_000) -> DataFrame:
    """Per-capture end of speech from a stream of frames; see the module."""
    _ship_by_value()
    root = root or stream_root(spark, "endpoint", folder)
    frames = stream_table(spark, folder, "audio_frames", schemas.AUDIO_FRAMES)
    energy = frames.select(
        "stream_id", "frame_no", F.col("ts").cast("timestamp").alias("event_ts"),
        F.aggregate("samples", F.lit(0.0),
                    lambda acc, x: acc + x.cast("double") * x.cast("double")).alias("sumsq"),
        F.size("samples").alias("n"))
    energy = (energy.withColumn("rms", F.sqrt(F.col("sumsq") / F.col("n")))
              .withColumn("ts_ms", (F.unix_micros("event_ts") / 1000).cast("long"))
              .withWatermark("event_ts", lateness)
              .dropDuplicatesWithinWatermark(["stream_id", "frame_no"]))
    decisions = energy.groupBy("stream_id").applyInPandasWithState(
        make_step(idle_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
    sink = f"{root}/decisions"
    writer = decisions.writeStream.format("parquet").option("path", sink).outputMode("append")
    run_until_caught_up(writer, f"{root}/checkpoint")
    emitted = spark.read.schema(OUTPUT_SCHEMA).parquet(sink)
    return emitted.unionByName(_flush(spark, f"{root}/checkpoint"))
