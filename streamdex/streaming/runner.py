"""Running a streaming query: triggers, checkpoints, draining and stopping.

``checkpointLocation`` makes a restarted query resume after its last committed
batch; with idempotent sinks a batch cut off by a stop or a failure is simply
run again.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: str | None = "5 seconds", *, available_now: bool = False) -> DataStreamWriter:
    """A processing-time trigger (default every 5 s), or process what is available and stop."""
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


@contextmanager
def query_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside; each keeps those it was started with."""
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def start(writer: DataStreamWriter, checkpoint: str, *, mode: str = "append", name: str | None = None,
          trigger: str | None = "5 seconds", available_now: bool = False) -> StreamingQuery:
    w = with_trigger(writer, trigger, available_now=available_now).outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    if name:
        w = w.queryName(name)
    return w.start()


def drain(query: StreamingQuery, settle_s: float = 0.0) -> StreamingQuery:
    """Process everything available, however long it takes, then stop; re-raises a query failure."""
    try:
        query.processAllAvailable()
        if settle_s:
            # Let a no-data batch advance the watermark and emit finished windows.
            end = time.time() + settle_s
            while time.time() < end and query.isActive:
                time.sleep(0.2)
            query.processAllAvailable()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
    return query


def _marker_mtime(spark: SparkSession, marker: str) -> int | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(marker)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return int(fs.getFileStatus(path).getModificationTime())


def run_until_marker(spark: SparkSession, query: StreamingQuery, marker: str, *, poll_ms: int = 1000,
                     deadline_s: float | None = None, settle_s: float = 30.0) -> StreamingQuery:
    """Run until a stop marker file appears, then stop without cutting a batch short.

    Waits for the marker as long as the query runs, or returns with the query
    still running after ``deadline_s`` seconds if that is given.
    A marker already present when the stream starts is stale: it is remembered
    and ignored (the marker is never deleted). Once a new marker appears the
    query is stopped when it is idle, or as soon as the batch in flight has
    committed, or after ``settle_s`` seconds; a batch cut off then is replayed
    from the checkpoint on restart.
    """
    stale = _marker_mtime(spark, marker)
    end = None if deadline_s is None else time.time() + deadline_s
    while query.isActive and (end is None or time.time() < end):
        if query.awaitTermination(poll_ms / 1000.0):
            break
        seen = _marker_mtime(spark, marker)
        if seen is not None and seen != stale:
            committed = query.lastProgress["batchId"] if query.lastProgress else None
            settle_end = time.time() + settle_s
            while time.time() < settle_end:
                status = query.status
                idle = not status["isDataAvailable"] and not status["isTriggerActive"]
                now = query.lastProgress["batchId"] if query.lastProgress else None
                if idle or (now is not None and now != committed):
                    break
                time.sleep(poll_ms / 1000.0)
            query.stop()
            break
    return query
