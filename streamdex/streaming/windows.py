"""Event-time windows on streams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamdex.operators.messages import MESSAGE_KEY, decode_payloads, distinct_messages
from streamdex.operators.routing import with_outcome
from streamdex.streaming import runner
from streamdex.streaming.batches import batch_dir, latest_batch, write_batch
from streamdex.streaming.seen_offsets import SeenOffsets


WINDOW_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, messages long"
STATEFUL_CHAINS = "spark.sql.streaming.statefulOperator.allowMultiple"
# State holds a row per open window, and messages are counted before they are shuffled: few partitions do for any topic,
# while every batch writes a file for each.
WINDOW_SETTINGS = {STATEFUL_CHAINS: "false", "spark.sql.shuffle.partitions": "4"}


def start_window_counts(messages: DataFrame, out: str, checkpoint: str, *, size: str = "10 minutes",
                        delay: str = "10 minutes", trigger: str | None = "5 seconds",
                        available_now: bool = False) -> StreamingQuery:
    """Append each tumbling window's message count to ``out`` once the watermark passes its end.

    A message whose window ended at or before the greatest earlier event time
    minus ``delay`` is dropped. Spark allows late rows one batch more where a
    query may chain stateful operators; this query has one, so that is turned
    off for it (the checkpoint keeps the choice for restarts).
    """
    window = F.window("timestamp", size)
    counts = messages.withWatermark("timestamp", delay).groupBy(window.alias("w")).agg(F.count(F.lit(1)).alias("messages"))
    rows = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages")
    with runner.query_settings(messages.sparkSession, WINDOW_SETTINGS):
        return runner.start(rows.writeStream.format("parquet").option("path", out), checkpoint, trigger=trigger,
                            available_now=available_now)


class OutcomesPerHour:
    """``foreachBatch`` function keeping per-hour message counts by outcome.

    Each batch adds the counts of its new messages (those that no earlier batch
    has handled) to the previous batch's counts and writes the result under its
    batch id. Late messages count in their own hour.
    """

    def __init__(self, root: str, routes: Mapping[str, str] | DataFrame | None):
        self.root = root.rstrip("/")
        self.routes = routes
        self._seen: SeenOffsets | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out = (
            with_outcome(decode_payloads(distinct_messages(batch)), self.routes)
            .withColumn("window_start", F.window("timestamp", "1 hour").start)
            .select(*MESSAGE_KEY, "window_start", "outcome")
        ).persist()
        try:
            self._seen = self._seen or SeenOffsets(spark, f"{self.root}/seen")
            new = self._seen.new_messages(out, batch_id).persist()
            self._seen.write(new, batch_id)
            delta = new.groupBy("window_start", "outcome").agg(F.count(F.lit(1)).alias("messages"))
            prev = latest_batch(spark, f"{self.root}/counts", before=batch_id)
            if prev is not None:
                old = spark.read.parquet(batch_dir(spark, f"{self.root}/counts", prev))
                delta = old.unionByName(delta).groupBy("window_start", "outcome").agg(
                    F.sum("messages").alias("messages")
                )
            write_batch(delta, f"{self.root}/counts", batch_id)
            new.unpersist()
        finally:
            out.unpersist()

    def counts(self, spark) -> DataFrame:
        last = latest_batch(spark, f"{self.root}/counts")
        if last is None:
            return spark.createDataFrame([], "window_start timestamp, outcome string, messages long")
        return spark.read.parquet(batch_dir(spark, f"{self.root}/counts", last)).select(
            "window_start", "outcome", F.col("messages").cast("long")
        )
