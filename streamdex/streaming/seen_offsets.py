"""Which messages a stream has already handled, kept as offset ranges.

Offsets of a topic partition fill up from below, so the handled ones form few
ranges. They are kept by segments of ``SEGMENT`` offsets: a micro-batch reads the
latest ranges of the segments it touches, and writes these anew with its own
messages merged in. What a batch reads and writes therefore depends on its own
messages, not on how many batches came before, and a repeated delivery is found
whatever its timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamdex.operators.messages import MESSAGE_KEY
from streamdex.streaming.batches import _chosen_attempts, list_children, write_batch

SEGMENT = 1 << 20
RANGE_SCHEMA = "topic string, partition int, first long, last long"
RANGE_KEY = ("topic", "partition", "segment")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Overlapping and adjoining ranges (first to last) of a segment made one."""
    order = Window.partitionBy(*RANGE_KEY).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("long")
    numbered = ranges.withColumn("begins", begins).withColumn(
        "run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*RANGE_KEY, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


class SeenOffsets:
    """The offset ranges under ``root``; batches write to folders of their own and nothing is replaced."""

    def __init__(self, spark: SparkSession, root: str, segment: int = SEGMENT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.segment = segment
        self._latest: dict[int, dict[int, str]] | None = None

    def _add(self, batch_id: int, attempt: str) -> None:
        for name in list_children(self.spark, attempt):
            if name.startswith("segment="):
                written = self._latest.setdefault(int(name.split("=")[1]), {})
                written[batch_id] = f"{attempt}/{name}"
                for old in sorted(written)[:-2]:  # a restart replays the last batch at most
                    del written[old]

    def _folders(self, segments: list[int], before: int) -> list[str]:
        """The latest ranges of each segment that batches below ``before`` wrote."""
        if self._latest is None:
            self._latest = {}
            for batch_id, attempt in sorted(_chosen_attempts(self.spark, self.root).items()):
                self._add(batch_id, attempt)
        found = []
        for segment in segments:
            earlier = [b for b in self._latest.get(segment, {}) if b < before]
            if earlier:
                found.append(self._latest[segment][max(earlier)])
        return found

    def _ranges(self, positions: DataFrame, before: int) -> DataFrame | None:
        segments = [r["segment"] for r in positions.select("segment").distinct().collect()]
        folders = self._folders(segments, before)
        if not folders:
            return None
        ranges = self.spark.read.schema(RANGE_SCHEMA).parquet(*folders)
        return ranges.withColumn("segment", F.floor(F.col("first") / self.segment))

    def _positions(self, rows: DataFrame) -> DataFrame:
        return rows.select(*MESSAGE_KEY, F.floor(F.col("offset") / self.segment).alias("segment"))

    def new_messages(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Rows whose position no batch before ``batch_id`` has handled."""
        positions = self._positions(rows)
        ranges = self._ranges(positions, batch_id)
        if ranges is None:
            return rows
        both = positions.select(*RANGE_KEY, F.col("offset").alias("first"), F.lit(None).cast("long").alias("last")).unionByName(ranges)
        reached = F.max("last").over(Window.partitionBy(*RANGE_KEY).orderBy("first", F.col("last").desc_nulls_last())
                                     .rowsBetween(Window.unboundedPreceding, 0))
        seen = both.withColumn("reached", reached).where(F.col("last").isNull() & (F.col("first") <= F.col("reached")))
        return rows.join(seen.select("topic", "partition", F.col("first").alias("offset")), list(MESSAGE_KEY), "left_anti")

    def write(self, new: DataFrame, batch_id: int) -> None:
        """Merge the positions of ``new`` into the ranges of their segments."""
        positions = self._positions(new)
        ranges = positions.select(*RANGE_KEY, F.col("offset").alias("first"), F.col("offset").alias("last"))
        known = self._ranges(positions, batch_id)
        merged = merge_ranges(ranges if known is None else ranges.unionByName(known))
        attempt = write_batch(merged, self.root, batch_id, ("segment",))
        if self._latest is not None:
            self._add(batch_id, attempt)
