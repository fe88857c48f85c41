"""Streaming loaders ready to start: source -> loader -> checkpointed query.

Each ``start_*`` function takes an envelope stream (from Kafka or from a folder
of envelope files), starts the loader with a checkpoint and returns the running
query. ``trigger=None`` with ``once=True`` processes what is available and stops.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamdex.sources.messages import kafka_options, read_envelope_stream, read_kafka_stream
from streamdex.streaming import loaders, runner
from streamdex.streaming.indexer import Indexer, IndexerConfig
from streamdex.streaming.positions import record_start_files, skip_files


def envelope_stream(spark: SparkSession, source: str, topic: str = "securitydata",
                    starting_offsets: str | None = None, max_files_per_trigger: int | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """``source`` is ``kafka://host:port[,host:port]`` or a folder of envelope files.

    ``starting_offsets`` is where a first run starts: by default at the latest
    offsets of a topic, and at the earliest file of a folder. To start a folder
    at ``latest``, the files to skip are recorded next to ``checkpoint``.
    """
    if source.startswith("kafka://"):
        return read_kafka_stream(spark, kafka_options(source[len("kafka://"):], topic, starting_offsets or "latest"))
    stream = read_envelope_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    if starting_offsets != "latest":
        return stream
    if checkpoint is None:
        raise ValueError("Starting a folder at latest needs the checkpoint, to find the same start after a restart")
    return skip_files(stream, record_start_files(spark, source, checkpoint))


def start_indexer(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                  routes: Mapping[str, str] | DataFrame | None = None, trigger: str | None = "5 seconds",
                  once: bool = False, print_rows: int = 20) -> tuple[StreamingQuery, Indexer]:
    """Route and upsert messages into the document tables under ``root``."""
    indexer = Indexer(spark, IndexerConfig(root=root, routes=routes, print_rows=print_rows))
    query = runner.start(stream.writeStream.foreachBatch(indexer), checkpoint, trigger=trigger, available_now=once)
    return query, indexer


def start_relay(stream: DataFrame, sink: Mapping[str, str] | str, checkpoint: str, topic: str = "equitydata",
                key: str = "key", trigger: str | None = "5 seconds", once: bool = False) -> StreamingQuery:
    """Forward every payload, unparsed, to one topic under a constant key."""
    frame = loaders.relay_frame(stream, topic, key)
    return runner.start(loaders.to_topic(frame, sink), checkpoint, trigger=trigger, available_now=once)


def start_fanout(stream: DataFrame, routes: Mapping[str, str] | DataFrame, published: Mapping[str, str] | str,
                 rejects: str, checkpoint: str, log: str | None = None, trigger: str | None = "5 seconds",
                 once: bool = False) -> StreamingQuery:
    """Publish each decoded message to the topic of its type; the rest to ``rejects``."""
    fan = loaders.FanOut(routes, published, rejects, log)
    return runner.start(stream.writeStream.foreachBatch(fan), checkpoint, trigger=trigger, available_now=once)


def start_console(stream: DataFrame, checkpoint: str, trigger: str | None = "5 seconds",
                  once: bool = False, rows: int = 20) -> StreamingQuery:
    """Print each micro-batch's payloads, untruncated."""
    frame = loaders.console_frame(stream)
    return runner.start(loaders.to_console(frame, truncate=False, rows=rows), checkpoint, trigger=trigger,
                        available_now=once)
