"""Command line: run a streaming loader until it is stopped.

    python -m streamdex index   --source kafka://broker:9092 --root /idx --checkpoint /ck [--stop-marker /ctl/stop]
    python -m streamdex relay   --source /feed --sink /equitydata --checkpoint /ck --once
    python -m streamdex fanout  --source /feed --sink /topics --rejects /rejects --checkpoint /ck
    python -m streamdex console --source /feed --checkpoint /ck

``--sink`` is a folder or ``kafka://host:port``. ``--routes`` takes
``type=target`` pairs (default: equity and corp to their own index, or each
known type to ``<type>data`` for fan-out). ``--once`` processes what is
available and exits; otherwise the loader runs until the stop marker appears.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from streamdex.plans import loaders
from streamdex.schemas import DEFAULT_INDEX_ROUTES, KNOWN_TYPES
from streamdex.streaming import runner


def _routes(pairs: list[str] | None, default: dict[str, str]) -> dict[str, str]:
    if not pairs:
        return default
    return dict(p.split("=", 1) for p in pairs)


def _sink(value: str):
    if value.startswith("kafka://"):
        return {"kafka.bootstrap.servers": value[len("kafka://"):], "kafka.acks": "all"}
    return value


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamdex")
    parser.add_argument("loader", choices=["index", "relay", "fanout", "console"])
    parser.add_argument("--source", required=True)
    parser.add_argument("--topic", default="securitydata")
    parser.add_argument("--starting-offsets", help="first start: latest (default for topics) or earliest (for folders)")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--root")
    parser.add_argument("--sink")
    parser.add_argument("--rejects")
    parser.add_argument("--log")
    parser.add_argument("--routes", nargs="*")
    parser.add_argument("--trigger", default="5 seconds")
    parser.add_argument("--once", action="store_true")
    parser.add_argument("--stop-marker")
    args = parser.parse_args(argv)

    spark = spark or SparkSession.builder.appName(f"streamdex-{args.loader}").getOrCreate()
    stream = loaders.envelope_stream(spark, args.source, args.topic, args.starting_offsets, checkpoint=args.checkpoint)
    trigger = None if args.once else args.trigger
    if args.loader == "index":
        query, _ = loaders.start_indexer(spark, stream, args.root, args.checkpoint,
                                         _routes(args.routes, DEFAULT_INDEX_ROUTES), trigger, args.once)
    elif args.loader == "relay":
        query = loaders.start_relay(stream, _sink(args.sink), args.checkpoint, trigger=trigger, once=args.once)
    elif args.loader == "fanout":
        routes = _routes(args.routes, {t: f"{t}data" for t in KNOWN_TYPES})
        query = loaders.start_fanout(stream, routes, _sink(args.sink), args.rejects, args.checkpoint, args.log,
                                     trigger, args.once)
    else:
        query = loaders.start_console(stream, args.checkpoint, trigger, args.once)
    if args.once:
        query.awaitTermination()
    elif args.stop_marker:
        runner.run_until_marker(spark, query, args.stop_marker)
    else:
        query.awaitTermination()
    err = query.exception()
    return 1 if err is not None else 0


if __name__ == "__main__":
    sys.exit(main())
