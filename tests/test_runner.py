import datetime as dt
import os
import threading
import time

from streamdex.schemas import ENVELOPE_SCHEMA
from streamdex.sources.messages import kafka_options, read_envelope_stream
from streamdex.streaming import runner
from streamdex.streaming.windows import start_window_counts

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_kafka_options_start_at_latest():
    opts = kafka_options("b1:9092,b2:9092", "securitydata")
    assert opts["subscribe"] == "securitydata" and opts["startingOffsets"] == "latest"
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"


def test_window_counts_keep_few_state_partitions(spark, tmp_path):
    src, out, ck = (str(tmp_path / name) for name in ("feed", "out", "ck"))
    # Messages made up for the test: two windows, the first of which ends.
    rows = [(None, b"{}", "securitydata", 0, i, T0 + dt.timedelta(minutes=15 * i), 0) for i in range(3)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(src)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    runner.drain(start_window_counts(read_envelope_stream(spark, src), out, ck, available_now=True))
    assert len([name for name in os.listdir(tmp_path / "ck" / "state" / "0") if name.isdigit()]) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.read.parquet(out).count() == 2
