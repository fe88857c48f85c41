import datetime as dt
import random

from streamdex.streaming.seen_offsets import SeenOffsets

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "topic string, partition int, offset long, note string"


def test_only_new_messages_come_back(spark, tmp_path):
    chance = random.Random(4)
    seen = SeenOffsets(spark, str(tmp_path), segment=8)
    handled: set = set()
    for batch_id in range(6):
        rows = {("t", chance.randrange(2), chance.randrange(40)) for _ in range(25)}
        for _ in range(1 + batch_id % 2):  # every other batch is replayed, the last one after a restart
            if batch_id == 5:
                seen = SeenOffsets(spark, str(tmp_path), segment=8)
            new = seen.new_messages(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), batch_id).persist()
            assert sorted(tuple(r)[:3] for r in new.collect()) == sorted(rows - handled)
            seen.write(new, batch_id)
        handled |= rows


def test_a_batch_reads_the_same_however_many_came_before(spark, tmp_path):
    seen = SeenOffsets(spark, str(tmp_path))
    read = []
    for batch_id in range(100):
        seen._latest = seen._latest or {}
        seen._latest.setdefault(0, {})
        if batch_id in (0, 1, 2, 99):
            rows = spark.createDataFrame([("t", 0, 10 * batch_id + i, "x") for i in range(10)], SCHEMA)
            read.append((len(seen._folders([0], batch_id)), seen.new_messages(rows, batch_id).count()))
            seen.write(rows, batch_id)
    assert read == [(0, 10), (1, 10), (1, 10), (1, 10)]
    assert len(seen._latest[0]) == 2
