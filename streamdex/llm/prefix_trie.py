"""The trie of conversations by their turns: which beginnings they share, and how often.

Conversations are sorted by the digests of their turns, so those that share a
beginning are neighbours, and two neighbours share as many turns as their longest
common prefix (LCP) says. Within a range of the sorted order, union-find joins
neighbours in order of descending LCP: each merge makes a branching node, and the
turns between two merges form nodes with the same members.

A range holds at most about ``RANGE_ROWS`` conversations. Its nodes are complete
but for the beginnings that it shares with a neighbouring range: these few come
out as partial nodes and are added up by their key. What a node counts over its
subtree (leaves, saved words) adds up too, because a range leaves out the nodes
that an earlier range has begun.

Null roles and texts count as empty. Turns are ordered by ``turn``, null first,
equal ones by role and text digest; repeated rows are turns of their own. A
conversation's turns have to fit into memory as 20 bytes each, not as texts. No
conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamdex.plans.workspace import fresh_path, write_table

DIGEST = 16
RANGE_ROWS = 100_000
ENDS_PER_ROW = 10_000
WORD = r"[^\x20\x09-\x0D]+"
NODE = """node binary, depth long, parent binary, conv_id long, parent_conv_id long, n_convs long, n_children long,
          n_leaves long, saved_tokens long, part int, open boolean"""


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (the turns' digests in one binary) and words (of each turn).

    ``conversations`` may add conv_ids that have no turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.sha2(role, 256), text)))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["at"].dataType).alias("at")))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), ""))
    return ordered.select(F.col("conv_id").cast("long"), path.alias("path"), F.col("turns.words").alias("words"))


def node_key(path: bytes) -> bytes:
    return hashlib.md5(path).digest()


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of leading turns that two paths have in common."""
    most = min(len(a), len(b)) // DIGEST
    if a[:most * DIGEST] == b[:most * DIGEST]:
        return most
    low = 0
    while most - low > 1:
        middle = (low + most) // 2
        low, most = (middle, most) if a[:middle * DIGEST] == b[:middle * DIGEST] else (low, middle)
    return low


def range_nodes(ids: list[int], paths: list[bytes], words: list[list[int]], before: int, behind: int) -> Iterator[tuple]:
    """Nodes of one sorted range: (node, depth, parent, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved, open).

    ``before`` and ``behind`` are the numbers of turns that the first and last
    path share with the neighbouring range, -1 where there is none.
    """
    size = len(ids)
    shared = [before, *map(shared_turns, paths, paths[1:]), behind]
    root = list(range(size))
    first, last, top = list(range(size)), list(range(size)), [len(path) // DIGEST for path in paths]
    least, members, children, saved = list(ids), [1] * size, [0] * size, [0] * size
    leaves = [int(shared[i + 1] < top[i]) for i in range(size)]  # the last of equal paths, if none goes on from it

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def rise(i: int, depth: int) -> Iterator[list]:
        """The nodes of component ``i`` from its top down to below ``depth``, which becomes its new top."""
        path, counts = paths[first[i]], words[first[i]]
        for at in range(top[i], depth, -1):
            begun = first[i] == 0 and at <= before
            weight = counts[at - 1] if at else 0
            saved[i] += members[i] * weight - (0 if begun else weight)
            is_open = begun or (last[i] == size - 1 and at <= behind)
            yield [node_key(path[:at * DIGEST]), at, node_key(path[:(at - 1) * DIGEST]) if at else None, least[i], None,
                   members[i], children[i], leaves[i], saved[i], is_open]
            children[i] = 0 if begun else 1
        top[i] = min(top[i], depth)

    waiting: dict[int, list[list]] = {}  # the uppermost node of each component, whose parent's least member is not known yet

    def lift(i: int, depth: int) -> Iterator[tuple]:
        for row in rise(i, depth):
            for child in waiting.pop(i, ()):
                child[4] = row[3]
                yield tuple(child)
            waiting[i] = [row]

    for edge in sorted(range(1, size), key=shared.__getitem__, reverse=True):
        a, b = find(edge - 1), find(edge)
        yield from lift(a, shared[edge])
        yield from lift(b, shared[edge])
        root[b] = a
        last[a] = last[b]
        least[a] = min(least[a], least[b])
        for count in (members, children, leaves, saved):
            count[a] += count[b]
        waiting[a] = waiting.pop(a, []) + waiting.pop(b, [])
    yield from lift(find(0), -1)
    for row in waiting.popitem()[1]:
        yield tuple(row)


def trie_nodes(paths: DataFrame) -> DataFrame:
    """Every distinct beginning of the given ``paths`` (see ``conversation_paths``) as a row.

    node and parent are keys, conv_id and parent_conv_id the smallest member of
    each; n_convs counts members, n_leaves the childless nodes of the subtree, and
    saved_tokens the words that storing shared turns once would save there.
    """
    spark = paths.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-paths.count() // RANGE_ROWS))
    # The checkpoint fixes which range a row is in; sampling the bounds again could move it.
    ordered = (paths.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    edges = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("part").collect()
    shared = [-1, *(shared_turns(a["last"], b["first"]) for a, b in zip(edges, edges[1:])), -1]
    around = {row["part"]: shared[i:i + 2] for i, row in enumerate(edges)}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        part = table["part"][0].as_py()
        rows = range_nodes(*(table[c].to_pylist() for c in ("conv_id", "path", "words")), *around[part])
        while chunk := list(islice(rows, 10_000)):
            *columns, is_open = zip(*chunk)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip((*columns, [part] * len(chunk), is_open), out.types)], out.names)

    schema, out = to_arrow_schema(ordered.schema), to_arrow_schema(StructType.fromDDL(NODE))
    found = write_table(ordered.mapInArrow(nodes, NODE), fresh_path(spark, "trie"))
    shared_nodes = found.where("open").groupBy("node", "depth", "parent").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    above = shared_nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    # A shared node may have very many children: they look it up by their range as well.
    above_in = found.where("open").select("part", F.col("node").alias("parent")).join(above, "parent")
    inner = found.where("not open").join(above_in, ["part", "parent"], "left").withColumn(
        "parent_conv_id", F.coalesce("above", "parent_conv_id"))
    outer = shared_nodes.join(above, "parent", "left").withColumnRenamed("above", "parent_conv_id")
    columns = ["node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return inner.select(columns).unionByName(outer.select(columns))


def end_digests(paths: DataFrame) -> DataFrame:
    """node and ends_sha256, the SHA-256 of the comma-joined ascending ids of the conversations that end there.

    Ids are joined in rows of at most ``ENDS_PER_ROW`` and hashed row by row, so
    any number of equal conversations takes little memory.
    """
    start = F.col("conv_id") - F.pmod("conv_id", F.lit(ENDS_PER_ROW))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    rows = paths.groupBy(F.unhex(F.md5("path")).alias("node"), start.alias("start")).agg(joined.alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if key == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
            yield _digest_batch(done)
        if node is not None:
            yield _digest_batch([(node, digest.hexdigest())])

    return rows.repartition("node").sortWithinPartitions("node", "start").select("node", "ids").mapInArrow(
        digests, "node binary, ends_sha256 string")


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["node", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of the given turns (conv_id, turn, role, text) with a checksum of the conversations that end at each node."""
    paths = write_table(conversation_paths(turns, conversations), fresh_path(turns.sparkSession, "paths"))
    nodes = trie_nodes(paths).join(end_digests(paths), "node", "left")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("node", "parent")
