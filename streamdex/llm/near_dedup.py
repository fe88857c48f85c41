"""Near duplicates: a Jaccard join on word shingles with Bayesian pruning of MinHash candidates.

Texts are lower-cased and split into words; their shingles are all runs of five
words (of all words, if there are fewer). Equal shingle sets form one class,
and only one document of a class is compared.

1. Banding: classes that agree on all MinHash values of a band share a bucket.
2. Pruning: the pairs of a bucket are compared a few MinHash values at a time.
   A pair is dropped once the posterior probability that its similarity
   reaches the threshold falls below the tolerance.
3. Verification: the exact similarity of the remaining pairs, for which the
   texts of all classes that pairs connect are gathered.

Buckets and connected classes are cut into blocks, and each pair of blocks is a
tile of bounded size for one task. A tile returns one row per class, never one
per pair: the smallest class it is connected to, and in the end the list of its
links. So a group of many near copies costs rows in proportion to its size.

Documents without words are alike only if both lack words, as one class.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamdex.llm.batches import slices_by_bytes
from streamdex.plans.workspace import fresh_path, write_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-4
BANDS = 20
ROWS = 4
HASHES = BANDS * ROWS
STEP = 16
TILE_MEMBERS = 1024
TILE_BYTES = 16 << 20
BATCH_BYTES = 8 << 20
_WORD = re.compile(r"\w+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles."""
    words = _WORD.findall((text or "").lower())
    values = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(values))
    if not size:
        return values
    count = len(values) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _ODD + values[i:i + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    return (random.integers(1, 1 << 32, HASHES, np.uint64) | np.uint64(1)), random.integers(0, 1 << 63, HASHES, np.uint64)


def signature(values: np.ndarray) -> np.ndarray:
    """HASHES MinHash values of a shingle set."""
    factor, offset = _permutations()
    low = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(values), 512):
        low = np.minimum(low, (values[start:start + 512, None] * factor + offset).min(0))
    return (low >> np.uint64(32)).astype(np.uint32)


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """Fewest matches after each STEP values at which a pair goes on.

    With a uniform prior, the posterior after m matches of n is Beta(m + 1, n - m + 1);
    its mass above the threshold is P(Binomial(n + 1, threshold) <= m).
    """
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        mass, m = 0.0, -1
        while mass < tolerance:
            m += 1
            mass += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return tuple(least)


def surviving_pairs(left: np.ndarray, right: np.ndarray, same: bool, least: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs between two blocks of signatures that pruning leaves; each pair once if they are the same."""
    found_left, found_right = [], []
    for start in range(0, len(left), 256):
        block = left[start:start + 256]
        a, b = np.divmod(np.arange(len(block) * len(right)), len(right))
        if same:
            upper = b > a + start
            a, b = a[upper], b[upper]
        matches = np.zeros(len(a), np.int16)
        for step, least_now in enumerate(least):
            at = slice(step * STEP, (step + 1) * STEP)
            matches += (block[:, at][a] == right[:, at][b]).sum(1, dtype=np.int16)
            keep = matches >= least_now
            a, b, matches = a[keep], b[keep], matches[keep]
        found_left.append(a + start)
        found_right.append(b)
    return np.concatenate(found_left), np.concatenate(found_right)


def smallest_connected(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` positions the smallest one that the pairs (a, b) connect it to."""
    label = np.arange(count)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def _tiles(members: DataFrame, key: list[str], carried: list[str]) -> DataFrame:
    """One row per pair of blocks of each key, with its members. ``members`` has blocks, the key's number of blocks.

    A key of n blocks has a tile for each pair of them; a member goes to the n tiles of its own block.
    """
    return (
        members.withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.sort_array(F.collect_list(F.struct("class_id", "block", *carried))).alias("members"))
        .select("low", "high", "members")
    )


def _classes(documents: DataFrame) -> DataFrame:
    """doc_id, class hash of the shingle set, and signature, per document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                sets = [shingles(t) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"],
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([signature(s).tobytes() for s in sets], pa.binary()),
                ], ["doc_id", "set_hash", "signature"])

    return documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").mapInArrow(
        sign, "doc_id long, set_hash binary, signature binary")


def candidate_edges(classes: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """Edges (a, b) that connect the same classes as the pairs which banding proposes and pruning leaves.

    ``classes`` has class_id and signature. Only members of shared buckets carry their signature.
    """
    least = least_matches(threshold, tolerance)
    bands = F.array(*[
        F.struct(F.lit(i).alias("band"), F.xxhash64(F.substring("signature", 4 * ROWS * i + 1, 4 * ROWS)).alias("key"))
        for i in range(BANDS)
    ])
    keys = classes.select("class_id", F.inline(bands))
    shared = (
        keys.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
        .select("band", "key", F.ceil(F.col("n") / TILE_MEMBERS).cast("int").alias("blocks"))
    )
    members = keys.join(shared, ["band", "key"]).join(classes, "class_id")

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, bounds = batch["members"].flatten(), batch["members"].offsets.to_numpy()
            block, ids = every.field("block").to_numpy(), every.field("class_id").to_numpy()
            signs = np.frombuffer(b"".join(every.field("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
            edges = []
            for low, high, start, end in zip(batch["low"].to_pylist(), batch["high"].to_pylist(),
                                             bounds - bounds[0], bounds[1:] - bounds[0]):
                left = np.flatnonzero(block[start:end] == low)
                right = left if low == high else np.flatnonzero(block[start:end] == high)
                a, b = surviving_pairs(signs[start:end][left], signs[start:end][right], low == high, least)
                root = smallest_connected(end - start, left[a], right[b])
                linked = np.flatnonzero(root != np.arange(end - start))
                edges.append((ids[start:end][root[linked]], ids[start:end][linked]))
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*edges)], ["a", "b"])

    return _tiles(members, ["band", "key"], ["signature"]).mapInArrow(prune, "a long, b long").distinct()


def _exact_links(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the pairs (a, b) reach the threshold. ``a`` is sorted, so each left set is marked once."""
    sizes = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    numbered = np.split(place, np.cumsum(sizes)[:-1])
    marked, good = np.zeros(len(values), bool), np.zeros(len(a), bool)
    starts = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1])))
    for start, end in zip(starts, [*starts[1:], len(a)]):
        own, partners = numbered[a[start]], b[start:end]
        marked[own] = True
        ends = np.cumsum(sizes[partners])
        common = np.add.reduceat(marked[np.concatenate([numbered[p] for p in partners])], ends - sizes[partners], dtype=np.int64)
        good[start:end] = common >= threshold * (len(own) + sizes[partners] - common)
        marked[own] = False
    return good


def verified_links(groups: DataFrame, texts: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """class_id, root (the smallest class it is connected to in its tile) and partners, its exact links in the tile.

    ``groups`` has class_id and group_id, ``texts`` class_id and text. Within a group all pairs go through pruning again.
    """
    least = least_matches(threshold, tolerance)
    members = groups.join(texts, "class_id")
    blocks = F.greatest(F.ceil(F.count("*") / TILE_MEMBERS), F.ceil(F.sum(F.octet_length("text")) / TILE_BYTES), F.lit(1))
    sized = members.join(members.groupBy("group_id").agg(blocks.cast("int").alias("blocks")), "group_id")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                low, high = batch["low"][row].as_py(), batch["high"][row].as_py()
                every = batch["members"].slice(row, 1).flatten()
                block, ids = every.field("block").to_numpy(), every.field("class_id").to_numpy()
                sets = [shingles(t) for t in every.field("text").to_pylist()]
                signs = np.array([signature(s) for s in sets])
                left = np.flatnonzero(block == low)
                right = left if low == high else np.flatnonzero(block == high)
                a, b = surviving_pairs(signs[left], signs[right], low == high, least)
                if not len(a):
                    continue
                a, b = left[a], right[b]
                good = _exact_links(sets, a, b, threshold)
                a, b = a[good], b[good]
                root = smallest_connected(len(ids), a, b)
                ends, partners = np.concatenate((a, b)), np.concatenate((b, a))
                order = np.lexsort((partners, ends))
                linked, counts = np.unique(ends, return_counts=True)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
                                                 pa.array(ids[partners[order]], pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]]), lists],
                                                 ["class_id", "root", "partners"])

    return _tiles(sized, ["group_id"], ["text"]).mapInArrow(verify, "class_id long, root long, partners array<long>")


def connected_groups(pairs: DataFrame) -> DataFrame:
    """class_id and group_id, the smallest id it is linked to over any number of steps.

    Every round hangs each id's neighbours and its smallest neighbour below that neighbour's own smallest,
    which at least halves the longest way to a group's smallest id every few rounds.
    """
    spark = pairs.sparkSession
    edges = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = write_table(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("group_id"))
                         .withColumnRenamed("a", "class_id"), fresh_path(spark, "groups"))
    while True:
        seen = (
            edges.join(labels.withColumnRenamed("class_id", "b"), "b")
            .groupBy(F.col("a").alias("class_id")).agg(F.min("group_id").alias("seen"))
        )
        nearer = labels.join(seen, "class_id").select(
            "class_id", F.col("group_id").alias("before"), F.least("group_id", "seen").alias("via"))
        jump = labels.select(F.col("class_id").alias("via"), F.col("group_id").alias("root"))
        moved = write_table(
            nearer.join(jump, "via", "left").select("class_id", "before", F.least("via", "root").alias("group_id")),
            fresh_path(spark, "groups"))
        labels = moved.select("class_id", "group_id")
        if moved.where("group_id <> before").isEmpty():
            return labels


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """doc_id, class_id, group_id, links and linked_ids per document.

    class_id is the smallest doc_id with the same shingle set, group_id the smallest class connected to
    it over any number of links, links the number of classes linked to its own. linked_ids lists these
    on the class's own document and is null on its other documents. Rows without doc_id take no part;
    rows that repeat a doc_id and text count once, and a doc_id with several texts is judged by one.
    """
    spark = documents.sparkSession
    signed = write_table(_classes(documents), fresh_path(spark, "signatures"))
    firsts = signed.groupBy("set_hash").agg(F.min("doc_id").alias("class_id"), F.first("signature").alias("signature"))
    classes = write_table(firsts, fresh_path(spark, "classes"))
    edges = write_table(candidate_edges(classes.select("class_id", "signature"), threshold, tolerance),
                        fresh_path(spark, "candidates"))
    groups = connected_groups(edges)
    # A merge join at any size: the corpus is shuffled once, and no list of ids has to fit into a task.
    texts = (
        documents.select(F.col("doc_id").cast("long").alias("class_id"), F.coalesce("text", F.lit("")).alias("text"))
        .join(groups.select("class_id").hint("merge"), "class_id", "left_semi")
        .dropDuplicates(["class_id"])
    )
    texts = write_table(texts, fresh_path(spark, "compared"))
    links = write_table(verified_links(groups, texts, threshold, tolerance), fresh_path(spark, "links"))
    partners = links.groupBy("class_id").agg(F.sort_array(F.flatten(F.collect_list("partners"))).alias("linked_ids"))
    roots = connected_groups(links.select(F.col("root").alias("a"), F.col("class_id").alias("b")))
    linked = partners.join(roots, "class_id")
    return (
        signed.select("doc_id", "set_hash").distinct()
        .join(classes.select("set_hash", "class_id"), "set_hash")
        .join(linked, "class_id", "left")
        .select("doc_id", "class_id", F.coalesce("group_id", "class_id").alias("group_id"),
                F.coalesce(F.size("linked_ids"), F.lit(0)).alias("links"),
                F.when(F.col("doc_id") == F.col("class_id"), F.col("linked_ids")).alias("linked_ids"))
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document per group of near duplicates, the one with the smallest doc_id; columns stay as they are."""
    dropped = near_duplicates(documents, threshold).where("doc_id <> group_id").select("doc_id")
    return documents.join(dropped.hint("merge"), "doc_id", "left_anti").select(documents.columns)
