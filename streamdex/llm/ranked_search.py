"""The best documents for each item of a query table, from a K2-treap over terms and documents.

Documents are cut into ranges. A range's grid has a row per item term and a column
per document; a cell holds the term's impact on the document's score. The treap is
a quadtree over that grid that keeps only cells with an entry and stores in each
the greatest impact below it. For an item, the row paths of its terms descend
together: the document ranges whose stored maxima add up to most are opened first,
and a range is left closed once its sum can't reach the item's best documents.

The documents are read once, to keep the item terms of each as numbers and to
count the statistics over all of them; the ranges are built from these rows.
A task carries the items' best scores from one range to the next, so later
ranges open fewer cells. Items are taken in blocks of about ``BLOCK_BYTES`` of
text: only the terms of one block are sent to the tasks at a time.

Terms are runs of letters and digits of ASCII and of all characters beyond it,
with A-Z in lower case. Null texts have none. Rows of equal item_id are one item
with the terms of all; an item without terms has no result, and every document
row is ranked on its own, also when ids repeat.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamdex.plans.workspace import fresh_path, write_table

BEST = 50
BLOCK_BYTES = 8 << 20
RANGE_LEVELS = 14  # a range has up to 2 ** RANGE_LEVELS documents
RANGE_ENTRIES = 2_000_000
OPENED = 64  # document ranges that an item opens at a time
ASCII_TERM = b"0123456789abcdefghijklmnopqrstuvwxyz"
_LOWER = bytes(c if c >= 128 or c in ASCII_TERM else 32 for c in bytes(range(256)).lower())
# For a cell's mask of children and a slot: the number of children in front of the slot, or -1 if it is empty.
_SLOTS = np.array([[bin(mask & ((1 << slot) - 1)).count("1") if mask >> slot & 1 else -1 for slot in range(4)] for mask in range(16)])


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LOWER).split()


def _interleaved(numbers: np.ndarray) -> np.ndarray:
    """Each number's bits with a zero bit in front of every one."""
    spread = numbers.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        spread = (spread | spread << shift) & mask
    return spread


class Treap:
    """Quadtree cells of a grid of impacts, leaves first; each knows its greatest impact, its first child and a mask of children."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, levels: int):
        self.levels = levels
        keys = _interleaved(rows) << 1 | _interleaved(columns)
        order = np.argsort(keys)
        keys, greatest = keys[order], impacts[order]
        first, mask, most = [np.zeros(len(keys), np.int64)], [np.zeros(len(keys), np.int8)], [greatest]
        below = 0
        for _ in range(levels):
            starts = np.flatnonzero(np.diff(keys >> 2, prepend=-1))
            first.append(starts + below)
            mask.append(np.bitwise_or.reduceat(1 << (keys & 3), starts).astype(np.int8))
            greatest = np.maximum.reduceat(greatest, starts)
            most.append(greatest)
            below += len(keys)
            keys = keys[starts] >> 2
        self.first, self.mask, self.most = map(np.concatenate, (first, mask, most))

    def best(self, rows: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(columns, scores) of every column among the ``count`` best sums over ``rows``, ties included, of at least ``least``."""
        levels = self.levels
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # A closed document range: its greatest possible score, its level (0: a single document), its place and a cell for each row.
        bound = np.array([self.most[-1] * len(rows)])
        level, place = np.array([levels]), np.zeros(1, np.int64)
        cells = np.full((1, len(rows)), len(self.most) - 1)
        while len(bound):
            reach = bound >= least
            if not reach.all():
                bound, level, place, cells = bound[reach], level[reach], place[reach], cells[reach]
            if not len(bound):
                break
            chosen = np.zeros(len(bound), bool)
            chosen[np.argpartition(-bound, OPENED)[:OPENED] if len(bound) > OPENED else slice(None)] = True
            cell, at = cells[chosen], level[chosen] - 1
            side = (rows[None, :] >> at[:, None] & 1) << 1
            mask, first = self.mask[cell], self.first[cell]
            opened = []
            for half in (0, 1):
                slot = _SLOTS[mask, side | half]
                child = np.where((slot >= 0) & (cell >= 0), first + slot, -1)
                opened.append((np.where(child >= 0, self.most[child], 0).sum(axis=1), at, place[chosen] << 1 | half, child))
            new = [np.concatenate(columns) for columns in zip(*opened)]
            single = (new[1] == 0) & (new[0] >= least)
            if single.any():
                found, scores = np.concatenate([found, new[2][single]]), np.concatenate([scores, new[0][single]])
                if len(scores) >= count:
                    least = max(least, int(-np.partition(-scores, count - 1)[count - 1]))
                    found, scores = found[scores >= least], scores[scores >= least]
            ranges = (new[1] > 0) & (new[0] >= least)
            bound, level, place, cells = (np.concatenate([old[~chosen], n[ranges]]) for old, n in
                                          zip((bound, level, place, cells), new))
        return found, scores


def impact(weight: np.ndarray, counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score; ``length`` is the document's in hundredths of the mean, half of it damped."""
    return weight * (1_000_000_000 * counts // (1000 * counts + 20 * length))


def search_range(parts: list[tuple], weights: np.ndarray, order: np.ndarray, per_mean: tuple[int, int],
                 items: dict, best: dict, count: int) -> None:
    """Take the documents in ``parts`` (ids, lengths, terms per document, terms, counts) into the items' best lists."""
    ids, lengths, sizes, terms, counts = map(np.concatenate, zip(*parts))
    documents, total = per_mean
    length = 100 - 50 + 50 * lengths * documents // total
    columns = np.repeat(np.arange(len(ids)), sizes)
    impacts = impact(weights[terms], counts.astype(np.int64), length[columns])
    some = impacts > 0
    if not some.any():
        return
    levels = max(len(order) - 1, len(ids) - 1, 1).bit_length()
    treap = Treap(order[terms[some]], columns[some], impacts[some], levels)
    for item, rows in items.items():
        old_ids, old_scores = best.get(item, (ids[:0], impacts[:0]))
        least = int(old_scores[-1]) if len(old_scores) == count else 1
        found, scores = treap.best(order[rows], count, least)
        if len(found):
            found, scores = np.concatenate([old_ids, ids[found]]), np.concatenate([old_scores, scores])
            kept = np.lexsort((found, -scores))[:count]
            best[item] = found[kept], scores[kept]


def _search_block(documents: DataFrame, items: dict[int, set[bytes]], count: int) -> DataFrame:
    """item (its number), doc_id and score of the best documents of each task."""
    spark = documents.sparkSession
    number = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    known = spark.sparkContext.broadcast(number)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = known.value.get
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                terms = terms_of(text.as_py())
                if terms:
                    held = Counter(map(get, terms))
                    held.pop(None, None)
                    rows.append((doc_id, len(terms), list(held), list(held.values())))
            types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)],
                                             ["doc_id", "length", "terms", "counts"])

    held = write_table(documents.select("doc_id", "text").mapInArrow(
        numbered, "doc_id long, length long, terms array<int>, counts array<int>"), fresh_path(spark, "item-terms"))
    total = held.agg(F.count("*").alias("documents"), F.sum("length").alias("terms")).first()
    frequency = np.zeros(len(number), np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
    order = np.empty(len(weights), np.int64)
    order[np.argsort(-weights, kind="stable")] = np.arange(len(weights))  # terms of like weight share cells
    numbers = {i: np.array(sorted(number[t] for t in terms)) for i, terms in items.items()}
    sent = spark.sparkContext.broadcast((weights, order, numbers))
    per_mean = total["documents"], total["terms"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict = {}
        parts: list[tuple] = []
        for batch in batches:
            parts.extend(_parts(batch))
            if sum(len(p[0]) for p in parts) >= 2 ** RANGE_LEVELS or sum(len(p[3]) for p in parts) >= RANGE_ENTRIES:
                search_range(parts, *sent.value[:2], per_mean, sent.value[2], best, count)
                parts = []
        if parts:
            search_range(parts, *sent.value[:2], per_mean, sent.value[2], best, count)
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)],
                                             ["item", "doc_id", "score"])

    return held.mapInArrow(search, "item long, doc_id long, score long")


def _parts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The batch in slices of at most a range's documents."""
    for start in range(0, batch.num_rows, 2 ** RANGE_LEVELS):
        part = batch.slice(start, 2 ** RANGE_LEVELS)
        yield (part["doc_id"].to_numpy(), part["length"].to_numpy(), part["terms"].value_lengths().to_numpy(),
               part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy())


def search_documents(documents: DataFrame, items: DataFrame, count: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``count`` best ``documents`` (doc_id, text) for each of ``items`` (item_id, text)."""
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    # The smallest number stands for a null id, which comes first among equal scores.
    none = F.lit(-2**63).cast("long")
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), none).alias("doc_id"), "text")
    found = []
    for block in range(blocks):
        terms: dict = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").toLocalIterator():
            terms.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
        ids = [i for i, held in terms.items() if held]
        if ids:
            names = documents.sparkSession.createDataFrame(list(enumerate(ids)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
            hits = _search_block(documents, {i: terms[item] for i, item in enumerate(ids)}, count)
            found.append(hits.join(F.broadcast(names), "item"))
    if not found:
        return items.select("item_id", *(F.lit(0).cast(t).alias(c) for c, t in (("rank", "int"), ("doc_id", "long"), ("score", "long")))).limit(0)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("item_id", "rank", F.nullif("doc_id", none).alias("doc_id"), "score")
