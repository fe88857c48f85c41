"""Exact duplicates found through content-defined chunks.

Texts are cut where a rolling fingerprint of the last bytes hits a pattern, so
equal texts get equal chunks whatever their length. Chunks get identifiers that
are verified against the chunks' bytes: each distinct chunk moves once per
task, and if two different chunks share a hash, all get longer ones. A text is
then its recipe, the ordered list of its chunks' identifiers; equal recipes
mean equal texts, and long documents never move again.

Of equal texts the one with the largest doc_id stays. Null texts count as
empty. Rows may repeat a doc_id; each row is kept in the result, and all rows
that hold the largest id are marked as kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamdex.llm.batches import slices_by_bytes

MIN_CHUNK = 4 << 10
CUT_BITS = 13
WINDOW = 16
BATCH_BYTES = 16 << 20
ID_BYTES = 16
MAX_ID_BYTES = 64


def chunk_id(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``: where the fingerprint of the WINDOW bytes before ends in CUT_BITS zeros.

    Chunks take MIN_CHUNK bytes at least, but for the last; an empty text is one empty chunk.
    """
    ends = []
    if len(data) > MIN_CHUNK:
        values = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
        print_ = np.zeros(len(values) - WINDOW + 1, np.uint32)
        for i in range(WINDOW):
            print_ = print_ * np.uint32(0x01000193) + values[i:i + len(print_)]
        start = 0
        for end in (np.flatnonzero((print_ * np.uint32(0x9E3779B1)) >> np.uint32(32 - CUT_BITS) == 0) + WINDOW).tolist():
            if end - start >= MIN_CHUNK and end < len(data):
                ends.append(end)
                start = end
    return [*ends, len(data)]


def _chunks(text: str | None) -> Iterator[bytes]:
    data, start = (text or "").encode("utf-8", "surrogatepass"), 0
    for end in cut_points(data):
        yield data[start:end]
        start = end


def verified_id_bytes(documents: DataFrame, size: int = ID_BYTES) -> int:
    """The number of bytes, ``size`` or more, at which every distinct chunk of the corpus has its own identifier."""

    def chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                found = list({c for text in part["text"].to_pylist() for c in _chunks(text)})
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk_id(c, size) for c in found], pa.binary()), pa.array(found, pa.binary())],
                    ["chunk_id", "chunk"])

    while size <= MAX_ID_BYTES:
        distinct = documents.select("text").mapInArrow(
            lambda batches, size=size: chunks(batches, size), "chunk_id binary, chunk binary").distinct()
        if distinct.groupBy("chunk_id").count().where("count > 1").isEmpty():
            return size
        size *= 2
    raise ValueError("Different chunks share a hash of full length")


def text_recipes(documents: DataFrame, id_bytes: int) -> DataFrame:
    """doc_id, recipe (identifiers in order) and text_sha256 per row."""

    def recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                texts = part["text"].to_pylist()
                lists = [b"".join(chunk_id(c, id_bytes) for c in _chunks(t)) for t in texts]
                hashes = [hashlib.sha256((t or "").encode("utf-8", "surrogatepass")).hexdigest() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(lists, pa.binary()), pa.array(hashes, pa.string())],
                    ["doc_id", "recipe", "text_sha256"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        recipes, "doc_id long, recipe binary, text_sha256 string")


def find_exact_duplicates(documents: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of ``documents``."""
    recipes = text_recipes(documents, verified_id_bytes(documents, id_bytes))
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` per distinct text, with its columns unchanged."""
    kept = find_exact_duplicates(documents).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_hash")).distinct()
    hashed = documents.withColumn("_hash", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    return (
        hashed.alias("d")
        .join(kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k._id")) & (F.col("d._hash") == F.col("k._hash")), "left_semi")
        .dropDuplicates(["_hash"])
        .drop("_hash")
    )
