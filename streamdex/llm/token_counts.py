"""Token counts of documents without tokenizing them one by one.

The SentencePiece model has no piece that reaches over the blank in front of a
word, so a text's count is the sum over its pre-tokens, the stretches between
single blanks. Each distinct pre-token of the corpus is tokenized once; the
counts are joined to the pre-token frequencies of each document and summed. No
ids are kept.

Very common pre-tokens would crowd single join keys. Those from a frequency on
that at most ``max_common`` pre-tokens reach are sent to all tasks instead;
the others meet their counts in a shuffle join. Every pre-token takes one of
the two ways.

Null and empty texts have no tokens. Rows equal in id and text give equal rows.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamdex.llm.batches import slices_by_bytes
from streamdex.plans.workspace import fresh_path, write_table

MAX_COMMON = 250_000
BATCH_BYTES = 16 << 20
TRAILING_BLANK = "\0 "
_RUNS = re.compile(" *[^ ]+")


def pre_tokens(text: str) -> list[str]:
    """Stretches of ``text`` whose counts add up; each lacks the one blank in front that the model adds itself.

    Further blanks stay with the word behind them. Blanks at the end make a
    stretch of their own, marked because the last one has no word to lead.
    """
    text = text.replace("▁", " ")  # the model writes blanks that way
    if "  " not in text and not text.startswith(" ") and not text.endswith(" "):
        return text.split(" ") if text else []
    words = _RUNS.findall(text)
    blanks = len(text) - sum(map(len, words))
    words = [w if i == 0 else w[1:] for i, w in enumerate(words)]
    if blanks:
        words.append(TRAILING_BLANK + " " * (blanks - 1 if words else blanks))
    return words


@lru_cache(maxsize=1)
def _processor(path: str):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=path)
    reaching = [p for p in map(processor.id_to_piece, range(processor.get_piece_size())) if "▁" in p.lstrip("▁")]
    if reaching:
        raise ValueError(f"Pieces of this model reach over blanks, so counts do not add up: {reaching[:5]}")
    return processor


def count_pieces(words: list[str], model_file: str) -> list[int]:
    """Tokens of each pre-token."""
    processor = _processor(model_file)
    plain = [w[len(TRAILING_BLANK):] if w.startswith(TRAILING_BLANK) else w for w in words]
    counts = map(len, processor.encode(plain, num_threads=1))
    return [n or int(w.startswith(TRAILING_BLANK)) for n, w in zip(counts, words)]


def vocabulary(documents: DataFrame, model_file: str) -> DataFrame:
    """Every distinct pre-token with its number of documents (n) and of tokens (pieces)."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                found: Counter = Counter()
                for text in part["text"].to_pylist():
                    found.update(pre_tokens(text or ""))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = count_pieces(batch["word"].to_pylist(), model_file)
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(counted, pa.int32())],
                                             ["word", "n", "pieces"])

    distinct = documents.select("text").mapInArrow(words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return distinct.mapInArrow(pieces, "word string, n long, pieces int")


def _common(words: DataFrame, most: int) -> dict[str, int]:
    """Pre-tokens from the lowest power-of-two frequency on that at most ``most`` of them reach."""
    level = F.floor(F.log2("n")).cast("int")
    sizes = {r["level"]: r["count"] for r in words.groupBy(level.alias("level")).count().collect()}
    total, least = 0, 64
    for at in sorted(sizes, reverse=True):
        total += sizes[at]
        if total > most:
            break
        least = at
    table = words.where(level >= least).select("word", "pieces").toArrow()
    return dict(zip(table["word"].to_pylist(), table["pieces"].to_pylist()))


def count_tokens(documents: DataFrame, model_file: str, max_common: int = MAX_COMMON) -> DataFrame:
    """doc_id, n_bytes and n_tokens for every row of ``documents``."""
    spark = documents.sparkSession
    words = write_table(vocabulary(documents, model_file), fresh_path(spark, "vocabulary"))
    common = spark.sparkContext.broadcast(_common(words, max_common))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value.get
        for batch in batches:
            for part in slices_by_bytes(batch, "text", BATCH_BYTES):
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    encoded = (text or "").encode("utf-8", "surrogatepass")
                    key = hashlib.blake2b(encoded, digest_size=8).digest()
                    found = pre_tokens(text or "")
                    counts = list(map(known, found))
                    rows.append((doc_id, key, len(encoded), None, sum(filter(None, counts))))
                    if None in counts:
                        rare = Counter(w for w, n in zip(found, counts) if n is None)
                        rows.extend((doc_id, key, None, w, n) for w, n in rare.items())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.int64()))],
                    ["doc_id", "text_key", "n_bytes", "word", "n"])

    parts = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        frequencies, "doc_id long, text_key binary, n_bytes long, word string, n long")
    # Rows with n_bytes carry the sum of a document's common pre-tokens, one for each equal row. They need no
    # match, so their text key spreads them over the join.
    tokens = F.when(F.col("n_bytes").isNotNull(), F.col("n")).otherwise(F.col("n") * F.col("pieces"))
    return (
        parts.withColumn("word", F.coalesce("word", F.hex("text_key")))
        .join(words.select("word", "pieces"), "word", "left")
        .groupBy("doc_id", "text_key")
        .agg(F.sum(tokens).alias("total"), F.max("n_bytes").alias("n_bytes"), F.count("n_bytes").alias("copies"))
        .select("doc_id", "n_bytes", (F.col("total") / F.col("copies")).cast("long").alias("n_tokens"),
                F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .drop("copy")
    )
