"""The training-data jobs over whole tables: (spark, folder) -> DataFrame.

Tokenizer files come from the folder in TOKENIZER_DIR unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamdex.llm import (
    decontamination,
    exact_dedup,
    near_dedup,
    packing,
    passage_dedup,
    piece_encoding,
    quality,
    ranked_search,
    token_counts,
    toxicity,
    warc,
)
from streamdex.llm.labelled import held_out
from streamdex.plans.workspace import fresh_path
from streamdex.sources.tables import read_table

SEPARATOR_ID = 2
TOKEN_LIMIT = 4096


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it was held out of training."""
    documents = read_table(spark, folder, "documents")
    model = quality.train_quality_model(documents, read_table(spark, folder, "labels"))
    return quality.score_quality(documents, model).withColumn("held_out", held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, and whether it was held out of training."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity_model(documents, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(documents, model).withColumn("held_out", held_out(F.col("doc_id")))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read every record back, and report what was stored for each page."""
    index = warc.write_archives(read_table(spark, folder, "pages"), fresh_path(spark, "warc"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_pieces(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents packed into sequences, with a checksum in place of the ids."""
    pieces = packing.pack_documents(documents, tokenizer or tokenizer_file("word_bpe_49k.json"), SEPARATOR_ID, TOKEN_LIMIT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return packed_pieces(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds TOKEN_LIMIT."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy of its text that stays."""
    return exact_dedup.find_exact_duplicates(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of repeated passages, and which words were deleted."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return passage_dedup.delete_repeated_passages(documents)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_hash")


def near_duplicate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class, group of near duplicates, number of links, and the classes linked to its own."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's ids and of the text decoded from them."""
    file = tokenizer_file("piece_bpe_32k.model")
    decoded = piece_encoding.decode_texts(piece_encoding.encode_texts(read_table(spark, folder, "documents"), file), file)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-scoring documents for every benchmark item."""
    return ranked_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
