"""Message envelopes: de-duplication and decoding.

A message is identified by (topic, partition, offset). Replayed deliveries
repeat a row exactly, so any copy stands for the message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamdex.functions.payload import decode_columns, utf8_text

MESSAGE_KEY = ("topic", "partition", "offset")


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    The shuffle is keyed by the message position, which is unique per message,
    so no key is hot however the payloads are distributed.
    """
    return envelopes.dropDuplicates(list(MESSAGE_KEY))


def decode_envelope(envelopes: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Key and value bytes as UTF-8 text (invalid sequences -> U+FFFD); position columns copied."""
    return envelopes.select(
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
        *[F.col(c) for c in keep],
    )


def payload_only(decoded: DataFrame, name: str = "input-data") -> DataFrame:
    """The payload text alone, renamed, as the console loader prints it."""
    return decoded.withColumnRenamed("value", name).drop("key").select(name)


def rekey(decoded: DataFrame, key) -> DataFrame:
    """Replace every message key by ``key`` (a Column or a literal)."""
    return decoded.withColumn("key", key if not isinstance(key, str) else F.lit(key))


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Decode each message's payload into a typed security record with a status.

    Input: envelope rows (binary ``value``). Output keeps the position columns and
    ``timestamp`` and adds ``source`` (the payload text), ``status`` and the six
    record fields (``security_type`` for ``securityType``).
    """
    with_text = messages.select("topic", "partition", "offset", "timestamp", utf8_text(F.col("value")).alias("source"))
    return decode_columns(with_text, "source")
