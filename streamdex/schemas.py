"""Schemas shared across the library."""

from pyspark.sql import types as T

# Column layout of a message as a Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The security record's JSON field names, in their canonical order.
SECURITY_FIELDS = ("id", "cusip", "isin", "securityType", "value", "currency")

# The six-field record as typed rows (used by Avro files and the demo generator).
SECURITY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("cusip", T.StringType()),
        T.StructField("isin", T.StringType()),
        T.StructField("securityType", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("currency", T.StringType()),
    ]
)

# Searchable text fields of an index document, by their source names, and the
# column that holds each of them in a document table.
TEXT_FIELDS = ("id", "cusip", "isin", "securityType", "currency")
FIELD_COLUMNS = {
    "id": "id",
    "cusip": "cusip",
    "isin": "isin",
    "securityType": "security_type",
    "currency": "currency",
    "value": "value",
}

# Security types the record format knows, and the default index routes:
# only equity and corp records are indexed, each into the index of its name.
KNOWN_TYPES = ("equity", "corp", "muni", "govt")
DEFAULT_INDEX_ROUTES = {"equity": "equity", "corp": "corp"}
