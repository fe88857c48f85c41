"""Column expressions. Everything here is a built-in Spark expression tree, so it
runs inside whole-stage code generation on the executors."""

from streamdex.functions.payload import (
    DECODE_STATUSES,
    decode_security,
    encode_security,
    utf8_text,
)
from streamdex.functions.text import analyze, query_terms, whole_number
from streamdex.functions.uri import document_uri, percent_encode

__all__ = [
    "DECODE_STATUSES",
    "analyze",
    "decode_security",
    "document_uri",
    "encode_security",
    "percent_encode",
    "query_terms",
    "utf8_text",
    "whole_number",
]
