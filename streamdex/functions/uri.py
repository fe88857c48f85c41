"""Document addresses on an index endpoint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_encode(col: Column) -> Column:
    """Percent-encode UTF-8 bytes, leaving only A-Z a-z 0-9 - _ . ~ as they are.

    ``url_encode`` is form encoding: it writes a space as '+', keeps '*' and
    encodes '~'. Three replacements turn it into path-segment encoding.
    """
    enc = F.url_encode(col)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def document_uri(base: str, index_name: Column, doc_id: Column) -> Column:
    """``{base}/{index}/_doc/{percent-encoded id}``."""
    return F.concat(F.lit(base + "/"), index_name, F.lit("/_doc/"), percent_encode(doc_id))
