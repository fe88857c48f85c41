"""Pushing documents to an HTTP index endpoint from the tasks.

Each task sends its own rows, one request per document, through a transport
``(method, uri, body) -> (status, body)``; the default transport uses the
standard library with bounded retries on 429 and 5xx. PUT by id is idempotent,
so a retried task only repeats writes that leave the same result.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamdex.functions.uri import document_uri

Transport = Callable[[str, str, str], tuple[int, str]]

RESULT_SCHEMA = "index_name string, doc_id string, uri string, status int, body string"


@dataclass
class HttpPush:
    """Where an index loader sends its documents."""

    base_url: str
    transport: Transport | None = None


def urllib_transport(retries: int = 3, timeout_s: float = 10.0, backoff_s: float = 0.5) -> Transport:
    def send(method: str, uri: str, body: str) -> tuple[int, str]:
        data = (body or "").encode("utf-8")
        for attempt in range(retries + 1):
            req = urllib.request.Request(uri, data=data, method=method,
                                         headers={"Content-Type": "application/json; charset=utf-8"})
            try:
                with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:
                if err.code in (429, 500, 502, 503, 504) and attempt < retries:
                    time.sleep(backoff_s * (2**attempt))
                    continue
                return err.code, err.read().decode("utf-8", "replace")
            except OSError as err:
                if attempt < retries:
                    time.sleep(backoff_s * (2**attempt))
                    continue
                return -1, str(err)
        return -1, ""

    return send


def push_documents(docs: DataFrame, base_url: str, method: str = "PUT", transport: Transport | None = None) -> DataFrame:
    """Send each document's ``source`` to ``{base}/{index}/_doc/{id}``; one row per response."""
    send = transport or urllib_transport()
    rows = docs.select("index_name", "doc_id", document_uri(base_url, F.col("index_name"), F.col("doc_id")).alias("uri"),
                       "source")

    def run(batches):
        for pdf in batches:
            out = [send(method, u, b) for u, b in zip(pdf["uri"], pdf["source"])]
            yield pd.DataFrame({
                "index_name": pdf["index_name"],
                "doc_id": pdf["doc_id"],
                "uri": pdf["uri"],
                "status": [s for s, _ in out],
                "body": [b for _, b in out],
            })

    return rows.mapInPandas(run, RESULT_SCHEMA)
