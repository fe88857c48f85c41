"""Reading and delivering records: Avro files, console output, HTTP retries and republished documents."""

import io
import json
import os
import subprocess
import sys
import urllib.error
import urllib.request

from streamdex.plans import ingest
from streamdex.schemas import SECURITY_SCHEMA
from streamdex.sources.avro import read_avro, write_avro
from streamdex.streaming.http import urllib_transport


def test_avro_files_without_an_extension_are_read(spark, tmp_path):
    rows = [("A", "c", None, "equity", 1, "USD"), ("é/ü", None, "Isin", "corp", None, None), (None,) * 6]
    write_avro(spark.createDataFrame(rows, SECURITY_SCHEMA).repartition(3), str(tmp_path / "avro"))
    files = sorted(f for f in os.listdir(tmp_path / "avro") if f.endswith(".avro"))
    os.rename(tmp_path / "avro" / files[0], tmp_path / "avro" / files[0].removesuffix(".avro"))
    found = read_avro(spark, str(tmp_path / "avro"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)


def test_tasks_print_a_large_batch():
    program = """
from pyspark.sql import SparkSession
from streamdex.streaming.loaders import ConsolePrinter

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false").getOrCreate()
spark.sparkContext.setLogLevel("OFF")
value = "CAST(concat('payload ', id, repeat('.', 400)) AS BINARY) AS value"
batch = spark.range(3000).selectExpr("CAST(NULL AS BINARY) AS key", value, "'t' AS topic", "0 AS partition", "id AS offset", "now() AS timestamp")
ConsolePrinter()(batch, 0)
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, cwd=root, check=True)
    assert run.stdout.splitlines() == ["batch 0"]
    printed = [line for line in run.stderr.splitlines() if line.startswith("payload ")]
    assert sorted(printed) == sorted(f"payload {i}" + "." * 400 for i in range(3000))


def test_refused_requests_are_tried_again(monkeypatch):
    answers = [503, 429, OSError("no route"), 200]
    sent = []

    def opener(request, timeout):
        sent.append((request.method, request.full_url, request.data))
        answer = answers.pop(0)
        if isinstance(answer, OSError):
            raise answer
        if answer != 200:
            raise urllib.error.HTTPError(request.full_url, answer, "refused", {}, io.BytesIO(b"busy"))
        response = io.BytesIO(b'{"result":"created"}')
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", opener)
    send = urllib_transport(retries=3, backoff_s=0)
    assert send("PUT", "http://localhost:9200/equity/_doc/A", '{"id":"A"}') == (200, '{"result":"created"}')
    assert sent == [("PUT", "http://localhost:9200/equity/_doc/A", b'{"id":"A"}')] * 4
    answers[:] = [503] * 4
    assert send("PUT", "http://localhost:9200/x", "") == (503, "busy")
    answers[:] = [404]
    assert send("PUT", "http://localhost:9200/x", "")[0] == 404


def test_republished_documents_are_the_current_ones(spark, odd):
    found = {(r["key"], json.loads(r["value"])["securityType"]): json.loads(r["value"]) for r in ingest.republish_documents_job(spark, odd).collect()}
    docs = ingest.current_documents(spark, odd).collect()
    names = {"cusip": "cusip", "isin": "isin", "security_type": "securityType", "value": "value", "currency": "currency"}
    assert found == {(d["doc_id"], d["security_type"]): {"id": d["doc_id"], **{n: d[c] for c, n in names.items() if d[c] is not None}} for d in docs}
