"""streamdex: security-message streams turned into searchable document indexes on Spark.

The library is a set of plain functions from DataFrames to DataFrames or Columns:

* ``streamdex.sources``    -- message envelopes (Kafka or Parquet), landing files, Avro files
* ``streamdex.functions``  -- column expressions: payload decoding, JSON encoding, text analysis, URIs
* ``streamdex.operators``  -- routing, upserts, postings, search and scoring, monitoring reports
* ``streamdex.streaming``  -- Structured Streaming loaders built from the same operators
* ``streamdex.plans``      -- end-to-end jobs that read tables from a folder and run one report each
"""

__version__ = "0.1.0"
