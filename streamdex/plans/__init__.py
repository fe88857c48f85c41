"""End-to-end jobs: each reads the tables it needs from a folder and returns one result.

Every job takes ``(spark, folder)``: ``folder`` holds one Parquet dataset per
table name. Jobs that must leave a table behind write it under the workspace
(see :mod:`streamdex.plans.workspace`) and return it read back.
"""
