"""Sources: message envelopes, landing files, Avro files, tables in a folder."""

from streamdex.sources.tables import read_table

__all__ = ["read_table"]
