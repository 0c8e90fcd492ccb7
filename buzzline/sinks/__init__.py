"""Sinks: CSV outputs and persistent Parquet tables updated by key or partition."""

from buzzline.sinks.csv import write_csv, write_indexed_csv, write_portable_csv

__all__ = [ "write_csv", "write_indexed_csv", "write_portable_csv"]
