"""Readers and writers: the star schema's Parquet tables, CSV datasets and the
feed of CSV batch files."""
