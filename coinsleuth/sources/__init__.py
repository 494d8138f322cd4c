"""Readers and writers: captured tables, landing files (CSV, JSON, Parquet, binary)."""

from coinsleuth.sources.files import (
    read_address_seeds, read_binary_files, read_json_feed, read_ledger_csv,
    read_ledger_parquet, read_table, write_json_feed, write_quoted_csv,
)
