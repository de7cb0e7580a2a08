"""Data I/O: feed definitions, landed API responses and Parquet tables."""
