"""Readers and writers for data directories, the staging area, exports, standalone Parquet files and the search API."""
