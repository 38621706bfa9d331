"""Readers and writers: Parquet tables, raw CSV shards, tolerant shard scans."""
