"""I/O for Parquet tables, compressed CSV exports, JSON Lines, file listings and upsert tables."""
