"""DuckDB SQL equivalents of the storage queries."""

_FILES = """(SELECT *, ends_with(path, '.gzip') OR ends_with(path, '.gz') AS is_gzip FROM file_listing
    WHERE NOT contains(path, '_SUCCESS') AND NOT ends_with(path, '.crc'))"""

SIZE_REDUCTION_SQL = f"""
WITH sides AS (
    SELECT size_bytes, starts_with(path, '/data/raw/') AND is_gzip AS is_raw,
        starts_with(path, '/data/processed/clean_tweets/') AS is_processed
    FROM {_FILES}
)
SELECT count(*) FILTER (is_raw) AS raw_files, coalesce(sum(size_bytes) FILTER (is_raw), 0)::BIGINT AS raw_bytes,
    raw_bytes / 1024 ** 3 AS raw_gb, count(*) FILTER (is_processed) AS processed_files,
    coalesce(sum(size_bytes) FILTER (is_processed), 0)::BIGINT AS processed_bytes,
    processed_bytes / 1024 ** 3 AS processed_gb, 100e0 * processed_bytes / nullif(raw_bytes, 0) AS remaining_pct,
    100 - remaining_pct AS reduction_pct
FROM sides
"""

FOLDER_TOTALS_SQL = f"""
WITH placed AS (
    SELECT *, unnest([left(path, i - 1) FOR i IN range(2, length(path) + 1) IF path[i] = '/']) AS folder FROM {_FILES}
)
SELECT folder, count(*) AS files, sum(size_bytes)::BIGINT AS bytes, count(*) FILTER (is_gzip) AS gzip_files,
    coalesce(sum(size_bytes) FILTER (is_gzip), 0)::BIGINT AS gzip_bytes
FROM placed GROUP BY folder
"""
