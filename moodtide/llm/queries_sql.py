"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark),
docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
item_windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i + 1:i + 10], ' ') FOR i IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM items WHERE len(words) > 0),
doc_windows AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM doc_windows JOIN item_windows USING (size, phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

EXACT_DUPLICATES_SQL = r"""
WITH tidy AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM tidy WINDOW same AS (PARTITION BY text)"""
