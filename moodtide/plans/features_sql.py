"""DuckDB SQL equivalents of the feature queries, except sampling and splitting, which rely on Spark's hash function."""

from moodtide.plans.common_sql import CLEAN

TOKENS_SQL = f"SELECT tweet_id, words FROM {CLEAN}"

_TERM_CTES = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, tweet_id, words FROM {CLEAN}),
terms AS (
    SELECT row_no, tweet_id, term, count(*)::INT AS term_count
    FROM (SELECT row_no, tweet_id, unnest(words) AS term FROM texts) GROUP BY ALL
), vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY sum(term_count) DESC, term) - 1)::INT AS term_index,
        sum(term_count)::BIGINT AS occurrences, count(*) AS rows_with_term
    FROM terms GROUP BY term HAVING count(*) >= 5 QUALIFY term_index < 1000
)"""

VOCABULARY_SQL = f"{_TERM_CTES} SELECT * FROM vocabulary"

TERM_COUNTS_SQL = f"""{_TERM_CTES}, known AS (
    SELECT row_no, list(term_index ORDER BY term_index) AS indices, list(term_count ORDER BY term_index) AS counts
    FROM terms JOIN vocabulary USING (term) GROUP BY row_no
)
SELECT tweet_id, coalesce(indices, []) AS indices, coalesce(counts, []) AS counts
FROM texts LEFT JOIN known USING (row_no)
"""

TERM_WEIGHTS_SQL = f"""{_TERM_CTES}
SELECT tweet_id, term, term_count, term_count * ln((SELECT count(*) + 1 FROM texts) / (rows_with_term + 1)) AS weight
FROM terms JOIN vocabulary USING (term)
"""

CLASS_NUMBERS_SQL = f"""
SELECT sentiment, row_number() OVER (ORDER BY count(*) DESC, sentiment) - 1e0 AS label, count(*) AS tweets,
    count(*) / sum(count(*)) OVER () AS share
FROM {CLEAN} GROUP BY sentiment
"""
