"""DuckDB SQL equivalents of the prediction quality queries."""

from moodtide.plans.common_sql import LATEST

_SCORES = """coalesce(correct / nullif(predicted, 0), 0) AS "precision", correct / support AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1"""

CLASS_SCORES_SQL = f"""
WITH labelled AS (
    SELECT label, min(sentiment) AS name, count(*) AS support,
        (SELECT count(*) FROM predictions AS other WHERE other.prediction = own.label) AS predicted,
        count(*) FILTER (prediction = label) AS correct
    FROM predictions AS own GROUP BY label
)
SELECT *, {_SCORES} FROM labelled
"""

CONFUSION_MATRIX_SQL = """
WITH classes AS (SELECT label, min(sentiment) AS name FROM predictions GROUP BY label),
cells AS (SELECT *, unnest((SELECT list(label) FROM classes)) AS predicted FROM classes)
SELECT cells.*, count(tweet_id) AS "rows"
FROM cells LEFT JOIN predictions ON predictions.label = cells.label AND prediction = predicted GROUP BY ALL
"""

QUALITY_REPORT_SQL = f"""
WITH scores AS ({CLASS_SCORES_SQL}),
overall AS (
    SELECT coalesce(sum(support), 0)::DOUBLE AS "rows", sum(correct) / sum(support) AS accuracy,
        weighted_avg("precision", support) AS weighted_precision, weighted_avg(recall, support) AS weighted_recall,
        weighted_avg(f1, support) AS weighted_f1
    FROM scores
)
SELECT 'confusion' AS metric, label, predicted, name, "rows"::DOUBLE AS value FROM ({CONFUSION_MATRIX_SQL})
UNION ALL BY NAME SELECT metric, value FROM overall UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL BY NAME SELECT metric, label, name, value FROM scores UNPIVOT (value FOR metric IN ("precision", recall, f1))
"""

MACRO_SCORES_SQL = f"""
SELECT count(*) AS classes, avg("precision") AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1,
    max(support) / sum(support) AS baseline_accuracy
FROM ({CLASS_SCORES_SQL})
"""

PRECISION_RECALL_AREAS_SQL = """
WITH scores AS (
    SELECT label AS actual, unnest(probability) AS score, generate_subscripts(probability, 1) - 1e0 AS class
    FROM predictions
), points AS (
    SELECT class, score, count(*) AS n, count(*) FILTER (actual = class) AS hits
    FROM scores WHERE NOT isnan(score) GROUP BY ALL
), curve AS (
    SELECT *, sum(hits) OVER higher / sum(n) OVER higher AS p,
        sum(hits) OVER higher / nullif(sum(hits) OVER (PARTITION BY class), 0) AS r
    FROM points WINDOW higher AS (PARTITION BY class ORDER BY score DESC)
), strips AS (
    SELECT *, (r - lag(r, 1, 0) OVER higher) * (p + lag(p, 1, p) OVER higher) / 2 AS area
    FROM curve WINDOW higher AS (PARTITION BY class ORDER BY score DESC)
)
SELECT label, coalesce(sum(n), 0)::BIGINT AS scored_rows, coalesce(sum(hits), 0)::BIGINT AS positives,
    sum(area) AS auc_pr
FROM (SELECT DISTINCT label FROM predictions) LEFT JOIN strips ON class = label GROUP BY label
"""

CLASS_SCORES_BY_LANGUAGE_SQL = f"""
WITH judged AS (SELECT lang, label, prediction FROM predictions JOIN {LATEST} USING (tweet_id)),
labelled AS (
    SELECT lang, label, count(*) AS support, (
        SELECT count(*) FROM judged AS other
        WHERE other.lang IS NOT DISTINCT FROM own.lang AND other.prediction = own.label
    ) AS predicted, count(*) FILTER (prediction = label) AS correct
    FROM judged AS own GROUP BY lang, label
)
SELECT *, {_SCORES} FROM labelled
"""

PREDICTION_COVERAGE_SQL = """
WITH per_id AS (
    SELECT coalesce(k, 0) AS k, coalesce(m, 0) AS m
    FROM (SELECT tweet_id, count(*) AS k FROM predictions GROUP BY ALL)
    FULL JOIN (SELECT tweet_id, count(*) AS m FROM tweets GROUP BY ALL) USING (tweet_id)
)
SELECT CASE WHEN k = 0 THEN 'unscored' WHEN m = 0 THEN 'orphan' ELSE 'matched' END AS status,
    k > 1 OR m > 1 AS repeated, count(*) AS ids, sum(k)::BIGINT AS prediction_rows, sum(m)::BIGINT AS tweet_rows,
    sum(k * m)::BIGINT AS paired_rows
FROM per_id GROUP BY ALL
"""
