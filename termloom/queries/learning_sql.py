"""DuckDB reference SQL for naive Bayes. The other ML queries have no fixed expected output."""

from termloom.queries.catalog_sql import (
    ARRIVALS,
    FILES,
    NORMALIZED_TOKENS,
    normalize,
    tokens,
    words,
)

CLASSIFY_NAIVE_BAYES = f"""
WITH {FILES}, {NORMALIZED_TOKENS}, {ARRIVALS},
{tokens('arrived', 'arrivals', 'change_id', words(normalize('body')))},
learned AS MATERIALIZED (SELECT label, term, count(*) AS n FROM plain_tokens GROUP BY ALL),
priors AS (
    SELECT label, ln(count(*) / (SELECT count(*) FROM files)) AS prior FROM files GROUP BY label
),
classes AS (
    SELECT label, prior, coalesce(sum(n), 0) + (SELECT count(DISTINCT term) FROM learned) AS room
    FROM priors LEFT JOIN learned USING (label) GROUP BY label, prior
),
known AS (FROM arrived SEMI JOIN learned USING (term))
SELECT change_id, label AS predicted_label,
    prior + sum(if(term IS NULL, 0, ln((coalesce(n, 0) + 1) / room))) AS log_score
FROM (SELECT change_id, classes.* FROM arrivals, classes)
LEFT JOIN known USING (change_id) LEFT JOIN learned USING (label, term)
GROUP BY change_id, label, prior
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY round(log_score, 6) DESC, label) = 1
"""
