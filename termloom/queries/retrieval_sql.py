"""DuckDB reference SQL for the related-term and phrase queries."""

from termloom.queries.catalog_sql import ARCHIVE, CLEAN_TOKENS, rank

RELATED_TERMS = f"""
WITH {ARCHIVE},
cells AS (SELECT term, doc, count(*) OVER (PARTITION BY term) AS df FROM archive),
pairs AS (
    SELECT a.term, b.term AS related_term, count(*) AS shared_docs,
        shared_docs / sqrt(a.df::DOUBLE * b.df) AS score
    FROM cells a JOIN cells b ON a.doc = b.doc AND a.term != b.term
    WHERE a.df >= 3 AND b.df >= 3
    GROUP BY a.term, b.term, a.df, b.df HAVING shared_docs >= 3
)
SELECT term, {rank('round(score, 12) DESC, related_term', 'term', 'related_rank')},
    related_term, shared_docs, score
FROM pairs QUALIFY related_rank <= 5
"""

CORPUS_PHRASES = f"""
WITH {CLEAN_TOKENS},
occurrences AS (
    SELECT file_path, term AS first_term,
        lead(term) OVER (PARTITION BY file_path ORDER BY pos) AS second_term
    FROM clean_tokens QUALIFY second_term IS NOT NULL
),
pairs AS (
    SELECT first_term, second_term, count(*) AS n, count(DISTINCT file_path) AS df
    FROM occurrences GROUP BY ALL
)
SELECT *, n::DOUBLE * sum(n) OVER ()
    / (sum(n) OVER (PARTITION BY first_term) * sum(n) OVER (PARTITION BY second_term)) AS lift
FROM pairs QUALIFY n >= 3 AND round(lift, 9) >= 10
"""
