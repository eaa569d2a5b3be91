"""Reference DuckDB SQL for the expected contents of the exported files."""

from termloom.queries.catalog_sql import FILES, VOCABULARY, WHITE_SPACE
from termloom.queries.documents_sql import (
    ASSIGN_DOCUMENTS,
    CLUSTER_LOSS_HISTORY,
    CLUSTER_TERM_HISTORY,
    PARSED_DENSE_VECTORS,
)
from termloom.queries.frequency_sql import COUNT_TERMS, FILTER_RARE_PAIRS

SAVED_CORPUS = f"WITH {FILES} SELECT file_path, doc, label, body FROM files"

COUNT_LINES = f"""
SELECT term || ' ' || doc || chr(9) || n || '.0' AS line FROM ({COUNT_TERMS})
WHERE NOT regexp_matches(doc, '[{WHITE_SPACE}]')
"""

# Values of 2^31 or more in a count file are malformed, even when written by the upstream job.
TOP_TERM_LINES = f"""
SELECT term || ' ' || sum(n) AS line FROM ({FILTER_RARE_PAIRS}) WHERE n < 2 ** 31
GROUP BY term ORDER BY sum(n) DESC, term LIMIT 10
"""

RELABELLED_VECTORS = f"""
SELECT doc, (WITH {VOCABULARY} SELECT list(term ORDER BY pos) FROM vocabulary) AS terms, weights
FROM ({PARSED_DENSE_VECTORS})
"""

MEMBERSHIP_LINES = f"""
SELECT 'Cluster:  ' || cluster_id || ' | docID: ' || doc AS line FROM ({ASSIGN_DOCUMENTS})
WHERE cluster_id IS NOT NULL
"""

CLUSTER_TERM_LINES = f"""
SELECT iteration, 'Cluster ' || cluster_id || ' top 10 terms: '
    || string_agg(term, ' ' ORDER BY term_rank) AS line
FROM ({CLUSTER_TERM_HISTORY}) GROUP BY iteration, cluster_id
"""

REPORTED_LOSSES = (
    f"SELECT 'Iteration ' || iteration AS heading, loss FROM ({CLUSTER_LOSS_HISTORY})"
)
