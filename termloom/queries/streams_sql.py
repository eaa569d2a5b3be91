"""DuckDB reference SQL that reproduces the final output of the streaming jobs in batch."""

from termloom.queries.catalog_sql import (
    ARRIVALS,
    CENTRES,
    CHANGES,
    CLASS_CELLS,
    FILES,
    NON_STOPWORD_TOKENS,
    NORMALIZED_TOKENS,
    RAW_TOKENS,
    STEMS,
    label,
    normalize,
    rank,
    relative_weights,
    tokens,
    words,
)
from termloom.queries.documents_sql import cosine_kmeans_ctes
from termloom.queries.frequency_sql import TERM_TOTALS
from termloom.queries.points_sql import KMEANS_POINTS_ONE_PASS

_NORMALIZED_WORDS = words(normalize("body"))
_ARRIVAL_COLUMNS = "change_id, file_path, changed_at, logged_at"
_ARRIVAL_WEIGHTS_CTE = """arrived_weights AS (
    SELECT change_id, term, share * idf AS weight
    FROM (
        SELECT change_id, term, count(*) / sum(count(*)) OVER (PARTITION BY change_id) AS share
        FROM arrived GROUP BY change_id, term
    )
    JOIN idfs USING (term)
)"""

STREAM_CLEAN_ARRIVALS = f"""
WITH {ARRIVALS}, {tokens('plain_tokens', 'arrivals', 'change_id', _NORMALIZED_WORDS)},
{NON_STOPWORD_TOKENS}, {STEMS}
SELECT change_id, file_path, coalesce(string_agg(stem, ' ' ORDER BY pos), '') AS clean_text
FROM arrivals LEFT JOIN kept_tokens USING (change_id) LEFT JOIN stems USING (term)
WHERE file_path LIKE '%.txt' GROUP BY change_id, file_path
"""

STREAM_TFIDF_SCORES = f"""
WITH {FILES}, {RAW_TOKENS}, {relative_weights('raw_tokens', 'file_path')}, {ARRIVALS},
{tokens('arrived', 'arrivals', 'change_id', words('body'))}, {_ARRIVAL_WEIGHTS_CTE}
FROM arrived_weights
"""

STREAM_ROUTE_ARRIVALS = f"""
WITH {CLASS_CELLS}, {ARRIVALS},
{tokens('arrived', 'arrivals', 'change_id', _NORMALIZED_WORDS)}, {_ARRIVAL_WEIGHTS_CTE},
cells AS (
    SELECT change_id AS id, 0 AS scope, term AS dim, weight FROM arrived_weights WHERE weight != 0
),
centroids_0 AS (SELECT label AS cluster_id, 0 AS scope, term AS dim, weight FROM class_cells),
{cosine_kmeans_ctes(1)}
SELECT change_id, cluster_id AS routed_label, similarity
FROM arrivals LEFT JOIN joined_1 ON id = change_id
"""

STREAM_TERM_TOTALS = f"""
SELECT term, total, if(place <= 10, place, NULL) AS term_rank
FROM (SELECT *, {rank('total DESC, term', name='place')} FROM ({TERM_TOTALS}))
"""

STREAM_DAILY_CLASS_TERMS = f"""
WITH {ARRIVALS}, {tokens('plain_tokens', 'arrivals', _ARRIVAL_COLUMNS, _NORMALIZED_WORDS)}, {NON_STOPWORD_TOKENS},
totals AS (
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS event_day, {label('file_path')} AS label,
        term, count(*) AS total
    FROM kept_tokens WHERE epoch_us(logged_at) - epoch_us(changed_at) <= 86400000000 GROUP BY ALL
)
SELECT event_day, label, {rank('total DESC, term', 'event_day, label')}, term, total
FROM totals QUALIFY term_rank <= 5
"""

STREAM_LIVE_CLASS_COUNTS = f"""
WITH {CHANGES},
latest AS (
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, change_id DESC) = 1
),
{tokens('latest_tokens', 'latest', 'file_path, change_kind', _NORMALIZED_WORDS)}
SELECT {label('file_path')} AS label, term, count(*) AS total, count(DISTINCT file_path) AS docs
FROM latest_tokens WHERE change_kind = 'put' GROUP BY ALL
"""

STREAM_NEW_TERMS = f"""
WITH {FILES}, {NORMALIZED_TOKENS}, {ARRIVALS}, {tokens('arrived', 'arrivals', _ARRIVAL_COLUMNS, _NORMALIZED_WORDS)}
SELECT term, count(*) AS total, count(DISTINCT change_id) AS arrivals, min(logged_at) AS first_seen
FROM arrived ANTI JOIN plain_tokens USING (term) GROUP BY term HAVING total >= 3
"""

STREAM_CENTRE_DRIFT = f"""
WITH {CENTRES}
SELECT cluster_id, coalesce(members, 0) AS members, moved AS drift,
    coalesce(sum(moved) OVER (), 0) >= 0.8 AS needs_refit
FROM centres LEFT JOIN ({KMEANS_POINTS_ONE_PASS}) USING (cluster_id)
"""
