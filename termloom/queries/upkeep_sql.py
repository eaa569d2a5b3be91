"""DuckDB reference SQL for the loading and incremental update queries."""

from termloom.queries.catalog_sql import (
    ARCHIVE,
    CHANGES,
    LABELLED_VECTORS,
    POINTS,
    TRIPLES,
    VOCABULARY,
    dense_vector_ctes,
    tokens,
    words,
)

_LINE_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{name}_lines' AS input_name, line_id, raw_line, bad_shape, bad_number"
    f" FROM {name}_parsed"
    for name in ("triple", "point", "vector", "labelled")
)

VALIDATE_LINE_INPUTS = f"""
WITH {TRIPLES}, {POINTS}, {VOCABULARY}, {dense_vector_ctes('vector')}, {LABELLED_VECTORS}
SELECT input_name, line_id,
    if(len({words('raw_line')}) = 0, 'blank', if(bad_shape, 'shape', 'number')) AS reason
FROM ({_LINE_CHECKS_SQL}) WHERE bad_shape OR bad_number
"""

LOAD_DENSE_VECTORS = f"""
WITH {VOCABULARY}, {dense_vector_ctes('vector')}
SELECT c.line_id, doc, idx, term, weight FROM vector_cells c JOIN vocabulary ON idx = pos
"""

LOAD_LABELLED_VECTORS = f"""
WITH {LABELLED_VECTORS}
FROM (
    SELECT line_id, doc, generate_subscripts(terms, 1)::INT - 1 AS idx, unnest(terms) AS term,
        unnest(numbers) AS weight
    FROM labelled_parsed WHERE NOT bad_shape AND NOT bad_number
)
WHERE weight != 0
"""

MERGE_COUNT_FILES = f"""
WITH {ARCHIVE}, {TRIPLES},
delivery AS (SELECT term, doc, sum(n)::BIGINT AS n FROM triples WHERE n >= 1 GROUP BY ALL)
SELECT term, doc, coalesce(a.n, 0) + coalesce(d.n, 0) AS n,
    if(d.n IS NULL, 'kept', if(a.n IS NULL, 'inserted', 'updated')) AS outcome
FROM archive a FULL JOIN delivery d USING (term, doc)
"""

UPSERT_CORPUS = f"""
WITH {CHANGES},
winners AS (
    FROM (FROM changes UNION ALL BY NAME SELECT *, 'put' AS change_kind FROM news_files)
    QUALIFY row_number() OVER (
        PARTITION BY file_path ORDER BY modified_at DESC NULLS LAST, change_id DESC NULLS LAST
    ) = 1
)
SELECT file_path, body, modified_at, change_id FROM winners WHERE change_kind = 'put'
"""

REFRESH_TERM_STATISTICS = f"""
WITH corpus AS MATERIALIZED ({UPSERT_CORPUS}),
{tokens('current_tokens', 'corpus', 'file_path', words('body'))}
SELECT term, count(*) AS total, count(DISTINCT file_path) AS df,
    log10((SELECT count(*) FROM corpus) / df) AS idf
FROM current_tokens GROUP BY term
"""
