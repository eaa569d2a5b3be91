"""Reference DuckDB SQL for the corpus cleaning and tokenization queries."""

from termloom.queries.catalog_sql import (
    ARCHIVE,
    CLEAN_TOKENS,
    BOUNDARY_SPLIT_TOKENS,
    FILES,
    NON_STOPWORD_TOKENS,
    NORMALIZED_TOKENS,
    RAW_TOKENS,
    STEMS,
    WHITE_SPACE,
    normalize,
)

_CLEAN_TEXT_EXPR = "coalesce(string_agg(term, ' ' ORDER BY pos), '') AS clean_text"

CLEAN_CORPUS = f"""
WITH {CLEAN_TOKENS}
SELECT file_path, label, {_CLEAN_TEXT_EXPR}
FROM texts LEFT JOIN clean_tokens USING (file_path, label) GROUP BY file_path, label
"""

CLEAN_CORPUS_UNSTEMMED = f"""
WITH {FILES}, {NORMALIZED_TOKENS}, {NON_STOPWORD_TOKENS}
SELECT file_path, label, {_CLEAN_TEXT_EXPR}
FROM texts LEFT JOIN kept_tokens USING (file_path, label) GROUP BY file_path, label
"""

DOCUMENT_KEYS = f"""
WITH {FILES} SELECT file_path, doc, label, split_part(doc, '.', 1) AS key_class FROM files
"""

DOCUMENT_CLASSES = f"WITH {ARCHIVE} SELECT DISTINCT doc, label FROM archive"

NORMALIZED_TEXTS = f"SELECT file_path, {normalize('body')} AS body FROM news_files"

WHITESPACE_TOKENS = (
    f"WITH {FILES}, {RAW_TOKENS} SELECT file_path, pos, term FROM raw_tokens"
)

BOUNDARY_TOKENS = (
    f"WITH {FILES}, {BOUNDARY_SPLIT_TOKENS} SELECT file_path, pos, term FROM cut_tokens"
)

CONTENT_TOKENS = f"""
WITH {FILES}, {NORMALIZED_TOKENS}, {NON_STOPWORD_TOKENS}
SELECT file_path, coalesce(list(term ORDER BY pos) FILTER (term IS NOT NULL), []) AS tokens
FROM files LEFT JOIN kept_tokens USING (file_path) GROUP BY file_path
"""

STEMMED_TOKENS = f"""
WITH {FILES}, {NORMALIZED_TOKENS}, {STEMS}
SELECT file_path, pos, stem AS term FROM plain_tokens JOIN stems USING (term)
"""

TOKEN_POSITIONS = f"""
WITH {FILES}, {NORMALIZED_TOKENS}, {NON_STOPWORD_TOKENS} SELECT file_path, pos, term FROM kept_tokens
"""

STEM_DICTIONARY = f"""
WITH {FILES}, {NORMALIZED_TOKENS}, {STEMS}
SELECT term, stem, count(*) AS total,
    row_number() OVER (PARTITION BY stem ORDER BY count(*) DESC, term) = 1 AS is_commonest
FROM plain_tokens JOIN stems USING (term) GROUP BY term, stem
"""

AUDIT_DOCUMENT_KEYS = f"""
WITH {FILES}, keyed AS (SELECT *, count(*) OVER (PARTITION BY doc) AS files_with_key FROM files)
SELECT file_path, problem, doc, files_with_key FROM (
    SELECT *, 'shared_key' AS problem FROM keyed WHERE files_with_key > 1
    UNION ALL SELECT *, 'white_space' FROM keyed WHERE regexp_matches(doc, '[{WHITE_SPACE}]')
    UNION ALL SELECT *, 'class_cut' FROM keyed WHERE contains(label, '.')
    UNION ALL SELECT *, 'not_txt' FROM keyed WHERE file_path NOT LIKE '%.txt'
)
"""

CORPUS_PROFILE = f"""
WITH {FILES}, {RAW_TOKENS},
scoped AS (SELECT file_path, unnest([label, '/']) AS scope FROM files),
lengths AS (
    SELECT scope, count(term) AS length FROM scoped LEFT JOIN raw_tokens USING (file_path)
    GROUP BY scope, file_path
),
terms AS (
    SELECT scope, count(*) AS total, count(DISTINCT file_path) AS df
    FROM scoped JOIN raw_tokens USING (file_path) GROUP BY scope, term
),
vocabularies AS (
    SELECT scope, count(*) AS terms, sum(df) AS pairs, count_if(total = 1) AS singletons
    FROM terms GROUP BY scope
)
SELECT scope AS label, count(*) AS n_files, count_if(length = 0)::BIGINT AS n_empty,
    sum(length)::BIGINT AS n_tokens, coalesce(terms, 0) AS n_terms,
    coalesce(pairs, 0)::BIGINT AS n_pairs, coalesce(singletons, 0)::BIGINT AS n_singletons,
    avg(length) AS mean_length, max(length) AS max_length
FROM lengths LEFT JOIN vocabularies USING (scope) GROUP BY scope, terms, pairs, singletons
"""

_SIZE_AGGREGATES = "count(*) AS n_tokens, count(DISTINCT term) AS n_terms, count(DISTINCT file_path) AS n_files"

CLEANING_FUNNEL = f"""
WITH {CLEAN_TOKENS}, {RAW_TOKENS},
frequent AS (FROM clean_tokens QUALIFY count(*) OVER (PARTITION BY file_path, term) >= 3)
SELECT 'raw' AS stage, {_SIZE_AGGREGATES} FROM raw_tokens SEMI JOIN texts USING (file_path)
UNION ALL SELECT 'normalised', {_SIZE_AGGREGATES} FROM plain_tokens SEMI JOIN texts USING (file_path)
UNION ALL SELECT 'stopped', {_SIZE_AGGREGATES} FROM kept_tokens SEMI JOIN texts USING (file_path)
UNION ALL SELECT 'stemmed', {_SIZE_AGGREGATES} FROM clean_tokens
UNION ALL SELECT 'filtered', {_SIZE_AGGREGATES} FROM frequent
"""

STOP_LIST_REVIEW = f"""
WITH {FILES}, {NORMALIZED_TOKENS},
listed AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL),
found AS (
    SELECT term, count(*) AS total, count(DISTINCT file_path) AS df FROM plain_tokens GROUP BY term
)
SELECT word, if(term IS NULL, 'never_matches', 'used') AS verdict,
    coalesce(total, 0) AS total, coalesce(df, 0) AS df
FROM listed LEFT JOIN found ON word = term
UNION ALL
SELECT term, 'candidate', total, df FROM found ANTI JOIN listed ON word = term
WHERE 5 * df >= (SELECT count(*) FROM files)
"""
