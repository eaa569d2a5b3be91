"""DuckDB reference SQL for the TF-IDF queries."""

from termloom.queries.catalog_sql import (
    ARCHIVE,
    CLASS_CELLS,
    CLEAN_TOKENS,
    COLLECTION_TOKENS,
    BOUNDARY_SPLIT_TOKENS,
    FILES,
    NON_STOPWORD_TOKENS,
    NORMALIZED_TOKENS,
    RAW_TOKENS,
    rank,
    relative_weights,
)

_RAW_WEIGHTS_CTES = f"{FILES}, {RAW_TOKENS}, {relative_weights('raw_tokens', 'doc')}"

RELATIVE_FREQUENCIES = f"WITH {_RAW_WEIGHTS_CTES} SELECT term, doc, tf FROM weights"

TFIDF_RELATIVE = f"WITH {_RAW_WEIGHTS_CTES} SELECT term, doc, tf, weight FROM weights"

LOG_FREQUENCIES = f"""
WITH {FILES}, {BOUNDARY_SPLIT_TOKENS}
SELECT term, file_path, 1 + log10(count(*)) AS tf FROM cut_tokens GROUP BY term, file_path
"""

TFIDF_LOG = f"""
SELECT *,
    tf * log10((SELECT count(*) FROM news_files) / count(*) OVER (PARTITION BY term)) AS weight
FROM ({LOG_FREQUENCIES})
"""

CORPUS_IDF = f"WITH {_RAW_WEIGHTS_CTES} FROM idfs"

COLLECTION_WEIGHTS = f"""
WITH {COLLECTION_TOKENS}, {relative_weights('collection_tokens', 'doc_id', 'documents')}
SELECT doc_id, term, weight FROM weights
"""

IDF_TABLE = f"""
WITH {COLLECTION_TOKENS},
frequencies AS (
    SELECT term, count(DISTINCT doc_id) AS df, (SELECT count(*) FROM documents) AS n_docs
    FROM collection_tokens GROUP BY term
)
SELECT *, log10(n_docs / df) AS idf FROM frequencies
"""

TFIDF_FROM_COUNTS = f"""
WITH {ARCHIVE}, kept AS (FROM archive QUALIFY sum(n) OVER (PARTITION BY term) >= 3)
SELECT term, doc, n / sum(n) OVER (PARTITION BY doc)
    * log10((SELECT count(DISTINCT doc) FROM archive) / count(*) OVER (PARTITION BY term)) AS weight
FROM kept
"""

DOCUMENT_KEYWORDS = f"""
WITH {FILES}, {NORMALIZED_TOKENS}, {NON_STOPWORD_TOKENS}, {relative_weights('kept_tokens', 'file_path')}
SELECT file_path, {rank('round(weight, 9) DESC, term', 'file_path')}, term, weight
FROM weights QUALIFY term_rank <= 5
"""

TOP_CLASS_SCORES = f"""
WITH means AS (
    SELECT split_part(doc, '.', 1) AS label, term, avg(weight) AS score
    FROM ({TFIDF_FROM_COUNTS}) GROUP BY ALL
),
survivors AS (FROM means QUALIFY term = max(term) OVER (PARTITION BY label, round(score, 9)))
SELECT label, {rank('score DESC', 'label')}, term, score FROM survivors QUALIFY term_rank <= 5
"""

CORPUS_CLASS_KEYWORDS = f"""
WITH {CLEAN_TOKENS}, {relative_weights('clean_tokens', 'doc', 'texts')},
means AS (
    SELECT split_part(doc, '.', 1) AS label, term, avg(weight) AS score FROM weights GROUP BY ALL
)
SELECT label, {rank('round(score, 9) DESC, term', 'label')}, term, score
FROM means QUALIFY term_rank <= 5
"""

_TERM_INDEX_CTE = (
    "numbered AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS idx FROM idfs)"
)

BUILD_VOCABULARY = f"WITH {_RAW_WEIGHTS_CTES}, {_TERM_INDEX_CTE} FROM numbered"

DOC_TERM_MATRIX = f"""
WITH {_RAW_WEIGHTS_CTES}, {_TERM_INDEX_CTE},
vectors AS (
    SELECT doc, sum(n)::BIGINT AS tokens,
        list(idx ORDER BY idx) AS places, list(weight ORDER BY idx) AS numbers
    FROM weights JOIN numbered USING (term) GROUP BY doc
)
SELECT doc, coalesce(tokens, 0) AS n_tokens, (SELECT count(*) FROM idfs) AS width,
    coalesce(places, []) AS indices, coalesce(numbers, []) AS weights
FROM (SELECT DISTINCT doc FROM files) LEFT JOIN vectors USING (doc)
"""

EXPORT_DENSE_MATRIX = f"""
WITH {FILES}, {NORMALIZED_TOKENS}, {NON_STOPWORD_TOKENS}, {relative_weights('kept_tokens', 'doc')},
grid AS (
    SELECT doc, unnest((SELECT list(term ORDER BY df DESC, term)[:200] FROM idfs)) AS term
    FROM (SELECT DISTINCT doc FROM files)
),
vectors AS (
    SELECT doc, list(coalesce(weight, 0) ORDER BY term) AS numbers
    FROM grid LEFT JOIN weights USING (doc, term) GROUP BY doc
)
SELECT doc, coalesce(numbers, []) AS weights
FROM (SELECT DISTINCT doc FROM files) LEFT JOIN vectors USING (doc)
"""

CLASS_CENTROIDS = f"WITH {CLASS_CELLS} FROM class_cells"

CENTROID_TOP_TERMS = f"""
SELECT label, {rank('round(weight, 12) DESC, term', 'label')}, term, weight
FROM ({CLASS_CENTROIDS}) QUALIFY term_rank <= 10
"""

CLASS_SIMILARITY = f"""
WITH {CLASS_CELLS},
products AS (
    SELECT a.label AS label_a, b.label AS label_b,
        sum(a.weight * b.weight) AS dot, count(*) AS terms
    FROM class_cells a JOIN class_cells b USING (term) GROUP BY ALL
)
SELECT a.label AS label_a, b.label AS label_b,
    coalesce(dot, 0) / nullif(sqrt(a.square * b.square), 0) AS similarity,
    sqrt(greatest(a.square + b.square - 2 * coalesce(dot, 0), 0)) AS distance,
    coalesce(terms, 0) AS shared_terms
FROM class_squares a JOIN class_squares b ON a.label < b.label
LEFT JOIN products p ON p.label_a = a.label AND p.label_b = b.label
"""

# Leave-one-out: subtracting a file from its class's sum vector only affects that file's terms.
MISFILED_DOCUMENTS = f"""
WITH {CLASS_CELLS},
file_cells AS MATERIALIZED (
    SELECT file_path, label, term, weight,
        sum(weight * weight) OVER (PARTITION BY file_path) AS square
    FROM weights JOIN files USING (file_path) WHERE weight != 0
),
class_sums AS MATERIALIZED (
    SELECT label AS class, term, weight * members AS whole, square * members ** 2 AS whole_square
    FROM class_cells JOIN class_squares USING (label)
),
met AS (
    SELECT *, if(class = label, round(whole - weight, 14), whole) AS rest
    FROM file_cells JOIN class_sums USING (term)
),
cosines AS MATERIALIZED (
    SELECT file_path, label, class,
        greatest(whole_square + sum(rest * rest - whole * whole), 0) AS rest_square,
        sum(weight * rest) / nullif(sqrt(square * rest_square), 0) AS exact,
        if(exact >= 1e-9, exact, 0) AS cosine
    FROM met GROUP BY file_path, label, class, square, whole_square
)
SELECT file_path, label, own.cosine AS own_similarity,
    rival.class AS best_label, rival.cosine AS best_similarity
FROM cosines own JOIN cosines rival USING (file_path, label)
WHERE own.class = label AND round(rival.cosine, 9) > round(own.cosine, 9)
QUALIFY row_number() OVER (
    PARTITION BY file_path ORDER BY round(best_similarity, 9) DESC, best_label
) = 1
"""
