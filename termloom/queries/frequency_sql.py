"""DuckDB reference SQL for the term frequency queries."""

from termloom.queries.catalog_sql import (
    ARCHIVE,
    CLEAN_TOKENS,
    COLLECTION_TOKENS,
    FILES,
    RAW_TOKENS,
    TRIPLES,
    rank,
)

COUNT_TERMS = f"""
WITH {FILES}, {RAW_TOKENS} SELECT term, doc, count(*) AS n FROM raw_tokens GROUP BY term, doc
"""

COLLECTION_COUNTS = f"""
WITH {COLLECTION_TOKENS}
SELECT doc_id, (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS length, term, count(*) AS n
FROM collection_tokens GROUP BY doc_id, term
"""

PARSED_TRIPLES = f"WITH {TRIPLES} SELECT line_id, term, doc, value FROM triples"

MERGED_COUNTS = (
    f"WITH {TRIPLES} SELECT term, doc, sum(n)::BIGINT AS n FROM triples GROUP BY ALL"
)

DOC_LENGTHS = f"""
WITH {FILES}, {RAW_TOKENS}
SELECT doc, count(*) AS length, count(DISTINCT term) AS n_terms FROM raw_tokens GROUP BY doc
"""

DOC_FREQUENCY = f"""
WITH {FILES}, {RAW_TOKENS} SELECT term, count(DISTINCT doc) AS df FROM raw_tokens GROUP BY term
"""

CORPUS_SIZE = f"WITH {FILES} SELECT count(DISTINCT doc) AS n_docs FROM files"

FILTER_RARE_PAIRS = f"FROM ({MERGED_COUNTS}) WHERE n >= 3"

FILTER_RARE_TERMS = f"""
WITH {ARCHIVE} SELECT term, doc, n FROM archive QUALIFY sum(n) OVER (PARTITION BY term) >= 3
"""

RARE_THRESHOLD_SWEEP = f"""
WITH {ARCHIVE},
ruled AS (
    SELECT *, 'per_document' AS rule, n AS tested FROM archive
    UNION ALL SELECT *, 'whole_corpus', sum(n) OVER (PARTITION BY term) FROM archive
),
settings AS (
    SELECT unnest(['per_document', 'whole_corpus']) AS filter_rule, range::INT AS min_count
    FROM range(1, 11)
)
SELECT filter_rule, min_count, count(term) AS n_pairs, count(DISTINCT term) AS n_terms,
    count(DISTINCT doc) AS n_docs, coalesce(sum(n), 0)::BIGINT AS n_tokens
FROM settings LEFT JOIN ruled ON rule = filter_rule AND tested >= min_count GROUP BY ALL
"""

TERM_TOTALS = (
    f"WITH {TRIPLES} SELECT term, sum(n)::BIGINT AS total FROM triples GROUP BY term"
)

MOST_FREQUENT_TERMS = f"""
WITH {COLLECTION_TOKENS}
SELECT {rank('count(*) DESC, term')}, term, count(*) AS total
FROM collection_tokens GROUP BY term QUALIFY term_rank <= 10
"""

TERM_RANK_COVERAGE = f"""
WITH {COLLECTION_TOKENS},
totals AS (SELECT term, count(*) AS total FROM collection_tokens GROUP BY term)
SELECT term, total, row_number() OVER ranked AS term_rank,
    sum(total) OVER ranked / sum(total) OVER () AS coverage
FROM totals WINDOW ranked AS (ORDER BY total DESC, term)
"""

CORPUS_TOP_STEMS = f"""
WITH {CLEAN_TOKENS},
pairs AS (SELECT term, count(*) AS n FROM clean_tokens GROUP BY term, doc HAVING n >= 3)
SELECT {rank('sum(n) DESC, term')}, term, sum(n)::BIGINT AS total
FROM pairs GROUP BY term QUALIFY term_rank <= 10
"""

_CLASS_MEAN_CTES = f"""{TRIPLES},
means AS (
    SELECT split_part(doc, '.', 1) AS label, term, avg(value) AS score FROM triples GROUP BY ALL
)"""

CLASS_MEANS = f"WITH {_CLASS_MEAN_CTES} FROM means"

TOP_CLASS_TERMS = f"""
WITH {_CLASS_MEAN_CTES}
SELECT label, {rank('round(score, 9) DESC, term', 'label')}, term, score
FROM means QUALIFY term_rank <= 5
"""

CLASS_TOP_AVERAGES = f"""
WITH {_CLASS_MEAN_CTES},
survivors AS (FROM means QUALIFY term = max(term) OVER (PARTITION BY label, round(score, 9)))
SELECT label, {rank('score DESC', 'label')}, term, score FROM survivors QUALIFY term_rank <= 5
"""

CLASS_MOST_FREQUENT_TERMS = f"""
WITH {ARCHIVE}
SELECT label, {rank('sum(n) DESC, term', 'label')}, term, sum(n)::BIGINT AS total
FROM archive GROUP BY label, term QUALIFY term_rank <= 5
"""

CLASS_TERM_AVERAGES = f"""
WITH {ARCHIVE} SELECT label, term, count(*) AS docs, sum(n) / docs AS score FROM archive
GROUP BY label, term
"""

CLASS_DISTINCTIVE_TERMS = f"""
WITH {ARCHIVE},
labels AS (SELECT label, count(DISTINCT doc) AS in_label FROM archive GROUP BY label),
terms AS (SELECT term, count(*) AS df FROM archive GROUP BY term),
cells AS (
    SELECT label, term, count(*)::DOUBLE AS a, df - a AS b, in_label - a AS c,
        (SELECT count(DISTINCT doc) FROM archive) - a - b - c AS d
    FROM archive JOIN labels USING (label) JOIN terms USING (term)
    GROUP BY label, term, df, in_label
),
scored AS (
    SELECT label, term, a::BIGINT AS docs,
        (a + b + c + d) * (a * d - b * c) ** 2
            / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square,
        printf('%.8e', chi_square)::DOUBLE AS compared
    FROM cells WHERE a * d > b * c
)
SELECT label, {rank('compared DESC, term', 'label')}, term, docs, chi_square
FROM scored QUALIFY term_rank <= 10
"""
