"""SQL expressions and common table expressions (CTEs) shared by the reference queries."""

from collections.abc import Mapping

from termloom.functions.stemming import (
    STEP_1A_SUFFIXES,
    STEP_2_SUFFIXES,
    STEP_3_SUFFIXES,
    STEP_4_SUFFIXES,
)

WHITE_SPACE = r" \t\n\x0B\f\r"


def words(text: str) -> str:
    """Return SQL that splits text on whitespace into a list of tokens."""
    return f"regexp_extract_all(coalesce({text}, ''), '[^{WHITE_SPACE}]+')"


def normalize(text: str) -> str:
    """Return SQL that lowercases text and removes punctuation."""
    return f"regexp_replace(lower({text}), '[[:punct:]]', '', 'g')"


def label(path: str) -> str:
    """Return SQL that extracts the lowercased parent directory name from a path."""
    return f"lower(coalesce(string_split({path}, '/')[-2], ''))"


def number(text: str) -> str:
    """Return SQL that parses text as a double, or yields null if malformed or out of range."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND abs({value}) < 2 ** 31, {value}, NULL)"


def tokens(name: str, source: str, columns: str, token_list: str) -> str:
    """Return a CTE that explodes a token list into ``pos`` and ``term``, keeping ``columns``."""
    return f"""{name} AS (
        SELECT {columns}, generate_subscripts(list, 1)::INT - 1 AS pos, unnest(list) AS term
        FROM (SELECT *, {token_list} AS list FROM {source})
    )"""


def rank(order_by: str, partition_by: str = "", name: str = "term_rank") -> str:
    """Return a ``row_number`` window expression that ranks from 1 without ties."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return (
        f"(row_number() OVER ({partition_clause} ORDER BY {order_by}))::INT AS {name}"
    )


def relative_weights(token_table: str, key: str, corpus: str = "files") -> str:
    """Return the ``idfs`` and ``weights`` CTEs for relative TF-IDF, with one document per key."""
    return f"""
    counts AS (SELECT term, {key}, count(*) AS n FROM {token_table} GROUP BY ALL),
    idfs AS MATERIALIZED (
        SELECT term, count(*) AS df, log10((SELECT count(DISTINCT {key}) FROM {corpus}) / df) AS idf
        FROM counts GROUP BY term
    ),
    weights AS MATERIALIZED (
        SELECT term, {key}, n, n / sum(n) OVER (PARTITION BY {key}) AS tf, tf * idf AS weight
        FROM counts JOIN idfs USING (term)
    )"""


def _measure(stem: str) -> str:
    return f"len(regexp_extract_all({stem}, '[aeiouy][^aeiouy]'))"


def _suffix_step(rules: Mapping[str, str], condition: str) -> str:
    when_clauses = (
        f"WHEN w LIKE '%{suffix}' THEN if("
        f"{condition.format(stem=f'left(w, -{len(suffix)})', suffix=suffix)},"
        f" left(w, -{len(suffix)}) || '{rules[suffix]}', w)"
        for suffix in sorted(rules, key=len, reverse=True)
    )
    return f"CASE {' '.join(when_clauses)} ELSE w END"


_ENDS_CVC = "'[^aeiouy][aeiouy][^aeiouywxY]$'"
_MEASURE_GT_0 = f"{_measure('{stem}')} > 0"
_MEASURE_GT_1 = (
    _measure("{stem}")
    + " > 1 AND ('{suffix}' != 'ion' OR right({stem}, 1) IN ('s', 't'))"
)

FILES = f"""files AS (
    SELECT *, {label('file_path')} AS label,
        label || '.' || replace(string_split(file_path, '/')[-1], '.txt', '') AS doc
    FROM news_files
),
texts AS (SELECT * FROM files WHERE file_path LIKE '%.txt')"""

_KEY_COLUMNS = "file_path, doc, label"
RAW_TOKENS = tokens("raw_tokens", "files", _KEY_COLUMNS, words("body"))
NORMALIZED_TOKENS = tokens(
    "plain_tokens", "files", _KEY_COLUMNS, words(normalize("body"))
)
NON_STOPWORD_TOKENS = (
    "kept_tokens AS (SELECT * FROM plain_tokens ANTI JOIN stop_words ON term = word)"
)

_BLANKS_PATTERN = r"[ \t\x0B\f]*"
_WORD_PATTERN = r"((?:[\p{L}\p{Nd}]\p{Mn}*|_)+)"
_BOUNDARY_SPLIT_BODY = rf"regexp_replace(body, '{_BLANKS_PATTERN}{_WORD_PATTERN}{_BLANKS_PATTERN}', chr(10) || '\1' || chr(10), 'g')"
BOUNDARY_SPLIT_TOKENS = tokens(
    "cut_tokens",
    "files",
    _KEY_COLUMNS,
    rf"regexp_extract_all({_BOUNDARY_SPLIT_BODY}, '[^\n\r]+')",
)

# Porter stemmer, applied to each distinct term in ``plain_tokens``. Uppercase Y marks a consonant y.
STEMS = rf"""
marked AS MATERIALIZED (
    SELECT term, regexp_replace(term, '(^|[aeiouy])y', '\1Y', 'g') AS w
    FROM (SELECT DISTINCT term FROM plain_tokens)
),
step_1a AS MATERIALIZED (
    SELECT term, {_suffix_step(STEP_1A_SUFFIXES, 'true')} AS w
    FROM marked
),
step_1b AS MATERIALIZED (
    SELECT term, CASE
        WHEN w LIKE '%eed' THEN if({_measure('left(w, -3)')} > 0, left(w, -1), w)
        WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
        WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
        WHEN right(base, 2) = repeat(right(base, 1), 2) AND regexp_matches(base, '[^aeiouylsz]$')
            THEN left(base, -1)
        WHEN {_measure('base')} = 1 AND regexp_matches(base, {_ENDS_CVC}) THEN base || 'e'
        ELSE base END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS base FROM step_1a)
),
step_1c AS MATERIALIZED (
    SELECT term, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w FROM step_1b
),
step_2 AS MATERIALIZED (SELECT term, {_suffix_step(STEP_2_SUFFIXES, _MEASURE_GT_0)} AS w FROM step_1c),
step_3 AS MATERIALIZED (SELECT term, {_suffix_step(STEP_3_SUFFIXES, _MEASURE_GT_0)} AS w FROM step_2),
step_4 AS MATERIALIZED (
    SELECT term, {_suffix_step(dict.fromkeys(STEP_4_SUFFIXES, ''), _MEASURE_GT_1)} AS w FROM step_3
),
step_5a AS MATERIALIZED (
    SELECT term,
        if(w LIKE '%e' AND (m > 1 OR m = 1 AND NOT regexp_matches(base, {_ENDS_CVC})), base, w) AS w
    FROM (SELECT *, left(w, -1) AS base, {_measure('base')} AS m FROM step_4)
),
stems AS MATERIALIZED (
    SELECT term, CASE
        WHEN length(term) < 3 THEN term
        WHEN w LIKE '%ll' AND {_measure('w')} > 1 THEN replace(left(w, -1), 'Y', 'y')
        ELSE replace(w, 'Y', 'y') END AS stem
    FROM step_5a
)"""

CLEAN_TOKENS = f"""{FILES}, {NORMALIZED_TOKENS}, {NON_STOPWORD_TOKENS}, {STEMS},
clean_tokens AS (
    SELECT {_KEY_COLUMNS}, pos, stem AS term FROM kept_tokens JOIN stems USING (term)
    WHERE file_path LIKE '%.txt'
)"""

CLASS_CELLS = f"""{FILES}, {NORMALIZED_TOKENS}, {relative_weights('plain_tokens', 'file_path')},
classes AS (SELECT label, count(*) AS members FROM files GROUP BY label),
class_cells AS MATERIALIZED (
    SELECT label, term, sum(weight) / members AS weight, members
    FROM weights JOIN files USING (file_path) JOIN classes USING (label)
    WHERE weight != 0 GROUP BY label, term, members
),
class_squares AS (
    SELECT label, coalesce(sum(weight * weight), 0) AS square
    FROM classes LEFT JOIN class_cells USING (label) GROUP BY label
)"""

COLLECTION_TOKENS = tokens("collection_tokens", "documents", "doc_id", words("text"))

ARCHIVE = """archive AS MATERIALIZED (
    SELECT term, doc, split_part(doc, '.', 1) AS label, sum(n)::BIGINT AS n FROM archive_counts
    WHERE term IS NOT NULL AND doc IS NOT NULL AND n >= 1 GROUP BY term, doc
)"""

ARRIVALS = """arrivals AS (
    SELECT DISTINCT * FROM news_changes WHERE change_kind = 'put' AND file_path IS NOT NULL
)"""
CHANGES = """changes AS (
    SELECT file_path, body, changed_at AS modified_at, change_id, change_kind FROM news_changes
    WHERE change_kind IN ('put', 'delete') AND file_path IS NOT NULL AND changed_at IS NOT NULL
)"""

# Each ``_parsed`` CTE flags lines with a malformed structure or an invalid number.
TRIPLES = f"""triple_parsed AS MATERIALIZED (
    SELECT line_id, raw_line, fields[1] AS term, fields[2] AS doc, {number('fields[3]')} AS value,
        len(fields) < 3 AS bad_shape, value IS NULL AS bad_number
    FROM (SELECT *, {words('raw_line')} AS fields FROM triple_lines)
),
triples AS (SELECT *, trunc(value)::BIGINT AS n FROM triple_parsed WHERE NOT bad_number)"""

_TRIMMED_FIELD = (
    f"regexp_replace(field, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"
)
POINTS = f"""point_parsed AS MATERIALIZED (
    SELECT line_id, raw_line, {number('fields[2]')} AS x, {number('fields[3]')} AS y,
        coalesce(len(fields), 0) < 3 AS bad_shape, x IS NULL OR y IS NULL AS bad_number
    FROM (
        SELECT *, [{_TRIMMED_FIELD} FOR field IN string_split(raw_line, ',')] AS fields FROM point_lines
    )
),
points AS MATERIALIZED (SELECT line_id, x, y FROM point_parsed WHERE NOT bad_number)"""

CENTRES = f"""centres AS (
    SELECT (row_number() OVER (ORDER BY line_id) - 1)::INT AS cluster_id, x, y
    FROM (
        SELECT line_id, {words('raw_line')} AS fields,
            {number('fields[2]')} AS x, {number('fields[3]')} AS y
        FROM centre_lines
    )
    WHERE x IS NOT NULL AND y IS NOT NULL
)"""

VOCABULARY = tokens(
    "vocabulary",
    "(FROM vocabulary_lines ORDER BY line_id LIMIT 1)",
    "line_id",
    words("raw_line"),
)


def dense_vector_ctes(name: str) -> str:
    """Return CTEs that parse ``<name>_lines`` into ``<name>_parsed`` and non-zero ``<name>_cells``."""
    return f"""{name}_parsed AS MATERIALIZED (
        SELECT line_id, raw_line, fields[1] AS doc, [{number('v')} FOR v IN fields[2:]] AS numbers,
            len(fields) != 1 + (SELECT count(*) FROM vocabulary) AS bad_shape,
            list_count(numbers) < len(numbers) AS bad_number
        FROM (SELECT *, {words('raw_line')} AS fields FROM {name}_lines)
    ),
    {name}_cells AS MATERIALIZED (
        FROM (
            SELECT line_id, doc, generate_subscripts(numbers, 1)::INT - 1 AS idx,
                unnest(numbers) AS weight
            FROM {name}_parsed WHERE NOT bad_shape AND NOT bad_number
        )
        WHERE weight != 0
    )"""


LABELLED_VECTORS = f"""labelled_parsed AS MATERIALIZED (
    SELECT line_id, raw_line, fields[1] AS doc,
        [regexp_extract(cell, '^(.*):', 1) FOR cell IN fields[2:]] AS terms,
        [{number('v')} FOR v IN [string_split(cell, ':')[-1] FOR cell IN fields[2:]]] AS numbers,
        len(fields) = 0 OR list_contains(terms, '') OR list_unique(terms) < len(terms) AS bad_shape,
        list_count(numbers) < len(numbers) AS bad_number
    FROM (SELECT *, {words('raw_line')} AS fields FROM labelled_lines)
)"""
