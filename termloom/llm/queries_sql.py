"""DuckDB reference implementations of the queries that can be expressed in SQL."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

LETTER_RUNS = f"""
SELECT doc_id, unnest(regexp_extract_all({_LOWERED}, '[a-zÀ-ÿ]+')) AS word FROM documents
"""


def conversation_digests(turns: str) -> str:
    """Build SQL for conversation digests from a subquery of ``(conv_id, turn, role, text)``."""
    return rf"""
    WITH turns AS (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM ({turns})
    ), numbered AS (
        SELECT *, row_number() OVER spoken AS turn_no, lag(role, 1, '^') OVER spoken AS state,
            CASE WHEN role = 'assistant' THEN text ELSE '' END AS learned,
            CASE role WHEN 'system' THEN 13 WHEN 'user' THEN 15 WHEN 'assistant' THEN 12
                ELSE 23 + length(role) END AS marker_chars,
            len(regexp_extract_all(
                role || ' ' || text, '\\|</?s>|\[(/?SYS|/?INST|/?ROLE|REPLY|SAYS)\]')) AS escapes
        FROM turns WINDOW spoken AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
    )
    SELECT conv_id, count(*) AS n_turns,
        sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn_no)) AS turns_sha256,
        sum(length(learned))::BIGINT AS loss_chars,
        sha256(string_agg(learned, '' ORDER BY turn_no)) AS loss_sha256,
        (3 + sum(marker_chars + length(text) + escapes))::BIGINT AS formatted_chars,
        bool_and(state || '>' || role IN ('^>system', '^>user', 'system>user', 'user>assistant',
            'assistant>user', 'assistant>tool', 'tool>assistant', 'tool>tool')) AS in_order
    FROM numbered GROUP BY conv_id
    """


def spelling_variants(words_sql: str) -> str:
    """Build SQL that finds spelling variants in a ``word`` subquery by single-letter deletion."""
    return f"""
    WITH RECURSIVE words AS MATERIALIZED (
        SELECT word, count(*) AS n FROM ({words_sql}) WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
    ),
    gaps AS MATERIALIZED (
        SELECT word, i, left(word, i) || substr(word, i + 2) AS rest
        FROM words, unnest(range(length(word))) AS places(i)
    ),
    pairs AS (
        SELECT a.word, b.word AS near FROM gaps a JOIN gaps b USING (i, rest) WHERE a.word != b.word
        UNION SELECT word, rest FROM gaps
        UNION SELECT rest, word FROM gaps
    ),
    rivals AS (
        SELECT pairs.word, count(*) AS n_near, max(n) AS best_n,
            first(near ORDER BY n DESC, near) AS best
        FROM pairs JOIN words ON near = words.word GROUP BY pairs.word
    ),
    forms AS MATERIALIZED (
        SELECT word, if(best_n >= 2 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
            if(best_n >= 2 * n, best_n, NULL) AS form_n
        FROM words LEFT JOIN rivals USING (word)
    ),
    roots AS (
        SELECT word, word AS root FROM forms WHERE form IS NULL
        UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
    )
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
    """


CONVERSATION_DIGESTS = conversation_digests("FROM conversations")
SPELLING_VARIANTS = spelling_variants(LETTER_RUNS)
