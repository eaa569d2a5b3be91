"""Small test tables. All content is synthetic."""

import os
import random
import re

from tokenizers import Tokenizer

from termloom.workspace.scratch import materialize
from termloom.workspace.tables import create_local_df

LETTERS = "ghilmnoprstuä"
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Input column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "row size draw slice before spans kept counts fingerprint class_id score _salt".split()


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def prose(seed, num_words):
    """Generate random text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(LETTERS, k=rng.randint(3, 8))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def documents(spark, rows):
    """Build a two-file table of ``(doc_id, text[, lang[, source]])``, plus conflicting columns."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = materialize(
        create_local_df(spark, rows_with_defaults, DOCUMENTS_SCHEMA).coalesce(2),
        "documents",
    )
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `a.b`"
    )


def listed(spans):
    return [(span.kind, span.start, span.end) for span in spans]


def apply_replacements(text, spans):
    """Apply sorted ``(start, end, replacement)`` spans; overlaps use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in spans:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def load_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
