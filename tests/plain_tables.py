"""Pure-Python reference loaders for the standard tables, independent of the library and its SQL."""

import math
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests.plain_porter import stem

_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def read(tables_dir, table_name):
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def written(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def normalised(text):
    return written(
        (text or "").lower().translate(dict.fromkeys(map(ord, string.punctuation)))
    )


def stop_words(tables_dir):
    return {row["word"] for row in read(tables_dir, "stop_words")} - {None}


def make_stopword_tokeniser(tables_dir):
    stop_word_set = stop_words(tables_dir)
    return lambda text: [
        token for token in normalised(text) if token not in stop_word_set
    ]


def cleaned(tables_dir):
    tokenise = make_stopword_tokeniser(tables_dir)
    return lambda text: list(map(stem, tokenise(text)))


def label(path):
    return f"/{path}".split("/")[-2].lower()


def key(path):
    return f"{label(path)}.{path.split('/')[-1].replace('.txt', '')}"


def file_counts(tables_dir, tokenise, suffix=""):
    rows = [
        row
        for row in read(tables_dir, "news_files")
        if row["file_path"].endswith(suffix)
    ]
    return {row["file_path"]: Counter(tokenise(row["body"])) for row in rows}


def count_arrival_terms(tables_dir, tokenise):
    return {
        row["change_id"]: Counter(tokenise(row["body"]))
        for row in read(tables_dir, "news_changes")
        if row["change_kind"] == "put" and row["file_path"] is not None
    }


def archive_counts(tables_dir):
    counts_by_doc = defaultdict(Counter)
    for row in read(tables_dir, "archive_counts"):
        if None not in row.values() and row["n"] >= 1:
            counts_by_doc[row["doc"]][row["term"]] += row["n"]
    return counts_by_doc


def totals(counts_by_doc):
    term_totals = Counter()
    for term_counts in counts_by_doc.values():
        term_totals.update(term_counts)
    return term_totals


def holders(counts_by_doc):
    return Counter(
        term for term_counts in counts_by_doc.values() for term in term_counts
    )


def idf(counts_by_doc):
    return {
        term: math.log10(len(counts_by_doc) / doc_freq)
        for term, doc_freq in holders(counts_by_doc).items()
    }


def weights(counts_by_doc, idf_by_term=None):
    idf_by_term = idf_by_term or idf(counts_by_doc)
    return {
        doc: {
            term: n / doc_length * idf_by_term[term]
            for term, n in term_counts.items()
            if term in idf_by_term
        }
        for doc, term_counts in counts_by_doc.items()
        for doc_length in [term_counts.total()]
    }


def to_pandas_df(vectors):
    return pd.DataFrame(
        list(vectors.values()), index=list(vectors), dtype=float
    ).fillna(0)


def numbers(fields):
    """Parse the fields into a float array, or return None if any is non-numeric or out of range."""
    if all(
        _NUMBER_PATTERN.fullmatch(field) and abs(float(field)) < 2**31
        for field in fields
    ):
        return np.array(fields, float)
    return None


def lines(tables_dir, table_name):
    return sorted(
        (row["line_id"], row["raw_line"] or "") for row in read(tables_dir, table_name)
    )


def load_dense_vectors(tables_dir, table_name="vector_lines"):
    """Load the non-zero vectors, indexed by ``(line_id, doc)`` with one column per vocabulary term."""
    terms = written(lines(tables_dir, "vocabulary_lines")[0][1])
    vectors = {}
    for line_id, line in lines(tables_dir, table_name):
        doc, *fields = written(line) or [None]
        if (
            len(fields) == len(terms)
            and (values := numbers(fields)) is not None
            and values.any()
        ):
            vectors[line_id, doc] = values
    return pd.DataFrame(vectors.values(), pd.MultiIndex.from_tuples(vectors), terms)


def load_labelled_vectors(tables_dir):
    vectors = {}
    for line_id, line in lines(tables_dir, "labelled_lines"):
        doc, *fields = written(line) or [None]
        raw_weights = dict(field.rpartition(":")[::2] for field in fields)
        values = numbers(list(raw_weights.values()))
        if (
            len(raw_weights) == len(fields)
            and "" not in raw_weights
            and values is not None
            and values.any()
        ):
            vectors[line_id, doc] = dict(zip(raw_weights, values))
    return to_pandas_df(vectors)


def coordinates(tables_dir, table_name, split_line):
    pairs = (
        numbers(split_line(line)[1:3]) for _, line in lines(tables_dir, table_name)
    )
    return np.array([pair for pair in pairs if pair is not None and len(pair) == 2])
