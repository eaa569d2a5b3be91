"""Tests for the counting and weighting operators on a corpus small enough to verify by hand."""

import pytest

from termloom.operators import counting, profiling, ranking, sketches, weighting
from termloom.operators.cleaning import tokenize_whitespace
from termloom.sources.corpus import to_corpus
from termloom.workspace.tables import create_local_df
from tests.helpers import assert_rows_equal

TEXTS = {
    "Business/001.txt": "profit profit profit market news",
    "Business/002.txt": "market market bank\nnews",
    "sport/001.txt": "goal goal goal goal news",
    "sport/002.txt": "goal team news",
    "tech/001.txt": "news",
}

# Term, doc, relative TF-IDF and log-scaled TF-IDF. "news" is in every document, so its weight is 0.
WEIGHTS = [
    ("bank", "business.002", 0.174743, 0.698970),
    ("goal", "sport.001", 0.318352, 0.637524),
    ("goal", "sport.002", 0.132647, 0.397940),
    ("market", "business.001", 0.079588, 0.397940),
    ("market", "business.002", 0.198970, 0.517732),
    ("news", "business.001", 0.0, 0.0),
    ("news", "business.002", 0.0, 0.0),
    ("news", "sport.001", 0.0, 0.0),
    ("news", "sport.002", 0.0, 0.0),
    ("news", "tech.001", 0.0, 0.0),
    ("profit", "business.001", 0.419382, 1.032463),
    ("team", "sport.002", 0.232990, 0.698970),
]


def make_corpus(spark, texts):
    return to_corpus(
        create_local_df(spark, texts.items(), "file_path string, body string")
    )


def make_tokenized_corpus(spark, texts):
    return tokenize_whitespace(make_corpus(spark, texts))


@pytest.fixture
def counts(spark):
    return counting.term_counts(make_corpus(spark, TEXTS))


def test_relative_and_log_scaled_tfidf(counts):
    idf_table = weighting.save_idf(counts, n_docs=5)
    for weight_index, tf_function in [
        (2, weighting.tf_relative),
        (3, weighting.tf_log),
    ]:
        weights_df = weighting.tfidf(tf_function(counts), idf_table).select(
            "term", "doc", "weight"
        )
        assert_rows_equal(
            weights_df,
            [(*row[:2], row[weight_index]) for row in WEIGHTS],
            tolerance=1e-6,
        )


def test_class_term_average_includes_only_documents_containing_term(counts):
    means_df = (
        ranking.class_term_average(counts, "n")
        .filter("label = 'business'")
        .drop("label")
    )
    assert_rows_equal(
        means_df,
        [("bank", 1, 1.0), ("market", 2, 1.5), ("news", 2, 1.0), ("profit", 1, 3.0)],
    )


def test_vocabulary_sketches_merge_across_corpora(spark):
    first_df = sketches.build_vocabulary_sketches(make_tokenized_corpus(spark, TEXTS))
    second_df = sketches.build_vocabulary_sketches(
        make_tokenized_corpus(spark, {"tech/002.txt": "news chip"})
    )
    assert_rows_equal(
        sketches.estimate_vocabulary(first_df.union(second_df)),
        [("business", 9, 4), ("sport", 8, 3), ("tech", 3, 2), ("/", 20, 7)],
    )


def test_handles_empty_corpus(spark):
    docs_df = make_tokenized_corpus(spark, {})
    assert_rows_equal(sketches.approx_frequent_terms(docs_df), [])
    assert_rows_equal(
        profiling.corpus_profile(docs_df), [("/", 0, 0, 0, 0, 0, 0, None, 0)]
    )


@pytest.mark.parametrize(
    "session, inline", [("spark", 2), ("spark", 1), ("no_broadcast_spark", 1)]
)
def test_files_with_duplicate_keys_are_merged_regardless_of_inline_limit(
    request, monkeypatch, session, inline
):
    monkeypatch.setattr(counting, "INLINE_KEYS", inline)
    texts = [("a", "x y"), ("a", "x"), ("b", "x"), ("b", None), ("c", "y y")]
    corpus_df = create_local_df(
        request.getfixturevalue(session), texts, "doc string, body string"
    )
    assert_rows_equal(
        counting.term_counts(corpus_df).select("term", "doc", "n", "length"),
        [("x", "a", 2, 3), ("y", "a", 1, 3), ("x", "b", 1, 1), ("y", "c", 2, 2)],
    )
