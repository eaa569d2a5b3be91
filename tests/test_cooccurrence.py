"""Tests for related-term and phrase extraction on synthetic data."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from termloom.operators import cooccurrence, pair_counts
from termloom.plans import skew
from termloom.workspace.tables import create_local_df
from tests.helpers import assert_rows_equal, count_calls

CELLS_SCHEMA = "term string, doc string"


def reference_thesaurus(cells, k, min_shared):
    docs_by_term = defaultdict(set)
    for term, doc in cells:
        docs_by_term[term].add(doc)
    for term, term_docs in docs_by_term.items():
        shared_counts = {
            other: len(term_docs & docs)
            for other, docs in docs_by_term.items()
            if other != term
        }
        candidates = [
            (other, n, n / math.sqrt(len(term_docs) * len(docs_by_term[other])))
            for other, n in shared_counts.items()
            if n >= min_shared
        ]
        top_k = sorted(candidates, key=lambda entry: (-round(entry[2], 12), entry[0]))[
            :k
        ]
        yield from ((term, rank, *entry) for rank, entry in enumerate(top_k, 1))


@pytest.mark.parametrize("k, min_shared", [(5, 3), (2, 1)])
def test_ranking_matches_reference_for_terms_with_identical_document_sets(
    spark, k, min_shared
):
    rng = random.Random(0)
    cells = [
        (f"t{t}", f"d{d}") for t in range(300) for d in range(7) if rng.random() < 0.6
    ]
    cells += [(f"twin{t}", f"e{d}") for t in range(9) for d in range(3)] + cells[:50]
    result_df = cooccurrence.related_terms(
        create_local_df(spark, cells, CELLS_SCHEMA), k, min_shared
    )
    assert_rows_equal(result_df, reference_thesaurus(cells, k, min_shared))


def test_only_distinct_related_pairs_are_materialised(spark):
    cells = [(f"t{t}", f"long{d}") for t in range(3000) for d in range(3)]
    cells += [
        (term, f"short{d}") for term in "abc" for d in range(ord(term), ord(term) + 4)
    ]
    with count_calls(cooccurrence, "_nearest_groups") as ranking_spy:
        result_df = cooccurrence.related_terms(
            create_local_df(spark, cells, CELLS_SCHEMA)
        )
    assert [pair.shared_docs for pair in ranking_spy.call_args.args[0].collect()] == [
        3,
        3,
    ]
    assert result_df.count() == 3000 * 5 + 4


def test_counting_tasks_emit_only_top_pairs(spark, monkeypatch):
    monkeypatch.setattr(pair_counts, "PAIRS_PER_SHARD", 100_000)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2_000)
    rng = random.Random(1)
    cells = [
        (f"t{t}", f"d{d}") for t in range(200) for d in range(60) if rng.random() < 0.5
    ]
    with count_calls(cooccurrence, "_nearest_groups") as ranking_spy:
        result_df = cooccurrence.related_terms(
            create_local_df(spark, cells, CELLS_SCHEMA)
        )
    assert ranking_spy.call_args.args[0].count() < 200 * 13
    assert_rows_equal(result_df, reference_thesaurus(cells, 5, 3))


def test_phrases_count_overlapping_bigrams_within_each_row(spark):
    rng = random.Random(0)
    docs = [
        [f"w{rng.randrange(30)}" for _ in range(40)] + ["new", "york"]
        for _ in range(20)
    ]
    docs += [["ha"] * 4, ["alone"], [], docs[0]]
    bigram_counts = Counter(bigram for tokens in docs for bigram in pairwise(tokens))
    left_counts, right_counts = (
        Counter(bigram[i] for bigram in bigram_counts.elements()) for i in range(2)
    )
    expected = [
        (a, b, n, sum((a, b) in pairwise(tokens) for tokens in docs), lift)
        for (a, b), n in bigram_counts.items()
        if n >= 3
        and (lift := n * bigram_counts.total() / (left_counts[a] * right_counts[b]))
        >= 10
    ]
    docs_df = create_local_df(spark, [*zip(docs), (None,)], "tokens array<string>")
    assert {row[:2] for row in expected} >= {("new", "york"), ("ha", "ha")}
    assert_rows_equal(cooccurrence.phrases(docs_df), expected)


def test_empty_input_yields_no_related_terms_or_phrases(spark):
    assert cooccurrence.related_terms(
        create_local_df(spark, [], CELLS_SCHEMA)
    ).isEmpty()
    assert cooccurrence.phrases(
        create_local_df(spark, [], "tokens array<string>")
    ).isEmpty()
