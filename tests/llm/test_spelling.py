import random
from itertools import combinations, product
from os.path import commonprefix

import pytest

from termloom.llm import spelling, trie_frontier
from termloom.workspace.tables import create_local_df
from tests.helpers import assert_rows_equal, count_calls
from tests.llm.samples import documents

COUNTS_SCHEMA = "word string, n bigint"


def is_spelling_neighbour(a, b):
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def reference_variants(counts):
    neighbours = {
        word: [other for other in counts if is_spelling_neighbour(word, other)]
        for word in counts
    }
    top_neighbour = {
        w: min(neighbours[w], key=lambda other: (-counts[other], other))
        for w in counts
        if neighbours[w]
    }
    corrections = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbours[word]), counts.get(
            corrections.get(word)
        )


@pytest.mark.parametrize("session", ["spark", "no_broadcast_spark"])
def test_variants_match_all_pairs_reference(request, session):
    rng = random.Random(0)
    words = ["".join(rng.choices("aaabé😀", k=rng.randint(0, 7))) for _ in range(1200)]
    counts = {word: 2 ** rng.randrange(6) for word in words}
    counts |= {"x" * (5 + step): 2**step for step in range(20)} | {"1>a": 1, "1<a": 2}
    counts_df = create_local_df(
        request.getfixturevalue(session), counts.items(), COUNTS_SCHEMA
    )
    assert_rows_equal(spelling.group_variants(counts_df), reference_variants(counts))


def test_long_words_and_shared_prefix_need_few_trie_levels(spark):
    long_word = "".join(random.Random(0).choices("abcdefgh", k=20_000))
    words = [
        long_word,
        long_word[:5] + long_word[6:],
        long_word[:15_000] + "z" + long_word[15_001:],
        long_word + "s",
    ]
    words += ["prefix" * 9 + "".join(suffix) for suffix in product("abcdefg", repeat=3)]
    with count_calls(trie_frontier, "_advance") as advance_spy:
        pairs_df = trie_frontier.find_one_edit_pairs(
            create_local_df(spark, zip(words), "word string")
        )
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_spelling_neighbour(*pair)
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected
    assert advance_spy.call_count == 4


def test_counts_words_over_full_text_and_lowercases_only_ascii(spark):
    rows = [
        (1, "Éclair ÉCLAIR,éclair tiny"),
        (None, "Éclair9house"),
        (2, None),
        (3, ""),
    ]
    rows += [(4, "tiny " * 100_000 + "HOUSE")] * 2
    counts_df = spelling.count_words(
        spelling.extract_letter_runs(documents(spark, rows))
    )
    assert_rows_equal(counts_df, [("Éclair", 3), ("house", 3)])


def test_sums_duplicate_word_counts_and_breaks_ties_by_code_point(spark):
    rows = [
        ("house", 2),
        ("house", 1),
        ("mouse", 6),
        ("Mouse", 6),
        (None, 9),
        ("louse", None),
    ]
    counts_df = create_local_df(spark, rows, COUNTS_SCHEMA).selectExpr(
        "*", "1 AS near", "2 AS root", "3 AS node"
    )
    expected = [("house", "Mouse", "Mouse", 3, 2, 6)]
    expected += [(word, None, word, 6, 2, None) for word in ("mouse", "Mouse")]
    assert_rows_equal(spelling.group_variants(counts_df), expected)


def test_empty_input_returns_no_variants(spark):
    counts_df = spelling.count_words(spelling.extract_letter_runs(documents(spark, [])))
    assert spelling.group_variants(counts_df).isEmpty()
