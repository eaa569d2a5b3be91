import random
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from termloom.llm import near_duplicates, tiles
from termloom.llm.alignment import BitParallelLCS, is_within_edit_distance
from termloom.llm.components import connected_components
from termloom.llm.near_duplicates import cluster_near_duplicates, deduplicate_documents
from termloom.llm.order_minhash import (
    OrderMinHash,
    Text,
    hash_shingles,
    hash_with_occurrence_index,
)
from termloom.llm.prefix_filter import find_candidate_pairs
from termloom.workspace.tables import create_local_df
from tests.llm.samples import documents, prose, split_words

# Number of words substituted in each 200-word copy, spanning the threshold of 40 edits.
EDIT_COUNTS = [1 + n % 45 for n in range(450)]


def edit_distance(source, target):
    """Compute the Levenshtein distance from the full DP table, one row at a time."""
    target, offsets = np.array(target), np.arange(len(target) + 1)
    row = offsets
    for word in source:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (target != word), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def reference_duplicate_clusters(texts):
    """Return each text's cluster ID (its first member's index) using all-pairs edit similarity."""
    words = [list(map(hash, split_words((text or "").lower()))) for text in texts]
    word_counts, cluster_ids = list(map(Counter, words)), list(range(len(texts)))
    for a, b in combinations(cluster_ids, 2):
        min_len, max_len = sorted([len(words[a]), len(words[b])])
        # Each unmatched word in the longer text costs one edit, which prunes most pairs.
        if cluster_ids[a] == cluster_ids[b] or 5 * min_len < 4 * max_len:
            continue
        if 5 * (word_counts[a] & word_counts[b]).total() < 4 * max_len:
            continue
        if 5 * edit_distance(words[a], words[b]) <= max_len:
            root_id, merged_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [root_id if cid == merged_id else cid for cid in cluster_ids]
    return cluster_ids


def scattered(text, seed, edits):
    words = split_words(text)
    for position in random.Random(seed).sample(range(len(words)), edits):
        words[position] = f"new{seed}at{position}"
    return " ".join(words)


def edited(text, seed, edits, choices=10**9):
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(edits):
        position = rng.randrange(0, len(words), 7)
        words[position] = f"new{rng.randrange(choices)}"
    return " ".join(words)


def make_mixed_texts():
    texts = [None, "", " \n", "one", "One ", "two words", prose(0, 9), prose(0, 8)]
    texts += [prose(n, 80) for n in range(1, 40)] + [prose(1, 80)] * 20
    texts += [edited(prose(50, 140), n, 1 + n % 6, choices=1) for n in range(150)]
    texts += [f"{prose(60, 70)} {prose(100 + n, 3 + n % 30)}" for n in range(80)]
    source_words = split_words(prose(70, 400))
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{prose(80, 100)} {prose(81, 100)}",
        f"{prose(81, 100)} {prose(80, 100)}",
    ]
    texts += ["spam " * 200, "spam " * 170, "spam " * 100]
    random.Random(0).shuffle(texts)
    return texts


def make_two_duplicate_groups(group_size):
    """Build two near-duplicate groups that share a passage, plus one near miss per group."""
    bases = [f"{prose(0, 140)} {prose(group, 60)}" for group in (1, 2)]
    texts = [scattered(bases[n // group_size], n, 3) for n in range(2 * group_size)]
    return texts + [scattered(base, -1 - n, 50) for n, base in enumerate(bases)]


@pytest.fixture(scope="module")
def outcomes(spark, no_broadcast_spark):
    """Map each case to its per-text cluster IDs and sizes, and its pair count per verify step."""
    skewed_texts = [edited(prose(0, 200), n, 1) for n in range(1000)]
    skewed_texts += [f"{prose(1, 70)} {prose(n, 30)}" for n in range(1000, 2000)]
    originals = [prose(n, 200) for n in range(len(EDIT_COUNTS))]
    cases = {
        "mixed": (spark, make_mixed_texts()),
        "mixed without broadcasts": (no_broadcast_spark, make_mixed_texts()),
        "crowd": (spark, skewed_texts),
        1000: (spark, make_two_duplicate_groups(1000)),
        2000: (spark, make_two_duplicate_groups(2000)),
        "scattered": (
            spark,
            [*originals, *map(scattered, originals, range(450), EDIT_COUNTS)],
        ),
    }
    original_verify = near_duplicates._verify
    thread_state = threading.local()

    def count_and_verify(pairs_df, *args):
        thread_state.pairs.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    def run_case(session, texts):
        thread_state.pairs = []
        clusters_df = cluster_near_duplicates(
            documents(session, list(enumerate(texts)))
        ).orderBy("doc_id")
        return (
            *map(list, zip(*clusters_df.select("class_id", "class_size").collect())),
            thread_state.pairs,
        )

    patches = {"_verify": count_and_verify, "BLOCK_WORDS": 1024}
    with mock.patch.multiple(near_duplicates, **patches), ThreadPoolExecutor(
        len(cases)
    ) as pool:
        return dict(zip(cases, pool.map(run_case, *zip(*cases.values()))))


@pytest.mark.parametrize("name", ["mixed", "mixed without broadcasts"])
def test_clusters_match_all_pairs_reference(outcomes, name):
    expected = reference_duplicate_clusters(make_mixed_texts())
    assert outcomes[name][:2] == (expected, list(map(expected.count, expected)))


def test_large_cluster_and_shared_passage_need_only_pivot_comparisons(outcomes):
    cluster_ids, _, pair_counts = outcomes["crowd"]
    assert cluster_ids == [0] * 1000 + list(range(1000, 2000))
    assert pair_counts[1:] == [0]


def test_comparisons_scale_linearly_for_two_groups_with_shared_passage(outcomes):
    for size in (1000, 2000):
        assert outcomes[size][0] == [0] * size + [size] * size + [
            2 * size,
            2 * size + 1,
        ]
    small_total, large_total = (sum(outcomes[size][2]) for size in (1000, 2000))
    assert large_total < 2.4 * small_total and large_total < 12 * 4000


def test_detects_duplicates_with_scattered_edits_only_up_to_threshold(outcomes):
    cluster_ids = outcomes["scattered"][0]
    detected = Counter(
        count for n, count in enumerate(EDIT_COUNTS) if cluster_ids[450 + n] == n
    )
    assert all(detected[count] == 10 for count in range(1, 21))
    assert detected.total() >= 0.97 * 400 and max(detected) == 40
    assert len(set(cluster_ids)) == 900 - detected.total()


@pytest.fixture(scope="module")
def borderline():
    """Return ``(node, label, size, words)`` rows, similar cross-label pairs and all cross-label pairs."""
    rng, texts = random.Random(0), []
    for base in (
        rng.choices(range(vocab_size), k=size)
        for vocab_size in (3, 900)
        for size in (5, 14, 40)
    ):
        for _ in range(40):
            texts.append(list(base))
            for position in rng.choices(
                range(len(base)), k=rng.randint(0, len(base) // 4)
            ):
                inserted = rng.choices(range(999), k=rng.randint(0, 1))
                texts[-1][position : position + rng.randint(0, 1)] = inserted
    rows = [(n, max(n % 7, 3), len(words), words) for n, words in enumerate(texts)]
    cross_label_pairs = [(a, b) for a, b in combinations(rows, 2) if a[1] != b[1]]
    similar_pairs = [
        (a, b)
        for a, b in cross_label_pairs
        if 5 * edit_distance(a[3], b[3]) <= max(a[2], b[2])
    ]
    return rows, *(
        {frozenset([a[0], b[0]]) for a, b in pairs}
        for pairs in (similar_pairs, cross_label_pairs)
    )


def test_prefix_filter_keeps_all_similar_cross_label_pairs(spark, borderline):
    rows, similar_pairs, cross_label_pairs = borderline
    df = create_local_df(
        spark, rows, "node bigint, label bigint, size int, words array<int>"
    )
    candidate_pairs = set(
        map(frozenset, find_candidate_pairs(df, OrderMinHash()).collect())
    )
    assert (
        len(similar_pairs) > 500
        and similar_pairs <= candidate_pairs < cross_label_pairs
    )


def test_block_filter_keeps_all_similar_pairs_in_both_directions(borderline):
    rows, similar_pairs, cross_label_pairs = borderline
    word_arrays = [np.int32(row[3]) for row in rows]
    texts = [
        Text(r[1], w, hash_with_occurrence_index(hash_shingles(w, 1)))
        for r, w in zip(rows, word_arrays)
    ]
    block = tiles._IndexedBlock(texts)
    candidates = [set(block.rivals(text, OrderMinHash())) for text in texts]
    assert all(b in candidates[a] and a in candidates[b] for a, b in similar_pairs)
    assert {
        frozenset([a, b]) for a, matches in enumerate(candidates) for b in matches
    } < cross_label_pairs


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = prose(3, 150_000)
    expected = [
        (1, prose(1, 90)),
        (1, prose(2, 90)),
        (None, prose(4, 90)),
        (2, None),
        (5, long_text),
    ]
    duplicates = [
        expected[0],
        (None, expected[0][1]),
        expected[2],
        (3, ""),
        (6, edited(long_text, 0, 500)),
    ]
    docs_df = documents(spark, duplicates + expected)
    deduplicated_df = deduplicate_documents(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_documents(documents(spark, [])).isEmpty()


def test_banded_alignment_matches_full_edit_distance():
    rng = np.random.default_rng(0)
    for _ in range(1500):
        source, target = (
            rng.integers(3, size=rng.integers(16), dtype="i4") for _ in range(2)
        )
        distance = edit_distance(source, target)
        assert is_within_edit_distance(source, target, distance)
        unmatched = max(len(source), len(target)) - BitParallelLCS(source).at_most(
            target
        )
        assert unmatched <= distance <= 2 * unmatched
        assert not distance or not is_within_edit_distance(source, target, distance - 1)


def test_sketch_collision_rate_reflects_overlap_order_and_repetition():
    minhash = OrderMinHash(picks=4, sketches=4000)

    def collision_rate(left, right):
        sketches = [
            minhash.buckets(minhash.shingles(np.int32(words)))
            for words in (left, right)
        ]
        return np.equal(*sketches).mean()

    words = np.arange(904)
    assert collision_rate(words, words + 100) == pytest.approx(0.8**4, abs=0.03)
    assert collision_rate(words, words.reshape(8, -1)[::-1].ravel()) < 0.02
    assert collision_rate(np.tile(words[:50], 10), np.tile(words[:50], 2)) < 0.02


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(500, 600)),
        (700, 700),
        (999, 500),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
    assert sorted(components_df.collect()) == sorted(expected.items())
