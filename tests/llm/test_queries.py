"""The ready-made queries on the sample tables, against plain Python."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from inspect import getmembers, isfunction

import numpy as np
import pyarrow.parquet as pq
import pytest

from termloom.llm import queries, queries_sql
from tests.helpers import run_sql
from tests.llm import test_personal_data
from tests.llm.samples import load_tokenizer, split_words
from tests.llm.test_lm_scoring import reference_baseline
from tests.llm.test_mixing import allocate_budget_by_weight
from tests.llm.test_near_duplicates import reference_duplicate_clusters
from tests.llm.test_quality import reference_counts


@pytest.fixture(scope="module")
def results(spark, larger_tables):
    """The rows of every query, sorted by its first two columns. The queries run side by side."""

    def run(query):
        table = query(spark, larger_tables).toArrow()
        return table.sort_by(
            [(name, "ascending") for name in table.column_names[:2]]
        ).to_pylist()

    members = getmembers(queries, isfunction)
    public = [
        f for name, f in members if f.__module__ == queries.__name__ and name[0] != "_"
    ]
    with ThreadPoolExecutor(5) as pool:
        return dict(zip(public, pool.map(run, public)))


@pytest.fixture(scope="module")
def docs(larger_tables):
    return (
        pq.read_table(f"{larger_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )


def encode_documents(docs, name, end_id):
    encodings = load_tokenizer(name).encode_batch([doc["text"] for doc in docs])
    return [np.array(one.ids + [end_id], "<u4") for one in encodings]


def test_the_mix_comes_near_its_targets(results, docs):
    sizes = Counter()
    taken = Counter()
    longest = Counter()
    for doc, row in zip(docs, results[queries.curriculum_mix], strict=True):
        assert (
            row["size"] == len(split_words(doc["text"]))
            and row["taken"] <= 2 * row["size"]
        )
        sizes[doc["source"]] += row["size"]
        taken[doc["source"], row["target"]] += row["taken"]
        longest |= {doc["source"]: row["size"]}
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = allocate_budget_by_weight(sizes, weights, 1.5 * sizes.total(), 2)
    for (source, target), words in taken.items():
        assert target == pytest.approx(targets[source])
        assert abs(words - target) <= longest[source] / 2


def test_quality_verdicts_keep_good_documents_and_reject_more_junk(
    results, docs, larger_tables
):
    labels = pq.read_table(f"{larger_tables}/labels.parquet").to_pydict()
    quality = dict(zip(labels["doc_id"], labels["quality"]))
    rejected = Counter()
    for doc, row in zip(docs, results[queries.quality_verdicts], strict=True):
        assert tuple(row.values())[1:6] == reference_counts(doc["text"])
        rejected[quality.get(doc["doc_id"])] += not (row["kept"] or row["base_failed"])
    assert rejected[1] == 0 and rejected[0] > 5


@pytest.mark.parametrize(
    "query, plain",
    [(queries.personal_data_spans, test_personal_data)],
)
def test_span_reports(results, docs, query, plain):
    for doc, row in zip(docs, results[query], strict=True):
        spans = plain.plain_spans(doc["text"])
        entries = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(entries).encode()).hexdigest()
        )
        assert set(entries) <= set(row["spans"].split(",")) and bool(
            row["spans"]
        ) == bool(spans)
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind in plain.PLAIN
        )


def test_shards_hold_the_ids_of_every_document(results, docs):
    start = 0
    found = results[queries.token_shard_contents]
    for ids, row in zip(
        encode_documents(docs, "byte_bpe_50k.json", 0), found, strict=True
    ):
        assert tuple(row.values())[1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_packing_comes_near_the_least_number_of_sequences(results, docs):
    found = results[queries.packed_pieces]
    expected = [
        (
            doc["doc_id"],
            at // 4096,
            at,
            len(ids[at : at + 4096]),
            zlib.crc32(ids[at : at + 4096]),
        )
        for doc, ids in zip(docs, encode_documents(docs, "word_bpe_49k.json", 1))
        for at in range(0, len(ids), 4096)
    ]
    assert [tuple(row.values())[:5] for row in found] == expected
    filled = Counter()
    for row in sorted(found, key=lambda row: row["offset"]):
        assert row["offset"] == filled[row["sequence_id"]]
        filled[row["sequence_id"]] += row["length"]
    assert max(filled.values()) == 4096 and len(filled) <= filled.total() / 4096 + 2


def test_neighbours_reach_their_recall(results, larger_tables):
    table = pq.read_table(f"{larger_tables}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    exact = {
        (q, n)
        for q, row in zip(ids, scores)
        if q % 20 == 0
        for n in ids[row.argsort()[-20:]]
    }
    found = {
        (row["query_id"], row["vec_id"]) for row in results[queries.nearest_embeddings]
    }
    assert len(found) == len(exact) and len(found & exact) >= 0.93 * len(exact)


def test_languages_of_held_out_documents(results, docs):
    is_right = []
    for doc, row in zip(docs, results[queries.predicted_languages], strict=True):
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0)
        is_right += [row["lang_pred"] == doc["lang"]] * row["held_out"]
    assert np.mean(is_right) >= 0.97


def test_copy_classes_equal_those_from_all_pairs(results, docs):
    expected = [
        docs[first]["doc_id"]
        for first in reference_duplicate_clusters([doc["text"] for doc in docs])
    ]
    assert [row["class_id"] for row in results[queries.copy_classes]] == expected


def test_text_probabilities_match_the_baseline_and_find_junk_unlikely(
    results, docs, larger_tables
):
    found = results[queries.text_probabilities]
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    baseline = reference_baseline(
        [doc["text"] for doc, out in zip(docs, held_out) if not out]
    )
    for doc, out, row in zip(docs, held_out, found, strict=True):
        assert tuple(row.values())[:6] == (doc["doc_id"], out, *baseline(doc["text"]))

    labels = pq.read_table(f"{larger_tables}/labels.parquet").to_pydict()
    quality = dict(zip(labels["doc_id"], labels["quality"]))
    junk, good = (
        np.mean(
            [
                r["score"] / r["n_subwords"]
                for r in found
                if quality.get(r["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert junk < good and -2.3 < good < 0


def test_whitened_embeddings_have_the_identity_as_covariance(results):
    found = results[queries.whitened_embeddings]
    whitened = np.reshape([row["whitened"] for row in found], (-1, 16))
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(16), abs=1e-10)
    assert found[0]["identity_error"] < 1e-10


@pytest.mark.parametrize(
    "query", [queries.conversation_digests, queries.spelling_variants]
)
def test_a_query_matches_its_statement(results, larger_tables, query):
    expected = run_sql(larger_tables, getattr(queries_sql, query.__name__.upper()))
    assert results[query] == expected.sort_by(expected.column_names[0]).to_pylist()
