"""Check query results against reference values computed in plain Python from the raw tables."""

import math
from collections import Counter, defaultdict
from itertools import combinations, count, permutations

import numpy as np

from termloom.queries.retrieval import SEARCH_QUERIES
from tests import plain_tables as plain
from tests.brute_force import cosine_kmeans, last_pass_assignments, l2_normalize
from tests.helpers import assert_rows_equal, parametrize_queries
from tests.plain_porter import stem


def sample_and_odd_cases(query_name):
    return parametrize_queries(query_name, "sample", "odd")


def best(scores, k, decimals):
    """Return ``(rank, name, score)`` for the top ``k`` by rounded score, breaking ties by name."""
    ordered = sorted(
        scores.items(), key=lambda item: (-round(item[1], decimals), item[0])
    )
    return [(rank, *item) for rank, item in enumerate(ordered[:k], 1)]


def compute_file_vectors(tables):
    return plain.to_pandas_df(
        plain.weights(plain.file_counts(tables, plain.normalised))
    )


def class_means(vectors):
    return {
        label: mean.values
        for label, mean in vectors.groupby(plain.label).mean().iterrows()
    }


def drop_zero_vectors(vectors):
    return {name: vector for name, vector in vectors.items() if vector.any()}


@sample_and_odd_cases("class_centroids")
def test_class_centroids(result, tables):
    classes = compute_file_vectors(tables).groupby(plain.label)
    entries = [
        (label, *entry, len(group))
        for label, group in classes
        for entry in group.mean().items()
    ]
    assert_rows_equal(result, [entry for entry in entries if entry[2]])


@sample_and_odd_cases("class_similarity")
def test_class_similarity(result, tables):
    expected = []
    for (label_a, a), (label_b, b) in combinations(
        class_means(compute_file_vectors(tables)).items(), 2
    ):
        cosine = l2_normalize(a) @ l2_normalize(b) if a.any() and b.any() else None
        expected.append(
            (label_a, label_b, cosine, np.linalg.norm(a - b), int((a * b > 0).sum()))
        )
    assert_rows_equal(result, expected)


@sample_and_odd_cases("kmeans_from_classes")
def test_kmeans_from_classes(result, tables):
    vectors = compute_file_vectors(tables)
    nonzero = vectors[vectors.any(axis=1)]
    assignments = dict(
        zip(
            nonzero.index,
            last_pass_assignments(
                nonzero.values, drop_zero_vectors(class_means(vectors)), 5
            ),
        )
    )
    unassigned = None, None
    assert_rows_equal(
        result,
        [(p, plain.label(p), *assignments.get(p, unassigned)) for p in vectors.index],
    )


@sample_and_odd_cases("stream_route_arrivals")
def test_stream_route_arrivals(result, tables):
    idf = plain.idf(plain.file_counts(tables, plain.normalised))
    vectors = compute_file_vectors(tables)
    arrivals = plain.to_pandas_df(
        plain.weights(plain.count_arrival_terms(tables, plain.normalised), idf)
    )
    nonzero = arrivals[arrivals.any(axis=1)].reindex(
        columns=vectors.columns, fill_value=0
    )
    assignments = dict(
        zip(
            nonzero.index,
            last_pass_assignments(
                nonzero.values, drop_zero_vectors(class_means(vectors)), 1
            ),
        )
    )
    assert_rows_equal(
        result,
        [
            (change_id, *assignments.get(change_id, (None, None)))
            for change_id in arrivals.index
        ],
    )


@sample_and_odd_cases("kmeans_embeddings")
def test_kmeans_embeddings(result, tables):
    embeddings = {
        row["vec_id"]: row["embedding"] or []
        for row in plain.read(tables, "embeddings")
    }
    arrays = {
        vec_id: np.array(embeddings[vec_id], float) for vec_id in sorted(embeddings)
    }
    valid = drop_zero_vectors(
        {i: v for i, v in arrays.items() if np.isfinite(v).sum() == len(v) == 64}
    )
    assignments = last_pass_assignments(
        np.array(list(valid.values())), dict(list(valid.items())[:10]), 5
    )
    assert_rows_equal(
        result,
        [(vec_id, *assignment) for vec_id, assignment in zip(valid, assignments)],
    )


@sample_and_odd_cases("kmeans_documents_until_stable")
def test_kmeans_until_convergence(result, tables):
    vectors = plain.load_dense_vectors(tables)
    saved_centroids = plain.load_dense_vectors(tables, "centroid_lines")
    initial_centroids = {
        doc: centroid.values for (_, doc), centroid in saved_centroids.iterrows()
    }
    for iterations in range(2, 21):
        run = cosine_kmeans(vectors.values, initial_centroids, iterations)
        if abs(run.losses[-1] - run.losses[-2]) < 0.5:
            break
    assert_rows_equal(
        result,
        [
            (*key, cluster, iterations)
            for key, cluster in zip(vectors.index, run.joined)
        ],
    )


@sample_and_odd_cases("dense_class_centroids")
def test_dense_class_centroids(result, tables):
    classes = plain.load_dense_vectors(tables).groupby(lambda key: key[1].split(".")[0])
    means = [(label, group.mean(), len(group)) for label, group in classes]
    entries = [
        (label, i, *entry, n)
        for label, mean, n in means
        for i, entry in enumerate(mean.items())
    ]
    assert_rows_equal(result, [entry for entry in entries if entry[3]])


@sample_and_odd_cases("kmeans_labelled_least_similar")
def test_labelled_vectors_are_assigned_to_least_similar_sampled_centroid(
    result, tables
):
    vectors = plain.load_labelled_vectors(tables)
    sampled = sorted(
        {(row["cluster_id"], row["start_line_id"]) for row in result.to_pylist()}
    )
    initial_centroids = vectors.values[
        [list(vectors.index).index((line_id, doc)) for doc, line_id in sampled]
    ]
    assignments = (
        (l2_normalize(vectors.values) @ l2_normalize(initial_centroids).T)
        .round(12)
        .argmin(axis=1)
    )
    clusters = [
        (int(cluster), len(group), group.mean())
        for cluster, group in vectors.groupby(assignments)
    ]
    entries = [
        (i + 1, *sampled[i], n, *entry)
        for i, n, mean in clusters
        for entry in mean.items()
    ]
    assert_rows_equal(result, entries)


@sample_and_odd_cases("kmeans_points_k_sweep")
def test_kmeans_points_k_sweep(result, tables):
    def split_csv_line(line):
        return [field.strip(" \t\n\v\f\r") for field in line.split(",")]

    points = plain.coordinates(tables, "point_lines", split_csv_line)
    initial_centres = plain.coordinates(tables, "centre_lines", plain.written)
    expected = []
    for k in range(2, len(initial_centres) + 1):
        centres = initial_centres[:k]
        for iterations in count(1):
            assignments = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            previous_centres = centres[np.unique(assignments)]
            centres = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
            if (
                iterations == 20
                or np.linalg.norm(centres - previous_centres, axis=1).sum() < 0.8
            ):
                break
        cost = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()
        expected.append((k, iterations, len(centres), cost))
    assert_rows_equal(result, expected)


@sample_and_odd_cases("classify_naive_bayes")
def test_naive_bayes(result, tables):
    file_counts = plain.file_counts(tables, plain.normalised)
    class_counts = defaultdict(Counter)
    for path, counts in file_counts.items():
        class_counts[plain.label(path)].update(counts)
    class_sizes = Counter(map(plain.label, file_counts))
    vocabulary = plain.holders(file_counts)

    def score(counts, label):
        smoothed_total = class_counts[label].total() + len(vocabulary)
        known_terms = (term for term in counts.elements() if term in vocabulary)
        log_likelihood = sum(
            math.log((class_counts[label][term] + 1) / smoothed_total)
            for term in known_terms
        )
        return math.log(class_sizes[label] / len(file_counts)) + log_likelihood

    expected = [
        (
            change_id,
            *best({label: score(counts, label) for label in class_sizes}, 1, 6)[0][1:],
        )
        for change_id, counts in plain.count_arrival_terms(
            tables, plain.normalised
        ).items()
    ]
    assert_rows_equal(result, expected)


@sample_and_odd_cases("build_vocabulary")
def test_vocabulary(result, tables):
    terms = plain.holders(plain.file_counts(tables, plain.written))
    assert_rows_equal(result, zip(sorted(terms), count()))


@sample_and_odd_cases("doc_term_matrix")
def test_doc_term_matrix(result, tables):
    docs = defaultdict(Counter)
    for path, counts in plain.file_counts(tables, plain.written).items():
        docs[plain.key(path)].update(counts)
    term_index = dict(zip(sorted(plain.holders(docs)), count()))
    expected = [
        (
            doc,
            docs[doc].total(),
            len(term_index),
            sorted(map(term_index.get, weights)),
            [weights[t] for t in sorted(weights)],
        )
        for doc, weights in plain.weights(docs).items()
    ]
    assert_rows_equal(result, expected)


@sample_and_odd_cases("tfidf_from_counts")
def test_tfidf_from_counts(result, tables):
    docs = plain.archive_counts(tables)
    frequent_terms = {term for term, total in plain.totals(docs).items() if total >= 3}
    filtered_docs = {
        doc: Counter({t: counts[t] for t in counts.keys() & frequent_terms})
        for doc, counts in docs.items()
    }
    tfidf = plain.weights(filtered_docs).items()
    assert_rows_equal(
        result,
        [(term, doc, weights[term]) for doc, weights in tfidf for term in weights],
    )


@sample_and_odd_cases("stream_tfidf_scores")
def test_stream_tfidf_scores(result, tables):
    idf = plain.idf(plain.file_counts(tables, plain.written))
    tfidf = plain.weights(plain.count_arrival_terms(tables, plain.written), idf).items()
    assert_rows_equal(
        result,
        [
            (change_id, *entry)
            for change_id, weights in tfidf
            for entry in weights.items()
        ],
    )


@sample_and_odd_cases("document_keywords")
def test_document_keywords(result, tables):
    tfidf = plain.weights(
        plain.file_counts(tables, plain.make_stopword_tokeniser(tables))
    ).items()
    assert_rows_equal(
        result,
        [
            (path, *keyword)
            for path, weights in tfidf
            for keyword in best(weights, 5, 9)
        ],
    )


@sample_and_odd_cases("cleaning_funnel")
def test_cleaning_funnel(result, tables):
    tokenisers = (
        plain.written,
        plain.normalised,
        plain.make_stopword_tokeniser(tables),
        plain.cleaned(tables),
    )
    stages = [
        list(plain.file_counts(tables, tokenise, ".txt").values())
        for tokenise in tokenisers
    ]
    stages.append(
        [Counter({t: n for t, n in counts.items() if n >= 3}) for counts in stages[-1]]
    )
    expected = [
        (
            name,
            sum(map(Counter.total, file_counts)),
            len(set().union(*file_counts)),
            sum(map(bool, file_counts)),
        )
        for name, file_counts in zip(
            ["raw", "normalised", "stopped", "stemmed", "filtered"], stages
        )
    ]
    assert_rows_equal(result, expected)


@sample_and_odd_cases("stop_list_review")
def test_stop_list_review(result, tables):
    file_counts = plain.file_counts(tables, plain.normalised)
    totals = plain.totals(file_counts)
    doc_freqs = plain.holders(file_counts)
    statuses = {
        term: "candidate"
        for term, doc_freq in doc_freqs.items()
        if 5 * doc_freq >= len(file_counts)
    }
    statuses |= {
        w: "used" if totals[w] else "never_matches" for w in plain.stop_words(tables)
    }
    assert_rows_equal(
        result, [(w, status, totals[w], doc_freqs[w]) for w, status in statuses.items()]
    )


@sample_and_odd_cases("stem_dictionary")
def test_stem_dictionary(result, tables):
    totals = plain.totals(plain.file_counts(tables, plain.normalised))
    top_term_by_stem = {}
    expected = [
        (term, stem(term), total, top_term_by_stem.setdefault(stem(term), term) == term)
        for _, term, total in best(totals, len(totals), 0)
    ]
    assert_rows_equal(result, expected)


@sample_and_odd_cases("audit_document_keys")
def test_audit_document_keys(result, tables):
    keys = {path: plain.key(path) for path in plain.file_counts(tables, plain.written)}
    key_counts, expected = Counter(keys.values()), []
    for path, doc in keys.items():
        problems = {
            "shared_key": key_counts[doc] > 1,
            "white_space": plain.written(doc) != [doc],
            "class_cut": "." in plain.label(path),
            "not_txt": not path.endswith(".txt"),
        }
        expected += [
            (path, name, doc, key_counts[doc]) for name in problems if problems[name]
        ]
    assert_rows_equal(result, expected)


@sample_and_odd_cases("token_positions")
def test_token_positions(result, tables):
    stop_words = plain.stop_words(tables)
    expected = [
        (row["file_path"], pos, term)
        for row in plain.read(tables, "news_files")
        for pos, term in enumerate(plain.normalised(row["body"]))
        if term not in stop_words
    ]
    assert_rows_equal(result, expected)


@sample_and_odd_cases("stream_live_class_counts")
def test_stream_live_class_counts(result, tables):
    changes = [
        row
        for row in plain.read(tables, "news_changes")
        if row["change_kind"] in ("put", "delete")
        if None not in (row["file_path"], row["changed_at"])
    ]
    classes = defaultdict(dict)
    for row in sorted(changes, key=lambda row: (row["changed_at"], row["change_id"])):
        tokens = plain.normalised(row["body"]) if row["change_kind"] == "put" else []
        classes[plain.label(row["file_path"])][row["file_path"]] = Counter(tokens)
    class_stats = [
        (label, plain.totals(docs), plain.holders(docs))
        for label, docs in classes.items()
    ]
    assert_rows_equal(
        result,
        [
            (label, t, totals[t], doc_freqs[t])
            for label, totals, doc_freqs in class_stats
            for t in doc_freqs
        ],
    )


@parametrize_queries("search_corpus", "larger", "odd-no-broadcast")
def test_search(result, tables):
    tokenise, expected = plain.cleaned(tables), []
    file_counts = plain.file_counts(tables, tokenise, ".txt")
    idf = plain.idf(file_counts)
    for query_id, query in enumerate(SEARCH_QUERIES, 1):
        matched_weights = {
            path: [
                (1 + math.log10(counts[term])) * idf[term]
                for term in counts.keys() & tokenise(query)
            ]
            for path, counts in file_counts.items()
        }
        hits = best(
            {
                path: sum(weights)
                for path, weights in matched_weights.items()
                if weights
            },
            10,
            9,
        )
        expected += [
            (query_id, rank, path, len(matched_weights[path]), score)
            for rank, path, score in hits
        ]
    assert_rows_equal(result, expected)


@parametrize_queries("related_terms", "sample", "odd-no-broadcast")
def test_related_terms(result, tables):
    docs = plain.archive_counts(tables)
    doc_freqs = plain.holders(docs)
    scores = defaultdict(dict)
    cooccurrences = Counter(
        pair for counts in docs.values() for pair in permutations(counts, 2)
    )
    for (term, other_term), pair_count in cooccurrences.items():
        if pair_count >= 3:
            scores[term][other_term] = pair_count / math.sqrt(
                doc_freqs[term] * doc_freqs[other_term]
            )
    expected = [
        (term, rank, other_term, cooccurrences[term, other_term], score)
        for term, term_scores in scores.items()
        for rank, other_term, score in best(term_scores, 5, 12)
    ]
    assert_rows_equal(result, expected)
