"""Cosine k-means on document vectors.

A run writes four outputs to its work directory: ``memberships``, the final ``centroids``, and the
per-iteration ``top_terms`` and ``loss``. Malformed and all-zero lines go to ``quarantine``.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.clustering import kmeans, seeding
from termloom.clustering.dense import vector_space
from termloom.clustering.kmeans import (
    DEFAULT_ITERATIONS,
    CellIterationCheckpoint,
    KMeansRun,
)
from termloom.clustering.sampled import fit_on_samples
from termloom.clustering.seeding import (
    DEFAULT_SEED,
    sample_documents,
    select_sampled_rows,
)
from termloom.clustering.sparse import (
    SparseCentroids,
    SparseIterationCheckpoint,
    SparseSpace,
)
from termloom.functions.expressions import typed_literal
from termloom.jobs.corpus import run_cleaning_stage
from termloom.operators.cleaning import tokenize_whitespace
from termloom.operators.ranking import TOP_CLUSTER_TERMS, top_cluster_terms
from termloom.operators.vectors import (
    build_vocabulary,
    label_dimensions,
    explode_labelled_vectors,
    vector_cells,
)
from termloom.operators.weighting import explode_distinct_terms, idf, compute_row_tfidf
from termloom.plans.bounded import collect_groups
from termloom.plans.concurrency import run_together
from termloom.plans.lookup import Lookup
from termloom.sources import layouts, sinks
from termloom.sources.lines import read_lines, read_vocabulary, vocabulary_size
from termloom.sources.parsing import filter_valid_lines, parse_dense_vectors
from termloom.sources.vectors import (
    read_centroids,
    read_dense_vectors,
    read_labelled_centroids,
    read_labelled_vectors,
    read_run_inputs,
    write_centroids,
    write_labelled_centroids,
)
from termloom.workspace import files
from termloom.workspace.progress import StageCheckpoint
from termloom.workspace.tables import create_local_df, save_table

DEFAULT_NUM_CLUSTERS = 5
DEFAULT_NUM_LABELLED_CLUSTERS = 3
DEFAULT_NUM_RESTARTS = 4


def kmeans_documents(
    spark: SparkSession,
    vectors: str,
    vocabulary: str,
    work: str,
    passes: int = DEFAULT_ITERATIONS,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster dense document vectors, using k randomly sampled documents as initial centroids."""
    files.register_outputs(spark, [vectors, vocabulary], [work])
    kmeans.validate_iterations(passes)
    terms = read_vocabulary(spark, vocabulary)
    vectors_df = read_dense_vectors(spark, vectors, len(terms), work)
    (sample,) = sample_documents(vectors_df, k, [seed])
    space, (initial_centroids,) = vector_space(
        vectors_df, "line_id", len(terms), select_sampled_rows(vectors_df, sample)
    )
    memberships = _write_dense_reports(
        kmeans.fit(space, initial_centroids, passes), terms, work
    )
    is_start = F.col("line_id").isin(list(sample.values()))
    return memberships.select(
        "line_id", "doc", is_start.alias("is_start"), "cluster_id"
    )


def kmeans_documents_from_file(
    spark: SparkSession,
    vectors: str,
    vocabulary: str,
    centroids: str,
    work: str,
    passes: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Cluster dense document vectors from a centroid file and return the centroid term weights.

    Each iteration is checkpointed under ``passes``, and a rerun resumes from the latest checkpoint.
    """
    terms, run = _fit_with_checkpoints(
        spark, [vectors, vocabulary, centroids], work, passes, 0.0
    )
    _write_dense_reports(run, terms, work)
    centroids_df = label_dimensions(run.final_centroids(), terms)
    return centroids_df.select("cluster_id", "idx", "term", "weight", "members")


def kmeans_documents_until_stable(
    spark: SparkSession,
    vectors: str,
    vocabulary: str,
    centroids: str,
    work: str,
    max_passes: int = kmeans.MAX_ITERATIONS,
    tolerance: float = kmeans.CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Cluster dense document vectors until the loss changes by less than the tolerance.

    Each iteration is checkpointed under ``passes``, and a rerun resumes from the latest checkpoint.
    """
    terms, run = _fit_with_checkpoints(
        spark, [vectors, vocabulary, centroids], work, max_passes, tolerance
    )
    memberships = _write_dense_reports(run, terms, work)
    return memberships.select(
        "line_id", "doc", "cluster_id", F.lit(len(run.steps)).alias("passes")
    )


def kmeans_documents_best_start(
    spark: SparkSession,
    vectors: str,
    vocabulary: str,
    work: str,
    starts: int = DEFAULT_NUM_RESTARTS,
    passes: int = DEFAULT_ITERATIONS,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit several random initializations together and write reports for the lowest-loss run."""
    files.register_outputs(spark, [vectors, vocabulary], [work])
    if starts < 1:
        raise ValueError(f"there must be at least one start, not {starts}")
    terms = read_vocabulary(spark, vocabulary)
    vectors_df = read_dense_vectors(spark, vectors, len(terms), work)
    samples = sample_documents(vectors_df, k, range(seed, seed + starts))
    sampled_dfs = [select_sampled_rows(vectors_df, sample) for sample in samples]
    runs = kmeans.fit_many(
        *vector_space(vectors_df, "line_id", len(terms), *sampled_dfs), passes
    )
    best_run = min(runs, key=lambda run: run.steps[-1].loss)
    _write_dense_reports(best_run, terms, work)
    return create_local_df(
        spark,
        [
            (run_no, sorted(sample.values()), run.steps[-1].loss, run is best_run)
            for run_no, (sample, run) in enumerate(zip(samples, runs), 1)
        ],
        "run_no int, start_line_ids array<bigint>, loss double, is_best boolean",
    )


def kmeans_documents_on_samples(
    spark: SparkSession,
    vectors: str,
    vocabulary: str,
    centroids: str,
    work: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Refine saved centroids on samples of the data, then assign every vector to a cluster."""
    files.register_outputs(spark, [vectors, vocabulary, centroids], [work])
    terms, vectors_df, initial_centroids = read_run_inputs(
        spark, vectors, vocabulary, centroids, work
    )
    fitted_centroids = fit_on_samples(
        vectors_df, "line_id", len(terms), initial_centroids, seed
    )
    space, (final_centroids,) = vector_space(
        vectors_df, "line_id", len(terms), fitted_centroids
    )
    memberships, _ = run_together(
        spark,
        lambda: _write_memberships(space.assign(final_centroids), work),
        lambda: write_centroids(
            space.cells(final_centroids), files.join(work, "centroids"), len(terms)
        ),
    )
    return memberships


def kmeans_labelled(
    spark: SparkSession,
    vectors: str,
    work: str,
    least_similar: bool = False,
    passes: int = 1,
    k: int = DEFAULT_NUM_LABELLED_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster term-keyed ``doc term:v ...`` vectors, initialized from k sampled documents.

    Returns the centroid of every non-empty cluster, with a weight for every term in the input.
    """
    files.register_outputs(spark, [vectors], [work])
    kmeans.validate_iterations(passes)
    vectors_df = read_labelled_vectors(spark, vectors, work)
    (sample,) = sample_documents(vectors_df, k, [seed])
    initial_centroids = _to_sparse_centroids(
        select_sampled_rows(
            explode_labelled_vectors(vectors_df, "line_id", "doc"), sample
        ),
        sample,
    )
    return _cluster_labelled_vectors(
        vectors_df, initial_centroids, sample, work, passes, least_similar
    )[0]


def kmeans_labelled_from_file(
    spark: SparkSession, vectors: str, centroids: str, work: str, passes: int = 1
) -> DataFrame:
    """Cluster ``doc term:v ...`` vectors from the ``id term:v ...`` centroids of a previous run.

    Returns each vector's cluster assignment and cosine similarity from the last iteration.
    """
    files.register_outputs(spark, [vectors, centroids], [work])
    kmeans.validate_iterations(passes)
    centroids_df = read_labelled_centroids(spark, centroids)
    vectors_df = read_labelled_vectors(spark, vectors, work)
    id_rows = collect_groups(centroids_df.select("cluster_id").distinct(), "centroids")
    initial_centroids = _to_sparse_centroids(
        centroids_df, (cluster_id for (cluster_id,) in id_rows)
    )
    return _cluster_labelled_vectors(
        vectors_df, initial_centroids, {}, work, passes, least=False
    )[1].drop("distance")


def corpus_clusters(
    spark: SparkSession,
    corpus: str,
    stop_words: str,
    work: str,
    passes: int = DEFAULT_ITERATIONS,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Clean a raw corpus, compute TF-IDF over all stems, and cluster the documents with k-means.

    Each stage and iteration is checkpointed in the work directory, and a rerun resumes after the
    last completed one. The ``vectors`` and ``centroids`` tables have one row per non-zero weight.
    """
    files.register_outputs(spark, [corpus, stop_words], [work])
    kmeans.validate_iterations(passes)
    checkpoint = StageCheckpoint(
        spark, work, [corpus, stop_words], passes=passes, k=k, seed=seed
    )
    docs = tokenize_whitespace(run_cleaning_stage(checkpoint, corpus, stop_words))
    checkpoint.table(
        "vocabulary",
        lambda: build_vocabulary(idf(explode_distinct_terms(docs), docs.count())),
    )

    def compute_weights() -> DataFrame:
        idf_lookup = Lookup.load(spark, files.join(work, "vocabulary"), "term", "df")
        return compute_row_tfidf(docs, "file_path", idf_table=idf_lookup).filter(
            "weight != 0"
        )

    weights_df = checkpoint.table("vectors", compute_weights)
    key_columns = {"doc": "file_path", "key": "file_path"}
    sample = checkpoint.once(
        "draw", lambda: sample_documents(weights_df, k, [seed], **key_columns)[0]
    )
    is_start = F.col("file_path").isin(list(sample)).alias("is_start")
    doc_keys_df = docs.select("file_path", is_start, F.col("file_path").alias("doc"))

    initial_centroids = _to_sparse_centroids(
        select_sampled_rows(weights_df, sample, **key_columns), sample
    )
    with SparseSpace.for_passes(doc_keys_df, weights_df, "file_path") as space:
        run = kmeans.fit(
            space, initial_centroids, passes, log=SparseIterationCheckpoint(checkpoint)
        )
        assignments = run.assignments().join(space.lengths(), "file_path", "left")
        assignments = assignments.withColumnRenamed("length", "norm").fillna(
            0.0, "norm"
        )
        memberships = _write_reports(
            run,
            run.centroid_history(),
            work,
            lambda: _write_memberships(assignments, work),
            lambda: save_table(run.final_centroids(), files.join(work, "centroids")),
        )
    checkpoint.close()
    return memberships.select("file_path", "norm", "is_start", "cluster_id")


def assign_documents(
    spark: SparkSession,
    vectors: str,
    vocabulary: str,
    centroids: str,
    out: str,
    least_similar: bool = False,
) -> DataFrame:
    """Assign each dense vector to the most similar, or optionally least similar, saved centroid.

    Writes ``memberships``. With ``least_similar``, its text lines contain only ``cluster doc``.
    All-zero vectors appear in the table without a cluster and are omitted from the text output.
    """
    files.register_outputs(spark, [vectors, vocabulary, centroids], [out])
    vocab_size = vocabulary_size(spark, vocabulary)
    centroids_df = read_centroids(spark, centroids, vocab_size)
    vectors_df = sinks.materialize_valid_lines(
        parse_dense_vectors(read_lines(spark, vectors), vocab_size), out
    )
    space, (saved_centroids,) = vector_space(
        vectors_df, "line_id", vocab_size, centroids_df
    )
    return _write_memberships(
        space.assign(saved_centroids, least_similar), out, bare=least_similar
    )


def sample_start_vectors(
    spark: SparkSession,
    vectors: str,
    vocabulary: str,
    out: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample k documents without replacement and write their vectors to ``centroids``."""
    files.register_outputs(spark, [vectors, vocabulary], [out])
    vectors_df = read_dense_vectors(
        spark, vectors, vocabulary_size(spark, vocabulary), out
    )
    sampled_df = seeding.sample_seeds(vectors_df, k, seed)
    sinks.write_lines(sampled_df, layouts.DENSE_CENTROIDS, files.join(out, "centroids"))
    return sampled_df


def write_loss_report(run: KMeansRun, work: str) -> DataFrame:
    """Write one ``Iteration i: loss`` line per iteration to ``loss`` and return the history."""
    history = run.loss_history()
    sinks.write_lines(history, layouts.LOSSES, files.join(work, "loss"))
    return history


def write_term_report(centroid_history: DataFrame, work: str) -> DataFrame:
    """Write the top ten terms by weight per cluster and iteration to ``top_terms``; return them."""
    top_terms_df = top_cluster_terms(
        centroid_history, group=["iteration", "cluster_id"]
    )
    sinks.write_cluster_terms(
        top_terms_df, files.join(work, "top_terms"), TOP_CLUSTER_TERMS
    )
    return top_terms_df


def _fit_with_checkpoints(
    spark: SparkSession,
    input_paths: list[str],
    work: str,
    passes: int,
    tolerance: float,
) -> tuple[list[str], KMeansRun]:
    files.register_outputs(spark, input_paths, [work])
    kmeans.validate_iterations(passes)
    terms, vectors_df, centroids_df = read_run_inputs(spark, *input_paths, work)
    vocab_size = len(terms)

    def read_checkpoint(path: str) -> DataFrame:
        valid_df = filter_valid_lines(
            parse_dense_vectors(read_lines(spark, path, numbered=False), vocab_size)
        )
        return vector_cells(
            valid_df.withColumnRenamed("doc", "cluster_id"), "cluster_id"
        )

    space, (initial_centroids,) = vector_space(
        vectors_df, "line_id", vocab_size, centroids_df
    )
    checkpoint = StageCheckpoint(
        spark, work, input_paths, passes=passes, tolerance=tolerance
    )
    iteration_checkpoint = CellIterationCheckpoint(
        checkpoint, partial(write_centroids, width=vocab_size), read_checkpoint
    )
    return terms, kmeans.fit(
        space, initial_centroids, passes, tolerance, log=iteration_checkpoint
    )


def _to_sparse_centroids(
    weights_df: DataFrame, cluster_ids: Iterable
) -> SparseCentroids:
    return SparseCentroids.of_groups(
        weights_df, "cluster_id", dict.fromkeys(cluster_ids, 1)
    )


def _cluster_labelled_vectors(
    vectors_df: DataFrame,
    initial_centroids: SparseCentroids,
    sample: dict,
    work: str,
    passes: int,
    least: bool,
) -> list[DataFrame]:
    """Cluster labelled vectors, write the reports, and return the centroids and memberships."""
    weights_df = explode_labelled_vectors(vectors_df, "line_id")
    with SparseSpace.for_passes(
        vectors_df.select("line_id", "doc"), weights_df, "line_id"
    ) as space:
        run = kmeans.fit(space, initial_centroids, passes, least=least)

    def write_centroid_files() -> DataFrame:
        centroids_df = save_table(
            _densify_centroids(run, vectors_df, sample),
            files.join(work, "centroid_table"),
        )
        write_labelled_centroids(centroids_df, files.join(work, "centroids"))
        return centroids_df

    def write_membership_files() -> DataFrame:
        return _write_memberships(run.assignments(), work, bare=True)

    write_outputs = partial(
        run_together, space.spark, write_centroid_files, write_membership_files
    )
    return _write_reports(run, run.centroid_history(), work, write_outputs)


def _densify_centroids(
    run: KMeansRun, vectors: DataFrame, sample: dict[str, int]
) -> DataFrame:
    """Return the final centroids with a row for every input term, filling missing weights with 0."""
    clusters = [
        {
            "cluster_no": cluster_no,
            "cluster_id": doc,
            "start_line_id": sample.get(doc),
            "members": size,
        }
        for cluster_no, (doc, size) in enumerate(
            sorted(run.steps[-1].members.items()), 1
        )
    ]
    struct_fields = (
        "cluster_no: int, cluster_id: string, start_line_id: long, members: long"
    )
    terms_df = vectors.select(F.explode("terms").alias("term")).distinct()
    cluster_terms_df = terms_df.select(
        F.inline(typed_literal(clusters, f"array<struct<{struct_fields}>>")), "term"
    )
    weights_df = cluster_terms_df.join(
        run.space.cells(run.centroids), ["cluster_id", "term"], "left"
    )
    return weights_df.fillna(0.0, ["weight"]).select(
        *cluster_terms_df.columns, "weight"
    )


def _write_dense_reports(run: KMeansRun, terms: list[str], work: str) -> DataFrame:
    centroids_df = run.space.cells(run.centroids)
    return _write_reports(
        run,
        label_dimensions(run.centroid_history(), terms),
        work,
        lambda: _write_memberships(run.assignments(), work),
        lambda: write_centroids(
            centroids_df, files.join(work, "centroids"), len(terms)
        ),
    )


def _write_reports(
    run: KMeansRun,
    centroid_history: DataFrame,
    work: str,
    *writers: Callable[[], object],
) -> DataFrame:
    """Run ``writers`` alongside the term and loss reports, and return the first writer's result."""
    return run_together(
        run.space.spark,
        *writers,
        lambda: write_term_report(centroid_history, work),
        lambda: write_loss_report(run, work),
    )[0]


def _write_memberships(
    assignments: DataFrame, work: str, bare: bool = False
) -> DataFrame:
    memberships = save_table(
        assignments.drop("weights"), files.join(work, "memberships", "table")
    )
    sinks.write_assignments(memberships, files.join(work, "memberships", "lines"), bare)
    return memberships
