"""Command-line interface. Each job is a subcommand whose arguments come from its signature."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs import (
    corpus,
    documents,
    frequency,
    learning,
    loading,
    points,
    reports,
    retrieval,
    upkeep,
    weighting,
)
from termloom.queries import all_queries
from termloom.session import build_session
from termloom.streaming import arrivals, clusters, terms
from termloom.workspace import files
from termloom.workspace.tables import save_table


def query(spark: SparkSession, name: str, tables: str, out: str) -> DataFrame:
    """Run a built-in query on a directory of tables and save the result under the query's name."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"there is no query {name}; see query --help")
    files.register_outputs(spark, [tables], [out])
    return save_table(queries[name](spark, tables), files.join(out, name))


JOBS = (
    corpus.ingest_corpus,
    corpus.inventory_corpus,
    corpus.audit_corpus,
    corpus.clean_corpus,
    frequency.count_terms,
    frequency.filter_rare_pairs,
    frequency.filter_rare_terms,
    frequency.term_totals,
    frequency.top_terms,
    frequency.class_top_averages,
    frequency.class_top_terms,
    frequency.corpus_top_stems,
    frequency.estimate_vocabulary,
    weighting.tfidf_relative,
    weighting.tfidf_log,
    weighting.weigh_log_frequencies,
    weighting.corpus_class_keywords,
    weighting.build_vocabulary,
    weighting.doc_term_matrix,
    weighting.export_dense_matrix,
    retrieval.index_corpus,
    retrieval.search_corpus,
    retrieval.related_terms,
    retrieval.corpus_phrases,
    points.kmeans_points,
    points.kmeans_points_one_pass,
    points.assign_points,
    points.learn_point_centres,
    documents.kmeans_documents,
    documents.kmeans_documents_from_file,
    documents.kmeans_documents_until_stable,
    documents.kmeans_documents_best_start,
    documents.kmeans_documents_on_samples,
    documents.kmeans_labelled,
    documents.kmeans_labelled_from_file,
    documents.corpus_clusters,
    documents.assign_documents,
    documents.sample_start_vectors,
    learning.classify_naive_bayes,
    learning.classify_tfidf,
    learning.latent_semantic_axes,
    learning.cluster_hierarchy,
    learning.related_documents,
    learning.topic_mixtures,
    reports.profile_corpus,
    reports.profile_counts,
    reports.document_keywords,
    reports.compare_classes,
    reports.refine_classes,
    reports.split_classes,
    reports.assess_centroids,
    reports.assess_centres,
    reports.sweep_centres,
    loading.validate_line_inputs,
    loading.load_dense_vectors,
    loading.load_labelled_vectors,
    upkeep.store_counts,
    upkeep.merge_count_files,
    upkeep.store_corpus,
    upkeep.upsert_corpus,
    upkeep.store_term_statistics,
    upkeep.refresh_term_statistics,
    arrivals.clean_arrivals,
    arrivals.score_arrivals,
    arrivals.route_arrivals,
    terms.running_term_totals,
    terms.daily_class_terms,
    terms.live_class_counts,
    terms.new_terms,
    clusters.track_centre_drift,
    clusters.online_kmeans,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "termloom", description="Text statistics and clustering."
    )
    parser.add_argument("--master", help="Spark master URL; by default the launcher's")
    parser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N result rows"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, exiting with a one-line error on invalid input."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    n_rows = options.pop("show")
    try:
        result = job(build_session(master), **options)
    except (FileExistsError, FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"termloom: {exc}") from exc
    if n_rows:
        result.show(n_rows, truncate=60)


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the job's required parameters as positional arguments and the rest as options."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        annotation = parameter.annotation
        default = parameter.default
        if default is parameter.empty:
            subparser.add_argument(
                name, nargs="+" if typing.get_origin(annotation) is list else None
            )
            continue
        if annotation is bool:
            arg_kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            arg_kwargs = {"type": (*typing.get_args(annotation), annotation)[0]}
        subparser.add_argument(
            f"--{_to_kebab_case(name)}",
            default=default,
            help="default: %(default)s",
            **arg_kwargs,
        )


def _format_query_list() -> str:
    entries = (
        f"  {name}\n      {query_fn.__doc__}"
        for name, query_fn in all_queries().items()
    )
    return "\n".join(["queries:", *entries])


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
