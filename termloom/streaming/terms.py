"""Streaming jobs that incrementally maintain term counts from count files and change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.keys import folder_label
from termloom.operators import counting, ranking
from termloom.operators.changes import IncrementalTermStatistics, get_latest_versions
from termloom.operators.cleaning import StopList, remove_stopwords, tokenize_normalized
from termloom.operators.weighting import explode_distinct_terms
from termloom.plans.concurrency import run_together
from termloom.plans.lookup import Lookup
from termloom.plans.sizing import broadcast_if_small
from termloom.sources import layouts
from termloom.sources.corpus import read_corpus
from termloom.sources.lines import read_stopwords
from termloom.sources.parsing import filter_valid_lines, parse_triples
from termloom.sources.sinks import write_lines
from termloom.sources.store import Table, TableStore
from termloom.streaming import runner
from termloom.workspace import files
from termloom.workspace.progress import StageCheckpoint
from termloom.workspace.tables import save_table

TOTALS = Table("totals", "term string, total bigint", ("term",))
TOP_TERMS = Table(
    "top_terms", "term_rank int, term string, total bigint", ("term_rank",)
)

DAILY_TOTALS = Table(
    "daily_totals",
    "event_day date, label string, term string, total bigint",
    ("event_day", "label", "term"),
)
DAILY_REPORT = Table(
    "daily_report",
    "event_day date, label string, term_rank int, term string, total bigint",
    ("event_day", "label", "term_rank"),
)

_TERM_OCCURRENCES_SCHEMA = (
    "term string, total bigint, arrivals bigint, first_seen timestamp"
)
UNKNOWN_TERMS = Table("unknown_terms", _TERM_OCCURRENCES_SCHEMA, ("term",))
NEW_TERMS = Table("new_terms", _TERM_OCCURRENCES_SCHEMA, ("term",))

LIVE_COUNTS = IncrementalTermStatistics(tokenize_normalized, per_class=True)

_MICROS_PER_DAY = 24 * 3600 * 10**6


def running_term_totals(
    spark: SparkSession, counts: str, work: str, follow: bool = False
) -> DataFrame:
    """Maintain running term totals from incoming count files and write the top ten to ``top``."""
    files.register_outputs(spark, [counts], [work])
    parsed_df = parse_triples(runner.read_line_stream(spark, counts))
    totals_df = counting.term_totals(
        counting.truncate_counts(filter_valid_lines(parsed_df))
    )

    def upsert_totals(updated_df: DataFrame, _: int, store: TableStore) -> None:
        updated_df = store.stage(TOTALS, updated_df)
        previous_top_df = store.read(TOP_TERMS).drop("term_rank")
        comparison_df = updated_df.join(
            F.broadcast(previous_top_df.toDF("term", "before")), "term"
        )
        # An unchanged term can enter the top ten only if a negative count has lowered a top term.
        baseline_df = (
            previous_top_df
            if comparison_df.filter("total < before").isEmpty()
            else store.read(TOTALS)
        )
        updated_terms_df = broadcast_if_small(updated_df.select("term"))
        candidates_df = baseline_df.join(
            updated_terms_df, "term", "left_anti"
        ).unionByName(updated_df)
        top_terms_df = store.stage(TOP_TERMS, ranking.top_terms(candidates_df))
        write_lines(top_terms_df, layouts.TOP_TERMS, files.join(work, "top"))

    writer = runner.build_transactional_writer(
        totals_df, work, upsert_totals
    ).outputMode("update")
    runner.run(spark, follow, writer, runner.build_quarantine_writer(parsed_df, work))
    store = runner.open_store(spark, work)
    return store.read(TOTALS).join(store.read(TOP_TERMS).drop("total"), "term", "left")


def daily_class_terms(
    spark: SparkSession, feed: str, stop_words: str, work: str, follow: bool = False
) -> DataFrame:
    """Maintain a report of the five most frequent terms per class and UTC event day.

    Put events with no event time, or logged more than 24 hours after it, go to the ``late`` table.
    Lateness depends only on the row itself, so unlike with a watermark, the report is independent
    of batch boundaries.
    """
    files.register_outputs(spark, [feed, stop_words], [work])
    stop_list = StopList(read_stopwords(spark, stop_words))
    changed_micros = F.unix_micros("changed_at")
    is_on_time = F.coalesce(
        F.unix_micros("logged_at") - changed_micros <= _MICROS_PER_DAY, F.lit(False)
    )
    group_cols = {
        "event_day": F.date_from_unix_date(
            F.floor(changed_micros / _MICROS_PER_DAY).cast("int")
        ),
        "label": folder_label("file_path"),
    }

    def update_report(on_time_df: DataFrame, store: TableStore) -> None:
        docs_df = remove_stopwords(
            tokenize_normalized(on_time_df), stop_list, "change_id"
        )
        delta_df = counting.token_totals(docs_df.withColumns(group_cols), *group_cols)
        updated_df = store.stage(
            DAILY_TOTALS, store.combine(DAILY_TOTALS, delta_df, total=F.sum)
        )
        # Totals only increase, so only the previous top terms and the updated terms need ranking.
        previous_top_df = store.read(DAILY_REPORT).drop("term_rank")
        previous_top_df = previous_top_df.join(
            updated_df.select(*group_cols).distinct(), list(group_cols), "left_semi"
        )
        candidates_df = updated_df.unionByName(
            previous_top_df.join(updated_df, list(DAILY_TOTALS.key), "left_anti")
        )
        top_terms_df = ranking.top_terms_per_group(
            candidates_df, list(group_cols), "total", ranking.TOP_CLASS_TERMS
        )
        store.stage(DAILY_REPORT, top_terms_df)

    def process_batch(batch_df: DataFrame, batch_id: int, store: TableStore) -> None:
        run_together(
            spark,
            lambda: update_report(batch_df.filter(is_on_time), store),
            lambda: runner.append_batch(
                batch_df.filter(~is_on_time), files.join(work, "late"), batch_id
            ),
        )

    runner.run(
        spark,
        follow,
        runner.build_deduplicating_writer(spark, feed, work, process_batch),
    )
    return runner.open_store(spark, work).read(DAILY_REPORT)


def live_class_counts(
    spark: SparkSession, feed: str, work: str, follow: bool = False
) -> DataFrame:
    """Maintain per-class term counts for a feed's current files, retracting superseded versions."""
    files.register_outputs(spark, [feed], [work])

    def apply_changes(batch_df: DataFrame, _: int, store: TableStore) -> None:
        LIVE_COUNTS.stage(store, get_latest_versions(batch_df))

    runner.run(
        spark,
        follow,
        runner.build_transactional_writer(
            runner.read_feed_stream(spark, feed), work, apply_changes
        ),
    )
    return (
        runner.open_store(spark, work)
        .read(LIVE_COUNTS.table)
        .withColumnRenamed("df", "docs")
    )


def new_terms(
    spark: SparkSession, feed: str, corpus: str, work: str, follow: bool = False
) -> DataFrame:
    """Detect out-of-vocabulary terms that occur at least three times across incoming files.

    The corpus's ``vocabulary`` is saved on the first run and never updated.
    """
    files.register_outputs(spark, [feed, corpus], [work])
    vocabulary_path = files.join(work, "vocabulary")

    def build_vocabulary() -> None:
        terms_df = explode_distinct_terms(
            tokenize_normalized(read_corpus(spark, corpus))
        )
        save_table(terms_df.distinct(), vocabulary_path)

    StageCheckpoint(spark, work, inputs=[]).once("vocabulary", build_vocabulary)
    vocabulary = Lookup.load(spark, vocabulary_path, "term")

    def upsert_unknown_terms(batch_df: DataFrame, _: int, store: TableStore) -> None:
        counts_df = counting.count_terms_per_row(
            tokenize_normalized(batch_df), "change_id", "logged_at"
        )
        unknown_df = vocabulary.attach(
            counts_df, spread_by=["change_id"], how="left_anti"
        )
        delta_df = unknown_df.groupBy("term").agg(
            F.sum("n").alias("total"),
            F.count("*").alias("arrivals"),
            F.min("logged_at").alias("first_seen"),
        )
        merged_df = store.combine(
            UNKNOWN_TERMS, delta_df, total=F.sum, arrivals=F.sum, first_seen=F.min
        )
        updated_df = store.stage(UNKNOWN_TERMS, merged_df)
        store.stage(NEW_TERMS, updated_df.filter(F.col("total") >= counting.MIN_COUNT))

    runner.run(
        spark,
        follow,
        runner.build_deduplicating_writer(spark, feed, work, upsert_unknown_terms),
    )
    return runner.open_store(spark, work).read(NEW_TERMS)
