"""Queries that run each operator with production settings on a directory of standard tables.

Every query is a function of ``(spark, tables)``. It reads a full table and returns counts and
digests that can be compared across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import words
from termloom.llm import (
    chat,
    language_id,
    lm_scoring,
    mixing,
    packing,
    personal_data,
    quality,
    recipe,
    secret_scan,
    spelling,
    unigram,
    whitening,
)
from termloom.llm.columns import fingerprint, to_valid_utf8
from termloom.llm.near_duplicates import cluster_near_duplicates
from termloom.llm.neighbours import NeighbourIndex
from termloom.llm.spans import Detector, format_spans
from termloom.llm.token_shards import read_documents, write_shards
from termloom.llm.tokens import Vocabulary
from termloom.plans.lookup import Lookup
from termloom.plans.skew import count_rows_per_key
from termloom.session import ARROW_BATCH_SETTINGS, defaulting
from termloom.workspace.scratch import materialize, new_scratch_path


def curriculum_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first use."""
    size = F.size(words("text")).alias("size")
    sizes = materialize(
        recipe.documents(spark, tables).select("doc_id", "source", size), "sizes"
    )
    positions_df = mixing.assign_positions(
        sizes,
        recipe.build_curriculum(sizes),
        F.col("size"),
        identity=["doc_id", "size"],
    )
    first_position_order = F.get("positions", 0).asc_nulls_last()
    columns = "doc_id", "size", "source_size", "target", "taken", "source"
    return positions_df.orderBy(first_position_order, "doc_id").select(
        *columns,
        F.get("positions", 0).alias("first_position"),
        F.try_element_at("positions", F.lit(-1)).alias("last_position"),
    )


def conversation_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Return each conversation's digests, computed from its formatted text and loss mask."""
    return chat.compute_audit_digests(
        chat.assemble_examples(
            chat.format_segments(recipe.conversations(spark, tables))
        )
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality signals and filter result, with per-language cutoffs."""
    docs = recipe.documents(spark, tables).select("doc_id", "text", "lang")
    cutoffs = quality.calibrate_cutoffs(docs, recipe.labels(spark, tables))
    count_fields = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality.assess_quality(docs, cutoffs).select(
        "doc_id",
        *(f"counts.{name}" for name in count_fields),
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each document's spans of personal data and of terms that could reveal it."""
    docs = recipe.documents(spark, tables).select("doc_id", "text")
    return _summarize_spans(
        personal_data.redact_personal_data(docs), personal_data.DETECTORS
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the credential spans detected in each document."""
    docs = recipe.documents(spark, tables).select("doc_id", "text")
    return _summarize_spans(secret_scan.scan_secrets(docs), secret_scan.BASE_RULES)


def token_shard_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's location and checksum."""
    shard_dir = new_scratch_path(spark, "token-shards")
    vocabulary = Vocabulary(spark, "byte_bpe_50k.json", end_id=0)
    write_shards(recipe.documents(spark, tables), vocabulary, shard_dir)
    return (
        read_documents(spark, shard_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of each embedding whose id is divisible by 20."""
    vectors = recipe.embeddings(spark, tables)
    return NeighbourIndex(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, with one fifth of the documents held out from training."""
    docs = recipe.documents(spark, tables)
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = language_id.train(docs.filter(fold != 0))
    predictions = language_id.identify_language(docs.select("doc_id", "text"), model)
    held_out = fold.eqNullSafe(0).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "family")


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return the packed sequence and offset of every document piece."""
    docs = recipe.documents(spark, tables)
    vocabulary = recipe.load_packing_vocabulary(spark)
    pieces = packing.split_into_pieces(docs, vocabulary, recipe.SEQUENCE_TOKENS)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(digests, recipe.SEQUENCE_TOKENS)


def copy_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    docs = recipe.documents(spark, tables).select("doc_id", "text")
    return cluster_near_duplicates(docs).select("doc_id", "class_id")


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Score each text with a unigram baseline and an attention model, holding out one seventh."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2).alias("held_out")
    )
    docs = recipe.documents(spark, tables).select(
        "doc_id", held_out, "text", fingerprint(to_valid_utf8()).alias("fingerprint")
    )
    vocabulary = recipe.load_scoring_vocabulary(spark)
    with defaulting(spark, ARROW_BATCH_SETTINGS):
        encoded_df = materialize(
            lm_scoring.encode(docs, vocabulary).drop("doc_id", "text"), "ids"
        )
        encoded_df = _deduplicate_within_splits(encoded_df)
        model = lm_scoring.train(encoded_df.filter("NOT held_out"), vocabulary)
        grouped_scores = lm_scoring.score(encoded_df, model).groupBy(
            "fingerprint", "n_subwords"
        )
        score_lookup = Lookup.save(
            grouped_scores.agg(F.min("score").alias("score")), "fingerprint"
        )
    baseline = unigram.score(docs, unigram.train(docs.filter("NOT held_out")))
    return score_lookup.attach(
        baseline, "score", "n_subwords", spread_by=["doc_id"]
    ).drop("fingerprint")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 16 principal components of each embedding, scaled to unit variance."""
    return whitening.audit_whitening(
        recipe.embeddings(spark, tables), recipe.WHITENED_COMPONENTS
    )


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Map each word in the corpus to its more frequent spelling variants."""
    letter_runs = spelling.extract_letter_runs(recipe.documents(spark, tables))
    return spelling.group_variants(spelling.count_words(letter_runs))


def _deduplicate_within_splits(encoded_df: DataFrame) -> DataFrame:
    """Deduplicate texts within the training and held-out splits, so none is trained on twice.

    Only texts that have duplicates are shuffled.
    """
    duplicate_keys = Lookup.save(
        count_rows_per_key(encoded_df, "fingerprint").filter("_rows > 1"), "fingerprint"
    )
    salted_df = encoded_df.withColumn("task", F.spark_partition_id())
    deduplicated_df = duplicate_keys.attach(
        salted_df, spread_by=["task"]
    ).dropDuplicates(["fingerprint", "held_out"])
    unique_df = duplicate_keys.attach(salted_df, spread_by=["task"], how="left_anti")
    return unique_df.unionByName(materialize(deduplicated_df, "first-copies")).drop(
        "task"
    )


def _summarize_spans(found: DataFrame, base_detectors: Sequence[Detector]) -> DataFrame:
    """Return the span count per base detector, a digest of those spans, and a list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [detector.kind for detector in base_detectors]
    return found.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
