"""Pipeline from raw documents to packed training sequences: ``python corpus_pipeline.py TABLES OUT``.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
Its output is materialized as Parquet and read back by the next stage, so losing an executor never
recomputes more than one stage.

Every stage except the last preserves its input columns, whatever their names; mixing adds two.
All stages process texts of any length without truncation and return empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm import mixing, near_duplicates, packing, quality, recipe, secret_scan
from termloom.session import build_session
from termloom.workspace.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the per-language cutoffs calibrated from labels.

    Null and empty texts are dropped. Duplicate rows get the same result, and a ratio equal to its
    cutoff passes.
    """
    return quality.filter_by_quality(
        docs, quality.calibrate_cutoffs(docs, recipe.labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Null ids sort last, and ties are broken by row content. Null and empty texts form one group.
    """
    return near_duplicates.deduplicate_documents(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute ``n_chars`` if the column exists.

    No rows are dropped, and null texts stay null. Overlapping credentials share one marker.
    """
    redacted_df = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with one row each time the curriculum samples one.

    Adds ``position`` and ``epoch``, overwriting existing columns with those names. Position ties
    are broken by source. Texts with no words are never sampled; duplicate rows are each sampled.
    """
    return mixing.mix(docs, recipe.build_curriculum(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into pieces of token ids and assign each piece a sequence and an offset.

    If the input comes from the mixing stage, sequences are numbered in mix order and pieces keep
    their ``position`` and ``epoch``. A null or empty text encodes to just the end token. Pieces of
    equal length are ordered by hash, and duplicate rows are all packed.
    """
    is_mixed = {("position", "double"), ("epoch", "int")} <= set(docs.dtypes)
    order_col, passthrough_cols = (
        ("position", ["position", "epoch"]) if is_mixed else (None, [])
    )
    capacity = recipe.SEQUENCE_TOKENS
    pieces = packing.split_into_pieces(
        docs, recipe.load_packing_vocabulary(spark), capacity, passthrough_cols
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), capacity, order_col
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces."""
    docs = recipe.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the table of sequences")
    args = parser.parse_args()
    pieces = run(build_session(), args.tables)
    sequences = packing.assemble_sequences(pieces.repartitionByRange("sequence_id"))
    sequences.sortWithinPartitions("sequence_id").write.parquet(args.output)


if __name__ == "__main__":
    main()
