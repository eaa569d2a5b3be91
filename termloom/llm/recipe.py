"""Readers for the standard tables, and production settings shared by the queries and pipeline."""

from pyspark.sql import DataFrame, SparkSession

from termloom.llm.mixing import Curriculum, assign_schedules_round_robin
from termloom.llm.tokens import Vocabulary
from termloom.queries.catalog import path
from termloom.workspace.tables import spread

SEQUENCE_TOKENS = 4096
WHITENED_COMPONENTS = 16

# Source weights at the start, middle and end of training. Their means are 3, 1 and 2: the first
# schedule decays, the second ramps up at the end, and the third peaks in the middle.
SCHEDULE_KNOTS = (0.0, 0.5, 1.0)
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 0.5, 2.5), (1.5, 2.5, 1.5))


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """Read the documents table: ``(doc_id, text, lang, source, n_chars)``."""
    table_path = path(tables, "documents")
    return spread(spark.read.parquet(table_path), table_path, "doc_id")


def labels(spark: SparkSession, tables: str) -> DataFrame:
    """Read the labels table: ``(doc_id, quality)`` for a subset of the documents."""
    return spark.read.parquet(path(tables, "labels"))


def embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Read the embeddings table: ``(vec_id, embedding)``."""
    return spark.read.parquet(path(tables, "embeddings"))


def conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Read the conversations table: ``(conv_id, turn, role, text)``."""
    return spark.read.parquet(path(tables, "conversations"))


def build_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum with a budget of 1.5 times the corpus size and at most two epochs."""
    return Curriculum(
        assign_schedules_round_robin(docs, SCHEDULES),
        SCHEDULE_KNOTS,
        budget=1.5,
        max_epochs=2,
    )


def load_packing_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the vocabulary used for sequence packing."""
    return Vocabulary(spark, "word_bpe_49k.json", end_id=1)


def load_scoring_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the language model's vocabulary. Like the baseline, it ignores case and whitespace."""
    return Vocabulary(spark, "word_bpe_49k.json", end_id=49407, specials_as_text=True)
