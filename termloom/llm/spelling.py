"""Group spelling variants by mapping each word to a much more frequent word one edit away."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.columns import lower_ascii, to_valid_utf8
from termloom.llm.trie_frontier import find_one_edit_pairs
from termloom.plans.lookup import Lookup
from termloom.workspace.scratch import materialize

MIN_LENGTH = 5
MIN_COUNT = 3


def extract_letter_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``(doc_id, word)`` for every run of at least ``min_length`` Latin-1 letters.

    Only A to Z are lowercased. Null texts produce no rows, and duplicate rows are not removed.
    """
    pattern = rf"[A-Za-zÀ-ÿ]{{{max(min_length, 1)},}}+"
    runs = F.explode_outer(
        F.regexp_extract_all(to_valid_utf8(), F.lit(pattern), 0)
    ).alias("word")
    words = docs.select("doc_id", runs).filter(F.isnotnull("word"))
    return words.withColumn("word", lower_ascii(F.col("word")))


def count_words(
    runs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return ``(word, n)`` for each ``word`` that meets the minimum length and count."""
    counts = runs.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate prevents pushdown, so length is checked per distinct word, not per row.
    return counts.filter(
        F.least(F.length("word") - min_length, F.col("n") - min_count) >= 0
    )


def group_variants(counts: DataFrame, dominance: float = 2) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each distinct word in ``(word, n)``.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` is a word's neighbor count. ``form`` is its most frequent neighbor (ties broken by
    code point order) if that neighbor's count is at least ``dominance`` times ``n``, else null.
    ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Rows with a null or with ``n`` below 1 are dropped, and counts of duplicate words are summed.
    Words may be empty or of any length. Other columns are ignored. Empty input gives empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "the dominance must be above 1, or forms could lead in a circle"
        )
    totals = (
        counts.filter("word IS NOT NULL AND n >= 1")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    words = materialize(totals, "words")

    pairs = find_one_edit_pairs(words.select("word"))
    neighbors = pairs.union(pairs.select("near", "word")).join(
        words.toDF("near", "near_n"), "near"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near"))
    neighbor_stats = neighbors.groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("best")
    )
    is_dominant = -F.col("best.rarity") >= dominance * F.col("n")
    with_forms = words.join(neighbor_stats, "word", "left").select(
        "word",
        F.when(is_dominant, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_dominant, -F.col("best.rarity")).alias("form_n"),
    )
    with_forms = materialize(with_forms, "forms")
    with_roots = _resolve_roots(with_forms).attach(
        with_forms, "root", spread_by=["word"], how="left"
    )
    root = F.coalesce("root", "form", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _resolve_roots(with_forms: DataFrame) -> Lookup:
    """Return a lookup of the ``root`` for each ``form`` that has a form of its own.

    Chains are short because counts grow geometrically along them, and each round of pointer
    jumping halves their length.
    """
    edges = (
        with_forms.filter(F.isnotnull("form"))
        .select("word", "form")
        .toDF("form", "root")
    )
    ancestors = Lookup.save(
        edges.join(with_forms.select("form"), "form", "left_semi"), "form"
    )
    while True:
        next_hop = Lookup(
            ancestors.table.toDF("root", "further"), ancestors.is_small, "root"
        )
        joined = next_hop.attach(
            ancestors.table, "further", spread_by=["form"], how="left"
        )
        if joined.filter(F.isnotnull("further")).isEmpty():
            return ancestors
        compressed = joined.select("form", F.coalesce("further", "root").alias("root"))
        ancestors = Lookup.save(compressed, "form")
