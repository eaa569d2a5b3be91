"""Build vocabularies and document vectors from term weights, as input to clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.vectors import to_dense
from termloom.operators.weighting import idf, tf_relative
from termloom.plans.bounded import collect_groups, join_groups
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import with_running_totals
from termloom.workspace.tables import create_local_df

# The number of dimensions in an exported dense matrix.
DENSE_WIDTH = 200


def build_vocabulary(terms: DataFrame) -> DataFrame:
    """Add a zero-based ``idx`` in code point order to a table with one row per ``term``."""
    numbered = with_running_totals(terms, ["term"], idx=F.lit(1))
    return numbered.withColumn("idx", F.col("idx") - 1)


def filter_valid_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Keep rows whose ``weights`` array has exactly ``width`` finite values, not all zero."""
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    max_abs = "greatest(array_max(weights), -array_min(weights))"
    return vectors.filter(
        f"size(weights) = {width} AND size(array_compact(weights)) = {width}"
        f" AND {max_abs} > 0 AND {max_abs} < double('Infinity')"
    )


def vector_cells(vectors: DataFrame, *key: str) -> DataFrame:
    """Explode ``weights`` into one ``(*key, idx, weight)`` row per non-zero element."""
    cells = vectors.select(*key, F.posexplode_outer("weights").alias("idx", "weight"))
    return cells.filter("weight != 0")


def explode_labelled_vectors(vectors: DataFrame, *key: str) -> DataFrame:
    """Explode ``terms`` and ``weights`` into ``(*key, idx, term, weight)``, dropping zeros."""
    exploded = vectors.select(*key, F.posexplode(F.arrays_zip("terms", "weights")))
    cells = exploded.selectExpr(
        *key, "pos AS idx", "col.terms AS term", "col.weights AS weight"
    )
    return cells.filter("weight != 0")


def to_dense_vectors(cells: DataFrame, key: Sequence[str], width: int) -> DataFrame:
    """Build dense ``(*key, weights)`` from at most ``width`` ``(idx, weight)`` rows per key."""
    grouped = cells.groupBy(*key).agg(
        F.collect_list(F.struct("idx", "weight")).alias("cells")
    )
    return grouped.select(*key, to_dense("cells", width).alias("weights"))


def vector_centroids(vectors: DataFrame, group: str) -> DataFrame:
    """Return each group's non-zero centroid coordinates as ``(group, idx, weight, members)``."""
    sizes = Lookup.save(
        vectors.groupBy(group).agg(F.count("*").alias("members")), group
    )
    sums = (
        vector_cells(vectors, group)
        .groupBy(group, "idx")
        .agg(F.sum("weight").alias("weight"))
    )
    joined = sizes.attach(sums.filter("weight != 0"), "members", spread_by=["idx"])
    return joined.selectExpr(group, "idx", "weight / members AS weight", "members")


def label_dimensions(cells: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add ``term`` by looking up each ``idx`` in the vocabulary."""
    terms = create_local_df(
        cells.sparkSession, enumerate(vocabulary), "idx int, term string"
    )
    return cells.join(terms, "idx")


def doc_term_matrix(
    corpus: DataFrame, counts: DataFrame, vocabulary: Lookup
) -> DataFrame:
    """Build one sparse TF-IDF vector per ``doc`` in the corpus, including empty documents.

    ``vocabulary`` maps each term to its ``idx`` and ``idf``. The result has ``n_tokens``, the
    ``width`` of the matrix, and parallel arrays of ascending ``indices`` and their ``weights``.
    """
    cells = vocabulary.attach(counts, "idx", "idf", spread_by=["doc"])
    return _build_sparse_vectors(corpus, cells).select(
        "doc",
        "n_tokens",
        vocabulary.table.agg(F.count("*")).scalar().alias("width"),
        F.col("cells.idx").alias("indices"),
        F.col("cells.weight").alias("weights"),
    )


def dense_doc_term_matrix(
    corpus: DataFrame, counts: DataFrame, n_docs: int, width: int = DENSE_WIDTH
) -> tuple[list[str], DataFrame]:
    """Build dense TF-IDF vectors over the ``width`` terms with the highest document frequency.

    Returns the terms in code point order and a DataFrame of ``(doc, weights)``.
    """
    top_terms = idf(counts, n_docs).orderBy(F.desc("df"), "term").limit(width)
    terms = sorted(collect_groups(top_terms.select("term", "idf"), "dense dimensions"))
    dimensions = [(term, idx, weight) for idx, (term, weight) in enumerate(terms)]
    indexed_counts = join_groups(counts, "term", dimensions, "idx int, idf double")
    vectors = _build_sparse_vectors(corpus, indexed_counts)
    dense = vectors.select("doc", to_dense("cells", len(terms)).alias("weights"))
    return [term for term, _ in terms], dense


def _build_sparse_vectors(corpus: DataFrame, counts: DataFrame) -> DataFrame:
    """Aggregate counts that have ``idx`` and ``idf`` into one sparse vector per document.

    A placeholder row per file is unioned in to keep empty documents without a second shuffle.
    """
    cell = F.struct("idx", (F.col("tf") * F.col("idf")).alias("weight"))
    return (
        tf_relative(counts)
        .select("doc", "length", cell.alias("cell"))
        .unionByName(corpus.selectExpr("doc", "0L AS length"), allowMissingColumns=True)
        .groupBy("doc")
        .agg(
            F.max("length").alias("n_tokens"),
            F.sort_array(F.collect_list("cell")).alias("cells"),
        )
    )
