"""Train document classifiers on a corpus and predict the classes of new documents.

Both classifiers are multinomial naive Bayes over the full vocabulary: one on term counts, the
other on log-scaled TF-IDF (Rennie et al., "Tackling the poor assumptions of naive Bayes text
classifiers", ICML 2003). Training is one aggregation and prediction one join; the model stays a
table throughout. Input has one row per document, with ``tokens`` and, for training, a ``label``.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.expressions import bind, with_pushdown_barrier, typed_literal
from termloom.operators.counting import class_sizes, count_terms_per_row, token_totals
from termloom.operators.term_matrix import TermMatrix, with_slots
from termloom.operators.weighting import save_row_idf, tf_log, tfidf
from termloom.plans.concurrency import run_together
from termloom.plans.lookup import Lookup
from termloom.workspace import files
from termloom.workspace.scratch import new_scratch_path

# Hyperparameter grids. The first value of each is the default when there is no data to tune on.
SMOOTHING_GRID = (1.0, 0.1, 10.0)
SHARPNESS_GRID = (1.0, 0.25, 0.5, 2.0, 4.0, 8.0)
# One in this many files is held out as the validation set for the grid search.
HOLD_OUT_ONE_IN = 5

_SCORE_DECIMALS = 6


@dataclass(frozen=True)
class NaiveBayes:
    """A naive Bayes model of summed weights by term and class, plus a last column for all classes.

    ``sizes`` holds each class's document count, in label order, and ``masses`` its total weight.
    """

    sums: TermMatrix
    sizes: dict[str, int]
    masses: list[float]
    n_terms: int

    @staticmethod
    def train(
        term_weights: DataFrame, sizes: Mapping[str, int], model_dir: str
    ) -> None:
        """Train on rows of ``(label, term, weight)`` and save the model."""
        if not sizes:
            raise ValueError("there are no documents to learn from")
        labels = sorted(sizes)
        indexed = with_slots(term_weights, "label", labels)
        indexed = indexed.withColumn(
            "slot", F.explode(F.array("slot", F.lit(len(labels))))
        )
        sums = TermMatrix.save(
            indexed, len(labels) + 1, folder=files.join(model_dir, "sums")
        )
        total_weights, vocab_sizes = sums.column_sums("{entry}", "signum({entry})")
        summary = {
            "sizes": {label: sizes[label] for label in labels},
            "masses": total_weights[:-1],
            "n_terms": int(vocab_sizes[-1]),
        }
        files.write_json(
            term_weights.sparkSession, files.join(model_dir, "classes.json"), summary
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NaiveBayes":
        """Load a saved model."""
        summary = files.read_json(spark, files.join(model_dir, "classes.json"))
        sums = TermMatrix.load(
            spark, files.join(model_dir, "sums"), len(summary["sizes"]) + 1
        )
        return cls(sums, **summary)

    def evidence(
        self,
        rows: DataFrame,
        term_weights: DataFrame,
        key: str,
        smoothings: Sequence[float],
    ) -> DataFrame:
        """Add each vector's squared norm, ``square``, and log ``likelihoods[smoothing][class]``.

        With smoothing a, a term's probability (sum + a) / (mass + a V) factors into 1 + sum / a,
        which is 1 wherever the matrix has no entry, and a factor common to all in-vocabulary terms.
        """
        gains = {
            f"gain_{i}": f"weight * log1p({{entry}} / {a}D)"
            for i, a in enumerate(smoothings)
        }
        products = self.sums.multiply(
            term_weights, [key], known="weight * signum({entry})", **gains
        )
        in_vocab_weight = F.element_at("known", -1)

        def log_likelihoods(gain_col: str, smoothing: float) -> Column:
            base_log_probs = [
                -math.log(mass / smoothing + max(self.n_terms, 1))
                for mass in self.masses
            ]
            return F.transform(
                typed_literal(base_log_probs, "array<double>"),
                lambda base, i: F.coalesce(
                    F.col(gain_col)[i] + in_vocab_weight * base, F.lit(0.0)
                ),
            )

        likelihoods = F.array(*map(log_likelihoods, gains, smoothings)).alias(
            "likelihoods"
        )
        return rows.join(products, key, "left").select(
            *rows.columns, "square", likelihoods
        )

    def scores(self, likelihoods: Column, scale: Column | float = 1.0) -> Column:
        """Return the log prior plus the scaled log likelihood for each class."""
        n_docs = sum(self.sizes.values())
        log_priors = [math.log(size / n_docs) for size in self.sizes.values()]
        return F.zip_with(
            typed_literal(log_priors, "array<double>"),
            likelihoods,
            lambda prior, likelihood: prior + scale * likelihood,
        )

    def labels(self) -> Column:
        """Return the class labels as a literal array, in the same order as the scores."""
        return typed_literal(list(self.sizes), "array<string>")

    def best(self, scores: Column) -> Column:
        """Return the ``label`` and ``score`` of the top class, breaking ties by lowest label."""

        def to_candidate(score: Column, label: Column) -> Column:
            sort_key = -F.round(score, _SCORE_DECIMALS)
            return F.struct(sort_key, label.alias("label"), score.alias("score"))

        return F.array_min(F.zip_with(scores, self.labels(), to_candidate))


def train_on_counts(docs: DataFrame, model_dir: str) -> None:
    """Train a classifier on term counts and save the model."""
    totals = token_totals(docs, "label").withColumn(
        "weight", F.col("total").cast("double")
    )
    NaiveBayes.train(totals, class_sizes(docs), model_dir)


def predict_from_counts(docs: DataFrame, key: str, model_dir: str) -> DataFrame:
    """Return ``(key, predicted_label, log_score)`` with add-one smoothing, ignoring unseen terms."""
    model = NaiveBayes.load(docs.sparkSession, model_dir)
    counts = count_terms_per_row(docs, key).selectExpr(
        key, "term", "CAST(n AS double) AS weight"
    )
    evidence = model.evidence(docs.select(key), counts, key, [1.0])
    predictions = evidence.withColumn(
        "best", model.best(model.scores(F.col("likelihoods")[0]))
    )
    return predictions.selectExpr(
        key, "best.label AS predicted_label", "best.score AS log_score"
    )


def train_on_tfidf(docs: DataFrame, key: str, model_dir: str) -> dict:
    """Train on TF-IDF, save the model with its IDF, and return the selected hyperparameters.

    Smoothing and sharpness, which scales scores into calibrated probabilities, are chosen to
    minimise log loss on held-out documents. The saved model is trained on all documents.
    """
    params, _ = run_together(
        docs.sparkSession,
        lambda: _tune_hyperparameters(docs, key),
        lambda: _fit_tfidf(docs, key, class_sizes(docs), model_dir),
    )
    files.write_json(docs.sparkSession, files.join(model_dir, "settings.json"), params)
    return params


def predict_from_tfidf(docs: DataFrame, key: str, model_dir: str) -> DataFrame:
    """Replace ``tokens`` with ``predicted_label`` and its probability, ``confidence``."""
    params = files.read_json(docs.sparkSession, files.join(model_dir, "settings.json"))
    model, evidence = _compute_tfidf_evidence(
        docs, key, model_dir, [params["smoothing"]]
    )
    scores = model.scores(
        F.col("likelihoods")[0], _length_normalized_scale(params["sharpness"])
    )
    scored = evidence.withColumn("scores", with_pushdown_barrier(scores))
    return scored.withColumn("best", model.best(F.col("scores"))).select(
        *docs.drop("tokens").columns,
        F.col("best.label").alias("predicted_label"),
        F.exp(F.col("best.score") - _log_sum_exp("scores")).alias("confidence"),
    )


def _tune_hyperparameters(docs: DataFrame, key: str) -> dict:
    defaults = {"smoothing": SMOOTHING_GRID[0], "sharpness": SHARPNESS_GRID[0]}
    is_held_out = F.pmod(F.xxhash64(key), HOLD_OUT_ONE_IN) == 0
    train_df = docs.filter(~is_held_out)
    validation_df = docs.filter(is_held_out)
    if not (sizes := class_sizes(train_df)):
        return defaults
    model_dir = new_scratch_path(docs.sparkSession, "trial-model")
    _fit_tfidf(train_df, key, sizes, model_dir)
    model, evidence = _compute_tfidf_evidence(
        validation_df, key, model_dir, SMOOTHING_GRID
    )

    grid = typed_literal(
        [
            {"place": index, "smoothing": smoothing, "sharpness": sharpness}
            for (index, smoothing), sharpness in product(
                enumerate(SMOOTHING_GRID), SHARPNESS_GRID
            )
        ],
        "array<struct<place: int, smoothing: double, sharpness: double>>",
    )
    scores = model.scores(
        F.expr("likelihoods[place]"), _length_normalized_scale(F.col("sharpness"))
    )
    trials = (
        evidence.withColumn(
            "slot", F.array_position(model.labels(), F.col("label")) - 1
        )
        .filter("slot >= 0")
        .select("*", F.inline(grid))
        .withColumn("scores", with_pushdown_barrier(scores))
        .groupBy("smoothing", "sharpness")
        .agg(
            F.avg(_log_sum_exp("scores") - F.expr("scores[slot]")).alias("log_loss"),
            F.expr("avg(int(scores[slot] = array_max(scores))) AS accuracy"),
        )
    )
    best = trials.orderBy(
        F.round("log_loss", _SCORE_DECIMALS), "smoothing", "sharpness"
    ).first()
    return best.asDict() if best else defaults


def _fit_tfidf(
    docs: DataFrame, key: str, sizes: Mapping[str, int], model_dir: str
) -> None:
    idf_table = save_row_idf(docs, files.join(model_dir, "idf"))
    term_weights = tfidf(
        tf_log(count_terms_per_row(docs, key, "label")), idf_table, key
    )
    NaiveBayes.train(term_weights, sizes, model_dir)


def _compute_tfidf_evidence(
    docs: DataFrame, key: str, model_dir: str, smoothings: Sequence[float]
) -> tuple[NaiveBayes, DataFrame]:
    model = NaiveBayes.load(docs.sparkSession, model_dir)
    idf_table = Lookup.load(docs.sparkSession, files.join(model_dir, "idf"), "term")
    term_weights = tfidf(tf_log(count_terms_per_row(docs, key)), idf_table, key).select(
        key, "term", "weight"
    )
    return model, model.evidence(docs.drop("tokens"), term_weights, key, smoothings)


def _length_normalized_scale(sharpness: Column | float) -> Column:
    """Return the factor that rescales a vector to an L2 norm of ``sharpness``."""
    return F.coalesce(F.try_divide(F.lit(sharpness), F.sqrt("square")), F.lit(0.0))


def _log_sum_exp(scores: str) -> Column:
    def shifted_log_sum_exp(max_score: Column) -> Column:
        return max_score + F.log(
            F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_score))
        )

    return bind(F.array_max(scores), shifted_log_sum_exp)
