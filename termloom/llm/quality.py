"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Two fixed *base* rules reject very short and very repetitive texts. Every other rule has a few
candidate cutoffs, which are selected per stratum using labelled documents (Angelopoulos et al.,
"Learn then Test", 2021). Each cutoff gets an exact binomial upper bound on the fraction of good
documents it rejects. The Bonferroni correction makes all bounds hold simultaneously, so any set of
cutoffs is valid as long as their bounds sum to no more than the allowed rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.expressions import with_pushdown_barrier, typed_literal
from termloom.llm.binomial import clopper_pearson_upper_bound
from termloom.llm.columns import (
    fingerprint,
    null_safe_group_key,
    unnest_columns,
    to_valid_utf8,
    nest_columns,
)
from termloom.llm.quality_signals import compute_quality_signals
from termloom.plans.lookup import Lookup
from termloom.plans.sizing import fits_broadcast
from termloom.workspace.scratch import materialize


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text when the ratio of the ``part`` count to the ``whole`` count exceeds a cutoff.

    The candidate ``cutoffs`` must be chosen independently of the labelled documents.
    """

    name: str
    part: str
    whole: str
    cutoffs: Sequence[float]

    def ratio(self, counts: Column) -> Column:
        return counts[self.part] / F.greatest(counts[self.whole], F.lit(1))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", (0.02, 0.05, 0.1, 0.25, 1.0)),
    QualityRule("non_letters", "n_non_letters", "word_chars", (0.15, 0.2, 0.3, 0.5)),
    QualityRule("capitals", "n_capitals", "word_chars", (0.1, 0.2, 0.4, 0.6)),
    QualityRule("long_words", "word_chars", "n_words", (7.0, 8.0, 10.0, 15.0)),
    QualityRule("short_words", "n_words", "word_chars", (0.25, 0.33, 0.5)),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", (0.1, 0.2, 0.3, 0.5)),
    QualityRule("repeated_words", "n_repeat_words", "n_words", (0.2, 0.3, 0.4)),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and the statistical guarantee their cutoffs must satisfy.

    With probability ``confidence``, in all strata simultaneously, the cutoffs reject at most a
    fraction ``max_false_rejection`` of the good texts that pass the base rules. This assumes the
    labelled texts are a random sample of their stratum.
    """

    rules: Sequence[QualityRule] = RULES
    strata: Sequence[str] = ("lang",)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_words: int = 50
    max_repeated_percent: int = 50

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "the rate must lie between 0 and 1, the confidence between 0.5 and 1"
            )

    def fails_base(self, counts: Column) -> Column:
        repetition_limit = self.max_repeated_percent * counts["n_words"]
        is_short = counts["n_words"] < self.min_words
        return is_short | (100 * counts["n_repeat_words"] > repetition_limit)


def calibrate_cutoffs(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return calibrated cutoffs as ``(stratum, rule, cutoff, n_good, false_rejections, bound)``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad); other rows are ignored.
    All labelled documents are used. Duplicate texts are not independent samples, so they count
    once per stratum, as good if any of their labels is good. Null is treated as its own stratum.

    A rule is selected only if it rejects more bad than good texts among those that pass the
    higher-ranked rules. A stratum with too few labels to meet the guarantee gets no cutoffs.
    """
    candidates = [(rule, cutoff) for rule in policy.rules for cutoff in rule.cutoffs]
    rejection_flags = F.array(
        *(rule.ratio(F.col("counts")) > cutoff for rule, cutoff in candidates)
    )
    outcomes = (
        _labelled_holdout_counts(docs, labels, policy)
        .groupBy("stratum", "fingerprint", rejection_flags.alias("rejects"))
        .agg(F.max("is_good").alias("is_good"))
        .groupBy("stratum", "rejects")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )
    outcomes = materialize(outcomes, "outcomes")
    n_tests = max(outcomes.select("stratum").distinct().count(), 1) * len(candidates)
    candidate_records = [
        {"rule": rule.name, "cutoff": cutoff} for rule, cutoff in candidates
    ]
    feasible_cutoffs = _feasible_cutoffs(
        outcomes,
        candidate_records,
        policy.max_false_rejection,
        (1 - policy.confidence) / n_tests,
    )
    return _choose(feasible_cutoffs, outcomes, policy.max_false_rejection)


def assess_quality(
    docs: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add ``counts``, ``base_failed``, ``failed_rules`` and ``kept`` to every document.

    A null or empty text fails the base rules, and a ratio equal to its cutoff passes. Only the
    base rules apply in a stratum without cutoffs. Duplicate rows get the same result.
    """
    return unnest_columns(
        _apply_quality_rules(docs, cutoffs, policy),
        "counts",
        "base_failed",
        "failed_rules",
        "kept",
    )


def filter_by_quality(
    docs: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with their columns unchanged."""
    return unnest_columns(_apply_quality_rules(docs, cutoffs, policy).filter("kept"))


def _apply_quality_rules(
    docs: DataFrame, cutoffs: DataFrame, policy: QualityPolicy
) -> DataFrame:
    limits = F.sort_array(F.collect_list(F.struct("rule", "cutoff"))).alias("limits")
    limits_lookup = Lookup.save(cutoffs.groupBy("stratum").agg(limits), "stratum")
    df = nest_columns(
        docs, stratum=null_safe_group_key(*policy.strata), doc_id=F.col("doc_id")
    )
    df = limits_lookup.attach(df, "limits", spread_by=["doc_id"], how="left")
    df = _with_signal_counts(df.withColumn("text", to_valid_utf8("row.text")))

    counts = F.col("counts")
    rule_names = F.lit([rule.name for rule in policy.rules])
    ratios = F.map_from_arrays(
        rule_names, F.array(*(rule.ratio(counts) for rule in policy.rules))
    )
    exceeded_limits = F.filter(
        "limits", lambda limit: ratios[limit["rule"]] > limit["cutoff"]
    )
    failed_rules = F.coalesce(exceeded_limits["rule"], F.array())
    df = df.withColumns(
        {"base_failed": policy.fails_base(counts), "failed_rules": failed_rules}
    )
    return df.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def _with_signal_counts(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "counts", with_pushdown_barrier(compute_quality_signals(F.col("text")))
    ).drop("text")


def _labelled_holdout_counts(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Return signal counts for labelled documents passing the base rules. No text is shuffled."""
    doc_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("is_good")
    )
    doc_labels = materialize(doc_labels, "labels")
    texts = docs.select(
        "doc_id",
        null_safe_group_key(*policy.strata).alias("stratum"),
        fingerprint(to_valid_utf8()).alias("fingerprint"),
        to_valid_utf8().alias("text"),
    )
    if fits_broadcast(doc_labels):
        labelled_df = _with_signal_counts(texts.join(F.broadcast(doc_labels), "doc_id"))
    else:
        labelled_df = _with_signal_counts(texts).join(doc_labels, "doc_id")
    return labelled_df.filter(~policy.fails_base(F.col("counts")))


def _feasible_cutoffs(
    outcomes: DataFrame, candidates: list[dict], rate: float, alpha: float
) -> DataFrame:
    """Return each stratum's cutoffs that have a positive gain and a bound of at most ``rate``."""
    exploded_df = outcomes.select(
        "*", F.posexplode("rejects").alias("option", "is_rejected")
    )
    rejected = F.col("is_rejected").cast("int")
    candidate_stats = exploded_df.groupBy("stratum", "option").agg(
        F.sum("good").alias("n_good"),
        F.sum(rejected * F.col("good")).alias("false_rejections"),
        F.sum(rejected * (F.col("bad") - F.col("good"))).alias("gain"),
    )
    candidate = typed_literal(candidates, "array<struct<rule:string,cutoff:double>>")[
        F.col("option")
    ]
    bound = clopper_pearson_upper_bound(
        F.col("false_rejections"), F.col("n_good"), alpha
    )
    return (
        candidate_stats.filter("gain > 0")
        .withColumns({"rule": candidate["rule"], "cutoff": candidate["cutoff"]})
        .withColumn("bound", with_pushdown_barrier(bound))
        .filter(F.col("bound") <= rate)
    )


def _choose(feasible_cutoffs: DataFrame, outcomes: DataFrame, rate: float) -> DataFrame:
    """Pick each rule's best cutoff, then select rules by gain while their bounds fit ``rate``."""
    output_columns = ["rule", "cutoff", "n_good", "false_rejections", "bound"]
    sort_key = F.struct(-F.col("gain"), "bound", "rule", -F.col("cutoff")).alias(
        "merit"
    )
    ranked_rules = (
        feasible_cutoffs.groupBy("stratum", "rule")
        .agg(F.min(F.struct(sort_key, "option", *output_columns)).alias("choice"))
        .groupBy("stratum")
        .agg(F.sort_array(F.collect_list("choice")).alias("choices"))
    )
    first_rejecting_rule = F.get(
        F.filter("choices", lambda choice: F.col("rejects")[choice["option"]]), 0
    )
    positive_gain_rules = (
        outcomes.join(ranked_rules, "stratum")
        .withColumn("choice", first_rejecting_rule)
        .groupBy("stratum", "choice")
        .agg(F.sum(F.col("bad") - F.col("good")).alias("gain"))
        .filter("choice IS NOT NULL AND gain > 0")
    )
    cumulative_bound = F.sum("choice.bound").over(
        Window.partitionBy("stratum").orderBy("choice")
    )
    selected_rules = positive_gain_rules.withColumn("spent", cumulative_bound).filter(
        F.col("spent") <= rate
    )
    return selected_rules.select(
        "stratum", *(f"choice.{name}" for name in output_columns)
    )
