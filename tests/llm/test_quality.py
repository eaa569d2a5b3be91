import math
import random
import re
from collections import Counter

import pytest

from termloom.llm import quality
from termloom.llm.binomial import clopper_pearson_upper_bound
from termloom.workspace.scratch import materialize
from termloom.workspace.tables import create_local_df
from tests.helpers import get_executed_plan
from tests.llm.samples import documents, prose, split_words

LABELS_SCHEMA = "doc_id bigint, quality int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "a",
    "a a a",
    "a a a a",
    "x y\nx y\n\n \nx y\r\nx y",
]
EDGE_CASE_TEXTS += [
    " ".join(random.Random(n).choices("abcde", k=20 * n)) for n in range(1, 9)
]
EDGE_CASE_TEXTS += ["😀 a\u00a0b #|<"]
EDGE_CASE_TEXTS += [
    prose(0, 49),
    prose(0, 50),
    prose(1, 60_000) + " " + prose(1, 20_000),
]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def at_most(events, trials, rate):
    def log_pmf(k):
        log_coefficient = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        return log_coefficient + k * math.log(rate) + (trials - k) * math.log1p(-rate)

    return sum(math.exp(log_pmf(k)) for k in range(events + 1))


def tabular(seed):
    """Generate synthetic text, deliberately corrupted with a symbol after half of its words."""
    return prose(seed, 60).replace(" ", "| ", 30)


# (language, text generator, label, document count). Symbols are normal in good "code" documents.
GROUPS = [
    ("en", "prose", 1, 300),
    ("en", "tabular", 1, 1),
    ("en", "tabular", 0, 30),
    (None, "prose", 1, 200),
    (None, "tabular", 0, 5),
    ("code", "prose", 1, 280),
    ("code", "tabular", 1, 20),
    ("code", "tabular", 0, 60),
    ("rare", "prose", 1, 20),
    ("rare", "tabular", 0, 20),
    ("copied", "same", 1, 300),
    ("copied", "tabular", 0, 20),
    ("en", "tabular", None, 10),
]
TEXT_GENERATORS = {
    "prose": lambda seed: prose(seed, 60),
    "tabular": tabular,
    "same": lambda _: prose(0, 60),
}
DOC_SPECS = [group[:3] for group in GROUPS for _ in range(group[3])]


def labelled(spark):
    docs_df = documents(
        spark,
        [
            (n, TEXT_GENERATORS[kind](n), lang)
            for n, (lang, kind, _) in enumerate(DOC_SPECS)
        ],
    )
    labels = [(n, label) for n, (_, _, label) in enumerate(DOC_SPECS)] + [
        (None, 0),
        (0, 0),
        (0, 1),
    ]
    return docs_df, create_local_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def cutoffs(spark):
    return materialize(quality.calibrate_cutoffs(*labelled(spark)), "cutoffs")


def test_counts_and_base_rules_match_python_reference(spark, cutoffs):
    rows = [(None, text, "other") for text in EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:5]]
    assessed_df = quality.assess_quality(documents(spark, rows), cutoffs)
    actual = assessed_df.collect()
    assert len(actual) == len(rows) and "Python" not in get_executed_plan(assessed_df)
    for row in actual:
        n_words, *_, n_repeated = expected = reference_counts(row.text)
        fields = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
        assert tuple(row.counts[field] for field in fields) == expected
        assert (
            row.base_failed
            == (n_words < 50 or 2 * n_repeated > n_words)
            == (not row.kept)
        )


def test_binomial_cdf_at_upper_bound_equals_alpha(spark):
    cases = [(0, 1), (0, 300), (1, 2), (3, 19), (20, 41), (150, 1000), (4000, 200_000)]
    df = create_local_df(spark, [*cases, (5, 5), (0, 0)], "k bigint, n bigint")
    for events, trials, bound in df.select(
        "*", clopper_pearson_upper_bound(df.k, df.n, 0.001)
    ).collect():
        if events == trials:
            assert bound == 1
        else:
            assert at_most(events, trials, bound) == pytest.approx(0.001, rel=1e-5)


def test_selects_cutoffs_only_where_bonferroni_corrected_bound_allows(cutoffs):
    cutoff_by_stratum = {row.stratum: row for row in cutoffs.collect()}
    assert {stratum: row[1:5] for stratum, row in cutoff_by_stratum.items()} == {
        '{"lang":"en"}': ("symbols", 0.25, 301, 1),
        "{}": ("symbols", 0.25, 200, 0),
    }
    n_hypotheses = 5 * sum(len(rule.cutoffs) for rule in quality.RULES)
    for row in cutoff_by_stratum.values():
        assert row.bound <= 0.05
        assert at_most(row.false_rejections, row.n_good, row.bound) == pytest.approx(
            0.05 / n_hypotheses
        )


def test_cutoffs_apply_per_stratum_without_broadcast_joins(no_broadcast_spark):
    docs_df, labels_df = labelled(no_broadcast_spark)
    filtered_df = quality.filter_by_quality(
        docs_df, quality.calibrate_cutoffs(docs_df, labels_df)
    )
    assert filtered_df.columns == docs_df.columns
    rejected_ids = [
        n
        for n, spec in enumerate(DOC_SPECS)
        if spec[0] in ("en", None) and "tabular" in spec
    ]
    assert (
        sorted({*range(len(DOC_SPECS))} - {row.doc_id for row in filtered_df.collect()})
        == rejected_ids
    )


def test_selected_rules_share_false_rejection_budget(spark):
    texts = [prose(n, 60) for n in range(200)] + [tabular(n) for n in range(9)]
    texts += [prose(n, 60).upper() for n in range(5)]
    docs_df = documents(spark, list(enumerate(texts)))
    labels_df = create_local_df(
        spark, [(n, int(n < 200)) for n in range(len(texts))], LABELS_SCHEMA
    )
    for rate, expected_rules in [(0.05, {"symbols"}), (0.1, {"symbols", "capitals"})]:
        cutoffs_df = quality.calibrate_cutoffs(
            docs_df, labels_df, quality.QualityPolicy(max_false_rejection=rate)
        )
        assert {row.rule for row in cutoffs_df.collect()} == expected_rules


def test_ratio_equal_to_cutoff_passes(spark):
    docs_df = documents(spark, [(1, tabular(1))])
    schema = "stratum string, rule string, cutoff double"
    (rule,) = [rule for rule in quality.RULES if rule.name == "symbols"]
    assessed_df = quality.assess_quality(docs_df, create_local_df(spark, [], schema))
    (ratio,) = assessed_df.select(rule.ratio(assessed_df.counts)).first()
    for cutoff, expected_count in [(ratio, 1), (math.nextafter(ratio, 0), 0)]:
        cutoffs_df = create_local_df(
            spark, [('{"lang":"en"}', "symbols", cutoff)], schema
        )
        assert quality.filter_by_quality(docs_df, cutoffs_df).count() == expected_count


def test_empty_inputs_return_no_rows(spark):
    docs_df = documents(spark, [])
    labels_df = create_local_df(spark, [], LABELS_SCHEMA)
    assert quality.filter_by_quality(
        docs_df, quality.calibrate_cutoffs(docs_df, labels_df)
    ).isEmpty()
