import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from termloom.llm import language_id, language_model
from termloom.llm.language_families import get_language_family
from termloom.llm.language_model import (
    LanguageIdModel,
    OneVsRestClassifier,
    OneVsOneClassifier,
    fit_svm,
    extract_ngram_features,
)
from termloom.workspace.tables import create_local_df
from tests.llm.samples import documents

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "en er et sk og hv øj",
    "sv": "en er et sk ch tt äj",
    "de": "en er et sk ung ie ß",
    "es": "la de os ar ción ñ",
    "pt": "la de os ar ção nh",
    "xx": "漢 字 語 文",
}


def make_language_text(language, seed, num_words=40):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(num_words)
    )


def reference_features(text, bits):
    padded = f" {text.lower()} "
    counts = np.zeros(2**bits)
    for ngram_size in range(1, 5):
        for start in range(len(padded) - ngram_size + 1):
            hash_value = 0
            for character in padded[start : start + ngram_size]:
                hash_value = (
                    ((hash_value >> 15 ^ hash_value) + ord(character))
                    * 0x9E3779B1
                    % 2**32
                )
            counts[hash_value >> (32 - bits)] += 1
    return np.sqrt(counts / counts.sum())


def reference_prediction(model, text):
    features = reference_features(text, model.bits)
    family_margins = dict(
        zip(model.families.classes, features @ model.families.weights)
    )
    family, runner_up = sorted(family_margins, key=lambda name: -family_margins[name])[
        :2
    ]
    languages = model.within[family].classes
    weights = model.within[family].weights
    pairwise_margins = {language: [] for language in languages}
    for (a, b), margin in zip(combinations(languages, 2), features @ weights):
        pairwise_margins[a].append(margin)
        pairwise_margins[b].append(-margin)
    votes = Counter(
        language
        for language in pairwise_margins
        for margin in pairwise_margins[language]
        if margin > 0
    )
    winner = max(
        languages,
        key=lambda language: (votes[language], sum(pairwise_margins[language])),
    )
    min_margins = (family_margins[family] - family_margins[runner_up]) / 2, min(
        pairwise_margins[winner], default=math.inf
    )
    score = math.prod(1 / (1 + math.exp(-4 * margin)) for margin in min_margins)
    return family, winner, pytest.approx(score, abs=1e-5)


TRAINING_ROWS = [
    (n, make_language_text(lang, n), lang) for lang in SYLLABLES for n in range(30)
]
TRAINING_ROWS += [(n, make_language_text("da", n), "da") for n in range(30, 400)]
TRAINING_ROWS += [
    (None, None, "de"),
    (1, "123", "digits"),
    (2, make_language_text("es", 0), None),
    TRAINING_ROWS[0],
]


@pytest.fixture(scope="module")
def model(spark):
    return language_id.train(documents(spark, TRAINING_ROWS), sample_size=60)


def test_trains_one_svm_per_family_and_per_language_pair_within_family(model):
    assert model.families.classes == ["germanic", "romance", "xx"]
    svm_counts = {
        family: classifier.weights.shape[1]
        for family, classifier in model.within.items()
    }
    assert svm_counts == {"germanic": 3, "romance": 1, "xx": 0}


def test_predicts_family_and_language_of_held_out_texts(spark, model):
    rows = [
        (None, make_language_text(lang, -n), "xx", lang)
        for lang in SYLLABLES
        for n in range(1, 50)
    ]
    rows += [
        (
            1,
            make_language_text("es", 0, 5000)
            + " "
            + make_language_text("sv", 0, 100_000),
            None,
            "sv",
        )
    ]
    rows += [(2, text, None, "und") for text in (None, "", "12 + 😀")]
    predictions = language_id.identify_language(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    assert {row.text: row.lang_pred for row in predictions} == {
        row[1]: row[3] for row in rows
    }
    for row in predictions:
        assert row.family == language_id.FAMILY_BY_CODE.get(
            row.lang_pred, row.lang_pred
        )
        assert row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1


def test_model_is_independent_of_row_order_and_broadcasting(no_broadcast_spark, model):
    retrained_model = language_id.train(
        documents(no_broadcast_spark, TRAINING_ROWS[::-1]), sample_size=60
    )
    assert (retrained_model.families.weights == model.families.weights).all()


def test_sample_candidates_include_smallest_draws_per_language_and_few_extras(spark):
    rng = random.Random(0)
    draws = {
        "da": sorted(rng.getrandbits(64) - 2**63 for _ in range(20_000)),
        "sv": [-(2**63), -1, 0, 2**63 - 1],
    }
    rows = [(lang, draw) for lang in draws for draw in draws[lang]]
    candidates_df = language_id._select_sample_candidates(
        create_local_df(spark, rows, "lang string, draw bigint"), 100
    )
    candidates = candidates_df.orderBy("draw").collect()
    common_lang_draws, rare_lang_draws = (
        [row.draw for row in candidates if row.lang == lang] for lang in draws
    )
    assert 100 <= len(common_lang_draws) < 250
    assert common_lang_draws == draws["da"][: len(common_lang_draws)]
    assert rare_lang_draws == draws["sv"]


@pytest.mark.parametrize("rows, answer", [([], "und"), ([(1, "only one", "fr")], "fr")])
def test_zero_or_one_training_language_needs_no_svm(spark, rows, answer):
    model = language_id.train(documents(spark, rows))
    assert (
        language_id.identify_language(documents(spark, [(1, "text")]), model)
        .first()
        .lang_pred
        == answer
    )
    assert language_id.identify_language(documents(spark, []), model).isEmpty()


def test_svm_finds_maximum_margin():
    points = [(0.8, 0.6), (1.0, 0.0), (0.6, 0.8), (0.0, 1.0)]
    examples = [(np.arange(2), np.array(point)) for point in points]
    weights = fit_svm(
        examples, [1, 1, -1, -1], 1, cost=100, tolerance=1e-6, max_passes=2000
    )
    assert weights == pytest.approx([5, -5], abs=1e-3)


def test_features_count_ngrams_across_chunk_boundaries(monkeypatch):
    texts = [make_language_text("de", 0), "", "İ😀\0", "a", make_language_text("xx", 0)]
    for chunk_size in (7, 2**17):
        monkeypatch.setattr(language_model, "_CHARACTERS_AT_ONCE", chunk_size)
        assert extract_ngram_features(texts, 9).times(np.eye(2**9)) == pytest.approx(
            np.array([reference_features(text, 9) for text in texts])
        )


def test_batch_predictions_match_per_text_reference_voting(model):
    texts = [
        f"{make_language_text(a, 0, 2)} {make_language_text(b, 1, 2)}"
        for a in SYLLABLES
        for b in SYLLABLES
    ]
    assert list(zip(*model.predict(texts))) == [
        reference_prediction(model, text) for text in texts
    ]


@pytest.mark.parametrize(
    "margins, winner", [([0] * 3, "a"), ([1, -1, 1], "a"), ([1, -1, 3], "b")]
)
def test_vote_ties_are_broken_by_total_margin_then_class_order(margins, winner):
    classifier = OneVsOneClassifier(
        ["a", "b", "c"], np.tile(np.float32(margins), (2, 1))
    )
    model = LanguageIdModel(
        1,
        OneVsRestClassifier(["x", "y"], np.ones((2, 2))),
        {"x": classifier, "y": classifier},
    )
    assert list(zip(*model.predict(["text"]))) == [reference_prediction(model, "text")]
    assert reference_prediction(model, "text")[:2] == ("x", winner)


@pytest.mark.parametrize("label", ["de", "deu", "ger", "DE-ch", "eng_Latn"])
def test_language_code_variants_resolve_to_family(label):
    assert get_language_family(label) == "germanic"


def test_learns_one_hundred_unrelated_languages(spark):
    def make_text(language, seed):
        letters = random.Random(language).sample("abcdefghijklmnopqrstuvwxyzäöü", 7)
        return "".join(random.Random(seed).choices([*letters, " "], k=150))

    rows = [
        (n, make_text(language, n), f"q{language:02d}")
        for language in range(100)
        for n in range(3)
    ]
    model = language_id.train(documents(spark, rows))
    assert model.bits == 15 and model.families.weights.shape[1] == 100
    _, predicted, _ = model.predict([make_text(language, 9) for language in range(100)])
    assert list(predicted) == [f"q{language:02d}" for language in range(100)]


def test_reduces_feature_count_to_fit_model_size_limit(spark):
    small_model = language_id.train(
        documents(spark, TRAINING_ROWS[:180]), max_model_bytes=7 * 4 * 2**10
    )
    assert small_model.bits == 10
    assert list(
        small_model.predict([make_language_text(lang, -1) for lang in SYLLABLES])[1]
    ) == list(SYLLABLES)
