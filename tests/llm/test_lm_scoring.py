import math
import random
from collections import Counter

import numpy as np
import pytest

from termloom.llm import lm_scoring, recipe, unigram
from termloom.llm.attention import AttentionNetwork
from termloom.llm.token_classes import classify_tokens
from termloom.plans.sizing import BROADCAST_CONFIG_KEY
from termloom.workspace.scratch import materialize
from tests.helpers import new_session
from tests.llm.samples import documents, load_tokenizer, prose

SMALL_NETWORK = AttentionNetwork(
    symbols=9, classes=4, window=6, width=5, hidden=7, layers=2
)
ANIMALS = "cat dog fox owl bee ant".split()


def reference_baseline(training_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        log_prob = sum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts
        )
        return (
            len(token_counts),
            sum(n > 0 for n in token_counts),
            total,
            pytest.approx(log_prob, rel=1e-9),
        )

    return score


def reference_log10_prob(model, context, token):
    """Compute a token's log10 probability given its context, one position at a time."""
    weights = model.network.unpack(model.parameters)
    residual_stream = weights["symbols"][model.tokens.symbols[context]]
    for layer in range(model.network.layers):
        attention_input = np.tanh(residual_stream)
        for position, hidden_state in enumerate(residual_stream):
            prefix = attention_input[: position + 1]
            query = np.tanh(attention_input[position] @ weights["query_key"][layer])
            attention_weights = 2 ** (
                8 * (prefix * query).mean(axis=1) - np.arange(position, -1, -1) / 2
            )
            hidden_state = (
                hidden_state
                + attention_weights
                @ prefix
                / attention_weights.sum()
                @ weights["value_output"][layer]
            )
            activations = np.maximum(hidden_state @ weights["expand"][layer], 0)
            residual_stream[position] = (
                hidden_state + activations @ weights["contract"][layer]
            )
    final_state = residual_stream[-1] / math.sqrt(
        (residual_stream[-1] ** 2).mean() + 1e-6
    )
    exp_logits = 2 ** (final_state @ weights["classes"] + weights["bias"])
    class_prob = exp_logits[model.tokens.classes[token]] / exp_logits.sum()
    return math.log10(class_prob * 2 ** model.tokens.log_shares[token])


@pytest.fixture
def random_model():
    rng = np.random.default_rng(0)
    token_classes, class_priors = classify_tokens(
        rng.poisson(0.4, (20, 3)), SMALL_NETWORK.symbols, SMALL_NETWORK.classes
    )
    parameters = rng.normal(0, 0.4, len(SMALL_NETWORK.initial(class_priors, 0)))
    return lm_scoring.LanguageModel(
        SMALL_NETWORK, parameters, token_classes, np.dtype("<u2"), end_id=0
    )


def make_copy_task_sentences(seed, repeats=True):
    """Generate sentences whose last animal repeats the first, which takes attention to predict."""
    rng = random.Random(seed)
    pairs = [rng.choices(ANIMALS, k=2) for _ in range(250)]
    return " ".join(
        f"the {first} saw a {first if repeats else other} ." for first, other in pairs
    )


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_overlapping_windows_score_each_token_once(random_model, overlap):
    rng = np.random.default_rng(1)
    stride = SMALL_NETWORK.window - overlap
    sequences = [[*rng.integers(1, 20, length), 0] for length in [*range(16), 700]]

    def reference_score(ids):
        starts = [
            max(position - overlap, 0) // stride * stride
            for position in range(len(ids))
        ]
        contexts = [
            [0, *ids][start : position + 1] for position, start in enumerate(starts)
        ]
        return sum(
            reference_log10_prob(random_model, *pair) for pair in zip(contexts, ids)
        )

    offsets = np.cumsum([0, *map(len, sequences)])
    actual = lm_scoring.score_ids(
        random_model, np.concatenate(sequences), offsets, overlap
    )
    assert actual == pytest.approx([reference_score(ids) for ids in sequences])


def test_token_probabilities_sum_to_one(random_model):
    tokens_with_eos = np.ravel([(token, 0) for token in range(20)])
    log_probs = lm_scoring.score_ids(random_model, tokens_with_eos, np.arange(41), 0)
    assert (10 ** log_probs[::2]).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(random_model):
    rng = np.random.default_rng(2)
    parameters = random_model.parameters
    symbols, targets, loss_mask = (
        rng.integers(upper_bound, size=(3, 6)) for upper_bound in (9, 4, 2)
    )

    def loss(perturbed_parameters):
        log_probs = SMALL_NETWORK.log2_probabilities(
            SMALL_NETWORK.unpack(perturbed_parameters), symbols, targets
        )
        return -log_probs[loss_mask > 0].mean()

    gradient = np.ones_like(parameters)
    SMALL_NETWORK.backpropagate(
        SMALL_NETWORK.unpack(parameters),
        SMALL_NETWORK.unpack(gradient),
        symbols,
        targets,
        loss_mask,
    )
    steps = 1e-6 * np.eye(len(parameters))
    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_training_uses_every_token_and_learns_copy_task(spark):
    vocabulary = recipe.load_scoring_vocabulary(spark)
    corpus_df = documents(
        spark, [(n, make_copy_task_sentences(n)) for n in range(4000)]
    )
    model = lm_scoring.train(
        materialize(lm_scoring.encode(corpus_df, vocabulary), "ids"), vocabulary
    )
    assert model.trained_tokens == 4000 * (250 * 6 + 1)

    texts = [
        make_copy_task_sentences(-1),
        make_copy_task_sentences(-1, repeats=False),
        None,
        "",
        prose(0, 30_000),
        "<|endoftext|>",
    ]
    encoded_df = lm_scoring.encode(
        documents(spark, [(None, text) for text in texts]), vocabulary
    )
    rows_by_text = {
        row.text: row for row in lm_scoring.score(encoded_df, model).collect()
    }
    optimal_log_prob = -250 * math.log10(len(ANIMALS))
    assert (
        rows_by_text[texts[1]].score
        < 2 * optimal_log_prob
        < 1.3 * optimal_log_prob
        < rows_by_text[texts[0]].score
    )
    assert (
        rows_by_text[None].score == pytest.approx(rows_by_text[""].score)
        and rows_by_text[None].n_subwords == 1
    )
    subwords = load_tokenizer("word_bpe_49k.json").encode(
        texts[4], add_special_tokens=False
    )
    assert rows_by_text[texts[4]].n_subwords == len(subwords) + 1
    assert all(
        -math.inf < row.score < 0 and row.draw == "extra"
        for row in rows_by_text.values()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 2**27])
def test_unigram_baseline_is_independent_of_broadcast_limit(spark, broadcast_bytes):
    session = new_session(spark, {BROADCAST_CONFIG_KEY: str(broadcast_bytes)})
    training_texts = [
        make_copy_task_sentences(0),
        prose(0, 500),
        prose(0, 50),
        None,
        "É é\x0bThe cat\x1c x\x85y",
    ] * 2
    texts = [*training_texts, "", " \t", "THE É unseen", prose(0, 40_000)]
    model = unigram.train(documents(session, [(1, text) for text in training_texts]))
    scored_df = unigram.score(documents(session, list(enumerate(texts))), model)
    columns = "n_tokens", "n_known", "train_tokens", "base_score"
    expected = list(map(reference_baseline(training_texts), texts))
    assert scored_df.orderBy("doc_id").select(*columns).collect() == expected


def test_empty_training_set_gives_uniform_token_probabilities(spark):
    vocabulary = recipe.load_scoring_vocabulary(spark)
    empty_df = lm_scoring.encode(documents(spark, []), vocabulary)
    single_doc_df = lm_scoring.encode(documents(spark, [(1, "a")]), vocabulary)
    model = lm_scoring.train(empty_df, vocabulary)
    baseline = unigram.train(empty_df)
    row = unigram.score(lm_scoring.score(single_doc_df, model), baseline).first()
    assert (row.score, row.base_score, row.n_known) == pytest.approx(
        (-2 * math.log10(49408), 0, 0)
    )
    assert unigram.score(lm_scoring.score(empty_df, model), baseline).isEmpty()
