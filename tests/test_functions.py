"""Unit tests for the column expressions."""

import random
from collections import Counter

from pyspark.sql import functions as F

from termloom.functions import keys, numbers, text, vectors
from termloom.functions.stemming import (
    STEP_2_SUFFIXES,
    STEP_3_SUFFIXES,
    STEP_4_SUFFIXES,
    stem_words,
)
from termloom.workspace.tables import create_local_df
from tests import plain_porter


def assert_function_outputs(spark, function, expected, value_type="string"):
    """Assert that ``function`` maps each input in ``expected`` to its paired output."""
    pairs = list(expected.items() if isinstance(expected, dict) else expected)
    input_df = create_local_df(
        spark, [(value,) for value, _ in pairs], f"value {value_type}"
    )
    assert input_df.select("value", function(F.col("value"))).collect() == pairs


def test_normalize_removes_only_ascii_punctuation(spark):
    expected = {
        "Well-known: £1.07BN, CAFÉ!": "wellknown £107bn café",
        "a_b “c” ΟΔΟΣ": "ab “c” οδος",
    }
    assert_function_outputs(spark, text.normalize, expected)


def test_words_splits_only_on_ascii_whitespace(spark):
    expected = {
        " A  a\tb,\n": ["A", "a", "b,"],
        "a\x0bb\x0cc\rd": ["a", "b", "c", "d"],
        "a\xa0b\x85c": ["a\xa0b\x85c"],
        "": [],
        None: [],
    }
    assert_function_outputs(spark, text.words, expected)


def test_boundary_words_separates_punctuation_and_whitespace_from_words(spark):
    accent = "\N{COMBINING ACUTE ACCENT}"
    expected = {
        "It's 3.5": ["It", "'", "s", "3", ".", "5"],
        "café über a_b": ["café", "über", "a_b"],
        '  "a , - b. \r\n \t\nc': ['  "', "a", ", -", "b", ". ", " \t", "c"],
        f"e{accent}x _{accent}x": [f"e{accent}x", "_", accent, "x"],
        "x" * 50_000: ["x" * 50_000],
        None: [],
    }
    assert_function_outputs(spark, text.boundary_words, expected)


def test_tally_counts_tokens_in_short_and_long_documents(spark):
    rng = random.Random(1)
    documents = [
        [],
        ["a"],
        ["b", "a", "b"],
        [str(rng.randrange(9000)) for _ in range(40_000)],
    ]
    expected = [(tokens, sorted(Counter(tokens).items())) for tokens in documents]
    assert_function_outputs(spark, text.tally, expected, "array<string>")


def test_stem_words_matches_known_examples(spark):
    examples = """
        caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster
        bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop
        falling:fall hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky
        relational:relat rational:ration generalizations:gener oscillators:oscil adoption:adopt
        controlling:control roll:roll rate:rate cease:ceas is:is as:as ay:ay ays:ai analogy:analogi
    """
    assert_function_outputs(
        spark, stem_words, dict(pair.split(":") for pair in examples.split())
    )


def test_stem_words_matches_reference_stemmer_on_random_texts(spark):
    rng = random.Random(2)
    suffixes = [
        *STEP_2_SUFFIXES,
        *STEP_3_SUFFIXES,
        *STEP_4_SUFFIXES,
        *"s sses ies ed eed ing y e ll at bl iz".split(),
    ]

    def make_random_word():
        prefix = rng.choices("aeiouyybcdlstwxzé7😀", k=rng.randint(1, 6))
        return "".join(prefix + rng.choices(suffixes, k=rng.randint(0, 3)))

    texts = [
        suffixes,
        *([make_random_word() for _ in range(n % 40)] for n in range(2000)),
    ]
    expected = [(" ".join(t), " ".join(map(plain_porter.stem, t))) for t in texts]
    assert_function_outputs(spark, stem_words, expected)


def test_document_keys_and_classes(spark):
    key_by_path = {
        "a/Sport/001.txt": "sport.001",
        "a.b/x.txt.txt.bak": "a.b.x.bak",
        "X.TXT": ".X.TXT",
    }
    assert_function_outputs(spark, keys.doc_key, key_by_path)
    assert_function_outputs(
        spark, keys.doc_class, {"a.b.c": "a", "nodot": "nodot", ".x": ""}
    )


def test_parse_number_accepts_only_decimals_with_magnitude_below_2_pow_31(spark):
    valid = {
        "4": 4,
        " 4.0\t": 4,
        "5.0E-4": 0.0005,
        "-.5": -0.5,
        "+3.": 3,
        "2147483647": 2**31 - 1,
    }
    invalid = [
        "",
        ".",
        "e3",
        "NaN",
        "Infinity",
        "2,5",
        "1d",
        "0x1p3",
        "-2147483648",
        "1e999",
        None,
    ]
    assert_function_outputs(
        spark, numbers.parse_number, {**valid, **dict.fromkeys(invalid)}
    )


def test_dense_vectors_round_trip_through_sparse_format(spark):
    dense = [[0.0, 0.0, 0.0], [1.5, 0.0, 0.0], [0.0, 0.0, -2.0], [1.0, 2.0, 3.0]]

    def round_trip(weights):
        return vectors.to_dense(F.reverse(vectors.to_sparse(weights)), 3)

    assert_function_outputs(spark, round_trip, zip(dense, dense), "array<double>")
