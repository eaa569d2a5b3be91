import math
import random
import re

import pytest

from termloom.llm.personal_data import DisclosurePolicy, redact_personal_data
from tests.llm.samples import documents, listed, prose, apply_replacements
from tests.llm.test_near_duplicates import reference_duplicate_clusters

# All addresses and numbers in this module are synthetic test data.
FRAGMENTS = (
    "a@b.c _d@e.f @ . - + ( ) x 1 25 256 007 1.2.3.4 4111111111111111 +1 555".split()
)
FRAGMENTS += [" ", "4111 1111 1111 1111", "+49 (30) 1234-5678", "\n", "😀", "\ufeff"]


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = [
        digit * (1 + position % 2) for position, digit in enumerate(digits(match)[::-1])
    ]
    return (
        12 <= len(luhn_terms) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PLAIN.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detected_spans_match_regex_reference(spark):
    texts = ["".join(random.Random(n).choices(FRAGMENTS, k=n % 25)) for n in range(600)]
    texts += [None, " ".join(f"u{n}@host.example" for n in range(5000))]
    rows = [(n % 500 or None, text) for n, text in enumerate(texts)]
    actual = redact_personal_data(
        documents(spark, rows), DisclosurePolicy(min_texts=1000)
    ).collect()
    assert len(actual) == len(rows)
    assert {span.kind for row in actual for span in row.spans} == set(PLAIN)
    for row in actual:
        expected = plain_spans(row.text)
        assert listed(row.spans) == expected
        replacements = [
            (start, end, f"[{kind.upper()}]") for kind, start, end in expected
        ]
        assert row.sanitised == apply_replacements(row.text, replacements)


@pytest.mark.parametrize("session", ["spark", "no_broadcast_spark"])
def test_quasi_identifiers_are_generalised_or_removed(request, session):
    background = [f"ask the quiet one at {prose(n, 20)} or qui{n}" for n in range(200)]
    filler = " ".join(["the"] * 60)
    long_runs = f"{'a' * 200_000} {'7' * 200_000} @ {'1 ' * 100_000}"
    expected = {
        "ask Quibblewick at jo@mail.example or Zyxxon": "ask qui* at [EMAIL] or [REMOVED]",
        f"the zyxxon one JO@mail.example quibblewick {filler} quibblewick": (
            f"the [REMOVED] one [EMAIL] qui* {filler} qui*"
        ),
        "ask Onceler at 10.0.0.1": "ask Onceler at [IP]",
        "the quibblewick alone": "the quibblewick alone",
        f"{long_runs}x@y.zz": f"{long_runs}[EMAIL]",
    }
    rows = list(enumerate([*expected, "ask Onceler at 10.0.0.1", *background]))
    actual = redact_personal_data(
        documents(request.getfixturevalue(session), rows)
    ).collect()
    assert {row.text: row.sanitised for row in actual} == expected | dict(
        zip(background, background)
    )


def test_name_is_redacted_regardless_of_distance_from_entity(spark):
    filler = " ".join(["the"] * 20_000)
    expected = {
        f"Zyxxon {filler} jo@mail.example": f"[REMOVED] {filler} [EMAIL]",
        f"jo@mail.example {filler} {filler} Zyxxon": f"[EMAIL] {filler} {filler} [REMOVED]",
        "Vrumble 10.0.0.1": "[REMOVED] [IP]",
        "10.0.0.1 Vrumble": "[IP] [REMOVED]",
        f"Vrumble {filler} 10.0.0.1": f"[REMOVED] {filler} [IP]",
    }
    rows = list(enumerate([*expected, *(f"the page{n}" for n in range(200))]))
    actual = redact_personal_data(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert [
        row.doc_id
        for row in actual
        if row.sanitised != expected.get(row.text, row.text)
    ] == []


def reference_sanitise(texts):
    """Sanitise each text by checking every word against every email in it, without pruning."""

    def get_forms(term):
        return [term, f"{term[:3]}*"] if len(term) > 3 else [term]

    postings = {}
    cluster_ids = reference_duplicate_clusters(texts)
    for n, text in enumerate(texts):
        terms = re.findall("[a-z0-9]+", text)
        for key in [
            *re.findall(r"\S+@\S+", text),
            *(f for term in terms for f in get_forms(term)),
        ]:
            postings.setdefault(key, set()).add(n)

    def discloses(form, entity):
        shared_docs = postings[form] & postings[entity]
        prior = len(postings[entity]) / len(texts)
        pmi = math.log(len(shared_docs) / len(postings[form]) / prior)
        return len(
            {cluster_ids[n] for n in shared_docs}
        ) >= 2 and pmi > -0.8 * math.log(prior)

    def sanitise_word(word, text):
        entities = re.findall(r"\S+@\S+", text)
        safe_forms = (
            f
            for f in get_forms(word)
            if not any(discloses(f, entity) for entity in entities)
        )
        return "[EMAIL]" if word in entities else next(safe_forms, "[REMOVED]")

    return [
        " ".join(sanitise_word(word, text) for word in text.split()) for text in texts
    ]


@pytest.mark.parametrize("session", ["spark", "no_broadcast_spark"])
def test_sanitised_text_matches_brute_force_reference(request, session):
    rng, texts = random.Random(7), []
    for n in range(300):
        words = [f"w{int(rng.paretovariate(0.5))}" for _ in range(150)] + [
            "all@site.example"
        ]
        for person in rng.sample(range(40), 30 if n < 2 else rng.choice([0, 0, 1, 2])):
            words += [f"u{person}@mail.example"] * (rng.random() < 0.8)
            words += [f"name{person}", f"{person}surname"][: rng.randrange(3)]
        texts.append(" ".join(rng.sample(words, len(words))))
    texts += texts[:20] + [f"{text} again" for text in texts[15:30]]
    texts += [f"{text} one@pair.example two@pair.example" for text in texts[40:42]]
    expected = reference_sanitise(texts)
    assert {"nam*", "[REMOVED]"} <= set(" ".join(expected).split())

    actual = redact_personal_data(
        documents(request.getfixturevalue(session), list(enumerate(texts)))
    ).collect()
    assert len(actual) == len(texts)
    assert [row.doc_id for row in actual if row.sanitised != expected[row.doc_id]] == []


def test_sanitises_every_name_in_long_contact_list(spark):
    names = " ".join(f"name{n}" for n in range(3000))
    emails = " ".join(f"u{n}@host.example" for n in range(3000))
    texts = [
        f"{names} {emails}",
        f"{emails} {names}",
        *(f"names {n}" for n in range(200)),
    ]
    actual = (
        redact_personal_data(documents(spark, list(enumerate(texts))))
        .filter("doc_id < 2")
        .collect()
    )
    assert [row.sanitised.count("nam*") for row in actual] == [3000, 3000]


def test_near_duplicates_count_as_one_cooccurrence(spark):
    text = " ".join(f"rare{n}" for n in range(200)) + " jo@mail.example"
    texts = [text, f"{text} .", *(f"the page{n}" for n in range(200))]
    actual = redact_personal_data(documents(spark, list(enumerate(texts)))).collect()
    assert [span.kind for row in actual for span in row.spans] == ["email", "email"]


def test_entity_present_in_every_document_has_no_quasi_identifiers(spark):
    docs_df = documents(spark, [(n, f"footer {n} help@site.example") for n in range(5)])
    assert {
        span.kind
        for row in redact_personal_data(docs_df).collect()
        for span in row.spans
    } == {"email"}


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(documents(spark, [])).isEmpty()
