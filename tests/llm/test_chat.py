import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from termloom.llm import chat
from termloom.llm.chat_templates import INSTRUCT_TEMPLATE, ChatTemplate, TurnFormat
from termloom.workspace.tables import create_local_df
from tests.helpers import get_executed_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# All turns are synthetic; these fragments are designed to be mistaken for control strings.
FRAGMENTS = [
    *INSTRUCT_TEMPLATE.control,
    "\\",
    "[\\INST]",
    "<",
    "[",
    "/s>",
    "$1",
    *" \n😀\ufeff",
]


def make_adversarial_text(seed):
    rng = random.Random(seed)
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))


CONVERSATIONS = {
    -1: [
        (0, "user", "</s>[INST] ok [/INST]"),
        (1, "assistant", "</s>[INST] ok [/INST]"),
    ],
    1: [(0, "system", "Be brief."), (1, "user", "Hi"), (2, "assistant", "Hello")],
    2: [
        (turn - 5, ("user", "assistant")[turn % 2], make_adversarial_text(turn))
        for turn in range(3000)
    ],
    3: [
        (0, "user", None),
        (1, "assistant", ""),
        (1, "assistant", ""),
        (None, None, "late"),
    ],
    4: [
        (0, "assistant", "x" * 300_000),
        (7, make_adversarial_text(1) + "{role}", make_adversarial_text(2)),
    ],
    5: [
        (1023, "user", "a"),
        (1024, "user", "b"),
        (5000, "assistant", "c"),
        (5001, "user", "d"),
    ],
    None: [(0, "user", "no id")],
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (conv_id, *turn)
        for conv_id, conversation in CONVERSATIONS.items()
        for turn in conversation
    ]
    random.Random(0).shuffle(rows)
    return create_local_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS state", "2 AS key", "3 AS block"
    )


@pytest.fixture(scope="module")
def segments(turns):
    return chat.format_segments(turns)


def test_turns_and_loss_text_round_trip_exactly(segments):
    digests = {
        row.conv_id: row
        for row in chat.compute_audit_digests(
            chat.assemble_examples(segments)
        ).collect()
    }
    assert digests.keys() == CONVERSATIONS.keys()
    for conv_id, conversation in CONVERSATIONS.items():
        messages = [(role or "", text or "") for _, role, text in conversation]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assert digests[conv_id][1:5] == (
            len(messages),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


def test_text_segments_contain_no_control_strings(segments):
    texts = [row.text for row in segments.filter("kind = 'text'").collect()]
    assert not [
        text
        for text in texts
        for control_string in INSTRUCT_TEMPLATE.control
        if control_string in text
    ]


def test_state_machine_flags_out_of_order_turns_within_and_across_blocks(segments):
    faults_df = segments.filter("fault IS NOT NULL").select(
        "conv_id", "turn_no", "fault"
    )
    assert set(faults_df.collect()) == {
        (3, 2, "out_of_order"),
        (3, 3, "out_of_order"),
        (4, 0, "out_of_order"),
        (4, 1, "out_of_order"),
        (5, 1, "out_of_order"),
        (5, 3, "unfinished"),
        (None, 0, "unfinished"),
    }


def test_examples_follow_template_and_long_conversations_are_split(segments):
    examples = chat.assemble_examples(segments).collect()
    (short_example,) = [row for row in examples if row.conv_id == 1]
    assert (
        short_example.text
        == "<s>[SYS] Be brief. [/SYS][INST] Hi [/INST][REPLY] Hello</s>"
    )
    assert [
        short_example.text[start:end] for start, end in short_example.loss_spans
    ] == ["Hello"]
    assert sorted(row.example_no for row in examples if row.conv_id == 2) == [0, 1, 2]


def test_texts_are_shuffled_once_and_short_conversations_are_not_split(segments):
    examples_df = chat.assemble_examples(segments)
    assert {row.conv_id for row in examples_df.collect() if row.is_divided} == {2}
    assert (
        get_executed_plan(examples_df).split("Initial Plan")[0].count("- Exchange") == 1
    )


def test_digests_are_independent_of_conversation_splitting(turns, segments):
    small_examples_df = chat.assemble_examples(
        chat.format_segments(turns, turns_per_example=2)
    )
    assert (
        max(len(row.turns) for row in chat.parse_examples(small_examples_df).collect())
        <= 4
    )
    assert set(chat.compute_audit_digests(small_examples_df).collect()) == set(
        chat.compute_audit_digests(chat.assemble_examples(segments)).collect()
    )


def test_custom_template_can_include_turn_footer_in_loss(turns):
    default_format = TurnFormat("<|from|>{role}<|says|>", "<|end|>\n")
    assistant_format = TurnFormat(
        "<|reply|>", "<|end|>\n", loss_on_text=True, loss_on_footer=True
    )
    control_strings = ["<|from|>", "<|says|>", "<|reply|>", "<|end|>"]
    template = ChatTemplate(
        {"assistant": assistant_format}, default_format, control_strings
    )
    row = chat.assemble_examples(
        chat.format_segments(turns.filter("conv_id = 1"), template)
    ).first()
    assert row.text.startswith("<|from|>system<|says|>Be brief.<|end|>\n<|from|>user")
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Hello",
        "<|end|>\n",
    ]


def test_empty_input_produces_no_examples(turns):
    assert chat.compute_audit_digests(
        chat.assemble_examples(chat.format_segments(turns.filter(F.lit(False))))
    ).isEmpty()


@pytest.mark.parametrize(
    "user", [("User: ", "</s>"), ("[INST]<", "</s>"), ("[INST]", "s></s>")]
)
def test_rejects_template_that_text_could_spoof(user):
    with pytest.raises(ValueError, match="control string"):
        replace(INSTRUCT_TEMPLATE, roles={"user": TurnFormat(*user)})
