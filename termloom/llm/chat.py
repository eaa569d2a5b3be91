"""Format conversations as training text with a loss mask, and parse that text back into turns."""

import operator
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.expressions import typed_literal
from termloom.llm.chat_templates import (
    ALTERNATING_TURN_ORDER,
    INSTRUCT_TEMPLATE,
    ROLE_PLACEHOLDER,
    ChatTemplate,
    TurnFormat,
    TurnOrder,
)
from termloom.llm.columns import null_safe_group_key, prefix_scan, to_valid_utf8
from termloom.llm.spans import extract_span_texts
from termloom.plans.lookup import Lookup

_EXAMPLE_KEY_COLUMNS = "conv_id", "example_no", "is_divided"


def format_segments(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    order: TurnOrder = ALTERNATING_TURN_ORDER,
    turns_per_example: int = 1024,
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows into training text segments.

    Returns ``(conv_id, example_no, is_divided, turn_no, segment_no, role, kind, text, loss,
    fault)``. All indices are zero-based. A conversation longer than ``turns_per_example`` turns is
    split into examples of about that size, which are distributed across tasks; rows with the same
    ``turn`` stay together. The texts are shuffled once, by example, so ``assemble_examples`` needs
    no further shuffle.

    ``kind`` is ``begin``, ``header``, ``text`` or ``footer``. Invalid turns are flagged rather than
    dropped: ``fault`` is ``out_of_order`` if ``order`` does not allow the transition (validation
    then resumes from that turn's role), or ``unfinished`` if the last turn cannot end a
    conversation.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and all rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """
    numbered_df = _with_turn_states(turns, turns_per_example)
    role, state = F.col("role"), F.col("state")
    transitions = {
        prev_role: list(next_roles) for prev_role, next_roles in order.follows.items()
    }
    allowed_roles = F.when(
        state.isNull(), typed_literal(list(order.first), "array<string>")
    ).otherwise(
        F.try_element_at(typed_literal(transitions, "map<string,array<string>>"), state)
    )
    fault = F.when(
        ~F.array_contains(allowed_roles, role).eqNullSafe(True), "out_of_order"
    ).when(F.col("is_last") & ~role.isin(*order.last), "unfinished")

    role_cases = [
        F.when(role == name, _build_turn_segments(fmt))
        for name, fmt in template.roles.items()
    ]
    segments = F.coalesce(*role_cases, _build_turn_segments(template.other))
    if template.begin:
        begin = F.array(_build_segment("begin", F.lit(template.begin), False))
        segments = F.concat(
            F.when(state.isNull(), begin).otherwise(F.array()), segments
        )
    escaped_df = numbered_df.withColumns(
        {
            "text": escape(F.col("text"), template),
            "name": escape(role, template),
            "fault": fault,
        }
    )
    exploded = F.posexplode(segments).alias("segment_no", "segment")
    turn_key_columns = *_EXAMPLE_KEY_COLUMNS, "turn_no"
    return escaped_df.select(*turn_key_columns, "role", "fault", exploded).select(
        *turn_key_columns, "segment_no", "role", "segment.*", "fault"
    )


def assemble_examples(segments: DataFrame) -> DataFrame:
    """Concatenate segments into training examples.

    Returns ``(conv_id, example_no, is_divided, text, loss_spans, faults)``. ``loss_spans`` holds
    the ``(start, end)`` offsets of each segment included in the loss.
    """
    sortable_segment = F.struct("turn_no", "segment_no", "text", "loss")
    grouped_df = segments.groupBy(*_EXAMPLE_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(sortable_segment)).alias("all"),
        F.sort_array(F.collect_set("fault")).alias("faults"),
    )

    def build_loss_span(segment: Column, end: Column) -> Column:
        start = end - F.length(segment["text"])
        return F.when(segment["loss"], F.struct(start.alias("start"), end.alias("end")))

    end_offsets = prefix_scan(
        F.transform("all.text", lambda text: F.length(text)), operator.add
    )
    return grouped_df.select(
        *_EXAMPLE_KEY_COLUMNS,
        F.array_join("all.text", "").alias("text"),
        F.array_compact(F.zip_with("all", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
        "faults",
    )


def parse_examples(
    examples: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Add the parsed ``turns`` and the loss text, ``learned``, using only the text and loss mask."""
    loss_text = F.array_join(extract_span_texts(F.col("text"), F.col("loss_spans")), "")
    return examples.withColumns(
        {"turns": parse_turns(F.col("text"), template), "learned": unescape(loss_text)}
    )


def compute_audit_digests(
    examples: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute digests of each parsed conversation for comparison with the source rows.

    ``turns_sha256`` covers the role and text of each turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text included in the loss.

    Examples are parsed before the shuffle. Partial SHA-256 digests cannot be merged, so a split
    conversation shuffles both texts to be hashed; an unsplit one shuffles only its digests.
    """
    turn_lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_df = parse_examples(examples, template).withColumn(
        "said", F.array_join(turn_lines, "")
    )

    def compute_digests(transcript: Column, loss_text: Column) -> Column:
        return F.unhex(F.concat(F.sha2(transcript, 256), F.sha2(loss_text, 256)))

    is_divided = F.col("is_divided")
    per_example_df = parsed_df.select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        F.length("learned").alias("loss_chars"),
        F.length("text").alias("formatted_chars"),
        (~F.array_contains("faults", "out_of_order")).alias("in_order"),
        F.when(~is_divided, compute_digests(F.col("said"), F.col("learned"))).alias(
            "digests"
        ),
        F.when(is_divided, F.struct("example_no", "said", "learned")).alias("texts"),
    )
    merged_df = per_example_df.groupBy("conv_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_turns", "loss_chars", "formatted_chars")
        ),
        F.every("in_order").alias("in_order"),
        F.max("digests").alias("digests"),
        F.sort_array(F.collect_list("texts")).alias("texts"),
    )
    merged_digests = compute_digests(
        F.array_join("texts.said", ""), F.array_join("texts.learned", "")
    )
    return merged_df.withColumn(
        "both", F.lower(F.hex(F.coalesce("digests", merged_digests)))
    ).select(
        "conv_id",
        "n_turns",
        F.substring("both", 1, 64).alias("turns_sha256"),
        "loss_chars",
        F.substring("both", 65, 64).alias("loss_sha256"),
        "formatted_chars",
        "in_order",
    )


def parse_turns(
    formatted_text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse formatted text back into an array of ``(role, text)`` structs."""

    def build_pattern(fmt: TurnFormat) -> str:
        markers = [*fmt.header.split(ROLE_PLACEHOLDER), fmt.footer]
        return "(?s:" + "(.*?)".join(map(re.escape, markers)) + ")"

    def parse_turn(turn_text: Column) -> Column:
        def extract_field(fmt: TurnFormat, group: int) -> Column:
            return unescape(F.regexp_extract(turn_text, build_pattern(fmt), group))

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), text.alias("text"))

        role_cases = [
            F.when(
                turn_text.startswith(fmt.header),
                build_turn(F.lit(role), extract_field(fmt, 1)),
            )
            for role, fmt in template.roles.items()
        ]
        return F.coalesce(
            *role_cases,
            build_turn(
                extract_field(template.other, 1), extract_field(template.other, 2)
            ),
        )

    turn_pattern = "|".join(
        map(build_pattern, [*template.roles.values(), template.other])
    )
    return F.transform(
        F.regexp_extract_all(formatted_text, F.lit(turn_pattern), 0), parse_turn
    )


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double every backslash, and put one after the first character of each control string."""
    control_pattern = "|".join(map(re.escape, template.control))
    first_chars = "".join(sorted({re.escape(token[0]) for token in template.control}))
    backslash_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(
        backslash_escaped, f"(?=[{first_chars}])(?={control_pattern})(?s:.)", r"$0\\"
    )


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _with_turn_states(turns: DataFrame, turns_per_example: int) -> DataFrame:
    """Add the example key, ``turn_no``, ``is_last`` and ``state`` (the previous role, or null)."""
    df = turns.select(
        "conv_id",
        "turn",
        to_valid_utf8("role").alias("role"),
        to_valid_utf8().alias("text"),
        F.floor(F.col("turn") / turns_per_example).alias("block"),
    )
    block_lookup = Lookup.save(
        _long_conversation_block_context(df, turns_per_example), "key", "n"
    )
    df = block_lookup.attach(
        df.withColumn("key", null_safe_group_key("conv_id", "block")),
        *("example_no", "first_no", "entry_state", "goes_on"),
        spread_by=["turn"],
        how="left",
    ).withColumns(
        {
            "is_divided": F.isnotnull("first_no"),
            "example_no": F.zeroifnull("example_no"),
        }
    )

    window = Window.partitionBy(*_EXAMPLE_KEY_COLUMNS).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    first_turn_no = F.min("first_no").over(window)
    is_last_in_example = F.lead("role").over(window).isNull()
    return df.select(
        *_EXAMPLE_KEY_COLUMNS,
        "role",
        "text",
        (F.zeroifnull(first_turn_no) + F.row_number().over(window) - 1).alias(
            "turn_no"
        ),
        F.coalesce(F.lag("role").over(window), "entry_state").alias("state"),
        (is_last_in_example & ~F.col("goes_on").eqNullSafe(True)).alias("is_last"),
    )


def _long_conversation_block_context(
    df: DataFrame, turns_per_example: int
) -> DataFrame:
    """Compute the context that each block of a long conversation needs from the other blocks.

    This is its example number, turn offset, entry state and whether another block follows.
    """
    block_stats_df = df.groupBy("conv_id", "block").agg(
        F.count("*").alias("n"),
        F.max(F.struct("turn", "role"))["role"].alias("exit_state"),
    )
    conversation_window = Window.partitionBy("conv_id")
    ordered_window = conversation_window.orderBy(F.asc_nulls_last("block"))
    first_turn_no = F.sum("n").over(ordered_window) - F.col("n")
    return block_stats_df.select(
        null_safe_group_key("conv_id", "block").alias("key"),
        "n",
        F.floor(first_turn_no / turns_per_example).alias("example_no"),
        first_turn_no.alias("first_no"),
        F.lag("exit_state").over(ordered_window).alias("entry_state"),
        F.lead("n").over(ordered_window).isNotNull().alias("goes_on"),
        F.sum("n").over(conversation_window).alias("n_turns"),
    ).filter(F.col("n_turns") > turns_per_example)


def _build_turn_segments(fmt: TurnFormat) -> Column:
    return F.array(
        _build_segment(
            "header",
            F.replace(F.lit(fmt.header), F.lit(ROLE_PLACEHOLDER), F.col("name")),
            False,
        ),
        _build_segment("text", F.col("text"), fmt.loss_on_text),
        _build_segment("footer", F.lit(fmt.footer), fmt.loss_on_footer),
    )


def _build_segment(kind: str, text: Column, loss: bool) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), text.alias("text"), F.lit(loss).alias("loss")
    )
