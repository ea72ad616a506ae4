"""Tests for linking replies to parent messages by quoted text. All messages are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from caderneta.llm.quotations import (
    format_conversations,
    link_replies,
    passages,
    parse_quoted_lines,
    strip_quoted_lines,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import physical_plan, sorted_rows, watching_stored_plans

QUESTION = "How long should the dough rest? It tears when I roll it."
REWRAPPED_QUOTE = "> HOW LONG should\r\n> the dough   rest?"
THREAD = [
    (10, 1, "user", QUESTION),
    (
        7,
        2,
        "assistant",
        f"On Monday, Ana wrote:\r\n\r\n{REWRAPPED_QUOTE}\r\n\r\nAn hour, in the cold.",
    ),
    (
        30,
        3,
        "user",
        f"Thanks, that worked.\n\nBia escreveu:\n> An hour, in the cold.\n> Ana wrote:\n>> {QUESTION}",
    ),
    (40, 4, None, " > It tears when I roll it.\nAdd an egg yolk."),
    (
        50,
        5,
        "user",
        "> This message never reached the archive.\n> > Add an egg yolk.\nOr two.",
    ),
    (60, 0, "user", "> Thanks, that worked.\nQuoted before it was written."),
    (70, 6, "user", "> Or two.\nShort, but all that was said. Fine."),
    (71, 7, "user", "> Fine.\nToo short a quote."),
    (80, 7, "user", "I quote only myself.\n> I quote only myself."),
    (90, None, "user", None),
    (91, 8, "user", ""),
    (92, 8, "user", generate_text(0, 50_000) + "\nThe very last line."),
    (93, 8, "user", "> The very last line."),
    (None, 9, "user", "No id."),
    (10, 1, "user", QUESTION),
    (10, 9, "user", "A later message under a used id."),
]


def create_messages_df(spark, rows: list[tuple], time_type: str = "long"):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, f"message_id long, sent_at {time_type}, role string, text string"
        )
    )


def test_parses_quote_levels_attributions_and_passages(spark):
    text = F.lit(
        "She wrote:\nplain > text\nAna wrote:\n> One. Two\n> halves!\n>\n> > Deep\n\nEnd"
    )
    parsed = parse_quoted_lines(text)
    lines, unquoted_text, actual_passages = (
        spark.range(1)
        .select(parsed, strip_quoted_lines(parsed), passages(parsed))
        .first()
    )
    assert [line.level for line in lines] == [0, 0, 1, 1, 1, 2, 0, 0]
    assert unquoted_text == "She wrote:\nplain > text\n\nEnd"
    assert [(passage.level, passage.chars) for passage in actual_passages] == [
        (0, 17),
        (1, 3),
        (1, 9),
        (2, 4),
        (0, 3),
    ]


def test_reconstructs_thread_and_formats_it_without_quotes(spark):
    turns = link_replies(create_messages_df(spark, THREAD))
    assert sorted_rows(turns, "conversation_id", "turn", "message_id", "parent_id") == [
        *[
            (10, 0, 10, None),
            (10, 1, 7, 10),
            (10, 2, 30, 7),
            (40, 0, 40, 10),
            (40, 1, 50, 40),
        ],
        (40, 2, 70, 50),
        *[(root_id, 0, root_id, None) for root_id in (60, 71, 80, 90, 91, 92)],
        (92, 1, 93, 92),
    ]
    conversations = sorted_rows(format_conversations(turns, "%s: %s|", part_turns=2))
    assert conversations[:3] == [
        (10, 0, None, [10, 7], f"user: {QUESTION}|assistant: An hour, in the cold.|"),
        (10, 1, 7, [30], "user: Thanks, that worked.|"),
        (40, 0, 10, [40, 50], "unknown: Add an egg yolk.|user: Or two.|"),
    ]
    assert (90, 0, None, [90], "user: |") in conversations


@pytest.mark.usefixtures("as_if_large")
def test_links_common_quote_to_latest_message_and_numbers_turns_in_long_chain(spark):
    def to_timestamp(offset_seconds: int) -> datetime:
        return datetime.fromtimestamp(1_700_000_000 + offset_seconds)

    openings = [
        (2 * pair, to_timestamp(2 * pair), "user", "Hello, can you help me?")
        for pair in range(500)
    ]
    answers = [
        (
            2 * pair + 1,
            to_timestamp(2 * pair + 1),
            "assistant",
            "> Hello, can you help me?\nYes.",
        )
        for pair in range(500)
    ]
    chain = [
        (
            -1 - step,
            to_timestamp(step),
            "user",
            f"> This is step {step - 1}.\nThis is step {step}.",
        )
        for step in range(70)
    ]
    turns = link_replies(
        create_messages_df(spark, openings + answers + chain, "timestamp")
    )
    expected = [(-1, step, -1 - step) for step in range(70)] + [
        (msg_id - msg_id % 2, msg_id % 2, msg_id) for msg_id in range(1000)
    ]
    assert sorted_rows(turns, "conversation_id", "turn", "message_id") == expected


@pytest.mark.usefixtures("as_if_large")
def test_orders_by_id_when_timestamp_is_null_and_deduplicates_messages(spark):
    greeting = "Hello, can you help me?"
    rows = [
        (msg_id, None, "user", f"> {greeting}\nYes." if msg_id % 2 else greeting)
        for msg_id in range(600)
    ]
    turns = link_replies(create_messages_df(spark, rows + [rows[1]] * 300))
    assert sorted_rows(turns, "message_id", "parent_id") == [
        (msg_id, msg_id - 1 if msg_id % 2 else None) for msg_id in range(600)
    ]


def test_links_reply_to_correct_parent_among_identical_short_turns(spark):
    rows, expected = [], []
    # The third answer is missing, so its reply links to the question unless the quote is long enough to match alone.
    for base_id, short_answer, fallback_offset in (
        (0, "Yes.", 2),
        (10, "Yes. Thanks!", 4),
        (20, "👍", 2),
    ):
        questions = [
            f"Is {dish} number {base_id} ready?" for dish in ("loaf", "stew", "cake")
        ]
        answers = [f"> {question}\n{short_answer}" for question in questions[:2]]
        replies = [
            f">> {question}\n> {short_answer}\nThen serve it." for question in questions
        ]
        rows += [
            (msg_id, msg_id, "user", text)
            for msg_id, text in enumerate([*questions, *answers, *replies], base_id)
        ]
        expected += enumerate(
            [None] * 3 + [base_id + offset for offset in (0, 1, 3, 4, fallback_offset)],
            base_id,
        )
    assert (
        sorted_rows(
            link_replies(create_messages_df(spark, rows)), "message_id", "parent_id"
        )
        == expected
    )


def test_texts_are_parsed_once_and_before_any_shuffle(spark):
    materialized_dfs = []
    with watching_stored_plans(materialized_dfs.append):
        turns = link_replies(create_messages_df(spark, THREAD[:2]))
    (parsing_plan,) = (
        plan
        for plan in map(physical_plan, [*materialized_dfs, turns])
        if "regexp_extract" in plan
    )
    assert parsing_plan.count("regexp_extract") == 1 and "Exchange" not in parsing_plan


def test_empty_input_has_no_conversations(spark):
    assert (
        format_conversations(link_replies(create_messages_df(spark, []))).collect()
        == []
    )
