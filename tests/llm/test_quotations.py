"""Tests for rebuilding conversation threads from quoted text. All messages are synthetic."""

import random
import textwrap

from ledgerloom.llm.quotations import parse_quotes, rebuild_conversations
from ledgerloom.sources.scratch import literal_table
from tests.llm.support import collect_by_key, random_words


def create_messages_df(spark, rows):
    """Create a messages DataFrame from (message_id, sent, text) tuples.

    Adds a null role and two columns whose names collide with ones the operator uses.
    """
    schema = (
        "message_id long, sent long, text string, role string, place int, depth string"
    )
    return literal_table(
        spark, [(*row, None, 0, "mine") for row in rows], schema
    ).repartition(3)


def test_parses_quote_levels_and_strips_attribution_lines():
    text = "Fine.\r\n\r\nOn Monday, Sam wrote:\r\n> Kim wrote:\n> > first\n>> still first\n>\n"
    text += "> second\n\nSam wrote:\nno quote, 2 > 1"
    assert parse_quotes(text) == [
        (0, "Fine."),
        (2, " first\n still first"),
        (1, " second"),
        (0, "Sam wrote:\nno quote, 2 > 1"),
    ]


def test_rebuilds_branching_threads_and_long_reply_chain(spark_at_scale):
    rng = random.Random(10)
    rows = []
    expected = []
    bodies = []
    for index in range(150):
        parent = (
            rng.choice([None, None, 0, *range(40, index)])
            if index >= 40
            else index - 1 if index else None
        )
        bodies.append(
            f"{' '.join(random_words(rng, 15))}. {' '.join(random_words(rng, 25))}? Thanks."
        )
        quoted = "" if parent is None else textwrap.indent(rows[parent][2], "> ")
        if parent is not None and index % 2:
            quoted = textwrap.indent(
                textwrap.fill(bodies[parent].upper().partition(". ")[2], 30), ">"
            )
        rows.append((1000 - index, index, f"{quoted}\n\n{bodies[-1]}"))
        root_id, depth = (
            (1000 - index, 0)
            if parent is None
            else (expected[parent][0], expected[parent][4] + 1)
        )
        turn = sum(row[0] == root_id for row in expected)
        expected.append(
            (
                root_id,
                turn,
                1000 - index,
                None if parent is None else 1000 - parent,
                depth,
                None,
                bodies[-1],
            )
        )
    assert sorted(
        rebuild_conversations(create_messages_df(spark_at_scale, rows)).collect()
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    long_text = ". ".join(f"sentence {index}" for index in range(30_000))
    rows = [
        (1, None, "Is it open?"),
        (2, 5, "Is it open?"),
        (3, 5, "> is it\n> open\nYes."),
        (3, 9, "sent again"),
    ]
    rows += [
        (4, 4, "> A message that was lost.\n> > Is it open?\nPity."),
        (5, 6, None),
        (6, 6, ""),
        (7, 7, "> Yes."),
    ]
    rows += [
        (8, 1, "> Pity.\nQuoted too early."),
        (None, 1, "Yes."),
        (9, 8, long_text),
        (10, 9, "> sentence 29999\nThe last."),
    ]
    result = collect_by_key(
        rebuild_conversations(create_messages_df(spark, rows + rows[:2])), "message_id"
    )
    assert {
        key: (row["conversation_id"], row["turn"], row["parent_id"], row["text"])
        for key, row in result.items()
    } == {
        1: (1, 0, None, "Is it open?"),
        4: (1, 1, 1, "Pity."),
        2: (2, 0, None, "Is it open?"),
        3: (2, 1, 2, "Yes."),
        7: (2, 2, 3, ""),
        5: (5, 0, None, ""),
        6: (6, 0, None, ""),
        8: (8, 0, None, "Quoted too early."),
        9: (9, 0, None, long_text),
        10: (9, 1, 9, "The last."),
    }


def test_empty_input_returns_no_rows(spark):
    assert rebuild_conversations(create_messages_df(spark, [])).collect() == []
