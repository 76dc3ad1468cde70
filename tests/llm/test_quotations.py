"""Test conversation thread reconstruction from quoted text. All messages are synthetic."""

import math
import random
from collections import Counter

from tabinsight.llm.quotations import link_replies, build_transcripts
from tabinsight.sources.tables import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_runs_no_python,
    prose,
    with_colliding_columns,
)
from tests.support.compare import assert_rows


def messages(spark, rows):
    """Create a messages DataFrame from ``(message_id, text)`` pairs, with ``sent_at`` following input order."""
    records = [
        (message_id, i, "user", text) for i, (message_id, text) in enumerate(rows)
    ]
    return with_colliding_columns(
        create_literal_df(
            spark, records, "message_id string, sent_at int, role string, text string"
        )
    )


def test_links_nested_rewrapped_and_trimmed_quotes(spark, many_partitions):
    archive = [
        ("early", "> Use the second lever.\nNobody has said that yet."),
        ("ask", "How do I start the pump?\nIt has been silent since May."),
        (
            "answer",
            "On Monday, Kim wrote:\r\n\r\n> How do I  start the PUMP? It\r\n> has been silent since May.\r\n"
            "Use the second lever.",
        ),
        ("aside", "> It has been silent since May.\n\nSince April, in fact."),
        (
            "thanks",
            "Thanks!\n\nLee wrote:\n> Kim wrote:\n> > How do I start the pump?\n>> It has been silent since May.\n"
            ">Use the second lever.",
        ),
        (
            "gap",
            "> A message that the archive lacks.\n>> Thanks!\nAs the manual says:\n\nno quote",
        ),
    ]
    linked_df = link_replies(messages(spark, archive))
    assert_runs_no_python(linked_df)
    assert_rows(
        linked_df.drop("sent_at", "role"),
        [
            ("early", 0, "early", None, None, "Nobody has said that yet."),
            ("ask", 0, "ask", None, None, archive[1][1]),
            ("ask", 1, "answer", "ask", 1, "Use the second lever."),
            ("ask", 1, "aside", "ask", 1, "Since April, in fact."),
            ("ask", 2, "thanks", "answer", 1, "Thanks!"),
            ("ask", 3, "gap", "thanks", 2, "As the manual says:\n\nno quote"),
        ],
    )
    transcripts = sorted(
        build_transcripts(linked_df, turns=3)
        .filter("conversation_id = 'ask'")
        .collect()
    )
    prefixes = [
        [message.content[:5] for message in transcript.messages]
        for transcript in transcripts
    ]
    assert prefixes == [["How d", "Use t", "Since"], ["Thank", "As th"]]


def test_links_skewed_quotes_and_long_chain_across_partitions(spark, many_partitions):
    pairs = [
        row
        for i in range(150)
        for row in ((f"hello {i}", "Hello"), (f"reply {i}", f"> Hello\nNumber {i}"))
    ]
    chain = [(f"step {i}", f"> Step {i - 1}\nStep {i}") for i in range(20)]
    linked_df = link_replies(messages(spark, pairs + chain)).filter("turn > 0")
    expected = [(f"reply {i}", f"hello {i}", 1) for i in range(150)]
    expected += [(f"step {i}", "step 0", i) for i in range(1, 20)]
    assert_rows(linked_df.select("message_id", "conversation_id", "turn"), expected)


def test_separates_interleaved_threads_with_shared_footer(spark, many_partitions):
    question = "How do I start the pump?"
    footer = "You get this mail as a member of the list. " * 5
    archive = [
        ("pump", f"{question}\n\n{footer}"),
        ("roof", f"Who can mend a roof?\n\n{footer}"),
        ("bare", question),
        ("lever", f"> {question}\n>\n> {footer}\nUse the lever.\n\n{footer}"),
        ("tiler", f"> Who can mend a roof?\n>\n> {footer}\nAsk a tiler.\n\n{footer}"),
    ]
    linked_df = link_replies(messages(spark, archive)).filter("turn > 0")
    assert_rows(
        linked_df.select("message_id", "parent_id"),
        [("lever", "pump"), ("tiler", "roof")],
    )


def test_nested_quotes_break_ties_and_short_quotes_match(spark):
    archive = [
        ("pump", "How do I start the pump?\nIs it safe?"),
        ("manual", "> How do I start the pump?\nSee the manual."),
        ("roof", "Who can mend a roof?"),
        ("other manual", "> Who can mend a roof?\nSee the manual."),
        ("lost", "> See the manual.\n>> How do I start the pump?\nI have lost it."),
        ("safe", "> Is it safe?\nQuite."),
    ]
    linked_df = link_replies(messages(spark, archive)).filter(
        "message_id IN ('lost', 'safe')"
    )
    assert_rows(
        linked_df.select("conversation_id", "parent_id"),
        [("pump", "manual"), ("pump", "pump")],
    )


def test_parents_match_brute_force_reference(spark, many_partitions, either_join):
    rng = random.Random(3)
    phrases = [letter * rng.randint(3, 14) for letter in "abcdefghijkl"]

    def make_quote():
        return {*rng.sample(phrases, rng.randint(0, 3)), f"n{rng.randrange(240)}"}

    levels = [
        [{*rng.sample(phrases, 3), f"n{i}"}, make_quote(), make_quote(), make_quote()]
        for i in range(120)
    ]
    segments = [
        {(depth, phrase) for depth, level in enumerate(message) for phrase in level}
        for message in levels
    ]
    texts = [
        "\n\n".join(">" * depth + phrase for depth, phrase in sorted(message))
        for message in segments
    ]
    doc_freq = Counter(segment for message in segments for segment in message)

    def find_parent(i):
        for base_depth in (1, 2, 3):
            quoted = {(depth - base_depth, phrase) for depth, phrase in segments[i]}
            scores = [(0, 0, -1)]
            for candidate in range(i):
                weights = [0, 0]
                for depth, phrase in quoted & segments[candidate]:
                    weights[depth > 0] += math.ceil(
                        len(phrase) / math.log(doc_freq[depth, phrase] + 1, 2)
                    )
                scores.append((*weights, candidate))
            if max(scores)[0]:
                return str(max(scores)[-1])
        return None

    linked_df = link_replies(
        messages(spark, [(str(i), text) for i, text in enumerate(texts)])
    )
    assert dict(linked_df.select("message_id", "parent_id").collect()) == {
        str(i): find_parent(i) for i in range(120)
    }


def test_handles_edge_case_rows(spark):
    long_text = prose("long", 20_000)
    quote = "> " + long_text.replace("\n", "\n> ")
    rows = [
        *[
            (i, 1, None, text)
            for i, text in enumerate([*EDGE_CASE_TEXTS, ">" * 50_000])
        ],
        (None, None, "user", long_text),
        *[(20, 1, "user", quote)] * 2,
        (21, 1, "user", "> One"),
    ]
    linked_df = link_replies(
        create_literal_df(
            spark, rows, "message_id int, sent_at int, role string, text string"
        )
    )
    assert linked_df.count() == len(rows) and linked_df.filter("text IS NULL").isEmpty()
    replies_df = linked_df.filter("turn = 1").select("message_id", "parent_id", "text")
    assert_rows(replies_df, [(20, None, ""), (20, None, ""), (21, 3, "")])


def test_empty_input_returns_no_rows(spark):
    assert link_replies(messages(spark, [])).isEmpty()
