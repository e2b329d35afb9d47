"""The tree of openings against one built turn by turn.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from carecascade.llm.prefix_trie import IDS_TOGETHER, gathered, prefix_nodes

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node, worked out from all members of every opening."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    for opening, convs in members.items():
        for depth in range(len(opening) + 1):
            saved[opening[:depth]] += (len(convs) - 1) * (len(opening[-1][1]) if opening else 0)
            leaves[opening[:depth]] += not children[opening]
    return sorted((convs[0], len(o), members[o[:-1]][0] if o else None, len(convs), children[o], leaves[o], saved[o],
                   hashlib.sha256(",".join(map(str, ends[o])).encode()).hexdigest()) for o, convs in members.items())


def check(spark, conversations: dict[int, list[tuple[str, str]]]) -> None:
    df = spark.createDataFrame(list(conversations.items()), SCHEMA)
    assert sorted(map(tuple, prefix_nodes(df).collect())) == expected(conversations)


def test_shared_openings_branches_copies_and_turnless_conversations(spark):
    system, ask, other = ("system", "be kind"), ("user", "héllo"), ("user", "")
    long = [("user" if i % 2 else "assistant", f"turn {i}") for i in range(21)]
    check(spark, {
        1: [system, ask], 2: [system, ask, ("assistant", "hi")], 3: [system, other], 4: [], 5: [], 6: [ask],
        # Parted late, and a copy of a long one: deeper than any probe where conversations stand alone.
        7: [system, *long], 8: [system, *long], 9: [system, *long[:18], other], 10: [system, *long[:18]],
        # The role and the text of a turn are told apart.
        11: [("a", "bc")], 12: [("ab", "c")], 13: [("a", "b"), ("c", "")]})


def test_conversations_that_share_nothing(spark):
    check(spark, {i: [("user", str(i)), ("assistant", "same")] for i in range(5)})


def test_many_copies_are_digested_in_ascending_order(spark):
    same = [("user", "x"), ("assistant", "y")]
    check(spark, {i: same for i in range(0, 9 * IDS_TOGETHER, 97)})


def test_a_single_turnless_conversation_and_an_empty_table(spark):
    check(spark, {3: []})
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c", 0), (1, None, None, "a", 0), (1, 2, "assistant", None, 0), (1, 2, "user", "c", 0), (None, 1, "user", "x", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in gathered(df).collect()] == [
        (1, [("", "a"), ("assistant", ""), ("user", "c"), ("user", "c")])]
