"""The tree of shared beginnings against one built turn by turn."""

from collections import defaultdict

import pytest

from transitstar.llm.conversation_trie import prefix_trie, turn_sequences
from transitstar.llm.scratch import stored

# Made-up chat turns.
CONVERSATIONS = {
    1: ["hello", "hi", "bye"],
    2: ["hello", "hi", "bye"],
    3: ["hello", "hi"],
    4: ["hello", "what?", "né"],
    5: [f"step {k}" for k in range(40)],
    6: [f"step {k}" for k in range(35)] + ["other", "end"],
    7: [None, "", "x"],
    8: ["", "", "y"],
    9: ["hello"],
    10: [],
}


def expected(conversations):
    members = defaultdict(list)
    for c, texts in conversations.items():
        for depth in range(len(texts) + 1):
            members[tuple(t or "" for t in texts[:depth])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node, value):
        return value(node) + sum(below(child, value) for child in children[node])

    def saved(node):
        return (len(members[node]) - 1) * len(node[-1].encode()) if node else 0

    return {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]),
         below(node, lambda x: not children[x]), below(node, saved), any(len(conversations[c]) == len(node) for c in m))
        for node, m in members.items()
    }


def rows(conversations):
    return [(c, k, "user", text, "noise") for c, texts in conversations.items() for k, text in enumerate(texts)]


@pytest.mark.parametrize("shard_turns", [5, 1000])
def test_nodes_do_not_depend_on_the_shards(spark, shard_turns):
    turns = spark.createDataFrame(rows(CONVERSATIONS), "conv_id bigint, turn bigint, role string, text string, ids string")
    all_ids = spark.createDataFrame([(c,) for c in CONVERSATIONS], "conv_id bigint")
    nodes = prefix_trie(stored(turn_sequences(turns, all_ids), "test-sequences"), shard_turns)
    found = nodes.selectExpr(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "sequence is not null ends"
    ).collect()
    assert len(found) == len(expected(CONVERSATIONS))
    assert {tuple(r) for r in found} == expected(CONVERSATIONS)


def test_many_copies_are_one_path(spark):
    copies = {c: ["same", "talk"] for c in range(500)}
    turns = spark.createDataFrame(rows(copies), "conv_id bigint, turn bigint, role string, text string, extra string")
    found = prefix_trie(turn_sequences(turns), 3).select("depth", "n_convs", "saved_bytes").collect()
    assert sorted(map(tuple, found)) == [(0, 500, 499 * 8), (1, 500, 499 * 8), (2, 500, 499 * 4)]


def test_order_of_turns_and_missing_values(spark):
    turns = [(1, None, None, "first"), (1, 2, "user", None), (1, 1, "user", "b"), (1, 1, "user", "b"), (None, 1, "user", "lost")]
    again = [(2, 7, "", "first"), (2, 8, "user", "b"), (2, 9, "user", "b"), (2, 10, "user", "")]
    schema = "conv_id bigint, turn bigint, role string, text string"
    found = turn_sequences(spark.createDataFrame(turns + again, schema)).collect()
    assert len(found) == 2 and found[0].sequence == found[1].sequence and found[0].sizes == [5, 1, 1, 0]
    nothing = spark.createDataFrame([], schema)
    assert prefix_trie(turn_sequences(nothing)).count() == 0
