"""The conversation trie against one built turn by turn. All turns are made up for the test."""

import hashlib
import random

import pytest

from reelrank.llm.conversation_trie import prefix_trie, turn_sequences


def slow_trie(conversations):
    """Node values by path, from the members of every prefix."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for path, convs in members.items():
        subtree = [p for p in members if p[: len(path)] == path]
        childless = [p for p in subtree if not any(len(q) == len(p) + 1 and q[:-1] == p for q in subtree)]
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(path)))
        rows.append(
            (
                min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                sum(len(p) == len(path) + 1 for p in subtree), len(childless),
                sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in subtree if p), hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def rows_of(conversations):
    return [(c, i, role, text, "x", 5) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


COLUMNS = "conv_id long, turn long, role string, text string, head string, n long"


@pytest.mark.parametrize("container", [1, 3, 500])
def test_trie_equals_a_slow_one(spark, container):
    rng = random.Random(7)
    say = [("user", "hello"), ("assistant", "é 😀"), ("user", ""), ("", "hello"), ("user", "how are you")]
    start = [say[0], say[1], say[4]]
    conversations = {i: [rng.choice(say) for _ in range(rng.randrange(1, 6))] for i in range(60)}
    conversations |= {i: start + [rng.choice(say) for _ in range(rng.randrange(0, 4))] for i in range(100, 160)}
    conversations |= {i: start * 4 for i in range(200, 230)} | {-3: [say[2]] * 40}
    turns = spark.createDataFrame(rows_of(conversations), COLUMNS)
    got = prefix_trie(turn_sequences(turns.repartition(5)), container)
    assert sorted((tuple(r) for r in got.collect()), key=str) == slow_trie(conversations)


def test_turns_are_ordered_with_nulls_first_and_empty_for_null(spark):
    rows = [(1, 2, "user", "b", "", 0), (1, None, None, None, "", 0), (2, 0, "", "", "", 0), (2, 1, "user", "b", "", 0)]
    nodes = prefix_trie(turn_sequences(spark.createDataFrame(rows, COLUMNS))).collect()
    assert [(r.depth, r.n_convs) for r in sorted(nodes, key=lambda r: r.depth)] == [(0, 2), (1, 2), (2, 2)]


def test_conversations_without_turns_end_at_the_root(spark):
    none = spark.createDataFrame([(4, []), (2, [])], "conv_id long, turns array<struct<id:string,size:long>>")
    assert [tuple(r) for r in prefix_trie(none).collect()] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]
    assert prefix_trie(none.limit(0)).count() == 0
