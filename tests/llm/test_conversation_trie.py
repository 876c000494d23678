"""The conversation trie against one built in memory. All turns are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from cadenza.llm.conversation_trie import conversation_trie

TURN = "conv_id long, turn long, role string, text string, node string, depth int"


def _trie(paths: dict[int, tuple]) -> list[tuple]:
    members = collections.defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    done = {}
    for path in sorted(members, key=len, reverse=True):
        below = [done[x] for x in done if x and x[:-1] == path]
        through = members[path]
        size = len(path[-1][1].encode()) if path else 0
        ends = ",".join(map(str, sorted(c for c in through if paths[c] == path)))
        done[path] = (
            min(through), len(path), min(members[path[:-1]]) if path else None, len(through), len(below),
            sum(x[5] for x in below) or 1, sum(x[6] for x in below) + (len(through) - 1) * size, hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(done.values(), key=str)


def _rows(trie) -> list[tuple]:
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    return sorted(map(tuple, trie.select(names).collect()), key=str)


@pytest.mark.parametrize("shards", [1, 3, 13])
def test_equals_a_trie_in_memory(llm, shards):
    random.seed(3)
    say = lambda: (random.choice(["user", "assistant", ""]), random.choice(["hi", "ça va?", "", "a:b"]))
    paths = {c: tuple(say() for _ in range(random.randint(0, 5))) for c in range(-3, 150)}
    paths |= {c: (("user", "hello"), ("assistant", "hello")) for c in range(200, 420)}  # equal ones, in several shards
    paths[500] = tuple(("user", str(i)) for i in range(300))
    rows = [(c, i, role or None, text or None, "x", 1) for c, path in paths.items() for i, (role, text) in enumerate(path)]
    random.shuffle(rows)
    ids = llm.createDataFrame([(c,) for c in [*paths, None, 7]], "conv_id long")
    assert _rows(conversation_trie(llm.createDataFrame([*rows, (None, 1, "user", "lost", "x", 1)], TURN), ids, shards)) == _trie(paths)


def test_turns_without_number_come_first_and_repeated_ones_stay(llm):
    rows = [(1, 5, "user", "b"), (1, None, "user", "a"), (1, 5, "user", "b"), (2, 1, "user", "a"), (2, 2, "user", "b"), (2, 3, "user", "b")]
    got = _rows(conversation_trie(llm.createDataFrame(rows, "conv_id long, turn long, role string, text string"), shards=2))
    path = (("user", "a"), ("user", "b"), ("user", "b"))
    assert got == _trie({1: path, 2: path})


def test_no_turns_give_no_nodes(llm):
    assert conversation_trie(llm.createDataFrame([], TURN)).collect() == []
