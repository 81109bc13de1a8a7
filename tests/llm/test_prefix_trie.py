"""The trie of conversations against one built in memory. All turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

from stagewise.llm import prefix_trie


def expected(rows, ids):
    talks = {i: [] for i in ids}
    for i, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (
            r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks[i].append((role or "", text or ""))
    members, children = defaultdict(set), defaultdict(set)
    for i, said in talks.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].add(i)
            if depth:
                children[tuple(said[:depth - 1])].add(tuple(said[:depth]))
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        words = len(re.findall("[^ \t-\r]+", node[-1][1])) if node else 0
        totals[node] = (sum(b[0] for b in below) if below else 1,
                        sum(b[1] for b in below) + (len(members[node]) - 1) * words)
    return sorted(((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]),
                    *totals[node], hashlib.sha256(",".join(str(i) for i in sorted(found) if len(talks[i]) == len(
                        node)).encode()).hexdigest()) for node, found in members.items()), key=repr)


def check(spark, rows, more_ids=()):
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows],
                                  "conv_id long, turn long, role string, text string, depth int, node string")
    ids = {row[0] for row in rows if row[0] is not None} | set(more_ids)
    known = spark.createDataFrame([(i,) for i in ids], "conv_id long") if more_ids else None
    got = sorted(map(tuple, prefix_trie.conversation_trie(turns, known).collect()), key=repr)
    assert got == expected(rows, ids)


def test_equals_a_trie_in_memory(spark):
    rng = random.Random(5)
    rows = [(i, turn, rng.choice(["user", "assistant", None]) if rng.random() < 0.1 else "user",
             rng.choice(["Hi there", "hi", "", None, "what  is\tthis"]))
            for i in range(150) for turn in range(rng.randrange(1, 6))]
    rows += [(1000, None, "user", "hi"), (1000, None, "user", "hi"), (None, 0, "user", "lost")]
    check(spark, rows, more_ids=[5000, 12345])


def test_long_conversations_cross_several_bands(spark):
    rows = [(i, turn, "user", f"turn {turn}" if turn < 40 * i else f"own {i}") for i in range(1, 9) for turn in range(300)]
    rows += [(9, turn, "user", f"turn {turn}") for turn in range(16)] + [(10, turn, "user", f"turn {turn}") for turn in range(17)]
    check(spark, rows)


def test_many_copies_end_at_one_node(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 7)
    check(spark, [(i, 0, "user", "hi") for i in range(200)])


def test_empty_table(spark):
    check(spark, [])
