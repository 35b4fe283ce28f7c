"""Prefix tree of conversations against a version that holds every prefix in a dictionary.

All chat turns here are made up for the test.
"""

import hashlib
import random
import re
from collections import defaultdict

from ledgerlake.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key1 string, n string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def every_prefix(rows, silent=()):
    turns = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(x[2:] for x in sorted(v)) for c, v in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in children[node])
        leaves[node] = sum(leaves[k] for k in children[node]) or 1

    def ends(node):
        return hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if talks[c] == node).encode()).hexdigest()

    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], ends(n)) for n, m in members.items())


def found(spark, rows, silent=()):
    """Input columns are named like working columns on purpose."""
    turns = spark.createDataFrame([(*r, "d", "k", "n") for r in rows], SCHEMA)
    others = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    trie = conversation_trie(turns, conversations=turns.select("conv_id").union(others))
    assert trie.columns == COLUMNS
    return sorted(map(tuple, trie.collect()), key=lambda r: r[:2])


def test_branches_copies_and_odd_turns(spark):
    pick = random.Random(4)
    rows = [(c, t, pick.choice(["user", "assistant"]), pick.choice(["yes", "no it is not", "so\n be  it"])) for c in range(60) for t in range(pick.randrange(1, 6))]
    rows += [(100 + c, t, "user", f"copied turn {t}") for c in range(40) for t in range(3)]
    rows += [(200, None, None, None), (200, 1, "user", ""), (200, 1, "user", ""), (200, 1, "tool", None), (201, None, "", ""), (None, 1, "user", "lost"), (-5, 0, "user", "yes")]
    assert found(spark, rows, silent=[300, 301, 300]) == every_prefix(rows, [300, 301])


def test_long_conversations_across_partitions(spark):
    """One conversation holds most rows, another leaves it half-way, and each of a series goes on from the last."""
    long_one = [(1, t, "user", f"turn {t}") for t in range(700)]
    rows = long_one + [(2, t, "user", f"turn {t}" if t < 350 else "other") for t in range(360)]
    rows += [(10 + c, t, "assistant", f"step {t}") for c in range(25) for t in range(c + 1)]
    assert found(spark, rows) == every_prefix(rows)


def test_no_conversations(spark):
    assert found(spark, []) == []
    assert found(spark, [], silent=[7, 3]) == every_prefix([], [7, 3])
