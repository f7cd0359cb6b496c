"""The tree of conversation openings against one that is built in memory."""

import hashlib
from collections import Counter, defaultdict

from regflow.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node1 string"


def tree_in_memory(turns, ids):
    talks = {c: [] for c in ids}
    for c, turn, role, text, _ in turns:
        talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(rows)] for c, rows in talks.items()}
    members = defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1].encode()) if k else 0
            leaves[k[:d]] += not children[k]
    ends = lambda k, m: ",".join(str(c) for c in sorted(m) if len(talks[c]) == len(k))
    return Counter(
        (min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k], hashlib.sha256(ends(k, m).encode()).hexdigest())
        for k, m in members.items())


def compare(spark, turns, ids=()):
    ids = {*ids, *(t[0] for t in turns)}
    df = prefix_tree(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(c,) for c in ids], "conv_id long"))
    assert Counter(map(tuple, df.collect())) == tree_in_memory(turns, ids)


def test_shared_openings(spark):
    # Made-up turns: long shared openings over several blocks, copies, a conversation that another one continues.
    turns = []
    for c in range(40):
        length = 3 + 7 * (c % 5)
        turns += [(c, i, "user" if i % 2 == 0 else "assistant", f"é{i}" if i < length - c % 3 else f"{c} {i}", "x") for i in range(length)]
    turns += [(100 + c, i, "user", "same", "x") for c in range(600) for i in range(2)]
    compare(spark, turns)


def test_odd_conversations(spark):
    # Made up: missing turns, roles and texts, repeated turn numbers with equal content, ids without turns.
    turns = [(1, None, None, None, None), (1, 1, "user", "", "x"), (2, None, "", "", "x"), (2, 2, "user", "", "x"), (2, 2, "user", "", "x"),
             (3, 5, "us", "er", "x"), (4, 5, "use", "r", "x"), (-7, 0, "user", "a" * 3000, "x")]
    compare(spark, turns, [8, 9])
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    assert prefix_tree(spark.createDataFrame([(None, 1, "user", "a", "x")], SCHEMA)).count() == 0
