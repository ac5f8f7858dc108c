"""The trie against one that is built turn by turn on small tables of made-up chats."""

import hashlib
import random

import numpy as np

from tidewater.llm.prefix_trie import Slots, build_trie

TURNS = "conv_id long, turn int, role string, text string"


def expected(turns, ids=()):
    convs = {c: [] for c in ids}
    for conv_id, turn, role, text in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv_id is not None:
            convs.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, said in convs.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(conv_id)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def totals(node):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below = [totals(c) for c in children.get(node, [])]
        return sum(x for x, _ in below) or int(not below), own + sum(x for _, x in below)

    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])), *totals(node),
             hashlib.sha256(",".join(map(str, sorted(c for c in m if convs[c] == list(node)))).encode()).hexdigest())
            for node, m in members.items()}


def check(spark, turns, ids=()):
    frame = spark.createDataFrame(turns, TURNS)
    more = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    got = [tuple(r) for r in build_trie(frame, more).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(turns, ids)
    return got


def test_equals_building_turn_by_turn(spark):
    """Many conversations that share first turns, some of them all the way."""
    rng = random.Random(3)
    turns = [(c, t, rng.choice(["user", "assistant"]), "ab"[rng.random() < 0.2] * (t + 1))
             for c in rng.sample(range(-100, 900), 400) for t in range(rng.randrange(1, 7))]
    assert len(check(spark, turns, ids=[5000, 5001])) > 100


def test_odd_rows(spark):
    """Nulls, repeated rows, ties, a long text, a long conversation and turns without a conversation."""
    check(spark, [(1, 0, "user", None), (1, 0, "user", None), (1, None, None, "x"), (2, None, "", "x"), (2, 0, "a", "bc"),
                  (3, 0, "ab", "c"), (4, 0, "user", "é" * 200_000), (None, 0, "user", "lost")]
          + [(9, t, "user", "same") for t in range(700)] + [(10, t, "user", "same") for t in range(650)], ids=[1, 7, 7])


def test_empty_and_single(spark):
    assert build_trie(spark.createDataFrame([], TURNS)).count() == 0
    check(spark, [(8, 0, "user", "hi")])


def test_slots_are_minimal_and_verified():
    keys = np.frombuffer(random.Random(1).randbytes(16 * 5000), np.uint64).reshape(-1, 2)
    slots = Slots(keys[:4000])
    assert sorted(slots.find(keys[:4000])) == list(range(4000))
    assert (slots.find(keys[4000:]) == -1).all()
