"""The manifest against one that is hashed row by row on small tables."""

import hashlib
import random

import pytest
from corpus import DOCS

from tidewater.llm.manifest import verify_copies

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root over ``nodes``, and for every node its siblings on each level as (left, right)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = nodes[i - i % 8:i - i % 8 + 8]
            paths[k].append(("".join(run[:i % 8]), "".join(run[i % 8 + 1:])))
        nodes = [H(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


def expected(rows):
    """``rows``: (doc_id, text, lang, source, n_chars, received text)."""
    def leaf(doc_id, text, lang, source, n_chars):
        values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        return H(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    groups = {}
    for doc_id, text, lang, source, n_chars, received in rows:
        groups.setdefault(lang, []).append(((doc_id is not None, doc_id or 0), leaf(doc_id, text, lang, source, n_chars),
                                            leaf(doc_id, received, lang, source, n_chars), doc_id))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda x: x[:2])
        trees[name] = climb([x[1] for x in groups[name]])
    root, upper = climb([trees[name][0] for name in names])
    out = []
    for name, above in zip(names, upper):
        subroot, paths = trees[name]
        for (_, mine, received, doc_id), path in zip(groups[name], paths):
            node = received
            for left, right in path + above:
                node = H(left, node, right)
            proof = H(*(side for pair in path + above for side in pair))
            out.append((doc_id, mine, subroot, root, proof, node, node == root))
    return out


def check(spark, rows):
    docs = spark.createDataFrame(rows, DOCS + ", received string")
    got = [tuple(r) for r in verify_copies(docs, COLUMNS, {"text": "received"}).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    return got


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, "de": 9, None: 1}, {"en": 600, "de": 65, "": 1, "é": 513}])
def test_equals_hashing_row_by_row(spark, sizes):
    rng = random.Random(1)
    ids = rng.sample(range(-50, 5000), sum(sizes.values()))
    rows = [(ids.pop(), f"Text {rng.random()}", lang, "s", 5) for lang, n in sizes.items() for _ in range(n)]
    got = check(spark, [(*r, r[1] if i % 3 else r[1].lower()) for i, r in enumerate(rows)])
    assert {r[6] for r in got} == ({True, False} if len(got) > 1 else {False})


def test_odd_rows(spark):
    """Nulls everywhere, repeated rows, ties, a long text."""
    rows = [(None, None, None, None, None, None), (1, "a", "en", None, 1, "a"), (1, "a", "en", None, 1, "a"),
            (1, "b", "en", "s", None, "c"), (2, "", "en", "s", 0, None), (3, "é" * 300_000, "en", "s", 1, "é" * 300_000)]
    assert [r[6] for r in check(spark, rows)].count(False) == 2


def test_more_groups_than_a_tile(spark):
    """Some 600 groups of one or two rows, so that the tree over them has two stored levels."""
    check(spark, [(i, "t", f"g{i % 600}", "s", 1, "t") for i in range(700)])


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], DOCS + ", received string")
    assert verify_copies(docs, COLUMNS, {"text": "received"}).count() == 0
    clash = spark.createDataFrame([(1, "a", "en", "s", 1, "x", 5)], DOCS + ", digest string, pos int")
    assert verify_copies(clash, COLUMNS, {}).first().verified
