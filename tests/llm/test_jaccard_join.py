import re
from itertools import combinations

from corpus import DOCS, documents, prose

from tidewater.llm import jaccard_join
from tidewater.llm.jaccard_join import drop_near_copies, least_matches, mark_near_copies


def grams(text):
    w = re.findall(r"\w+", (text or "").lower())
    k = min(5, len(w))
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)}


def by_hand(rows, threshold=0.8):
    """Every pair compared; returns (links, class) per position."""
    sets = [grams(t) for _, t in rows]
    degree, root = [0] * len(rows), list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
            degree[i] += 1
            degree[j] += 1
            a, b = root[i], root[j]
            root = [a if r == b else r for r in root]
    best = {r: max((rows[i][0] for i in range(len(rows)) if root[i] == r)) for r in set(root)}
    return [(rows[i][0], best[root[i]], degree[i]) for i in range(len(rows))]


def edited(text, places):
    w = text.split()
    for p in places:
        w[p] = f"new{p}"
    return " ".join(w)


def check(spark, rows):
    got = mark_near_copies(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == sorted(by_hand(rows))
    assert sum(r.kept for r in got) == len({r.class_id for r in got})


def test_odd_texts_as_by_hand(spark):
    base, long = prose(1, 120), prose(2, 6_000)
    rows = [(1, base), (2, base.upper() + "!"), (3, edited(base, [5])), (4, edited(base, [60])), (5, edited(base, [60, 100])),
            (6, edited(base, range(0, 120, 20))), (7, None), (8, ""), (9, "..."), (10, "two words"), (11, "two Words"),
            (12, long), (13, edited(long, [10, 4_000])), (14, prose(3, 120)), (15, "a b c d e"), (16, "a b c d e f")]
    check(spark, rows)


def test_chains_and_blocks(spark, monkeypatch):
    """A drift of edits whose ends are unlike, and a group larger than a block."""
    monkeypatch.setattr(jaccard_join, "BLOCK_CLASSES", 7)
    base = prose(9, 200)
    chain = [(i, edited(base, range(0, 6 * i, 6))) for i in range(12)]
    group = [(100 + i, edited(prose(10, 150), [i])) for i in range(40)]
    check(spark, chain + group)


def test_few_long_copies_in_many_blocks(spark, monkeypatch):
    """Most blocks of such a group are empty, and still every link counts once."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 60)
    pairs = [(10 * k + i, edited(prose(20 + k, 150), [40 * i])) for k in range(6) for i in range(2)]
    three = [(100 + i, edited(prose(30, 200), [50 * i])) for i in range(3)]
    check(spark, pairs + three)


def test_repeated_rows_and_columns(spark):
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (None, prose(1, 50)), (2, prose(2, 50))]
    docs = documents(spark, rows).withColumnRenamed("source", "class_id")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_pruning_keeps_what_may_reach_the_threshold():
    for n, least in zip(range(jaccard_join.STEP, 200, jaccard_join.STEP), least_matches(0.8)):
        assert 0 < least < 0.8 * n


def test_empty_table(spark):
    assert mark_near_copies(spark.createDataFrame([], DOCS)).count() == 0
