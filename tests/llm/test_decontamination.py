import numpy as np
from corpus import DOCS, documents, prose

from tidewater.llm.decontamination import align, contaminated_documents, drop_contaminated, words, words_needed

ITEMS = "item_id long, text string"


def smith_waterman(a, b):
    """The textbook table, cell by cell."""
    h = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i, j] = max(0, h[i - 1, j - 1] + (1 if x == y else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
    return h.max()


def test_alignment_scores():
    rng = np.random.default_rng(1)
    pairs = [(rng.integers(1, 5, rng.integers(1, 40)), rng.integers(1, 5, rng.integers(1, 25))) for _ in range(60)]
    got = align([a for a, _ in pairs], [b for _, b in pairs])
    assert got.tolist() == [smith_waterman(a, b) for a, b in pairs]


def test_copies_and_edits_are_found(spark):
    items = [(i, prose(100 + i, 30)) for i in range(5)] + [(9, None), (10, "two words"), (0, prose(100, 30)), (None, "x y z")]
    w = items[1][1].split()
    edited = " ".join(("changed" if i % 7 == 3 else x) for i, x in enumerate(w) if i != 12)
    rows = [(1, prose(1, 200) + " " + items[0][1].upper() + "! " + prose(2, 200)), (2, prose(3, 50) + " " + edited),
            (3, prose(4, 5_000)), (4, None), (5, ""), (6, " ".join(items[2][1].split()[:8])), (None, items[3][1]),
            (7, prose(5, 30_000) + " " + items[4][1]), (7, items[3][1])]
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame(items, ITEMS)
    found = {(r.doc_id, r.item_id): r.score for r in contaminated_documents(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (None, 3), (7, 4), (7, 3)}  # eight words of 30 are too few
    assert found[1, 0] == 1.0 and 0.5 < found[2, 1] < 1.0
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert contaminated_documents(none, spark.createDataFrame([(1, "a b c d")], ITEMS)).count() == 0
    assert contaminated_documents(documents(spark, [(1, "a b c d")]), items).count() == 0


def test_edited_excerpts_short_items_and_other_scripts_are_found(spark):
    long, edited = prose(50, 500), prose(51, 40).split()
    items = [(1, long), (2, " ".join(edited)), (3, "Quartz heliograph"), (4, "\u5317\u4eac\u662f\u4e2d\u56fd\u7684\u9996\u90fd"), (5, prose(52, 2_600)), (6, "...")]
    for i in np.random.default_rng(5).choice(40, 12, replace=False):
        edited[i] = "changed"
    excerpt = " ".join(long.split()[130:370])
    crossing = " ".join(prose(52, 2_600).split()[970:1_030])
    rows = [(1, f"{prose(60, 100)} {excerpt} {prose(61, 100)}"), (2, f"{prose(62, 30)} {' '.join(edited)} {prose(63, 30)}"),
            (3, f"{prose(64, 30)} quartz, heliograph! {prose(65, 9)}"), (4, "quartz and a heliograph"), (5, "\u5c0f\u660e\u77e5\u9053\u5317\u4eac\u662f\u4e2d\u56fd\u7684\u9996\u90fd\u5417"),
            (6, prose(66, 50) + " " + crossing), (7, prose(52, 2_600)), (8, "\u4e2d\u56fd\u7684"), (9, prose(67, 4_000))]
    found = {(r.doc_id, r.item_id): r.score for r in contaminated_documents(documents(spark, rows), spark.createDataFrame(items, ITEMS)).collect()}
    assert set(found) == {(1, 1), (2, 2), (3, 3), (5, 4), (6, 5), (7, 5)}
    assert found[7, 5] == found[3, 3] == found[5, 4] == 1.0


def test_small_corpus_equals_aligning_every_text_with_every_item(spark):
    """Texts made of pieces of items with every ninth word changed."""
    rng = np.random.default_rng(3)
    items = [(i, prose(200 + i, int(n), 60)) for i, n in enumerate(rng.integers(3, 45, 12))]
    rows = []
    for i in range(40):
        item = items[i % 12][1].split()
        part = item[: int(rng.integers(1, len(item) + 1))]
        rows.append((i, " ".join([prose(300 + i, 20), *("x" if k % 9 == 8 else w for k, w in enumerate(part)), prose(400 + i, 20)])))
    want = {(i, j) for i, text in rows for j, item in items if smith_waterman(words(text), words(item)) >= words_needed(len(words(item)))}
    got = contaminated_documents(documents(spark, rows), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and 10 < len(want) < 200
