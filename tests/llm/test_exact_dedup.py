import hashlib

import compare
from corpus import DOCS, documents

from tidewater.llm.exact_dedup import MARK_COPIES_SQL, drop_copies, mark_copies
from tidewater.llm.queries import exact_copy_groups


def test_groups_on_odd_rows(spark):
    docs = documents(spark, [(1, "Same Text"), (7, "same text"), (3, "sAME tEXT"), (4, None), (5, ""), (6, "É"),
                             (8, "é"), (9, "x" * 200_000), (9, "x" * 200_000), (None, "same text")])
    rows = mark_copies(docs).collect()
    same = [r for r in rows if r.text_sha256 == hashlib.sha256(b"same text").hexdigest()]
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in same} == {
        (1, 7, 4, False), (7, 7, 4, True), (3, 7, 4, False), (None, 7, 4, False)}
    assert {r.keep_id for r in rows if r.doc_id in (4, 5)} == {5}, "null text counts as empty"
    assert all(r.kept and r.group_size == 1 for r in rows if r.doc_id in (6, 8)), "only A-Z is folded"
    assert sorted(r.kept for r in rows if r.doc_id == 9) == [False, True], "of repeated rows one stays"


def test_documents_keep_their_columns(spark):
    docs = documents(spark, [(1, "a"), (2, "A"), (3, "b")]).withColumnRenamed("source", "kept").withColumnRenamed("lang", "digest")
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_empty_table(spark):
    assert mark_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_same_rows_as_sql(spark, sf001):
    assert compare.assert_same_rows(exact_copy_groups(spark, sf001), compare.duck_connect(sf001), MARK_COPIES_SQL) > 0
