import hashlib
import re

import pytest
from corpus import DOCS, documents, prose

from tidewater.llm import repeated_passages
from tidewater.llm.repeated_passages import LAST_ID, PASSAGE, remove_repeats


def by_hand(rows):
    """Every passage of every earlier document, looked up one by one."""
    out = {}
    for i, t in rows:
        data = (t or "").encode()
        seen = {d[p:p + PASSAGE] for j, u in rows if (LAST_ID if j is None else j) < (LAST_ID if i is None else i)
                for d in [(u or "").encode()] for p in range(len(d) - PASSAGE + 1)}
        gone = bytearray(len(data))
        for p in range(len(data) - PASSAGE + 1):
            if data[p:p + PASSAGE] in seen:
                gone[p:p + PASSAGE] = b"x" * PASSAGE
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i, len(data)] = (len(data) - len(kept), len(re.findall(b"x+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("hot", [1, 1000])
def test_odd_texts_as_by_hand(spark, monkeypatch, hot):
    monkeypatch.setattr(repeated_passages, "HOT_VARIANTS", hot)
    shared, other = prose(1, 60), prose(2, 40)
    rows = [(5, prose(3, 50) + shared + prose(4, 50)), (2, other + shared), (9, shared[40:200] + other[10:] + shared[:70]),
            (3, other[:49]), (4, other[:50]), (6, None), (7, ""), (8, "=" * 400), (10, "=" * 333 + "é" * 60), (11, "é" * 200),
            (12, "ab" * 100), (13, "b" + "ab" * 60), (14, shared), (15, shared), (None, "x" + other), (16, shared[:100] + "!" + shared[100:]),
            (17, other[:30] + shared[:30] + other[30:]), (18, shared[1:51]), (19, shared[1:50]), (20, prose(5, 20_000) + other)]
    got = {(r.doc_id, r.n_bytes): (r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(documents(spark, rows)).collect()}
    assert got == by_hand(rows)


def test_rows_that_repeat_an_id(spark):
    a, b = prose(1, 30), prose(2, 30)
    got = remove_repeats(documents(spark, [(1, a), (1, a), (1, b), (2, a + b)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (1, 0), (2, len(a + b))]
    assert {bytes(r.kept) for r in got if r.doc_id == 1} == {a.encode(), b.encode()}


def test_texts_without_an_id_keep_their_own_spans(spark):
    """The first 25 bits of the two texts' hashes are equal."""
    a, b = prose(1, 60), prose(2, 60)
    got = remove_repeats(documents(spark, [(1, a), (None, "577 " + a), (None, "1132 " + b)])).collect()
    assert {bytes(r.kept).decode(): r.n_removed for r in got} == {a: 0, "577 ": len(a), "1132 " + b: 0}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_greatest_and_missing_ids_stay_themselves(spark):
    greatest = 2**63 - 1
    rows = [(greatest, "a" * 60), (None, "b" * 60), (1, "a" * 60)]
    got = {r.doc_id: r.n_removed for r in remove_repeats(documents(spark, rows)).collect()}
    assert got == {greatest: 60, None: 0, 1: 0}
