import pytest
from corpus import DOCS, documents, prose

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents: toxic ones say ``zork...``, and there are copies, near copies and a leak."""
    path = str(tmp_path_factory.mktemp("corpus"))
    leak = prose(900, 30)
    rows = [(i, prose(i, 100) + (" zorkan zorkel zorkit" if i % 5 == 0 else "")) for i in range(300)]
    rows += [(1000, rows[1][1].upper()), (1001, rows[2][1] + " more"), (1002, prose(901, 50) + " " + leak), (1003, None)]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_decision_takes_effect(spark, folder):
    out = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in out} == {i for i in range(300) if i % 5 and i not in (1, 2)} | {1000, 1001, 1003}
    assert all(r.restored for r in out if r.doc_id != 1003)


def test_stages_keep_columns_and_take_empty_tables(spark, folder):
    none = spark.createDataFrame([], DOCS)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, none, folder)
        assert out.count() == 0
        assert name == "piece ids" or out.columns == none.columns
