import numpy as np
from corpus import DOCS, documents, prose

from tidewater.llm.toxicity import drop_toxic, fit_cumulative_link, score_documents

LABELS = "doc_id long, toxic int"


def labelled(n, start=0):
    """Invented texts; made-up insults all begin with ``zork`` and end anyhow."""
    rows, labels = [], []
    for i in range(start, start + n):
        words, toxic = prose(i, 120).split(), i % 5 == 0
        if toxic:
            for k in range(1 + i % 4):
                words.insert(7 * k, f"zork{i * 31 % 97}{k}")
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_texts(spark):
    rows, labels = labelled(400)
    new, truth = labelled(200, 1000)
    odd = [(5000, None), (5001, ""), (None, "zork1 zork2 zork3"), (5002, prose(1, 40_000)), (5002, prose(1, 40_000))]
    docs = documents(spark, rows + new + odd)
    scores = score_documents(docs, spark.createDataFrame([*labels, (1, None), (None, 1), (3, 0)], LABELS)).collect()
    assert len(scores) == len(rows + new + odd)
    by_id = {r.doc_id: r for r in scores}
    assert np.mean([by_id[i].toxic == bool(t) for i, t in truth]) > 0.98
    assert not any(by_id[i].toxic for i in (5000, 5001, 5002)) and by_id[None].toxic
    few, many = ([by_id[i].expected_severity for i, t in truth if t and i % 4 == k] for k in (0, 3))
    assert np.mean(few) < np.mean(many)


def test_kept_documents_are_whole(spark):
    rows, labels = labelled(300)
    docs = documents(spark, rows).withColumnRenamed("source", "grade")
    kept = drop_toxic(docs, spark.createDataFrame(labels, LABELS))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, t in labels if not t}


def test_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 3))
    y = np.searchsorted([-1.0, 0.5, 2.0], x @ [1.0, -2.0, 0.0] + rng.logistic(size=4000))
    weights, thresholds = fit_cumulative_link(x, y, ridge=0)
    assert np.allclose(weights, [1, -2, 0], atol=0.15) and np.allclose(thresholds, [-1, 0.5, 2], atol=0.15)


def test_empty_tables_and_missing_labels(spark):
    docs, labels = documents(spark, [(1, "a b")]), spark.createDataFrame([], LABELS)
    assert [r.toxic for r in score_documents(docs, labels).collect()] == [False]
    assert score_documents(spark.createDataFrame([], DOCS), labels).count() == 0
