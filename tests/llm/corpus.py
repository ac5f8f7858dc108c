"""Small document tables for the tests of the corpus operators."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], DOCS)


def prose(seed, n_words, vocabulary=400):
    """Invented text: words are numbers spelled with letters."""
    rng = random.Random(seed)
    return " ".join("w" + "abcdefghij"[rng.randrange(10)] + str(rng.randrange(vocabulary)) for _ in range(n_words))
