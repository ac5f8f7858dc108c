"""License notices against a count of every block of every text."""

import random
import re
from math import ceil

from corpus import DOCS, documents

from tidewater.llm.license_scan import NOTICES, PHRASES, Template, license_report, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def blocks(text, template):
    """(first word, share) of every block that matches."""
    words, wanted = split(text), split(template.text)
    kinds = set(wanted)
    for start in range(len(words)):
        block = words[start:start + len(wanted)]
        held = len(kinds & set(block))
        if block == wanted if template.phrase else held >= ceil(template.share * len(kinds) - 1e-9):
            yield start, held / len(kinds)


def check(spark, rows, templates):
    got = {r.doc_id: r for r in scan_licenses(documents(spark, rows), templates).collect()}
    for doc_id, text in rows:
        assert got[doc_id].n_words == len(split(text))
        for label in {t.label for t in templates}:
            [template] = [t for t in templates if t.label == label]
            matches, want = [m for m in got[doc_id].matches if m.label == label], list(blocks(text, template))
            if template.phrase:
                assert [m.start for m in matches] == [s for s, _ in want]
                continue
            width = len(template.words)
            starts = {s for m in matches for s in range(m.start, max(m.start + 1, m.stop - width + 1))}
            assert starts <= {s for s, _ in want}
            assert {s for s, _ in want if s + width <= got[doc_id].n_words} <= starts
            assert max((m.share for m in matches), default=0) == max((share for _, share in want), default=0)


def test_equals_counting_every_block(spark):
    """Texts of few different words, so that nearly every block shares some with a template."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(14)]
    templates = [Template("a", "w0 w1 w2 w3 w4 w5 w6 w7"), Template("b", "w3 w3 w9 w1 w12", 0.7), Template("c", "w5 w2", 1, True),
                 Template("d", "w8 w8 w13", 1, True), Template("e", "w7", 1)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(0, 60)))) for i in range(300)]
    check(spark, rows, templates)


def test_report(spark):
    mit = next(t.text for t in NOTICES if t.label == "mit")
    edited = mit.replace("hereby", "herewith").replace("obtaining", "with").upper()
    docs = documents(spark, [
        (1, "Under the MIT-License, or (MIT\nLicense)."), (2, f"Some words. {edited} and more"), (3, None), (4, ""),
        (5, "licensed under CC BY-NC 4.0."), (6, "license mit; apache\x7flicense; General Public Licenses"),
        (7, "é" * 100_000 + " " + "x " * 600_000 + "GNU General Public License"), (8, "mit éapache license"), (8, "mit éapache license")])
    got = sorted(tuple(r) for r in license_report(scan_licenses(docs)).collect())
    assert [r[:7] for r in got] == [
        (1, 7, 2, 2, 5, "mit", "mit"), (2, 4 + len(split(mit)), 0, None, None, "", "mit"), (3, 0, 0, None, None, "", ""),
        (4, 0, 0, None, None, "", ""), (5, 7, 0, None, None, "", "cc-by-nc"), (6, 7, 1, 2, 2, "apache", "apache"),
        (7, 600_005, 1, 600_002, 600_002, "gpl", "gpl"), (8, 3, 0, None, None, "", ""), (8, 3, 0, None, None, "", "")]
    assert 0.8 <= got[1][7] < 1 and got[0][7] == 1 and got[2][7] == 0


def test_empty_table_and_clashing_columns(spark):
    assert scan_licenses(spark.createDataFrame([], DOCS)).count() == 0
    clash = spark.createDataFrame([(1, "mit license", "x", 5)], "doc_id long, text string, matches string, n_words int")
    assert license_report(scan_licenses(clash, PHRASES)).first().n_base == 1
