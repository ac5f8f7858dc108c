"""Benchmark items found again in training texts, also when edited.

Rare word n-grams of the test items are the seeds.  Wherever a document holds a
seed, the passage around it meets the seed's item in a Smith-Waterman alignment
of words, whose score says how much of the item the passage repeats.

How much is too much depends on the item's length (``words_needed``): unrelated
texts align over some six words whatever their length, so a long item shows in a smaller
part of it than a short one.  A copy that keeps no SEED_WORDS words in a row is not found.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import slices

#: Thai to Khmer, kana and Chinese characters are written without spaces: each counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")

SEED_WORDS = 3
#: Of STRIDE n-grams in a row, those are seeds that occur in at most SPREAD times as many documents as the rarest.
STRIDE, SPREAD = 8, 10
BLOCK_CHARS = 4_000_000
PAIRS_AT_ONCE, TEXTS_AT_ONCE, SLICE_BYTES = 256, 64, 1 << 18
#: Longer items are aligned in pieces of so many words, which bounds an alignment's memory.
PIECE_WORDS = 1000
#: Fewer aligned words than this happen by chance; so many, or this share of an item, do not.
CHANCE_WORDS, EXCERPT_WORDS, SHARE = 8, 50, 0.35


def words(text: str | None) -> list[str]:
    """Lower-cased words of the whole text; null has none."""
    return WORD.findall(text.lower()) if text else []


def words_needed(length: int, share: float = SHARE) -> int:
    """Of an item of ``length`` words, how many must align: all of a very short one,
    then ``share``, and of a long item no more than a long excerpt has."""
    return min(length, max(CHANCE_WORDS, ceil(share * length)), EXCERPT_WORDS)


@dataclass(frozen=True)
class TestItems:
    """Some test items as word numbers, and their n-grams with the place of each."""

    ids: list[int]
    lengths: list[int]
    texts: list[np.ndarray]   # pieces of at most PIECE_WORDS words
    of: list[int]             # the item of each piece
    vocabulary: dict[str, int]
    short: dict[tuple[int, ...], list[int]]  # items too short for an n-gram, by their words
    keys: np.ndarray      # sorted n-gram hashes, one entry for each place
    item: np.ndarray      # the piece it belongs to
    place: np.ndarray


def _mix(numbers: np.ndarray) -> np.ndarray:
    """A hash of every run of SEED_WORDS word numbers (0, an unknown word, counts as any other)."""
    if len(numbers) < SEED_WORDS:
        return np.empty(0, np.uint64)
    out = np.zeros(len(numbers) - SEED_WORDS + 1, np.uint64)
    for k in range(SEED_WORDS):
        part = numbers[k:k + len(out)].astype(np.uint64)
        out = (out ^ part) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def read_items(rows: list[tuple[int, str]]) -> TestItems:
    vocabulary: dict[str, int] = {}
    wholes = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(t)], np.int64) for _, t in rows]
    pieces = [(t[start:start + PIECE_WORDS], i) for i, t in enumerate(wholes) for start in range(0, len(t), PIECE_WORDS)]
    short: dict[tuple[int, ...], list[int]] = {}
    for i, t in enumerate(wholes):
        if 0 < len(t) < SEED_WORDS:
            short.setdefault(tuple(t.tolist()), []).append(i)
    keys = [_mix(t) for t, _ in pieces]
    flat = np.concatenate([*keys, np.empty(0, np.uint64)])
    order = np.argsort(flat, kind="stable")
    return TestItems([i for i, _ in rows], [len(t) for t in wholes], [t for t, _ in pieces], [i for _, i in pieces], vocabulary, short,
                     flat[order], np.repeat(np.arange(len(pieces)), [len(k) for k in keys])[order],
                     np.concatenate([*[np.arange(len(k)) for k in keys], np.empty(0, np.int64)])[order])


def _known_runs(texts: list[str | None], items: TestItems) -> tuple[np.ndarray, ...]:
    """The texts' word numbers end to end, each text followed by a 0, where the texts
    begin (with the end as the last entry), where n-grams without an unknown word
    start, and in which text each of these lies."""
    number, flat, begins = items.vocabulary.get, [], [0]
    for text in texts:
        flat += [number(w, 0) for w in words(text)]
        flat.append(0)
        begins.append(len(flat))
    numbers, begins = np.array(flat, np.int64), np.array(begins)
    known = np.concatenate([[0], np.cumsum(numbers > 0)])
    starts = np.flatnonzero(known[SEED_WORDS:] - known[:-SEED_WORDS] == SEED_WORDS)
    return numbers, begins, starts, np.searchsorted(begins, starts, "right") - 1


def document_frequencies(docs: DataFrame, items: TestItems) -> np.ndarray:
    """In how many documents of the corpus each distinct n-gram of the items occurs."""
    distinct = np.unique(items.keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(distinct), np.int64)
        for batch in slices(batches, SLICE_BYTES):
            numbers, _, starts, text = _known_runs(batch.column(0).to_pylist(), items)
            keys = _mix(numbers)[starts]
            at = np.minimum(np.searchsorted(distinct, keys), len(distinct) - 1)
            held = np.unique((text * len(distinct) + at)[distinct[at] == keys])  # once for each text
            seen += np.bincount(held % len(distinct), minlength=len(distinct))
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["gram", "n"])

    out = np.zeros(len(distinct), np.int64)
    if len(distinct):
        for row in docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
            out[row[0]] = row[1]
    return out


def rare_seeds(items: TestItems, frequency: np.ndarray) -> TestItems:
    """The items with only their seeds: the rare ones of any STRIDE n-grams in a row.

    What no document holds leads nowhere and is left out.  Where an item is often
    copied and sometimes edited, the n-grams that the edits spare are hardly more
    frequent than the rest, so they stay.
    """
    seen = frequency[np.searchsorted(np.unique(items.keys), items.keys)]
    seen = np.where(seen > 0, seen, np.iinfo(np.int64).max // SPREAD)
    keep = np.zeros(len(items.keys), bool)
    by_item = np.lexsort([items.place, items.item])
    for rows in np.split(by_item, np.flatnonzero(np.diff(items.item[by_item])) + 1):
        for start in range(max(1, len(rows) - STRIDE + 1)):
            window = rows[start:start + STRIDE]
            if len(window):
                keep[window] |= seen[window] <= SPREAD * seen[window].min()
    keep &= seen < np.iinfo(np.int64).max // SPREAD
    return replace(items, keys=items.keys[keep], item=items.item[keep], place=items.place[keep])


def align(passages: list[np.ndarray], items: list[np.ndarray], mismatch: int = 1, gap: int = 1) -> np.ndarray:
    """Smith-Waterman scores of word numbers, one for each pair: a match counts 1,
    a mismatch and every gap word take off as given.  All pairs advance together."""
    wide, tall = max(map(len, passages)), max(map(len, items))
    a = np.full((len(passages), wide), -1, np.int64)
    b = np.full((len(items), tall), -2, np.int64)
    for i, (p, t) in enumerate(zip(passages, items)):
        a[i, :len(p)], b[i, :len(t)] = p, t
    a[a == 0] = -1
    slope = gap * np.arange(wide)
    last = np.zeros((len(passages), wide + 1), np.int64)
    best = np.zeros(len(passages), np.int64)
    for row in range(tall):
        step = np.where(a == b[:, row, None], 1, -mismatch)
        now = np.maximum(np.maximum(last[:, :-1] + step, last[:, 1:] - gap), 0)
        now = np.maximum.accumulate(now + slope, axis=1) - slope
        last[:, 1:] = now
        best = np.maximum(best, now.max(axis=1))
    return best


def _matches(texts: list[str | None], items: TestItems, share: float) -> list[list[tuple[int, float]]]:
    """Per text, the items that it repeats, with the share of their words that align."""
    found: list[dict[int, int]] = [{} for _ in texts]  # aligned words by piece
    whole: list[set[int]] = [set() for _ in texts]
    firsts = np.array(sorted({k[0] for k in items.short}), np.int64)
    waiting: dict[tuple[int, int, int], np.ndarray] = {}

    def settle() -> None:
        pairs = sorted(waiting, key=lambda p: len(items.texts[p[1]]))
        for start in range(0, len(pairs), PAIRS_AT_ONCE):
            some = pairs[start:start + PAIRS_AT_ONCE]
            for (row, item, _), score in zip(some, align([waiting[p] for p in some], [items.texts[p[1]] for p in some])):
                if score >= min(CHANCE_WORDS, len(items.texts[item])):
                    found[row][item] = max(found[row].get(item, 0), int(score))
        waiting.clear()

    for first_row in range(0, len(texts), TEXTS_AT_ONCE):
        numbers, begins, starts, text = _known_runs(texts[first_row:first_row + TEXTS_AT_ONCE], items)
        for at in np.flatnonzero(np.isin(numbers, firsts)):
            for n in range(1, SEED_WORDS):
                for i in items.short.get(tuple(numbers[at:at + n].tolist()), []):
                    whole[first_row + int(np.searchsorted(begins, at, "right")) - 1].add(i)
        keys = _mix(numbers)[starts]
        first, last = np.searchsorted(items.keys, keys, "left"), np.searchsorted(items.keys, keys, "right")
        for hit in np.flatnonzero(last > first):
            low, high = begins[text[hit]], begins[text[hit] + 1] - 1
            for seed in range(first[hit], last[hit]):
                item = int(items.item[seed])
                length = len(items.texts[item])
                begin = starts[hit] - items.place[seed]  # where the item would start if nothing was edited
                spot = (first_row + int(text[hit]), item, int((begin - low) // max(1, length // 2)))
                if spot not in waiting:
                    waiting[spot] = numbers[max(low, begin - length // 2):min(high, begin + length + length // 2 + 1)]
        if len(waiting) >= 4 * PAIRS_AT_ONCE:
            settle()
    settle()
    matches = []
    for pieces, verbatim in zip(found, whole):
        aligned = {i: items.lengths[i] for i in verbatim}
        for piece, score in pieces.items():
            aligned[items.of[piece]] = aligned.get(items.of[piece], 0) + score
        matches.append([(items.ids[i], n / items.lengths[i]) for i, n in sorted(aligned.items())
                        if n >= words_needed(items.lengths[i], share)])
    return matches


def _finder(items: TestItems, share: float) -> Callable[[str], Column]:
    @F.pandas_udf("array<struct<item_id:long,score:double>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "score": s} for i, s in m] for m in _matches(list(texts), items, share)],
                         dtype=object)

    return find


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> Column:
    """An expression over ``text``: the test items that it repeats, as
    ``array<struct<item_id, score>>``.

    ``score`` is the alignment score over the item's words: 1 for a verbatim copy,
    less for every edited word or for an excerpt.  ``share`` of an item of ordinary length
    must align, see ``words_needed``; very short items count only word for word, so a
    benchmark of single words matches many texts.  Items come to the tasks in blocks of about
    BLOCK_CHARS characters, each with its own seeds, so a benchmark of any size is
    searched whole, and texts and items of any length are.  Null items and items without a word
    match nothing; of repeated items each is reported.  Null and empty texts match nothing,
    and repeated rows are judged each.  Without documents or items nothing is found.  Other
    columns, whatever their names, play no part.
    """
    known = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    parts = []
    for block in range(blocks):
        rows = known.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = read_items(sorted((r.item_id, r.text) for r in rows))
        items = rare_seeds(items, document_frequencies(docs, items))
        parts.append(_finder(items, share)("text"))
    empty = F.array().cast("array<struct<item_id:bigint,score:double>>")
    return F.concat(*parts) if parts else empty


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """``doc_id, item_id, score`` for every document and test item that it repeats."""
    return (docs.select("doc_id", F.explode(benchmark_matches(docs, benchmark, share)).alias("match"))
            .select("doc_id", "match.item_id", "match.score"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """``docs`` without those that repeat a test item, columns unchanged."""
    return docs.filter(F.size(benchmark_matches(docs, benchmark, share)) == 0)
