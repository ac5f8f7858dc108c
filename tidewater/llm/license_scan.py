"""License notices in texts, found by an exact set-similarity join.

A template is a set of words, and a text block of as many words as the template is long
matches when it holds the wanted share of them.  All blocks of all texts are judged,
but few are counted:

* words are ordered by how often the corpus has them, rarest first.  A block that holds
  ``need`` of a template's ``n`` words holds one of its first ``n - need + 1``: only
  around those rare words a block can match (prefix filter);
* a text with fewer than ``need`` of the template's words has no match (length filter);
* a block whose rarest shared word stands at place ``i`` of that order shares only words from
  ``i`` on, so too few of them nearby rule it out (positional filter).

Templates travel with the tasks, so their list has to stay small: license notices are some
hundred texts.  Texts stay where they are read; no document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import slices

#: Bytes as the word rule reads them: A-Z in lower case; digits, letters and all that is not ASCII
#: belong to words, everything else ends one.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Texts are split into words in pieces of so many bytes.
PIECE = 1 << 20

MATCHES = "array<struct<label:string,phrase:boolean,start:long,stop:long,share:double>>"


@dataclass
class Template:
    """``share`` of the different words must stand in one block; of a ``phrase`` all, in order."""
    label: str
    text: str
    share: float = 0.8
    phrase: bool = False
    words: list[bytes] = field(init=False)

    def __post_init__(self) -> None:
        self.words = self.text.encode().translate(FOLD).split()
        if not self.words:
            raise ValueError(f"the template for {self.label} has no words")


PHRASES = [Template("mit", "mit license", 1, True), Template("apache", "apache license", 1, True),
           Template("gpl", "general public license", 1, True)]

#: Opening sentences of well-known licenses, and the short notices that name one.
NOTICES = [
    Template("apache", "Licensed under the Apache License, Version 2.0", 1),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("cc-by", "licensed under CC BY 4.0", 1),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0", 1),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0", 1),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "General Public License as published by the Free Software Foundation"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                    "fee is hereby granted"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]


def word_codes(text: bytes | None, codes: dict[bytes, int]) -> np.ndarray:
    """The code of each word of the text, -1 for words without one."""
    text, parts, start = (text or b"").translate(FOLD), [np.empty(0, np.int32)], 0
    while start < len(text):
        stop = text.find(b" ", start + PIECE)
        stop = len(text) if stop < 0 else stop
        parts.append(np.fromiter(map(codes.get, text[start:stop].split(), repeat(-1)), np.int32))
        start = stop
    return np.concatenate(parts)


def _by_frequency(texts: DataFrame, words: list[bytes]) -> list[bytes]:
    """The words from the one that the corpus has least to the one that it has most."""
    codes = {w: i for i, w in enumerate(words)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words), np.int64)
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                found = word_codes(text, codes)
                counts += np.bincount(found[found >= 0], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(words)), pa.int32()), pa.array(counts)], ["code", "n"])

    counted = texts.mapInArrow(run, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    often = {row.code: row.n for row in counted}
    return [words[i] for i in sorted(range(len(words)), key=lambda i: (often.get(i, 0), words[i]))]


class Matcher:
    """One template against texts given as the ranks of their words by frequency."""

    def __init__(self, template: Template, rank: dict[bytes, int]):
        self.label, self.phrase, self.width = template.label, template.phrase, len(template.words)
        self.ordered = np.array([rank[w] for w in template.words])
        self.ranks = np.unique(self.ordered)
        self.place = np.full(len(rank), -1)
        self.place[self.ranks] = np.arange(len(self.ranks))
        self.need = len(self.ranks) if template.phrase else max(1, ceil(template.share * len(self.ranks) - 1e-9))
        self.seeds = len(self.ranks) - self.need + 1

    def matches(self, text: np.ndarray, at: np.ndarray, held: np.ndarray) -> list[tuple[int, int, float]]:
        """Start, stop and greatest share of each run of matching blocks.

        ``at`` are the positions of template words in ``text``, ``held`` tells which ranks occur.
        """
        if not held[self.ranks[:self.seeds]].any() or held[self.ranks].sum() < self.need:
            return []
        place = self.place[text[at]]
        at, place = at[place >= 0], place[place >= 0]
        seeds = [np.empty(0, np.int64)]
        for i in range(self.seeds):
            rest, seed = at[place >= i], at[place == i]
            near = np.searchsorted(rest, seed + self.width) - np.searchsorted(rest, seed - self.width, "right")
            seeds.append(seed[near >= self.need])
        seeds = np.sort(np.concatenate(seeds))
        near = np.searchsorted(seeds, at + self.width) > np.searchsorted(seeds, at - self.width, "right")
        at, place = at[near], place[near]
        if not len(at):
            return []

        # A word counts for the blocks that start after its last occurrence before and reach it.
        by_word = np.lexsort((at, place))
        before = np.full(len(at), -1)
        same = place[by_word[1:]] == place[by_word[:-1]]
        before[by_word[1:][same]] = at[by_word[:-1][same]]
        first, last = np.sort(np.maximum(before, np.maximum(at - self.width, -1)) + 1), np.sort(at + 1)

        def shared(start: np.ndarray) -> np.ndarray:
            return np.searchsorted(first, start, "right") - np.searchsorted(last, start, "right")

        if self.phrase:
            start = at[text[at] == self.ordered[0]]
            start = start[(shared(start) >= self.need) & (start + self.width <= len(text))]
            for k, rank in enumerate(self.ordered):
                start = start[text[start + k] == rank]
            return [(s, s + self.width, 1.0) for s in start.tolist()]
        edges = np.unique(np.concatenate([first, last]))
        counts = shared(edges)
        found: list[tuple[int, int, float]] = []
        for k in np.flatnonzero(counts >= self.need):
            start, stop, share = int(edges[k]), min(int(edges[k + 1]) - 1 + self.width, len(text)), counts[k] / len(self.ranks)
            if found and k and counts[k - 1] >= self.need:
                start, _, before_share = found.pop()
                share = max(share, before_share)
            found.append((start, stop, float(share)))
        return found


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, matches``: every place in every text where a template stands.

    A match has the template's label, whether it is a phrase, its first word (from 0) and
    the one after its last, and the share of the template's words that its best block
    holds; blocks next to each other are one match.  Texts are read whole, A-Z in lower case.  Null
    texts count as empty, repeated rows are judged each, an empty table gives an empty result, and
    other columns, whatever their names, play no part.
    """
    templates = PHRASES + NOTICES if templates is None else templates
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    ordered = _by_frequency(texts.select("text"), sorted({w for t in templates for w in t.words}))
    rank = {w: i for i, w in enumerate(ordered)}
    matchers = [Matcher(t, rank) for t in templates]
    kind = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("stop", pa.int64()),
                      ("share", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, found = [], []
            for text in batch.column("text").to_pylist():
                text = word_codes(text, rank)
                at = np.flatnonzero(text >= 0)
                held = np.bincount(text[at], minlength=len(rank)) > 0
                n_words.append(len(text))
                found.append([(m.label, m.phrase, *match) for m in matchers for match in m.matches(text, at, held)])
            ends = np.cumsum([0, *map(len, found)])
            columns = list(zip(*(match for matches in found for match in matches))) or [[]] * 5
            matches = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), matches)],
                ["doc_id", "n_words", "matches"])

    return texts.mapInArrow(run, f"doc_id long, n_words long, matches {MATCHES}")


def license_report(scanned: DataFrame) -> DataFrame:
    """One row per document: its license phrases, all its labels and the best share of a template.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from the phrases alone.
    """
    phrases = F.filter("matches", lambda m: m.phrase)

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    return scanned.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                          F.array_min(F.transform(phrases, lambda m: m.start)).alias("first_word"),
                          F.array_max(F.transform(phrases, lambda m: m.start)).alias("last_word"),
                          labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                          F.coalesce(F.array_max(F.transform("matches", lambda m: m.share)), F.lit(0.0)).alias("score"))
