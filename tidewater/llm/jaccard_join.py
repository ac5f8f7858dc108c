"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Texts with the same n-grams are one class from the start.  Classes that agree on
a band of MinHash values become candidates.  Their values are compared a few at a
time, and a pair is dropped once the posterior probability that it reaches the
threshold is below ``TOLERANCE``; the n-grams of all others are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import whole_groups, words
from tidewater.operators.components import components
from tidewater.session import stored

SHINGLE_WORDS = 5
HASHES, BAND, STEP = 80, 4, 16
TOLERANCE = 1e-6
#: A bucket of candidates is compared in pairs of blocks of at most about so many classes and n-grams.
BLOCK_CLASSES, BLOCK_SHINGLES = 500, 200_000
KNOWN_WORDS = 1 << 19

_RANDOM = np.random.default_rng(20240501)
FACTORS = _RANDOM.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _RANDOM.integers(0, 1 << 63, HASHES, dtype=np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=8).digest())
        return found


def shingles(text: str | None, hashes: dict[str, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of SHINGLE_WORDS words.

    A text with fewer words, or none, is one n-gram as a whole.
    """
    said = words(text)
    numbers = np.fromiter(map(hashes.__getitem__, said), np.uint64, len(said))
    run = min(SHINGLE_WORDS, len(numbers))
    out = np.full(len(numbers) - run + 1, run, np.uint64)
    for k in range(run):
        out = (out ^ numbers[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def minhash(grams: np.ndarray) -> np.ndarray:
    """For each of HASHES functions, the upper half of the least value over the n-grams."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 2048):
        values = grams[None, start:start + 2048] * FACTORS[:, None] + SHIFTS[:, None]
        least = np.minimum(least, values.min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketch(text: Column) -> Column:
    @F.pandas_udf("struct<class_key:binary,n_shingles:int,signature:array<int>>")
    def run(texts: pd.Series) -> pd.DataFrame:
        hashes = _WordHashes()
        rows = []
        for t in texts:
            grams = shingles(t, hashes)
            rows.append((hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), len(grams), minhash(grams)))
        return pd.DataFrame(rows, columns=["class_key", "n_shingles", "signature"])

    return run(text)


def least_matches(threshold: float) -> list[int]:
    """After every STEP values, how many must agree for a pair to stay.

    With a uniform prior, ``m`` of ``n`` agreeing values leave the similarity at or
    above the threshold with the probability that ``n + 1`` draws of that chance
    give at most ``m``.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = (1 - threshold) ** (n + 1), 0
        while chance < TOLERANCE:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def likely_pairs(group: pa.Table, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that this group compares and that stay probable.

    A group of two blocks compares rows of one with rows of the other, so it has no
    pairs if one of them is empty.  Each pair belongs to the first band on which it
    agrees, so none is counted twice.
    """
    signatures, block = _signatures(group), group["block"].to_numpy()
    band, low, high = (group[k][0].as_py() for k in ("band", "low", "high"))
    i, j = np.triu_indices(len(signatures), 1)
    if low != high:
        across = block[i] != block[j]
        i, j = i[across], j[across]
    for earlier in range(band):
        part = signatures[:, earlier * BAND:(earlier + 1) * BAND]
        new = (part[i] != part[j]).any(axis=1)
        i, j = i[new], j[new]
    matches = np.zeros(len(i), np.int64)
    for step, least in enumerate(needed):
        part = signatures[:, step * STEP:(step + 1) * STEP]
        matches += (part[i] == part[j]).sum(axis=1)
        stay = matches >= least
        i, j, matches = i[stay], j[stay], matches[stay]
    return i, j


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, column.max(initial=-1) + 1, 2048):
        pick = (column >= start) & (column < start + 2048)
        held = np.zeros((len(sets), 2048), np.float32)
        held[owner[pick], column[pick] - start] = 1
        out += held @ held.T
    return out


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of equal keys among sorted rows."""
    for table in whole_groups(batches, keys):
        change = np.logical_or.reduce([np.diff(table[k].to_numpy()) != 0 for k in keys])
        edges = [0, *(np.flatnonzero(change) + 1), len(table)]
        yield from (table.slice(start, stop - start) for start, stop in zip(edges, edges[1:]))


GROUP = ["band", "key", "low", "high"]
MEMBER = "band int, key long, low int, high int, node long, block int, n_docs long, signature array<int>"


def _signatures(group: pa.Table) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in group["signature"].chunks]).reshape(-1, HASHES)


def _probable(members: DataFrame, threshold: float) -> DataFrame:
    """The members that still have a probable partner in their group."""
    needed = least_matches(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, GROUP):
            i, j = likely_pairs(group, needed)
            if len(i):
                yield from group.take(np.unique([i, j])).combine_chunks().to_batches()

    return members.mapInArrow(run, MEMBER)


def _links(members: DataFrame, threshold: float) -> DataFrame:
    """Per member with a link in its group: the documents it links to, how many
    texts they are, and the least node that the group's links lead to."""
    needed = least_matches(threshold)
    names = ["node", "root", "n_texts", "n_docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for group in _groups(batches, GROUP):
            i, j = likely_pairs(group, needed)
            sets = [shingles(t, hashes) for t in group["text"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            common = overlaps(sets)[i, j]
            linked = common >= threshold * (sizes[i] + sizes[j] - common) - 1e-6
            i, j = np.concatenate([i[linked], j[linked]]), np.concatenate([j[linked], i[linked]])
            if not len(i):
                continue
            node, docs = group["node"].to_numpy(), group["n_docs"].to_numpy()
            root, before = node.copy(), None
            while before is None or (root != before).any():
                before = root.copy()
                np.minimum.at(root, i, before[j])
            own = np.unique(i)
            columns = [node, root, np.bincount(i, minlength=len(node)),
                       np.bincount(i, docs[j], len(node)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c[own], pa.int64()) for c in columns], names)

    return members.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _grouped(members: DataFrame) -> DataFrame:
    return members.repartition(*GROUP).sortWithinPartitions(*GROUP)


def mark_near_copies(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
                     with_document: bool = False) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links, n_linked_texts, kept``.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word runs is at least ``threshold``; ``n_links`` counts all documents
    linked to this one, copies included, and ``n_linked_texts`` those texts whose
    sets differ.  Documents joined by links, directly or through others, are one
    class, named by its greatest id, and one row of it is ``kept``.  No list of
    links leaves a task: a group of many near copies is compared in blocks, which
    return counts.

    Texts of fewer than five words are one n-gram as a whole; null and empty ones
    are alike.  Null ids come last, repeated rows are copies like any other, and
    an empty table gives an empty result.  With ``with_document`` the input row
    follows as a struct.
    """
    document = F.struct("*") if with_document else F.struct(F.col(text_col))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_no"), F.col(id_col).alias("doc_id"),
                              document.alias("document"), sketch(F.col(text_col)).alias("sketch"))
                  .select("row_no", "doc_id", "document", "sketch.*"), "near-copies")
    classes = stored(rows.groupBy("class_key")
                     .agg(F.max(F.struct("doc_id", "row_no")).alias("best"), F.count("*").alias("n_docs"),
                          F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
                     .withColumn("node", F.col("best.row_no")), "near-copy-classes")

    keys = F.array(*[F.xxhash64(F.slice("signature", b * BAND + 1, BAND)) for b in range(HASHES // BAND)])
    narrow = classes.select("node", "n_shingles", F.posexplode(keys).alias("band", "key"))
    buckets = (narrow.groupBy("band", "key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
               .filter("n > 1")
               .select("band", "key", F.ceil(F.greatest(F.col("n") / BLOCK_CLASSES, F.col("size") / BLOCK_SHINGLES))
                       .cast("int").alias("blocks")))
    placed = (narrow.join(buckets, ["band", "key"])
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("band", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "node", "block"))
    members = placed.join(classes.select("node", "n_docs", "signature"), "node")
    probable = stored(_probable(_grouped(members.select(*[f.split()[0] for f in MEMBER.split(", ")])), threshold),
                      "near-copy-candidates")
    texts = (rows.select(F.col("row_no").alias("node"), F.col("document")[text_col].alias("text"))
             .join(probable.select("node").distinct(), "node", "left_semi"))
    links = stored(_links(_grouped(probable.join(texts, "node")), threshold), "near-copy-links")

    roots = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("n_texts").alias("n_texts"), F.sum("n_docs").alias("n_linked"))
    known = (classes.select("class_key", "best", "n_docs", "node").join(roots, "node", "left").join(counts, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    kept = known.groupBy("root").agg(F.max("best").alias("kept_row"))
    known = known.join(kept, "root").select(
        "class_key", "kept_row", (F.col("n_docs") - 1 + F.coalesce("n_linked", F.lit(0))).alias("n_links"),
        F.coalesce("n_texts", F.lit(0)).alias("n_linked_texts"))
    return (rows.select("row_no", "doc_id", "class_key", *(["document"] if with_document else []))
            .join(known, "class_key")
            .select("doc_id", F.col("kept_row.doc_id").alias("class_id"), "n_links", "n_linked_texts",
                    (F.col("row_no") == F.col("kept_row.row_no")).alias("kept"),
                    *(["document"] if with_document else [])))


def drop_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of every class of near copies, columns unchanged."""
    return mark_near_copies(docs, threshold, with_document=True).filter("kept").select("document.*")
