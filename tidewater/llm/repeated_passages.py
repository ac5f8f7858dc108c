"""Byte passages that an earlier document already holds, found by prefix doubling.

Every byte position gets a rank for the string of 1, 2, 4, 8, 16, ANCHOR and at last
PASSAGE bytes that starts there; each rank comes from the pair of shorter ranks at
two offsets.  Ranks are 64-bit names that follow from the bytes, so equal
strings have equal ranks in all documents and each doubling is local.

Spark compares ranks in three rounds, and what is unique leaves after each:

1. at ANCHOR bytes, at the position with the least rank of every passage, which any
   copy of the passage has as well, so one row stands for a run of neighbouring
   passages;
2. at the whole run, which settles the inside of long copies;
3. at each single passage of the runs that differ, at the edges of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import slices, whole_groups
from tidewater.session import stored

PASSAGE = 50
ANCHOR = 20
#: Small enough for a processor's cache to hold the ranks.
SLICE_BYTES = 1 << 16
#: An anchor with more different runs than this is compared in many tasks.
HOT_VARIANTS = 1000
#: A run's start and length share one long.
LENGTH_BITS = 6
LAST_ID = (1 << 63) - 1


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out += right
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def ranks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the strings of ANCHOR and of PASSAGE bytes at every position."""
    rank, length, found = data.astype(np.uint64) + np.uint64(1), 1, []
    for wanted in (ANCHOR, PASSAGE):
        while length < wanted:
            offset = min(length, wanted - length)
            rank = _pair(rank[:-offset], rank[offset:])
            length += offset
        found.append(rank)
    return found[0], found[1]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        offset = min(covered, width - covered)
        values = np.minimum(values[:-offset], values[offset:])
        covered += offset
    return values


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)), offsets - offsets[0]


def passage_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring passages with one least anchor, for texts laid end to end.

    Returns each run's anchor rank, the rank of all its bytes, its text, its start
    in that text and its number of passages (at most PASSAGE, so that the ranks of
    the first and the last passage cover it).
    """
    if len(data) < PASSAGE:
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    anchors, whole = ranks(data)
    least = _least(anchors, PASSAGE - ANCHOR + 1)
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    at = np.flatnonzero(room >= PASSAGE)
    if not len(at):
        return passage_runs(data[:0], offsets[:1])
    value = least[at]
    first = np.concatenate([[0], np.flatnonzero((np.diff(at) != 1) | (value[1:] != value[:-1])) + 1])
    length = np.diff(np.append(first, len(at)))
    parts = -(-length // PASSAGE)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(first, parts) + PASSAGE * within
    length = np.minimum(np.repeat(length, parts) - PASSAGE * within, PASSAGE)
    begin = at[start]
    text = np.searchsorted(offsets, begin, "right") - 1
    content = _pair(whole[begin], whole[begin + length - 1] + length.astype(np.uint64))
    return value[start], content, text, begin - offsets[text], length


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, doc, own, text``: ``doc`` orders the documents, and ``own`` tells apart
    different texts under one ``doc``.

    It is the text's whole hash where several rows share an id, and 0 elsewhere,
    which takes next to no room in compressed shuffles.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    repeated = stored(texts.groupBy("doc").agg(F.count("*").alias("n_rows")).filter("n_rows > 1"), "repeated-ids")
    return texts.join(repeated, "doc", "left").select(
        "doc_id", "doc", F.when(F.col("n_rows") > 1, F.xxhash64("text")).otherwise(F.lit(0)).cast("long").alias("own"), "text")


def _anchors(texts: DataFrame, with_runs: bool) -> DataFrame:
    names = ["anchor", "doc", "content", "at", "own"] if with_runs else ["anchor", "doc"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            anchor, content, text, start, length = passage_runs(*_text_bytes(batch.column("text")))
            columns = [anchor.view(np.int64), batch.column("doc").to_numpy()[text]]
            if with_runs:
                columns += [content.view(np.int64), (start << LENGTH_BITS) | length, batch.column("own").to_numpy()[text]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return texts.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _open_runs(texts: DataFrame) -> DataFrame:
    """The runs listed with each text, with the ranks of their passages.

    A run is one row.  Runs of an anchor with very many variants are one row for
    each passage, salted with its rank, so that they spread over all tasks.
    """
    names = ["anchor", "salt", "doc", "own", "start", "passages"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            data, offsets = _text_bytes(batch.column("text"))
            runs = batch.column("runs")
            text = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
            anchor, start, length, hot = (runs.flatten().field(k).to_numpy(zero_copy_only=False)
                                          for k in ("anchor", "start", "length", "hot"))
            rows = np.repeat(np.arange(len(length)), np.where(hot, length, 1))
            start = start[rows] + np.arange(len(rows)) - np.searchsorted(rows, rows)
            length, hot, text = np.where(hot[rows], 1, length[rows]), hot[rows], text[rows]
            ends = np.cumsum(length)
            at = np.repeat(offsets[text] + start - ends + length, length) + np.arange(ends[-1])
            passages = ranks(data)[1][at].view(np.int64)
            ids = [batch.column(k).to_numpy()[text] for k in ("doc", "own")]
            columns = [anchor[rows], np.where(hot, passages[ends - length], 0), *ids, start]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(passages))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), lists], names)

    return texts.mapInArrow(run, "anchor long, salt long, doc long, own long, start long, passages array<long>")


def _covered_passages(runs: DataFrame) -> DataFrame:
    """Spans of passages that an earlier document among the runs of one anchor has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["anchor", "salt"]):
            doc, own, start = (group[k].to_numpy() for k in ("doc", "own", "start"))
            lists = group["passages"].combine_chunks()
            length = lists.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(doc)), length)
            place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
            _, first, same = np.unique(lists.flatten().to_numpy(), return_index=True, return_inverse=True)
            found = np.flatnonzero(doc[row[first]][same] < doc[row])  # rows come in the order of documents
            row, place = row[found], place[found]
            breaks = np.flatnonzero((np.diff(row) != 0) | (np.diff(place) != 1)) + 1
            opens, closes = np.append(0, breaks)[:len(row)], np.append(breaks, len(row))[:len(row)] - 1
            columns = [doc[row[opens]], own[row[opens]], place[opens], place[closes]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "own", "start", "last"])

    ordered = runs.repartition("anchor", "salt").sortWithinPartitions("anchor", "salt", "doc")
    return ordered.mapInArrow(run, "doc long, own long, start long, last long")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc, own, start, stop``: byte spans that earlier documents cover; they overlap."""
    shared = stored(_anchors(texts, False).groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                    .filter("first < last").select("anchor"), "shared-anchors")
    runs = stored(_anchors(texts, True).join(shared, "anchor")
                  .select("anchor", "content", "doc", "own", F.shiftright("at", LENGTH_BITS).alias("start"),
                          F.col("at").bitwiseAND((1 << LENGTH_BITS) - 1).alias("length")),
                  "shared-runs")

    variants = runs.groupBy("anchor", "content").agg(F.min("doc").alias("first"))
    open_anchors = variants.groupBy("anchor").agg(F.count("*").alias("n"), F.min("first").alias("least"),
                                                  F.max("first").alias("greatest"))
    open_anchors = open_anchors.filter("n > 1 AND least < greatest").select("anchor", (F.col("n") > HOT_VARIANTS).alias("hot"))
    judged = stored(runs.join(variants.join(open_anchors, "anchor", "left"), ["anchor", "content"])
                    .filter("first < doc OR hot IS NOT NULL")
                    .select(F.when(F.col("first") == F.col("doc"), F.col("anchor")).alias("anchor"), "doc", "own", "start",
                            "length", "hot"), "judged-runs")
    settled = (judged.filter("anchor IS NULL")
               .select("doc", "own", "start", (F.col("start") + F.col("length") - 1).alias("last")))

    differing = (judged.filter("anchor IS NOT NULL").groupBy("doc", "own")
                 .agg(F.collect_list(F.struct("anchor", "start", "length", "hot")).alias("runs")))
    found = _covered_passages(_open_runs(texts.join(differing, ["doc", "own"])))
    return settled.unionByName(found).select("doc", "own", "start", (F.col("last") + PASSAGE).alias("stop"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   with_kept: bool = True) -> DataFrame:
    """Every document without the bytes that earlier documents already hold.

    A byte goes if it lies in a string of PASSAGE bytes that also starts in a
    document with a smaller id; strings never cross documents and are judged on
    the input.  Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and,
    with ``with_kept``, the remaining bytes as ``kept``.

    Null texts are empty and texts shorter than PASSAGE stay whole.  A document
    without an id counts as the last.  Rows that repeat an id are no repeats of each other.
    An empty table gives an empty result.
    """
    texts = _identified(docs, id_col, text_col)
    spans = stored(repeated_spans(texts.drop("doc_id")).groupBy("doc", "own")
                   .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")), "repeated-spans")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_kept)
    def cut(text: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        rows = []
        for t, a, b in zip(text, starts, stops):
            data, kept, end, spans_seen = t.encode(), [], 0, 0
            if a is not None and len(a):
                reach = np.maximum.accumulate(b)
                opens = np.concatenate([[True], a[1:] > reach[:-1]])
                closes = reach[np.append(np.flatnonzero(opens)[1:] - 1, len(a) - 1)]
                for start, stop in zip(a[opens], closes):
                    kept.append(data[end:start])
                    end = stop
                spans_seen = int(opens.sum())
            kept = b"".join([*kept, data[end:]])
            rows.append((len(data), len(data) - len(kept), spans_seen, hashlib.sha256(kept).hexdigest(), kept))
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        return pd.DataFrame(rows, columns=names)[names if with_kept else names[:-1]]

    joined = texts.join(spans, ["doc", "own"], "left")
    return (joined.select("doc_id", cut("text", F.col("spans.start"), F.col("spans.stop")).alias("c")).select("doc_id", "c.*"))
