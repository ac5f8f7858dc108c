"""Texts as SentencePiece ids and back, with very long texts encoded in parallel.

A text of up to CHUNK_CHARS characters goes through the library at once.  A longer
one is cut into chunks of that length that different tasks encode.  A cut may fall
inside a piece, so the state at a cut is the piece that reaches it:

1. every chunk gives a matrix of the best score from each state at its left cut
   to each at its right cut;
2. these max-plus matrices, a few numbers each, are combined pairwise up to one for
   the whole text; going back down settles the state at every cut;
3. every chunk is traced back on its own between its two states.

No piece reaches over a word start, so a chunk's matrix is the product of its
words' matrices, and each different word is scanned once.

Scores follow the model.  In a unigram model a piece adds its score.  In a BPE
model a step costs nothing where the two neighbouring pieces are what merging
makes of their joined text, and is impossible elsewhere; exactly one path is then
possible, and it is what merging the whole text gives.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tidewater.llm.common import slices
from tidewater.session import stored

CHUNK_CHARS = 1 << 16
SPACE = "▁"
WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")
UNIGRAM = 1
IMPOSSIBLE = -np.inf


def _remembered(scan: Callable[[str], object], longest: int = 64) -> Callable[[str], object]:
    """The scan of a word, remembered unless the word is long."""
    known = lru_cache(1 << 17)(scan)
    return lambda word: (known if len(word) <= longest else scan)(word)


class Pieces:
    """A model's pieces and how they may follow each other in normalized text."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        self.unigram = proto.trainer_spec.model_type == UNIGRAM
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        proto.normalizer_spec.ClearField("precompiled_charsmap")
        self.raw = SentencePieceProcessor(model_proto=proto.SerializeToString())
        usable = [(i, p) for i, p in enumerate(proto.pieces) if p.type in (p.NORMAL, p.USER_DEFINED)]
        self.scores = {p.piece: p.score for _, p in usable}
        self.longest = max(map(len, self.scores))
        self.unknown = min(self.scores.values()) - 10
        #: Whether a space can only start a piece (or stand among spaces), so that a word start is always a cut.
        self.words_apart = not any(SPACE in p.lstrip(SPACE) for p in self.scores)
        self.encode = lru_cache(1 << 18)(lambda text: tuple(self.raw.encode(text)))
        self.stands = lru_cache(1 << 18)(self._stands)
        self.word_matrix = _remembered(lambda word: _part_matrix(word, 0, len(word), self))
        self.word_ids = _remembered(lambda word: _trace_part(word, 0, len(word), (0, 0), self))

    def _stands(self, piece: str) -> bool:
        """Whether encoding the piece's own text gives just this piece."""
        if len(piece) == 1:
            return True
        return piece in self.scores and (self.unigram or self.encode(piece) == (self.raw.piece_to_id(piece),))

    def step(self, before: str, piece: str) -> float:
        if self.unigram:
            return self.scores.get(piece, self.unknown)
        joined = self.encode(before) + self.encode(piece)
        return 0.0 if not before or self.encode(before + piece) == joined else IMPOSSIBLE

    def ends(self, text: str, start: int) -> list[int]:
        return [e for e in range(start + 1, min(start + self.longest, len(text)) + 1) if self.stands(text[start:e])]

    def is_apart(self, text: str, at: int) -> bool:
        """Whether no piece reaches over this place: an end of the text or a word start."""
        return at in (0, len(text)) or (self.words_apart and text[at] == SPACE and text[at - 1] != SPACE)

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """The states at a cut: pieces that start before it and reach it, or one empty piece."""
        if self.is_apart(text, cut):
            return [(cut, cut)]
        return [(s, e) for s in range(max(0, cut - self.longest), cut) for e in self.ends(text, s) if e >= cut]


def _advance(text: str, entry: tuple[int, int], start: int, stop: int, pieces: Pieces) -> tuple[dict, dict]:
    """Best scores from an entry to every piece that can start between two places, and the pieces by where they end."""
    best, ending = {entry: 0.0}, {entry[1]: [entry]}
    for at in range(start, stop):
        before = [(best[b], text[b[0]:b[1]]) for b in ending.get(at, [])]
        if not before:
            continue
        for end in pieces.ends(text, at):
            piece = text[at:end]
            reached = max(score + pieces.step(last, piece) for score, last in before)
            if reached > IMPOSSIBLE:
                best[at, end] = reached
                ending.setdefault(end, []).append((at, end))
    return best, ending


def _parts(text: str, start: int, stop: int, pieces: Pieces) -> list[tuple[int, int]]:
    """A chunk cut again at its word starts."""
    inside = [m.start() for m in WORD_START.finditer(text, start + 1, stop)] if pieces.words_apart else []
    return list(pairwise([start, *inside, stop]))


def _part_matrix(text: str, start: int, stop: int, pieces: Pieces) -> np.ndarray:
    rows = []
    for entry in pieces.states(text, start):
        best, ending = _advance(text, entry, start, stop, pieces)
        if pieces.is_apart(text, stop):
            rows.append([max((best[node] for node in ending.get(stop, [])), default=IMPOSSIBLE)])
        else:
            rows.append([best.get(node, IMPOSSIBLE) for node in pieces.states(text, stop)])
    return np.array(rows)


def combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The max-plus product: best scores across two neighbouring stretches."""
    return (left[:, :, None] + right[None]).max(axis=1)


def transfer_matrix(text: str, start: int, stop: int, pieces: Pieces) -> np.ndarray:
    """Best score from each state at the left cut to each at the right cut."""
    return reduce(combined, (
        pieces.word_matrix(text[a:b]) if pieces.is_apart(text, a) and pieces.is_apart(text, b) else _part_matrix(text, a, b, pieces)
        for a, b in _parts(text, start, stop, pieces)))


def settle_states(matrices: list[np.ndarray]) -> list[tuple[int, int]]:
    """The best path's state at the left and right cut of each of a text's chunks.

    Neighbours are combined until one matrix is left.  Its best entry gives the
    outer states, and each pair, from the top down, the state between its halves.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([reduce(combined, below[i:i + 2]) for i in range(0, len(below), 2)])
    ends = [tuple(int(i) for i in np.unravel_index(levels[-1][0].argmax(), levels[-1][0].shape))]
    for level in reversed(levels[:-1]):
        outer, ends = ends, []
        for i, (enter, leave) in enumerate(outer):
            pair = level[2 * i:2 * i + 2]
            between = [int((pair[0][enter] + pair[1][:, leave]).argmax())] if len(pair) == 2 else []
            ends += pairwise([enter, *between, leave])
    return ends


def _trace_part(text: str, start: int, stop: int, ends: tuple[int, int], pieces: Pieces) -> list[int]:
    entry = pieces.states(text, start)[ends[0]]
    best, ending = _advance(text, entry, start, stop, pieces)
    if pieces.is_apart(text, stop):
        node = max(ending[stop], key=best.get)
    else:
        node = pieces.states(text, stop)[ends[1]]
    path = []
    while node != entry:
        path.append(text[node[0]:node[1]])
        node = max(ending[node[0]], key=lambda n: best[n] + pieces.step(text[n[0]:n[1]], path[-1]))
    return [i for piece in reversed(path) for i in pieces.encode(piece)]


def trace_chunk(text: str, start: int, stop: int, ends: tuple[int, int], pieces: Pieces) -> list[int]:
    """Ids of the pieces that start in the chunk, on the best path between two states."""
    ids = []
    for a, b in _parts(text, start, stop, pieces):
        if pieces.is_apart(text, a) and pieces.is_apart(text, b):
            ids += pieces.word_ids(text[a:b])
        else:
            ids += _trace_part(text, a, b, (ends[0] if a == start else 0, ends[1] if b == stop else 0), pieces)
    return ids


def chunk_places(text: str, chunk_chars: int) -> list[tuple[int, int]]:
    """Where each chunk starts and stops; an empty text is one empty chunk."""
    return list(pairwise([*range(0, max(1, len(text)), chunk_chars), len(text)]))


CHUNK = "row_no long, chunk int, text string, start int, stop int"


def _chunks(texts: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """``row_no, text`` as chunks of normalized text, each with as much before and
    after it as a piece can reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, whole = Pieces(model), SentencePieceProcessor(model_proto=model)
        for batch in slices(batches, 1):
            text = whole.normalize(batch.column("text")[0].as_py())
            for n, (start, stop) in enumerate(chunk_places(text, chunk_chars)):
                first = max(0, start - 2 * pieces.longest)
                yield pa.RecordBatch.from_pylist([{
                    "row_no": batch.column("row_no")[0].as_py(), "chunk": n,
                    "text": text[first:stop + 2 * pieces.longest], "start": start - first, "stop": stop - first}], schema)

    schema = pa.schema([("row_no", pa.int64()), ("chunk", pa.int32()), ("text", pa.string()), ("start", pa.int32()),
                        ("stop", pa.int32())])
    return texts.mapInArrow(run, CHUNK)


def encode_long(texts: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``row_no, ids`` for long texts given as ``row_no, text``, chunk by chunk."""
    chunks = stored(_chunks(texts, model, chunk_chars).repartition("row_no", "chunk"), "piece-chunks")

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                m = transfer_matrix(r["text"], r["start"], r["stop"], pieces)
                out.append({"row_no": r["row_no"], "chunk": r["chunk"], "n_left": len(m), "scores": m.ravel().tolist()})
            if out:
                yield pa.RecordBatch.from_pylist(out, pa.schema([("row_no", pa.int64()), ("chunk", pa.int32()),
                                                                 ("n_left", pa.int32()), ("scores", pa.list_(pa.float64()))]))

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        matrices = [np.asarray(s).reshape(n, -1) for n, s in zip(rows["n_left"], rows["scores"])]
        states = settle_states(matrices)
        return pd.DataFrame({"row_no": rows["row_no"], "chunk": rows["chunk"], "enter": [s[0] for s in states],
                             "leave": [s[1] for s in states]})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                ids = trace_chunk(r["text"], r["start"], r["stop"], (r["enter"], r["leave"]), pieces)
                out.append({"row_no": r["row_no"], "chunk": r["chunk"], "ids": ids})
            if out:
                yield pa.RecordBatch.from_pylist(out, pa.schema([("row_no", pa.int64()), ("chunk", pa.int32()),
                                                                 ("ids", pa.list_(pa.int32()))]))

    matrices = chunks.mapInArrow(transfer, "row_no long, chunk int, n_left int, scores array<double>")
    states = matrices.groupBy("row_no").applyInPandas(settle, "row_no long, chunk int, enter int, leave int")
    traced = chunks.join(states, ["row_no", "chunk"]).mapInArrow(trace, "row_no long, chunk int, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    return traced.groupBy("row_no").agg(F.flatten(F.transform(in_order, lambda c: c["ids"])).alias("ids"))


def _int_lists(lists: list[list[int] | None]) -> pa.Array:
    return pa.array([None if i is None else np.array(i, np.int32) for i in lists], pa.list_(pa.int32()))


def _encode_short(texts: DataFrame, model: bytes, schema: T.StructType) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = SentencePieceProcessor(model_proto=model)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            ids = [None if t is None else codec.encode(t) for t in texts]
            restored = [None if t is None else codec.decode(i) == t for t, i in zip(texts, ids)]
            yield pa.RecordBatch.from_arrays([batch.column("document"), _int_lists(ids), pa.array(restored, pa.bool_())],
                                             names=["document", "ids", "restored"])

    return texts.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``document, text`` for rows of ``document, ids``; null ids give a null text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = SentencePieceProcessor(model_proto=model)
        for batch in slices(batches):
            texts = [None if i is None else codec.decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(texts, pa.string())],
                                             names=["document", "text"])

    schema = T.StructType([encoded.schema["document"], T.StructField("text", T.StringType())])
    return encoded.select("document", "ids").mapInArrow(run, schema)


def encode_documents(docs: DataFrame, model: bytes, keep: list[str] | None = None, text_col: str = "text",
                     chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per input row: ``document``, a struct of the columns to ``keep`` (by
    default all), the text's ``ids``, and whether they decode to the text
    (``restored``; a text that holds the model's own space mark is not).

    The ids are those that the library gives for the whole text, however long.
    Null texts have null ids, empty ones an empty list; repeated rows and null
    ids of documents make no difference, and an empty table gives an empty result.
    """
    document = F.struct(*(keep or docs.columns)).alias("document")
    is_long = F.coalesce(F.length(text_col) > chunk_chars, F.lit(False))
    texts = docs.select(document, F.col(text_col).alias("text"), is_long.alias("is_long"))
    schema = T.StructType([texts.schema["document"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("restored", T.BooleanType())])
    short = _encode_short(texts.filter(~F.col("is_long")).drop("is_long"), model, schema)
    long = stored(texts.filter("is_long").select(F.monotonically_increasing_id().alias("row_no"), "document", "text"),
                  "long-texts")
    ids = stored(encode_long(long.select("row_no", "text"), model, chunk_chars), "long-ids")
    decoded = decode_documents(ids.withColumnRenamed("row_no", "document"), model).select(
        F.col("document").alias("row_no"), F.col("text").alias("decoded"))
    return short.unionByName(long.join(ids, "row_no").join(decoded, "row_no")
                             .select("document", "ids", (F.col("decoded") == F.col("text")).alias("restored")))
